"""Small helpers that the corpus operators share."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.sources.tables import table_path
from tidyfeed.workspace import new_run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def staged(frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written to the shared folder and read again.

    This cuts the lineage: a lost executor costs the tasks it was running, not the
    steps before them.
    """
    spark = frame.sparkSession
    path = new_run_dir(spark, job)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def small_side(frame: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """``frame`` marked for broadcast if it is counted and found to be small.

    A longer table stays as it is, and Spark joins it by shuffling both sides.
    """
    return F.broadcast(frame) if frame.count() <= max_rows else frame


def slices_by_size(sizes: Sequence[int], most: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to ``most``, or one larger item alone."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))
