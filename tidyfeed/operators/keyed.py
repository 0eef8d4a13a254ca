"""The first row of each key, within one table and across runs.

Deduplication needs the earliest row of every text. That is a minimum per key, which Spark
combines inside each task before the shuffle, so a canned text that fills a third of the feed
costs one small row per task. Reports that show every row join these narrow firsts back; Spark
splits the partitions of a heavy key while it runs (adaptive skew joins).

Daily and streaming runs remember the firsts of earlier runs in a stored table of narrow rows. A run
takes from it only the keys that it holds itself, and adds those that are new.

A few of many stored rows are found by their keys without moving the others (``rows_of``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from tidyfeed.operators.bloom import blocks_for, build_filter, with_maybe_seen
from tidyfeed.sources.sinks import read_output

# Up to so many keys are sent to every task as they are. More are sent as a Bloom filter first.
FEW_KEYS = 300_000


def first_per_key(rows: DataFrame, key: str, value: Column) -> DataFrame:
    """``key`` and ``first``, the least non-null ``value`` among its rows."""
    return rows.groupBy(key).agg(F.min(value).alias("first"))


def with_first(rows: DataFrame, key: str, value: Column) -> DataFrame:
    """``rows`` with ``first``, the least non-null ``value`` of the row's key; null for a null key."""
    firsts = first_per_key(rows, key, value).where("first is not null")
    return rows.join(firsts, key, "left")


def rows_of(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is among ``keys``, which has no other column and is read several times.

    Rows without such a key stay where they are, however many keys there are: only those that pass a
    Bloom filter, at two bytes a key, are shuffled for the exact comparison. A null key matches nothing.
    """
    count = keys.count()
    if count <= FEW_KEYS:
        return rows.join(F.broadcast(keys), key, "left_semi").select(rows.columns)
    blocks = blocks_for(count)
    possible = with_maybe_seen(rows, key, F.broadcast(build_filter(keys, key, blocks)), blocks).where("maybe_seen")
    return possible.join(keys, key, "left_semi").select(rows.columns)


def remembered(firsts: DataFrame, key: str, state_dir: str) -> DataFrame:
    """``firsts`` (``key``, ``first``) of one run, lowered to the least value that any run has given.

    Below ``state_dir`` each run leaves its answers, marked where they are news to later runs. Only
    those are read again, so a key is stored once for all runs that hold it, and no memory is taken
    between runs. A minimum stays the same when a run is repeated after a stop, so a repeated run gets
    the same answer. One run at a time may use a ``state_dir``.
    """
    spark, run = firsts.sparkSession, uuid.uuid4().hex
    stored = StructType([*firsts.schema.fields, StructField("run", StringType()), StructField("news", BooleanType())])
    rows = firsts.select(key, "first", F.lit(True).alias("asked"))
    known = read_output(spark, state_dir, stored)
    if known is not None:
        rows = rows.unionByName(known.where("news").select(key, "first", F.lit(False).alias("asked")))
    least = rows.groupBy(key).agg(
        F.min("first").alias("first"), F.min(F.when(~F.col("asked"), F.col("first"))).alias("known"), F.max("asked").alias("asked")
    )
    news = F.col("first").isNotNull() & (F.col("known").isNull() | (F.col("first") < F.col("known")))
    answers = least.where("asked").select(key, "first", F.lit(run).alias("run"), news.alias("news"))
    answers.write.mode("append").partitionBy("run", "news").parquet(state_dir)
    return spark.read.schema(stored).parquet(state_dir).where(F.col("run") == run).select(key, "first")


def remember(firsts: DataFrame, state_dir: str, run: str) -> None:
    """Store ``firsts``, all of them new, as the news of ``run``, in place of what it stored before a stop."""
    news = firsts.select("*", F.lit(run).alias("run"), F.lit(True).alias("news"))
    news.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run", "news").parquet(state_dir)
