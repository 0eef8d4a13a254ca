"""One training set from several inputs: the typed feed and the landed partner lines.

All records stand in one order, the feed's first, and are curated validate-first together. A text
that the feed already gave is therefore a duplicate in the landed lines.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidyfeed.functions.patterns import DATASET_VERSION
from tidyfeed.operators.annotate import (
    accepted_rows,
    first_valid,
    first_valid_rows,
    judged,
    rejected_rows,
    validate_first_rules,
)
from tidyfeed.operators.metrics import funnel_metrics
from tidyfeed.plans.jobs import ACCEPTED_SCHEMA, RunOutputs, export_curated
from tidyfeed.sources.jsonl import REVIEW_FIELDS, decode_lines, quarantine, typed_objects
from tidyfeed.sources.sinks import write_parquet
from tidyfeed.sources.tables import read_feed, read_lines
from tidyfeed.workspace import new_run_dir

FEED, LINES = "feed", "lines"
# "feed" sorts before "lines". Feed rows differ in place, lines in file name and line number.
RECORD_ORDER = ("origin", "place", "file_name", "line_no", "record_id")
RAW_RECORD = ("origin", "record_id", *REVIEW_FIELDS)


def training_records(feed: DataFrame, decoded: DataFrame) -> DataFrame:
    """The rows of ``feed`` and the typed objects of ``decoded`` lines as records in one order."""
    rows = feed.select(
        F.lit(FEED).alias("origin"), F.col("seq").alias("place"), F.lit("").alias("file_name"), F.lit(0).alias("line_no"),
        F.col("seq").alias("record_id"), *REVIEW_FIELDS,
    )
    objects = typed_objects(decoded).select(
        F.lit(LINES).alias("origin"), F.lit(0).cast("long").alias("place"), "file_name", "line_no",
        F.col("line_id").alias("record_id"), *REVIEW_FIELDS,
    )
    return rows.unionByName(objects)


def run_training_set(feed: DataFrame, lines: DataFrame, out_dir: str, version: str = DATASET_VERSION) -> RunOutputs:
    """Curate ``feed`` and ``lines`` together into ``out_dir``, in place of the previous run's outputs.

    Lines that are not one JSON object go to ``quarantine``; they are no records and reject nothing.
    The other outputs are those of ``export_curated`` over the records of both inputs, as Parquet.
    """
    outputs = RunOutputs.under(out_dir)
    decoded = decode_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    ruled = validate_first_rules(training_records(feed, decoded)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_parquet(quarantine(decoded), f"{out_dir.rstrip('/')}/quarantine")
        annotated = judged(ruled, first_valid(ruled, RECORD_ORDER), RECORD_ORDER)
        accepted = accepted_rows(first_valid_rows(ruled, RECORD_ORDER), version, seq="record_id", keep=("origin",))
        export_curated(accepted, rejected_rows(annotated, RAW_RECORD), funnel_metrics(annotated), outputs, "parquet")
    finally:
        ruled.unpersist()
        decoded.unpersist()
    return outputs


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records of the feed and the landed lines, read back from a fresh run's output."""
    outputs = run_training_set(read_feed(spark, data_dir), read_lines(spark, data_dir), new_run_dir(spark, "training_set"))
    schema = StructType([StructField("origin", StringType()), StructField("record_id", LongType()), *ACCEPTED_SCHEMA.fields[1:]])
    return spark.read.schema(schema).parquet(outputs.accepted)
