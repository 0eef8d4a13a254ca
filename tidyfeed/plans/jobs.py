"""Curation jobs that write their outputs, and the checks that read them back.

A job reads its input and evaluates the rules once, keeps the result for the
length of the job (memory first, spilling to disk), and derives all of its
outputs from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tidyfeed.functions.patterns import DATASET_VERSION
from tidyfeed.functions.times import utc_date
from tidyfeed.operators.annotate import (
    accepted_rows,
    dedup_first_accepted,
    dedup_first_side,
    dedup_first_survivors,
    dedup_first_verdicts,
    first_valid,
    first_valid_rows,
    judged,
    leaking_rows,
    rejected_rows,
    validate_first_rules,
)
from tidyfeed.operators.metrics import funnel_metrics, score_stats
from tidyfeed.sources.sinks import read_output, write_json_object, write_jsonl, write_output, write_parquet
from tidyfeed.sources.tables import RAW_REVIEW_COLUMNS, read_feed
from tidyfeed.workspace import new_run_dir

ACCEPTED_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("id", StringType()),
        StructField("source", StringType()),
        StructField("text", StringType()),
        StructField("rating", IntegerType()),
        StructField("text_length", IntegerType()),
        StructField("quality_score", DoubleType()),
        StructField("dataset_version", StringType()),
    ]
)
RAW_FIELDS = [
    StructField("seq", LongType()),
    StructField("id", StringType()),
    StructField("source", StringType()),
    StructField("text", StringType()),
    StructField("created_at", StringType()),
    StructField("rating", IntegerType()),
]
REJECTED_DEDUP_FIRST_SCHEMA = StructType(
    RAW_FIELDS
    + [
        StructField("text_normalized", StringType()),
        StructField("text_length", IntegerType()),
        StructField("had_pii", BooleanType()),
        StructField("valid_rating", BooleanType()),
        StructField("valid_length", BooleanType()),
        StructField("probably_english", BooleanType()),
        StructField("quality_score", DoubleType()),
        StructField("dataset_version", StringType()),
    ]
)
REJECTED_VALIDATE_FIRST_SCHEMA = StructType(RAW_FIELDS + [StructField("reject_reasons", ArrayType(StringType()))])
SCORE_SUMMARY_SCHEMA = StructType(
    [
        StructField("post_dedup_count", LongType()),
        StructField("avg_quality_score", DoubleType()),
        StructField("min_quality_score", DoubleType()),
        StructField("max_quality_score", DoubleType()),
    ]
)


@dataclass(frozen=True)
class RunOutputs:
    """Where one run wrote its outputs."""

    accepted: str
    rejected: str
    metrics: str
    leaks: str
    undecided: str | None = None

    @classmethod
    def under(cls, out_dir: str, with_undecided: bool = False) -> RunOutputs:
        root = out_dir.rstrip("/")
        return cls(
            f"{root}/accepted", f"{root}/rejected", f"{root}/metrics", f"{root}/leaks",
            f"{root}/undecided" if with_undecided else None,
        )


def export_curated(
    accepted: DataFrame, rejected: DataFrame, counters: DataFrame, outputs: RunOutputs, fmt: str, rejected_fmt: str | None = None
) -> None:
    """Write the outputs of a validate-first run, each in place of the previous run's.

    The leak report comes first: accepted texts that still hold an e-mail address or phone
    number, as JSON Lines. It is there, usually empty, before any accepted row is exported.
    """
    accepted = accepted.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_jsonl(leaking_rows(accepted), outputs.leaks)
        write_output(accepted, outputs.accepted, fmt)
        write_output(rejected, outputs.rejected, rejected_fmt or fmt)
        write_json_object(counters, outputs.metrics)
    finally:
        accepted.unpersist()


def run_validate_first(
    feed: DataFrame, out_dir: str, version: str = DATASET_VERSION, fmt: str = "json"
) -> RunOutputs:
    """Curate ``feed`` validate-first and write accepted, rejected, metrics and the leak report.

    Accepted and rejected rows go to ``fmt`` files (JSON Lines with nulls
    kept, or Parquet); the eight counters are written as one JSON object.
    """
    outputs = RunOutputs.under(out_dir)
    ruled = validate_first_rules(feed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        annotated = judged(ruled, first_valid(ruled))
        export_curated(
            accepted_rows(first_valid_rows(ruled), version), rejected_rows(annotated, RAW_REVIEW_COLUMNS),
            funnel_metrics(annotated), outputs, fmt,
        )
    finally:
        ruled.unpersist()
    return outputs


def curate_validate_first_job(
    spark: SparkSession, data_dir: str, out_dir: str, version: str = DATASET_VERSION, fmt: str = "json"
) -> RunOutputs:
    """Validate-first curation of the review feed under ``data_dir`` into ``out_dir``."""
    return run_validate_first(read_feed(spark, data_dir), out_dir, version, fmt)


def run_dedup_first(
    feed: DataFrame,
    out_dir: str,
    version: str = DATASET_VERSION,
    order: tuple[str, ...] = ("seq",),
    seq: str = "seq",
) -> RunOutputs:
    """Curate ``feed`` dedup-first and write accepted, rejected, undecided and metrics Parquet.

    ``order`` gives feed order (the first row of a text survives); ``seq`` is
    the column reported as the row's position.
    """
    outputs = RunOutputs.under(out_dir, with_undecided=True)
    survivors = dedup_first_survivors(feed, order=order)
    verdicts = dedup_first_verdicts(survivors, version).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_parquet(dedup_first_accepted(verdicts, seq=seq), outputs.accepted)
        write_parquet(dedup_first_side(verdicts, "rejected", seq=seq), outputs.rejected)
        write_parquet(dedup_first_side(verdicts, "undecided", seq=seq), outputs.undecided)
        write_parquet(score_stats(verdicts).coalesce(1), outputs.metrics)
    finally:
        verdicts.unpersist()
    return outputs


def curate_dedup_first_job(
    spark: SparkSession, data_dir: str, out_dir: str, version: str = DATASET_VERSION
) -> RunOutputs:
    """Dedup-first curation of the review feed under ``data_dir`` into ``out_dir``."""
    return run_dedup_first(read_feed(spark, data_dir), out_dir, version)


class MissingOutputError(FileNotFoundError):
    """A required output of a run is absent."""


AUDITED_OUTPUTS = (
    ("accepted", True, ACCEPTED_SCHEMA),
    ("rejected", False, REJECTED_DEDUP_FIRST_SCHEMA),
    ("metrics", True, SCORE_SUMMARY_SCHEMA),
)


def audit_run(spark: SparkSession, out_dir: str) -> DataFrame:
    """Presence and row count of each output of a dedup-first run.

    Each output is read back with its declared schema and counted by Spark.
    Raises ``MissingOutputError`` naming every missing required output; a
    missing rejected output is only reported.
    """
    root = out_dir.rstrip("/")
    rows, missing = [], []
    for name, required, schema in AUDITED_OUTPUTS:
        frame = read_output(spark, f"{root}/{name}", schema)
        present = frame is not None
        rows.append((name, required, present, frame.count() if present else None))
        if required and not present:
            missing.append(name)
    if missing:
        raise MissingOutputError(f"missing required outputs under {root}: {', '.join(missing)}")
    return spark.createDataFrame(rows, "output string, required boolean, present boolean, row_count bigint")


def audit_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run dedup-first curation of the feed into a fresh folder, then audit its outputs."""
    out_dir = new_run_dir(spark, "audit_outputs")
    curate_dedup_first_job(spark, data_dir, out_dir)
    return audit_run(spark, out_dir)


def scan_training_columns(spark: SparkSession, accepted_path: str) -> DataFrame:
    """The stored accepted Parquet dataset, reading only seq, text and quality_score."""
    return spark.read.schema(ACCEPTED_SCHEMA).parquet(accepted_path).select("seq", "text", "quality_score")


def scan_parquet_training_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate validate-first to Parquet in a fresh folder and read the training columns back."""
    outputs = curate_validate_first_job(spark, data_dir, new_run_dir(spark, "training_columns"), fmt="parquet")
    return scan_training_columns(spark, outputs.accepted)


def write_accepted_by_day(feed: DataFrame, path: str, version: str = DATASET_VERSION) -> None:
    """Accepted rows as Parquet, one ``dt=`` folder per UTC landing date.

    Rows of a date are brought together first, so a date is written by few tasks; adaptive
    execution splits a date that is much larger than the others.
    """
    winners = first_valid_rows(validate_first_rules(feed), payload=("id", "source", "landed_at"))
    dated = winners.withColumn("dt", utc_date("landed_at"))
    accepted = accepted_rows(dated, version, keep=("dt",)).hint("rebalance", "dt")
    write_parquet(accepted, path, partition_by=["dt"])


def write_accepted_by_landing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted rows partitioned by landing date; rows per written partition."""
    path = new_run_dir(spark, "accepted_by_day")
    write_accepted_by_day(read_feed(spark, data_dir), path)
    written = spark.read.schema(StructType([*ACCEPTED_SCHEMA.fields, StructField("dt", DateType())])).parquet(path)
    return written.groupBy("dt").agg(F.count(F.lit(1)).alias("rows"))
