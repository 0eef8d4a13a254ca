"""Readers of the typed review tables.

Each reader selects its columns explicitly, so a query that needs fewer of
them gets a pruned Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

FEED_COLUMNS = ("seq", "landed_at", "id", "source", "text", "created_at", "rating")
RAW_REVIEW_COLUMNS = ("seq", "id", "source", "text", "created_at", "rating")
LINE_COLUMNS = ("line_id", "file_name", "line_no", "line")
LABEL_COLUMNS = ("seq", "lang", "annotator", "labeled_at")

# Inputs of at most so many splits are spread over all cores.
SMALL_SCAN = 8


FEED_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("landed_at", TimestampType()),
        StructField("id", StringType()),
        StructField("source", StringType()),
        StructField("text", StringType()),
        StructField("created_at", StringType()),
        StructField("rating", IntegerType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(frame: DataFrame) -> DataFrame:
    """Spread a scan of a few splits over all cores.

    A small Parquet file with one row group is read by a single task, which
    would then evaluate every regex alone. At most SMALL_SCAN splits, about
    1 GB by Spark's default split size, are moved; larger inputs pass through.
    """
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    if frame.rdd.getNumPartitions() >= min(parallelism, SMALL_SCAN + 1):
        return frame
    return frame.repartition(parallelism)


def read_feed(spark: SparkSession, data_dir: str, spread_rows: bool = True) -> DataFrame:
    """review_feed: one typed review record per row, in feed order ``seq``."""
    feed = spark.read.parquet(table_path(data_dir, "review_feed")).select(*FEED_COLUMNS)
    return spread(feed) if spread_rows else feed


def read_lines(spark: SparkSession, data_dir: str, spread_rows: bool = True) -> DataFrame:
    """review_lines: one landed JSON Lines line per row, before parsing."""
    lines = spark.read.parquet(table_path(data_dir, "review_lines")).select(*LINE_COLUMNS)
    return spread(lines) if spread_rows else lines


def read_labels(spark: SparkSession, data_dir: str, rounds: tuple[str, ...] = ("lang_labels",)) -> DataFrame:
    """Human language tags of feed rows, from one or more labelling rounds."""
    return spark.read.parquet(*[table_path(data_dir, name) for name in rounds]).select(*LABEL_COLUMNS)


def read_feed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Feed rows as a stream of Parquet files landing in ``landing_dir``, oldest file first.

    ``None`` takes all files that have landed since the last micro-batch together, in whatever order
    they were written.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir).select(*FEED_COLUMNS)
