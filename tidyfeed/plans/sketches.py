"""Approximate queries: distinct-text estimates, length percentiles, a seen-before screen."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.functions.text import normalize_validate_first
from tidyfeed.operators.bloom import FILTER_SCHEMA, blocks_for, build_filter, merge_filters, with_maybe_seen
from tidyfeed.operators.sketches import approx_distinct, approx_quantiles, seen_before_screen
from tidyfeed.plans.incremental import landing_days, rows_of_day, write_day
from tidyfeed.plans.validate_first import curate_validate_first
from tidyfeed.sources.sinks import read_output
from tidyfeed.sources.tables import read_feed
from tidyfeed.workspace import new_run_dir

LENGTH_QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_texts_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw channel value: rows and a HyperLogLog estimate of distinct normalized texts.

    Needs no deduplication shuffle: each task sends one sketch per channel.
    """
    feed = read_feed(spark, data_dir).select("source", normalize_validate_first(F.col("text")).alias("t"))
    counted = approx_distinct(feed, ["source"], "t")
    return counted.select("source", "rows", F.col("approx_distinct").alias("approx_distinct_texts"))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of accepted text lengths."""
    quantiles = approx_quantiles(curate_validate_first(spark, data_dir), "text_length", LENGTH_QUANTILES)
    return quantiles.select("quantile", F.col("text_length").cast("int").alias("text_length"))


def approx_seen_before_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed row: whether its normalized text may already occur at a lower seq."""
    feed = read_feed(spark, data_dir).select("seq", normalize_validate_first(F.col("text")).alias("t"))
    return seen_before_screen(feed, F.col("t"), order="seq")


def screen_day(spark: SparkSession, feed: DataFrame, day: dt.date, store: str, blocks: int) -> None:
    """Count the texts of ``day`` that may have landed earlier, and store the day's own filter.

    Earlier days are known by their filters alone; none of their rows is read. Screening a day
    again replaces its count and its filter.
    """
    filters, counts = f"{store}/filters", f"{store}/counts"
    texts = rows_of_day(feed, day).select(normalize_validate_first(F.col("text")).alias("t")).distinct()
    texts = texts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stored = read_output(spark, filters, f"{FILTER_SCHEMA}, dt date")
        if stored is None:
            stored = spark.createDataFrame([], f"{FILTER_SCHEMA}, dt date")
        screened = with_maybe_seen(texts, "t", merge_filters(stored.where(F.col("dt") < F.lit(day))), blocks)
        counted = screened.agg(F.count(F.lit(1)).alias("texts"), F.count_if("maybe_seen").alias("maybe_seen"))
        write_day(counted.withColumn("dt", F.lit(day)), counts)
        write_day(build_filter(texts, "t", blocks).withColumn("dt", F.lit(day)), filters)
    finally:
        texts.unpersist()


def approx_new_texts_by_landing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day its distinct texts, and about how many of them no earlier day had."""
    feed, store = read_feed(spark, data_dir, spread_rows=False), new_run_dir(spark, "text_filters")
    blocks = blocks_for(feed.count())
    for day in landing_days(feed):
        screen_day(spark, feed, day, store, blocks)
    counts = spark.read.schema("texts long, maybe_seen long, dt date").parquet(f"{store}/counts")
    return counts.select("dt", "texts", (F.col("texts") - F.col("maybe_seen")).alias("approx_new_texts"))
