"""Run counters and small grouped reports over annotated rows.

All counters are one ``agg`` of ``count`` and ``count_if`` calls, so Spark
computes them with a partial aggregate in every task and a tiny final merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyfeed.operators.annotate import REASONS

FUNNEL_COLUMNS = (
    "raw_count", "accepted_count", "rejected_count", "duplicate_count", "pii_count",
    "invalid_rating_count", "invalid_length_count", "non_english_count",
)


def funnel_aggregates() -> list[Column]:
    """The eight validate-first counters as aggregate expressions."""
    reasons = F.col("reject_reasons")
    return [
        F.count(F.lit(1)).alias("raw_count"),
        F.count_if(F.col("accepted")).alias("accepted_count"),
        F.count_if(~F.col("accepted")).alias("rejected_count"),
        F.count_if(F.array_contains(reasons, REASONS[0])).alias("duplicate_count"),
        F.count_if(F.col("had_pii")).alias("pii_count"),
        F.count_if(F.array_contains(reasons, REASONS[1])).alias("invalid_rating_count"),
        F.count_if(F.array_contains(reasons, REASONS[2])).alias("invalid_length_count"),
        F.count_if(F.array_contains(reasons, REASONS[3])).alias("non_english_count"),
    ]


def funnel_metrics(annotated: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """The counters over all rows, or per group of ``by``; one row when ungrouped."""
    if not by:
        return annotated.agg(*funnel_aggregates())
    return annotated.groupBy(*by).agg(*funnel_aggregates())


def score_stats(frame: DataFrame, by: Sequence[Column | str] = (), count_name: str = "post_dedup_count") -> DataFrame:
    """Row count and mean, minimum and maximum ``quality_score``."""
    aggs = [
        F.count(F.lit(1)).alias(count_name),
        F.avg("quality_score").cast("double").alias("avg_quality_score"),
        F.min("quality_score").alias("min_quality_score"),
        F.max("quality_score").alias("max_quality_score"),
    ]
    return frame.agg(*aggs) if not by else frame.groupBy(*by).agg(*aggs)


def fixed_buckets(frame: DataFrame, bucket: Column, names: Sequence[str], name: str = "bucket") -> DataFrame:
    """Rows per bucket for a fixed list of bucket names, 0 for empty ones.

    ``bucket`` maps each row to one of ``names`` (or null, counted nowhere).
    The counts come from one global aggregate, so the result always has
    exactly ``len(names)`` rows in the given order.
    """
    counts = frame.agg(*[F.count_if(bucket == F.lit(n)).alias(f"_b{i}") for i, n in enumerate(names)])
    pairs = F.array(*[F.struct(F.lit(n).alias(name), F.col(f"_b{i}").alias("rows")) for i, n in enumerate(names)])
    return counts.select(F.inline(pairs))
