"""Cheap, approximate answers for dashboards and pre-screens.

approximate distinct counts
    HyperLogLog++ (``approx_count_distinct``): a fixed-size register array per
    group, merged across tasks, so the shuffle carries one small sketch per
    group and task instead of the distinct values.
approximate quantiles
    Greenwald-Khanna summaries (``percentile_approx``), mergeable and of
    bounded size; the answer is a value that occurs in the data.
seen-before screen
    A 64-bit fingerprint of the text replaces the text itself as the
    grouping key. Equal texts always have equal fingerprints, so no repeat
    is missed; distinct texts collide with odds of about one in 2**64 per
    pair, and a collision can only raise a false alarm. The shuffle moves
    16 bytes per row rather than whole review texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyfeed.operators.keyed import with_first

# Relative standard deviation asked of HyperLogLog++; 1 % keeps every group
# well inside a 5 % error band.
DISTINCT_RSD = 0.01

# percentile_approx accuracy: the rank error is at most rows / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(frame: DataFrame, by: Sequence[str], value: Column | str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per group of ``by``: exact row count and an estimate of distinct ``value``s."""
    v = F.col(value) if isinstance(value, str) else value
    return frame.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(v, rsd).cast("double").alias("approx_distinct"),
    )


def approx_quantiles(
    frame: DataFrame, value: str, quantiles: Sequence[float], accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """One row per quantile: the quantile and an approximate value at that rank."""
    summary = frame.agg(
        F.percentile_approx(F.col(value), [float(q) for q in quantiles], accuracy).alias("_values")
    )
    pairs = F.array(
        *[
            F.struct(F.lit(float(q)).alias("quantile"), F.col("_values").getItem(i).alias(value))
            for i, q in enumerate(quantiles)
        ]
    )
    return summary.select(F.inline(pairs))


def fingerprint(value: Column | str) -> Column:
    """64-bit xxhash of a string; null hashes like any other value."""
    v = F.col(value) if isinstance(value, str) else value
    return F.xxhash64(F.coalesce(v, F.lit("")), v.isNull())


def seen_before_screen(rows: DataFrame, key: Column, order: str = "seq") -> DataFrame:
    """``order`` and ``maybe_seen``: true when a lower-``order`` row has the same fingerprint."""
    hashed = rows.select(F.col(order), fingerprint(key).alias("_fp"))
    looked_up = with_first(hashed, "_fp", F.col(order))
    return looked_up.select(order, (F.col(order) > F.col("first")).alias("maybe_seen"))
