"""Stand-in review tables and the three-stage chain that curates and checks them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyfeed.operators import synth
from tidyfeed.plans.jobs import audit_run, run_dedup_first
from tidyfeed.sources.tables import read_feed
from tidyfeed.workspace import new_run_dir

DEFAULT_ROWS = 200
DEFAULT_SEED = 42


def synthesize_reviews(spark: SparkSession, data_dir: str, n: int = DEFAULT_ROWS, seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` seeded reviews whose texts are drawn from the feed's distinct texts."""
    pool = read_feed(spark, data_dir, spread_rows=False).select("text")
    return synth.synthesize_reviews(spark, pool, n, seed)


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed plus copies of its first and sixth rows and one broken record."""
    return synth.inject_defects(read_feed(spark, data_dir, spread_rows=False))


def orchestrated_run(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate stand-in reviews, curate them dedup-first, then audit the outputs.

    The stand-in table has as many rows as the feed, texts drawn from the
    feed's texts, and the generator's defects appended; its feed order is the
    review number. Returns the audit table of the run.
    """
    feed = read_feed(spark, data_dir, spread_rows=False)
    n = feed.count()
    reviews = synth.synthesize_reviews(spark, feed.select("text"), n, seed)
    with_order = reviews.selectExpr(
        "cast(substring(id, 2) as bigint) as seq", "timestamp'2026-05-01 00:00:00Z' as landed_at", "*"
    )
    dirty = synth.inject_defects(with_order)
    out_dir = new_run_dir(spark, "orchestrated_run")
    run_dedup_first(dirty, out_dir)
    return audit_run(spark, out_dir)


# DuckDB statement stating what ``inject_defects`` returns, over a view named
# ``review_feed``.
INJECT_DEFECTS_SQL = """
WITH ordered AS (SELECT *, row_number() OVER (ORDER BY seq) AS rn FROM review_feed),
top AS (SELECT max(seq) AS s, max(landed_at) AS l, count(*) AS n FROM review_feed)
SELECT seq, landed_at, id, source, text, created_at, rating FROM review_feed
UNION ALL
SELECT top.s + 1, top.l, id, source, text, created_at, rating FROM ordered, top WHERE rn = 1
UNION ALL
SELECT top.s + 2, top.l, id, source, text, created_at, rating FROM ordered, top WHERE rn = 6
UNION ALL
SELECT top.s + CASE WHEN top.n >= 6 THEN 3 ELSE 2 END, top.l, 'bad_record', 'mobile_app', NULL, 'not-a-date', 99
FROM top WHERE top.n > 0
"""
