"""Both curation profiles against the row-at-a-time models, on real and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import row_model as M
from tidyfeed.functions.text import normalize_validate_first
from tidyfeed.operators.annotate import (
    accepted_rows,
    annotate_validate_first,
    dedup_first_survivors,
    dedup_first_verdicts,
    first_valid_rows,
    validate_first_rules,
)
from tidyfeed.operators.metrics import funnel_metrics
from tidyfeed.plans import dedup_first, validate_first
from tidyfeed.sources.tables import read_feed


def _rows(spark, data_dir):
    normalized = normalize_validate_first(F.col("text")).alias("normalized")
    return [r.asDict() for r in read_feed(spark, data_dir).select("seq", "text", normalized, "rating").collect()]


@pytest.fixture(scope="module", params=["small", "odd"])
def feed_dir(request, small_dir, odd_dir):
    return {"small": small_dir, "odd": odd_dir}[request.param]


def test_validate_first_matches_model(spark, feed_dir):
    expected = M.validate_first(_rows(spark, feed_dir))
    got = {r["seq"]: r.asDict() for r in annotate_validate_first(read_feed(spark, feed_dir)).collect()}
    assert set(got) == set(expected)
    for seq, want in expected.items():
        have = got[seq]
        for col, value in want.items():
            assert have[col] == value, (seq, col, have[col], value)


def test_dedup_first_matches_model(spark, feed_dir):
    expected = M.dedup_first(_rows(spark, feed_dir))
    verdicts = dedup_first_verdicts(dedup_first_survivors(read_feed(spark, feed_dir)))
    got = {r["seq"]: r.asDict() for r in verdicts.collect()}
    assert set(got) == set(expected)
    for seq, want in expected.items():
        for col, value in want.items():
            assert got[seq][col] == value, (seq, col, got[seq][col], value)


def test_validate_first_laws(spark, small_dir):
    accepted = validate_first.curate_validate_first(spark, small_dir)
    rejected = validate_first.rejected_validate_first(spark, small_dir)
    raw = read_feed(spark, small_dir).count()
    assert accepted.count() + rejected.count() == raw
    assert accepted.select("text").distinct().count() == accepted.count()
    assert accepted.filter((F.col("quality_score") < 0) | (F.col("quality_score") > 1)).count() == 0
    m = validate_first.funnel_metrics(spark, small_dir).collect()[0]
    assert m.raw_count == raw and m.accepted_count + m.rejected_count == raw


def test_result_does_not_depend_on_splitting(spark, small_dir):
    feed = read_feed(spark, small_dir)
    a = annotate_validate_first(feed).select("seq", "accepted", "duplicate").collect()
    b = annotate_validate_first(feed.repartition(13, "id")).select("seq", "accepted", "duplicate").collect()
    assert sorted(a) == sorted(b)


def test_dedup_first_partitions_survivors(spark, small_dir):
    verdicts = dedup_first.survivor_verdicts(spark, small_dir)
    total = verdicts.count()
    parts = [
        dedup_first.curate_dedup_first(spark, small_dir).count(),
        dedup_first.rejected_dedup_first(spark, small_dir).count(),
        dedup_first.undecided_dedup_first(spark, small_dir).count(),
    ]
    assert sum(parts) == total
    summary = dedup_first.score_summary(spark, small_dir).collect()[0]
    assert summary.post_dedup_count == total


def test_empty_input_gives_zero_counters(spark, small_dir):
    empty = read_feed(spark, small_dir).limit(0)
    row = funnel_metrics(annotate_validate_first(empty)).collect()[0]
    assert all(v == 0 for v in row)


def test_accepted_rows_need_no_join(spark, feed_dir):
    """The single aggregate gives the rows that the full annotation accepts, from one scan."""
    feed = read_feed(spark, feed_dir)
    alone = accepted_rows(first_valid_rows(validate_first_rules(feed)))
    plan = alone._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert sorted(alone.collect(), key=str) == sorted(accepted_rows(annotate_validate_first(feed)).collect(), key=str)
