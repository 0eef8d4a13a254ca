"""Approximate queries against their exact counterparts."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tidyfeed.functions.text import normalize_validate_first
from tidyfeed.functions.times import utc_date
from tidyfeed.operators.bloom import blocks_for, build_filter, merge_filters, with_maybe_seen
from tidyfeed.operators.sketches import seen_before_screen
from tidyfeed.plans import sketches, validate_first
from tidyfeed.sources.tables import read_feed


def test_distinct_estimates_within_five_percent(spark, mid_dir):
    feed = read_feed(spark, mid_dir).select("source", normalize_validate_first(F.col("text")).alias("t"))
    exact = {r.source: r.n for r in feed.groupBy("source").agg(F.count_distinct("t").alias("n")).collect()}
    for r in sketches.approx_distinct_texts_by_source(spark, mid_dir).collect():
        assert abs(r.approx_distinct_texts - exact[r.source]) <= 0.05 * exact[r.source]
        assert r.approx_distinct_texts <= 1.05 * r.rows


def test_length_quantiles_rank_bound(spark, mid_dir):
    lengths = sorted(r.text_length for r in validate_first.curate_validate_first(spark, mid_dir).collect())
    n = len(lengths)
    for r in sketches.approx_length_quantiles(spark, mid_dir).collect():
        target = math.ceil(r.quantile * n)
        ranks = [i + 1 for i, v in enumerate(lengths) if v == r.text_length]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_seen_before_screen_has_no_misses(spark, odd_dir):
    screened = {r.seq: r.maybe_seen for r in sketches.approx_seen_before_screen(spark, odd_dir).collect()}
    seen, truth = set(), {}
    for r in sorted(read_feed(spark, odd_dir).select("seq", normalize_validate_first(F.col("text")).alias("t")).collect()):
        truth[r.seq] = r.t in seen
        seen.add(r.t)
    assert all(screened[s] for s, was_seen in truth.items() if was_seen)
    fresh = [s for s, was_seen in truth.items() if not was_seen]
    assert sum(screened[s] for s in fresh) <= 0.01 * len(fresh)


def test_seen_before_screen_with_a_hot_text(spark):
    rows = spark.range(0, 500).select(
        F.col("id").alias("seq"), F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("t")
    )
    got = dict(seen_before_screen(rows, F.col("t")).collect())
    assert got[0] is False and got[3] is True and got[1] is False
    assert sum(got.values()) == 166


def test_stored_filters_miss_no_text_and_raise_few_alarms(spark):
    texts = spark.range(40_000).select(F.when(F.col("id") > 0, F.concat(F.lit("text "), "id")).alias("t"), "id")
    blocks = blocks_for(20_000)
    parts = [build_filter(texts.where(where), "t", blocks) for where in ("id < 12000", "id between 9000 and 19999")]
    seen = merge_filters(parts[0].unionByName(parts[1]))
    found = with_maybe_seen(texts.withColumn("block", F.lit("mine")), "t", seen, blocks)
    assert found.where("id < 20000 and not maybe_seen").count() == 0
    assert found.where("id >= 20000 and maybe_seen").count() <= 0.005 * 20_000
    assert found.count() == 40_000
    assert with_maybe_seen(texts, "t", seen.limit(0), blocks).where("maybe_seen").count() == 0


def test_new_texts_by_day_are_close_to_the_exact_count(spark, small_dir):
    feed = read_feed(spark, small_dir).select(utc_date("landed_at").alias("dt"), normalize_validate_first(F.col("text")).alias("t"))
    days, first = {}, {}
    for day, text in sorted(feed.distinct().collect()):
        days.setdefault(day, []).append(first.setdefault(text, day) == day)
    found = {r.dt: (r.texts, r.approx_new_texts) for r in sketches.approx_new_texts_by_landing_day(spark, small_dir).collect()}
    assert found.keys() == days.keys()
    for day, new in days.items():
        assert found[day][0] == len(new)
        assert sum(new) - 0.01 * len(new) - 1 <= found[day][1] <= sum(new)
