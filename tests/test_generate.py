"""Seeded synthesis and defect injection."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidyfeed.operators import synth
from tidyfeed.sources.tables import read_feed


def test_synthesis_is_seeded_and_layout_free(spark, small_dir):
    pool = read_feed(spark, small_dir).select("text")
    a = synth.synthesize_reviews(spark, pool, n=300, seed=7).collect()
    b = synth.synthesize_reviews(spark, pool.repartition(5), n=300, seed=7).collect()
    c = synth.synthesize_reviews(spark, pool, n=300, seed=8).collect()
    assert sorted(a) == sorted(b)
    assert sorted(a) != sorted(c)


def test_synthesis_domains(spark, small_dir):
    pool = read_feed(spark, small_dir).select("text")
    texts = {r.text for r in pool.filter(F.col("text").isNotNull()).distinct().collect()}
    rows = synth.synthesize_reviews(spark, pool, n=2000, seed=1).collect()
    assert len({r.id for r in rows}) == 2000
    assert {"r0001", "r2000"} <= {r.id for r in rows}
    assert {r.source for r in rows} == {"mobile_app", "web", "partner_feed"}
    assert {r.rating for r in rows} == {1, 2, 3, 4, 5, None}
    assert all(r.text in texts for r in rows)
    assert min(r.created_at for r in rows) >= "2026-05-01T00:00:00Z"
    assert max(r.created_at for r in rows) <= "2026-05-08T23:00:00Z"
    assert all(r.created_at.endswith(":00:00Z") for r in rows)


def test_inject_defects(spark, small_dir):
    feed = read_feed(spark, small_dir)
    out = synth.inject_defects(feed)
    original = feed.collect()
    top = max(r.seq for r in original)
    first6 = sorted(original, key=lambda r: r.seq)[:6]
    added = sorted((r for r in out.collect() if r.seq > top), key=lambda r: r.seq)
    assert [r.seq for r in added] == [top + 1, top + 2, top + 3]
    assert [r.id for r in added[:2]] == [first6[0].id, first6[5].id]
    assert added[1].text == first6[5].text and added[1].rating == first6[5].rating
    bad = added[2]
    assert (bad.id, bad.source, bad.text, bad.created_at, bad.rating) == ("bad_record", "mobile_app", None, "not-a-date", 99)
    assert all(r.landed_at == max(o.landed_at for o in original) for r in added)


def test_inject_defects_on_few_rows(spark, small_dir):
    few = read_feed(spark, small_dir).orderBy("seq").limit(4)
    top = max(r.seq for r in few.collect())
    added = sorted((r for r in synth.inject_defects(few).collect() if r.seq > top), key=lambda r: r.seq)
    assert [r.seq for r in added] == [top + 1, top + 2]
    assert added[1].id == "bad_record"
