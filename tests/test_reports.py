"""Reports built on the validate-first annotation, against the row-at-a-time model."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import row_model as M
from tidyfeed.functions.text import normalize_validate_first
from tidyfeed.plans import validate_first
from tidyfeed.sources.tables import read_feed


@pytest.fixture(scope="module")
def model(spark, odd_dir):
    normalized = normalize_validate_first(F.col("text")).alias("normalized")
    rows = [r.asDict() for r in read_feed(spark, odd_dir).select("seq", "text", normalized, "rating", "source").collect()]
    return rows, M.validate_first(rows)


def test_duplicate_report(spark, odd_dir, model):
    rows, ann = model
    winners = {a["text_normalized"]: s for s, a in sorted(ann.items()) if a["accepted"]}
    want = {(s, a["text_normalized"], winners[a["text_normalized"]]) for s, a in ann.items() if a["duplicate"]}
    got = {tuple(r) for r in validate_first.duplicate_report(spark, odd_dir).collect()}
    assert got == want


def test_duplicate_groups_and_top_texts(spark, odd_dir, model):
    rows, ann = model
    groups = defaultdict(list)
    for r in rows:
        groups[ann[r["seq"]]["text_normalized"]].append(r)
    want = {}
    for t, members in groups.items():
        accepted = [m["seq"] for m in members if ann[m["seq"]]["accepted"]]
        want[t] = (
            len(members), len({m["text"] for m in members}), min(m["seq"] for m in members),
            accepted[0] if accepted else None, sum(ann[m["seq"]]["duplicate"] for m in members),
        )
    got = {r.text_normalized: tuple(r)[1:] for r in validate_first.duplicate_groups(spark, odd_dir).collect()}
    assert got == {t: v for t, v in want.items() if v[0] >= 2}
    ranked = sorted(want.items(), key=lambda kv: (-kv[1][0], kv[0].encode("utf-8")))[:20]
    top = validate_first.top_duplicate_texts(spark, odd_dir).orderBy("rank").collect()
    assert [(r.rank, r.text_normalized, r.rows, r.accepted_seq) for r in top] == [
        (i + 1, t, v[0], v[3]) for i, (t, v) in enumerate(ranked)
    ]


def test_reason_counts_and_sets(spark, odd_dir, model):
    _, ann = model
    sets = Counter(",".join(a["reject_reasons"]) for a in ann.values() if a["reject_reasons"])
    got_sets = {r.reasons: r.rows for r in validate_first.reject_reason_sets(spark, odd_dir).collect()}
    assert got_sets == dict(sets)
    counts = Counter(reason for a in ann.values() for reason in a["reject_reasons"])
    got = {r.reason: r.rows for r in validate_first.reject_reason_counts(spark, odd_dir).collect()}
    assert got == {k: counts.get(k, 0) for k in ("duplicate", "invalid_rating", "invalid_length", "non_english")}


def test_funnel_counters(spark, odd_dir, model):
    _, ann = model
    m = validate_first.funnel_metrics(spark, odd_dir).first()
    reasons = Counter(x for a in ann.values() for x in a["reject_reasons"])
    assert tuple(m) == (
        len(ann), sum(a["accepted"] for a in ann.values()), sum(not a["accepted"] for a in ann.values()),
        reasons["duplicate"], sum(a["had_pii"] for a in ann.values()), reasons["invalid_rating"],
        reasons["invalid_length"], reasons["non_english"],
    )
