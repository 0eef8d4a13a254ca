"""Reports over ten made-up reviews whose answers were worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidyfeed.operators.annotate import leaking_rows
from tidyfeed.plans import jobs, landed_lines, languages, validate_first
from tidyfeed.sources.tables import FEED_SCHEMA


def at(day, hour, minute=0):
    return dt.datetime(2026, 5, day, hour, minute, tzinfo=dt.timezone.utc)


# Made-up reviews for the test. Accepted are 1, 3 and 7.
REVIEWS = [
    (1, at(1, 10), "r1", "web", "The food was great here", "2026-05-01T09:10:00Z", 5),
    (2, at(1, 10), "r2", "web", "THE FOOD was  great here", "2026-05-01T09:50:00Z", 4),
    (3, at(1, 11), "r3", "app", "Great service, write to ann@example.com please", "2026-05-01 09:00", 4),
    (4, at(1, 12), "r4", "app", "Tiny", None, 3),
    (5, at(1, 12), "r5", "web", "Le repas etait froid", "2026-04-29T08:00:00Z", 2),
    (6, at(1, 13), "r6", None, "the soup was cold", "yesterday", None),
    (7, at(2, 9), "r7", None, "the soup was cold", "2026-05-02T01:00:00Z", 3),
    (8, at(2, 12), "r8", "web", "The soup was cold", "2026-05-01T12:00:00Z", 9),
    (9, at(2, 12), "r9", "web", "Slow service.", None, 1),
    (10, at(2, 13), "r10", "app", None, None, 5),
]
LABELS = [(1, "en", "ann_01"), (5, "FR", "ann_01"), (9, "en-US", "ann_02"), (4, None, "ann_02")]
LINES = ['{"id":"a","device":{"os":"x"},"tags":[]}', '{"tags":[1],"text":"t"}', "{oops", '{"id":"b"}']


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("by_hand"))
    spark.createDataFrame(REVIEWS, FEED_SCHEMA).repartition(3).write.parquet(f"{root}/review_feed.parquet")
    labels = spark.createDataFrame(LABELS, "seq long, lang string, annotator string")
    labels.withColumn("labeled_at", F.lit(at(3, 0))).write.parquet(f"{root}/lang_labels.parquet")
    lines = [(i, "landing/a.jsonl", i, line) for i, line in enumerate(LINES, 1)]
    spark.createDataFrame(lines, "line_id long, file_name string, line_no int, line string").write.parquet(f"{root}/review_lines.parquet")
    return root


def rows(frame):
    return {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in frame.collect()}


def test_counters_per_channel_and_day(spark, folder):
    assert rows(validate_first.funnel_metrics(spark, folder)) == {(10, 3, 7, 2, 1, 2, 2, 4)}
    assert rows(validate_first.funnel_metrics_by_source(spark, folder)) == {
        ("web", 5, 1, 4, 2, 0, 1, 0, 2), ("app", 3, 1, 2, 0, 1, 0, 2, 2), (None, 2, 1, 1, 0, 0, 1, 0, 0),
    }
    assert rows(validate_first.funnel_metrics_by_landing_day(spark, folder)) == {
        (dt.date(2026, 5, 1), 6, 2, 4, 1, 1, 1, 1, 2), (dt.date(2026, 5, 2), 4, 1, 3, 1, 0, 1, 1, 2),
    }


def test_what_each_rule_costs(spark, folder):
    assert rows(validate_first.rule_impact(spark, folder)) == {
        ("none", 3, 0, round(2.5 / 3, 9)),
        ("duplicate", 4, 1, 0.875),
        ("invalid_rating", 3, 0, round(2.3 / 3, 9)),
        ("invalid_length", 3, 0, round(2.5 / 3, 9)),
        ("non_english", 5, 2, 0.84),
    }


def test_accepted_rows(spark, folder):
    assert [r.seq for r in validate_first.preview_accepted(spark, folder).collect()] == [1, 3, 7]
    assert [r.seq for r in validate_first.preview_accepted(spark, folder, n=2).collect()] == [1, 3]
    assert rows(validate_first.score_histogram(spark, folder)) == {(1.0, 1), (0.8, 1), (0.7, 1)}
    assert rows(validate_first.accepted_mix(spark, folder)) == {("web", 5, 1, 1.0), ("app", 4, 1, 0.8), (None, 3, 1, 0.7)}
    assert rows(jobs.write_accepted_by_landing_day(spark, folder)) == {(dt.date(2026, 5, 1), 2), (dt.date(2026, 5, 2), 1)}
    assert rows(jobs.scan_parquet_training_columns(spark, folder)) == {
        (1, "the food was great here", 1.0), (3, "great service, write to [EMAIL] please", 0.8), (7, "the soup was cold", 0.7),
    }


def test_rejected_rows(spark, folder):
    first = validate_first.preview_rejected(spark, folder, n=3).collect()
    assert [(r.seq, r.text, r.reject_reasons) for r in first] == [
        (2, "THE FOOD was  great here", ["duplicate"]), (4, "Tiny", ["invalid_length", "non_english"]), (5, "Le repas etait froid", ["non_english"]),
    ]


def test_leaks_are_reported(spark, folder, tmp_path):
    assert validate_first.pii_leak_check(spark, folder).count() == 0
    leaking = spark.createDataFrame([(1, "call 555-010-1234"), (2, "clean"), (3, None)], "seq long, text string")
    assert [r.seq for r in leaking_rows(leaking).collect()] == [1]
    written = jobs.curate_validate_first_job(spark, folder, str(tmp_path / "run"))
    assert spark.read.schema("seq long").json(written.leaks).count() == 0


def test_where_profiles_and_language_rules_disagree(spark, folder):
    assert rows(validate_first.profile_disagreement(spark, folder)) == {
        (2, "rejected", "accepted"), (6, "rejected", "undecided"), (7, "accepted", "removed"), (9, "rejected", "accepted"), (10, "rejected", "undecided"),
    }
    assert rows(validate_first.language_rule_disagreement(spark, folder)) == {(9, "slow service.", False, True)}
    assert rows(languages.language_rules_vs_labels(spark, folder)) == {
        ("by_token", 3, 1, 0, 1, 1, 1.0, 0.5), ("by_boundary", 3, 2, 0, 0, 1, 1.0, 1.0),
    }


def test_unknown_keys_and_the_run_over_clean_lines(spark, folder):
    assert rows(landed_lines.jsonl_unknown_keys(spark, folder)) == {("device", 1), ("tags", 2)}
    assert landed_lines.curate_validate_first_jsonl(spark, folder).count() == 0
