"""Reviews kept up to date, and the versions published from them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tidyfeed.operators import keyed
from tidyfeed.operators.keyed import remembered, rows_of
from tidyfeed.operators.metrics import FUNNEL_COLUMNS
from tidyfeed.plans import current
from tidyfeed.plans.jobs import ACCEPTED_SCHEMA, REJECTED_VALIDATE_FIRST_SCHEMA
from tidyfeed.sources import versions
from tidyfeed.sources.tables import FEED_SCHEMA

DAYS = [dt.date(2026, 5, 1), dt.date(2026, 5, 2), dt.date(2026, 5, 3)]


def on(day, hour=9):
    return dt.datetime(2026, 5, day, hour, tzinfo=dt.timezone.utc)


# Made-up reviews for the test: r1 is edited on day 2 and so frees its text for r2, r3 is only repeated.
REVIEWS = [
    (1, on(1), "r1", "web", "The food was great here", None, 5),
    (2, on(1), "r2", "web", "the food was great here", None, 4),
    (3, on(1), "r3", "web", "The soup was cold today", None, 2),
    (4, on(1), None, "web", "Worst service in this town", None, 1),
    (5, on(1), "bad_record", "web", None, "not-a-date", 99),
    (6, on(2), "r1", "web", "It was fine but too salty", None, 5),
    (7, on(2), "r3", "web", "The soup was cold today", None, 2),
    (8, on(3), None, "web", "Worst service in this town", None, 1),
    (9, on(3), "bad_record", "web", None, "not-a-date", 99),
    (10, on(3), "r2", "web", "the food was great here", None, None),
]


@pytest.fixture(scope="module")
def reviews(spark):
    return spark.createDataFrame(REVIEWS, FEED_SCHEMA).repartition(3)


def test_last_delivery_counts_and_days_may_be_applied_again(spark, reviews, tmp_path):
    store = str(tmp_path / "store")
    for day in (DAYS[0], DAYS[1], DAYS[1], DAYS[2], DAYS[0]):
        current.apply_day(reviews, day, store)
    found = {r.seq: (r.id, r.deliveries, r.edited) for r in current.stored_reviews(spark, store).collect()}
    assert found == {
        6: ("r1", 2, True), 10: ("r2", 2, True), 7: ("r3", 2, False), 4: (None, 1, False), 8: (None, 1, False),
        5: ("bad_record", 1, False), 9: ("bad_record", 1, False),
    }
    assert {r.seq for r in current.stored_reviews(spark, store, until=DAYS[0]).collect()} == {1, 2, 3, 4, 5}


def test_an_edit_withdraws_a_text_and_a_waiting_copy_takes_its_place(spark, reviews, tmp_path):
    root = current.publish_by_day(spark, reviews, str(tmp_path))

    def accepted(label=None):
        return {r.seq for r in versions.read_version(spark, root, "accepted", ACCEPTED_SCHEMA, label).collect()}

    assert accepted("2026_05_01") == {1, 3, 4} and accepted("2026_05_02") == {2, 4, 6, 7}
    # On day 3 the rating of r2 is gone, and no valid copy of its text is left.
    assert accepted() == accepted("2026_05_03") == {4, 6, 7}
    report = sorted(tuple(r) for r in current.version_report(spark, root).collect())
    assert report == [("2026_05_01", 3, 2, 3, 0), ("2026_05_02", 4, 1, 1, 0), ("2026_05_03", 3, 4, 0, 1)]
    current.publish_day(spark, f"{tmp_path}/reviews", root, DAYS[0])
    assert sorted(tuple(r) for r in current.version_report(spark, root).collect()) == report


def test_a_version_stores_only_what_its_day_changes(spark, reviews, tmp_path):
    root = current.publish_by_day(spark, reviews, str(tmp_path))

    def stored(label):
        folder = versions.lineages(spark, root)[label][-1]
        return {r.seq for t in ("accepted", "rejected") for r in spark.read.parquet(f"{folder}/{t}").select("seq").collect()}

    # The copy of r1's former text is judged anew on day 2; nothing else of day 1 is stored again.
    assert stored("2026_05_01") == {1, 2, 3, 4, 5} and stored("2026_05_02") == {2, 6, 7}
    assert stored("2026_05_03") == {8, 9, 10}


@pytest.mark.parametrize("few_keys", [keyed.FEW_KEYS, 0])
def test_a_text_changes_hands_and_comes_back(spark, tmp_path, monkeypatch, few_keys):
    monkeypatch.setattr(keyed, "FEW_KEYS", few_keys)
    # Made-up reviews for the test: 5 lands after 10 but stands before it, and is edited on day 3.
    text = "The food was great here"
    rows = [
        (10, on(1), "a", "web", text, None, 5), (12, on(1), "b", "web", text, None, None),
        (5, on(2), "c", "web", text, None, 4), (20, on(3), "c", "web", "It was fine but too salty", None, 4),
    ]
    root = current.publish_by_day(spark, spark.createDataFrame(rows, FEED_SCHEMA), str(tmp_path))

    def read(table, schema, label):
        return versions.read_version(spark, root, table, schema, label).collect()

    for label, accepted, rejected, counters in (
        ("2026_05_02", {5}, {10: ["duplicate"], 12: ["duplicate", "invalid_rating"]}, (3, 1, 2, 2, 0, 1, 0, 0)),
        ("2026_05_03", {10, 20}, {12: ["duplicate", "invalid_rating"]}, (3, 2, 1, 1, 0, 1, 0, 0)),
    ):
        found = read("accepted", ACCEPTED_SCHEMA, label)
        assert {r.seq for r in found} == accepted and {r.dataset_version for r in found} == {label}
        assert {r.seq: r.reject_reasons for r in read("rejected", REJECTED_VALIDATE_FIRST_SCHEMA, label)} == rejected
        assert read("counters", ", ".join(f"{c} long" for c in FUNNEL_COLUMNS), label) == [counters]


def test_reviews_whose_verdict_stays_are_not_stored_again(spark, tmp_path):
    # Made-up reviews for the test: 5 takes the text from 10. The copies after 10 were duplicates before.
    text = "The food was great here"
    rows = [(seq, on(1), f"r{seq}", "web", text, None, 5) for seq in (10, 11, 12)]
    rows += [(7, on(1), "r7", "web", text, None, None), (5, on(2), "r5", "web", text, None, 4)]
    root = current.publish_by_day(spark, spark.createDataFrame(rows, FEED_SCHEMA), str(tmp_path))
    folder = versions.lineages(spark, root)["2026_05_02"][-1]
    stored = {t: {r.seq for r in spark.read.parquet(f"{folder}/{t}").collect()} for t in ("accepted", "rejected")}
    assert stored == {"accepted": {5}, "rejected": {7, 10}}
    rejected = versions.read_version(spark, root, "rejected", REJECTED_VALIDATE_FIRST_SCHEMA).collect()
    assert {r.seq: r.reject_reasons for r in rejected} == {
        7: ["duplicate", "invalid_rating"], 10: ["duplicate"], 11: ["duplicate"], 12: ["duplicate"],
    }


def test_rows_are_found_by_many_keys_as_by_few(spark, monkeypatch):
    rows = spark.range(2000).select("id", F.when(F.col("id") % 10 > 0, F.concat(F.lit("t"), F.col("id") % 500)).alias("text"))
    keys = spark.createDataFrame([("t1",), ("t499",), ("t10",), ("u",), (None,)], "text string")
    want = {i for i in range(2000) if i % 500 in (1, 499)}
    for few_keys in (keyed.FEW_KEYS, 0):
        monkeypatch.setattr(keyed, "FEW_KEYS", few_keys)
        found = rows_of(rows, keys, "text")
        assert found.columns == ["id", "text"] and {r.id for r in found.collect()} == want


def test_a_stop_between_two_tables_leaves_the_earlier_version_current(spark, tmp_path):
    root, table = str(tmp_path), spark.range(3)
    versions.publish(spark, root, "1", {"a": table, "b": table})
    broken = table.select(F.raise_error(F.lit("stopped")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        versions.publish(spark, root, "2", {"a": spark.range(9), "b": broken})
    assert versions.read_version(spark, root, "a", "id long").count() == 3
    with pytest.raises(LookupError):
        versions.read_version(spark, root, "a", "id long", "2")


def test_earlier_runs_are_remembered_for_the_keys_asked(spark, tmp_path):
    state = str(tmp_path / "state")

    def ask(pairs):
        return {tuple(r) for r in remembered(spark.createDataFrame(pairs, "text string, first long"), "text", state).collect()}

    assert ask([("a", 1), ("b", None), (None, 3)]) == {("a", 1), ("b", None), (None, 3)}
    for _ in range(2):  # a run repeated after a stop
        assert ask([("a", 7), ("b", 5)]) == {("a", 1), ("b", 5)}
    assert ask([("c", 9), (None, 8)]) == {("c", 9), (None, 3)}
    # Each key is kept once, and once more where a later run lowered it.
    kept = spark.read.parquet(state).where("news = 'true'").select("text", "first").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([("a", 1), (None, 3), ("b", 5), ("c", 9)], key=str)
