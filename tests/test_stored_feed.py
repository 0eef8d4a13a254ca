"""Contacts, erasure, file layout and content audits of a stored feed."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidyfeed.plans import content_audit, contacts, erasure, generate, languages, training_set
from tidyfeed.plans.jobs import ACCEPTED_SCHEMA, run_validate_first
from tidyfeed.sources import sizing
from tidyfeed.sources.tables import FEED_SCHEMA, read_feed
from tidyfeed.sources.versions import read_version

DAY = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
# Made-up reviews, addresses and numbers for the test.
REVIEWS = [
    (1, DAY, "r1", "web", "Great food! Ann@Example.com or ann@example.com, 555-010-1234", None, 5),
    (2, DAY, "r2", "web", "great food! BOB@example.org or cid@example.org, 555.010.9999", None, 5),
    (3, DAY, "r3", "web", "The line is 5550101234", None, None),
    (4, DAY, "r4", "web", "The food was great here", None, 5),
    (5, DAY, "r5", "web", None, None, 5),
]


@pytest.fixture(scope="module")
def reviews(spark):
    return spark.createDataFrame(REVIEWS, FEED_SCHEMA)


def test_contacts_are_found_in_any_spelling(spark, reviews, tmp_path):
    path = str(tmp_path / "index")
    contacts.write_contact_index(contacts.index_contacts(reviews), path)
    index = {tuple(r) for r in contacts.read_contact_index(spark, path).drop("bucket").collect()}
    assert index == {
        ("email", "ann@example.com", 1, "r1", False), ("phone", "5550101234", 1, "r1", False),
        ("email", "bob@example.org", 2, "r2", True), ("email", "cid@example.org", 2, "r2", True),
        ("phone", "5550109999", 2, "r2", True), ("phone", "5550101234", 3, "r3", True),
    }
    found = contacts.find_contacts(spark, path, ["5550101234", "nobody@example.com"])
    assert {r.seq for r in found.collect()} == {1, 3}
    assert len(found.inputFiles()) >= 1 and "PartitionFilters: [bucket" in found._jdf.queryExecution().executedPlan().toString()


def test_erasure_repairs_the_training_set_and_leaves_no_copy(spark, reviews, tmp_path):
    root = str(tmp_path)
    erasure.publish_curated(spark, reviews, root)
    request = spark.createDataFrame([("ann@example.com",)], "contact string")
    changes = {tuple(r) for r in erasure.erase_contacts(spark, root, request).collect()}
    # Both reviews have the same text once contacts are redacted, so the second takes the first one's place.
    assert changes == {(1, "r1", "accepted", "erased"), (2, "r2", "rejected", "accepted")}
    assert {r.seq for r in read_version(spark, root, "accepted", ACCEPTED_SCHEMA).collect()} == {2, 4}
    stored = spark.read.option("recursiveFileLookup", True).schema("seq long, text string").parquet(f"{root}/tables")
    assert stored.where(F.lower("text").contains("ann@example.com")).count() == 0
    assert erasure.erase_contacts(spark, root, request).count() == 0
    assert read_version(spark, root, "feed", FEED_SCHEMA).count() == 4


def test_small_files_are_merged_once(spark, tmp_path):
    small, merged = str(tmp_path / "small"), str(tmp_path / "merged")
    rows = spark.range(6000).select(F.col("id").alias("seq"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    # The first day holds most rows.
    dated = rows.withColumn("dt", F.when(F.col("seq") % 10 < 8, F.lit(DAY.date())).otherwise(F.lit(dt.date(2026, 5, 2))))
    dated.repartition(20).write.partitionBy("dt").parquet(small)
    target = 40_000
    sizes = sizing.merge_days(spark, small, merged, target).collect()
    assert all(sizing.fits(r.rows, r.files, r.bytes, r.largest_bytes, target) and r.files < 20 for r in sizes)
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "merged").rglob("*.parquet")}
    sizing.merge_days(spark, small, merged, target)
    assert {p: p.stat().st_mtime_ns for p in (tmp_path / "merged").rglob("*.parquet")} == files
    assert sorted(spark.read.parquet(merged).collect()) == sorted(dated.collect())


def test_one_lost_doubled_or_changed_row_is_reported(spark, small_dir, tmp_path):
    feed = read_feed(spark, small_dir)
    run = run_validate_first(feed, str(tmp_path), fmt="parquet")
    accepted, rejected = content_audit.read_outputs(spark, run.accepted, run.rejected)
    content_audit.require_whole_outputs(feed, accepted, rejected)
    one, two = (r.seq for r in accepted.orderBy("seq").limit(2).collect())
    (three,) = (r.seq for r in rejected.where("rating is null").orderBy("seq").limit(1).collect())
    damaged = accepted.where(F.col("seq") != one).unionByName(accepted.where(F.col("seq") == two))
    changed = rejected.withColumn("rating", F.when(F.col("seq") == three, F.lit(0)).otherwise(F.col("rating")))
    found = {tuple(r) for r in content_audit.audit_contents(feed, damaged, changed).collect()}
    assert found == {(one, "accepted", "missing", 0), (two, "accepted", "repeated", 2), (three, "rejected", "altered", 1)}
    with pytest.raises(content_audit.AlteredOutputError, match=f"seq {one} missing"):
        content_audit.require_whole_outputs(feed, accepted.where(F.col("seq") != one), rejected)


def test_a_manifest_serves_audits_without_the_feed(spark, small_dir, tmp_path):
    feed = read_feed(spark, small_dir)
    run = run_validate_first(feed, str(tmp_path), fmt="parquet")
    accepted, rejected = content_audit.read_outputs(spark, run.accepted, run.rejected)
    manifest = content_audit.make_manifest(feed)
    unread = feed.withColumn("text", F.raise_error(F.lit("the feed was curated again")))
    content_audit.require_whole_outputs(unread, accepted, rejected, manifest=manifest)
    lost = accepted.agg(F.min("seq")).first()[0]
    found = content_audit.audit_contents(unread, accepted.where(F.col("seq") != lost), rejected, manifest=manifest)
    assert [tuple(r) for r in found.collect()] == [(lost, "accepted", "missing", 0)]


def test_training_set_from_both_inputs(spark, reviews, tmp_path):
    # Made-up lines for the test: a copy of a feed text, a new text twice, a rejected record and a broken line.
    texts = ['{"id":"a","text":"the food was great here","rating":5}', '{"id":"b","text":"The tea was hot","rating":4}',
             '{"id":"c","text":"the tea was hot","rating":4}', '{"id":"d","text":"x","rating":"5"}', "{oops"]
    lines = spark.createDataFrame([(i, "f", i, t) for i, t in enumerate(texts, 1)], "line_id long, file_name string, line_no int, line string")
    for _ in range(2):
        run = training_set.run_training_set(reviews, lines, str(tmp_path))
    accepted = {(r.origin, r.record_id) for r in spark.read.parquet(run.accepted).collect()}
    assert accepted == {("feed", 1), ("feed", 4), ("lines", 2)}
    rejected = {(r.origin, r.record_id): r.reject_reasons for r in spark.read.parquet(run.rejected).collect()}
    assert rejected[("lines", 1)] == ["duplicate"] and rejected[("lines", 4)] == ["invalid_rating", "invalid_length", "non_english"]
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 1
    assert spark.read.json(run.metrics).first().raw_count == len(accepted) + len(rejected) == 9


def test_training_set_keeps_the_feeds_own_rows(spark, small_dir, tmp_path):
    built = training_set.build_training_set(spark, small_dir)
    alone = run_validate_first(read_feed(spark, small_dir), str(tmp_path), fmt="parquet")
    own = {r.record_id for r in built.where("origin = 'feed'").collect()}
    assert own == {r.seq for r in spark.read.parquet(alone.accepted).collect()}
    assert built.select("text").distinct().count() == built.count()


def test_language_identifier_on_labels_it_has_not_seen(spark, mid_dir):
    report = languages.language_identifier_report(spark, mid_dir).collect()
    assert sum(r.correct for r in report) >= 0.9 * sum(r.labelled for r in report)
    assert all(r.taken_for_english == r.correct if r.lang == "en" else r.correct + r.taken_for_english <= r.labelled for r in report)


def test_accepted_languages_and_learned_curation(spark, small_dir, tmp_path):
    mix = languages.accepted_language_mix(spark, small_dir).collect()
    accepted = run_validate_first(read_feed(spark, small_dir), str(tmp_path), fmt="parquet").accepted
    assert sum(r.rows for r in mix) == spark.read.parquet(accepted).count()
    learned = languages.curate_with_learned_language(spark, small_dir)
    assert learned.count() == learned.select("text").distinct().count() > 0


def test_generated_reviews_pass_through_all_stages(spark, small_dir):
    outputs = {r.output: r.row_count for r in generate.orchestrated_run(spark, small_dir).collect()}
    assert outputs["accepted"] > 0 and outputs["metrics"] == 1
