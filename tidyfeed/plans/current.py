"""Reviews kept up to date as files land, and the training set that follows their latest text.

A review may be delivered again, as a plain repeat or with an edited text. The stored table keeps
one summary per review and landing day. A day's summaries depend on that day's rows alone, so a day
is applied by replacing its own folder: applying it again, or after a stop, changes nothing. What
a review is now follows from its few summaries.

The curation rules are evaluated once, on the day of delivery. A day's version of the training set
stores only what the day changes: its own reviews, the deliveries that they replace, and the earlier
reviews whose verdict changes because another review now holds their text first. Which ones these are
follows from narrow columns; only they are read whole, and the others are never shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.functions.patterns import DATASET_VERSION
from tidyfeed.operators.annotate import (
    accepted_rows,
    first_valid,
    judged,
    leaking_rows,
    passes_rules,
    rejected_rows,
    validate_first_rules,
)
from tidyfeed.operators.keyed import rows_of
from tidyfeed.operators.metrics import FUNNEL_COLUMNS, funnel_metrics
from tidyfeed.plans.incremental import landing_days, rows_of_day, write_day
from tidyfeed.plans.jobs import ACCEPTED_SCHEMA, REJECTED_VALIDATE_FIRST_SCHEMA
from tidyfeed.sources.tables import FEED_COLUMNS, RAW_REVIEW_COLUMNS, read_feed
from tidyfeed.sources.versions import lineages, publish, read_tables, read_version
from tidyfeed.workspace import new_run_dir

# Ids that name no review; each row that has one is a review of its own.
NO_REVIEW_ID = "bad_record"
# A delivery that differs from another in one of these is an edit.
EDITABLE = ("source", "text", "created_at", "rating")
RULED = ("text_normalized", "text_length", "had_pii", "valid_rating", "valid_length", "english")


# So many versions may build on each other before one is stored whole again, which bounds what a read takes.
LONGEST_LINEAGE = 32


def daily_summaries(rows: DataFrame) -> DataFrame:
    """Per review in ``rows`` its last delivery with the rules' results, and what merging needs."""
    own = F.when(F.col("id").isNull() | (F.col("id") == NO_REVIEW_ID), F.col("seq"))
    # A null field is left out of the JSON text, so it equals another null and no value.
    version = F.unhex(F.sha2(F.to_json(F.struct(*EDITABLE)), 256))
    # Shuffled as they are, rows take half of what their summaries with two digests would.
    together = rows.withColumn("own", own).repartition("id", "own")
    delivered = together.withColumn("version", version).groupBy("id", "own").agg(
        F.max(F.struct("landed_at", "seq", *EDITABLE)).alias("last"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("version").alias("least_version"),
        F.max("version").alias("greatest_version"),
    )
    merging = ("deliveries", "least_version", "greatest_version")
    ruled = validate_first_rules(delivered.select("id", "own", "last.*", *merging))
    # Most reviews have one version, which is stored once.
    other = F.nullif("greatest_version", "least_version").alias("greatest_version")
    last = F.struct("landed_at", "seq", *EDITABLE, *RULED).alias("last")
    return ruled.select("id", "own", last, "deliveries", "least_version", other)


def apply_day(feed: DataFrame, day: dt.date, store: str) -> None:
    """Bring the stored table up to date with the rows of ``feed`` that landed on ``day``."""
    write_day(daily_summaries(rows_of_day(feed, day)).withColumn("dt", F.lit(day)), store)


def stored_reviews(spark: SparkSession, store: str, until: dt.date | None = None) -> DataFrame:
    """One row per review as of the end of ``until`` (default: the last day applied).

    Gives the feed's columns of its last delivery, deliveries, edited, and the rules' results.
    """
    days = spark.read.parquet(store)
    if until is not None:
        days = days.where(F.col("dt") <= F.lit(until))
    merged = days.groupBy("id", "own").agg(
        F.max("last").alias("last"),
        F.sum("deliveries").alias("deliveries"),
        (F.min("least_version") != F.max(F.coalesce("greatest_version", "least_version"))).alias("edited"),
    )
    return merged.select("id", "last.*", "deliveries", "edited")


def current_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One up-to-date row per review, from a table that is updated one landing day at a time."""
    feed, store = read_feed(spark, data_dir), new_run_dir(spark, "current_reviews")
    for day in landing_days(feed):
        apply_day(feed, day, store)
    return stored_reviews(spark, store).select(*FEED_COLUMNS, "deliveries", "edited")


def version_label(day: dt.date) -> str:
    return f"{day:%Y_%m_%d}"


def judged_tables(annotated: DataFrame, version: str) -> dict[str, DataFrame]:
    accepted = accepted_rows(annotated, version)
    return {"leaks": leaking_rows(accepted), "accepted": accepted, "rejected": rejected_rows(annotated, RAW_REVIEW_COLUMNS)}


def publish_whole(spark: SparkSession, store: str, root: str, day: dt.date, version: str) -> None:
    """Publish the version of ``day`` with all of its rows."""
    reviews = stored_reviews(spark, store, until=day).persist(StorageLevel.MEMORY_AND_DISK)
    annotated = judged(reviews, first_valid(reviews)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        deliveries = spark.read.parquet(store).where(F.col("dt") <= F.lit(day)).select("last.seq")
        publish(spark, root, version_label(day), judged_tables(annotated, version) | {
            "counters": funnel_metrics(annotated), "replaced": deliveries.join(reviews.select("seq"), "seq", "left_anti"),
        }, dataset_version=version)
    finally:
        annotated.unpersist()
        reviews.unpersist()


def publish_changes(spark: SparkSession, store: str, root: str, day: dt.date, version: str, base: str) -> None:
    """Publish the version of ``day`` as changes to ``base``, the version of the last day before it."""

    def kept(frame: DataFrame) -> DataFrame:
        # Each step uses several earlier ones more than once. Only without their plans does its own stay small.
        return frame.localCheckpoint(storageLevel=StorageLevel.MEMORY_AND_DISK)

    deliveries = spark.read.parquet(store).select("dt", "id", "own", "last.*")
    earlier = deliveries.where(F.col("dt") < F.lit(day)).drop("dt")
    today = deliveries.where(F.col("dt") == F.lit(day)).drop("dt")
    replaced_before = read_tables(spark, lineages(spark, root)[base], "replaced", "seq long").select("seq")
    # Earlier deliveries of today's reviews. A row without a review's id replaces nothing.
    named = F.col("own").isNull()
    again = rows_of(earlier.where(named).select("id", "seq"), today.where(named).select("id"), "id")
    replaced = kept(again.select("seq").join(replaced_before, "seq", "left_anti"))
    withdrawn = kept(rows_of(earlier, replaced, "seq"))

    # Of each text that today's or replaced reviews hold: today's first valid row, and the row accepted so far.
    asked = kept(
        today.select("text_normalized", F.when(passes_rules(), F.col("seq")).alias("seq"))
        .unionByName(withdrawn.select("text_normalized", F.lit(None).cast("long").alias("seq")))
        .groupBy("text_normalized").agg(F.min("seq").alias("new"))
    )
    accepted = read_version(
        spark, root, "accepted", ACCEPTED_SCHEMA, base,
        pick=lambda rows: rows_of(rows, asked.select(F.col("text_normalized").alias("text")), "text"),
    ).select(F.col("text").alias("text_normalized"), F.col("seq").alias("old"))
    texts = kept(
        asked.join(accepted, "text_normalized", "left")
        .join(replaced.select(F.col("seq").alias("old"), F.lit(True).alias("lost")), "old", "left")
    )

    # A text may pass to another row where its first row is gone or now follows one of today's.
    last_seq = earlier.agg(F.max("seq")).first()[0]
    moved = kept(texts.where(F.col("lost") | (F.col("new") < F.coalesce("old", F.lit(last_seq)))).select("text_normalized"))
    waiting = kept(
        rows_of(earlier.select("text_normalized", "seq", F.when(passes_rules(), F.col("seq")).alias("valid")), moved, "text_normalized")
        .join(replaced_before.unionByName(replaced), "seq", "left_anti")
    )
    others = waiting.groupBy("text_normalized").agg(F.min("valid").alias("next"))
    first = F.least("new", F.when(F.col("lost").isNull(), F.col("old")), "next").alias("first")
    firsts = kept(texts.join(others, "text_normalized", "left").select("text_normalized", "old", first))

    # Verdicts change only from the former first row to the present one, or to the end if there is just one of them.
    to_the_end = F.col("old").isNull() | F.col("first").isNull()
    changes = (F.col("seq") >= F.least("old", "first")) & (to_the_end | (F.col("seq") <= F.greatest("old", "first")))
    changed = kept(waiting.join(firsts, "text_normalized").where(changes).select("seq"))
    rejudged = kept(rows_of(earlier, changed, "seq"))

    out = withdrawn.unionByName(rejudged)
    before = judged(out, texts.select("text_normalized", F.col("old").alias("first")))
    annotated = kept(judged(today.unionByName(rejudged), firsts.drop("old")))
    counted = read_version(spark, root, "counters", ", ".join(f"{c} long" for c in FUNNEL_COLUMNS), base)
    left = funnel_metrics(before).select(*[(-F.col(c)).alias(c) for c in FUNNEL_COLUMNS])
    counters = counted.unionByName(funnel_metrics(annotated)).unionByName(left)
    publish(spark, root, version_label(day), judged_tables(annotated, version) | {
        "counters": counters.agg(*[F.sum(c).alias(c) for c in FUNNEL_COLUMNS]),
        "withdrawn": out.select("seq"), "replaced": withdrawn.select("seq"),
    }, base=base, dataset_version=version)


def publish_day(spark: SparkSession, store: str, root: str, day: dt.date, version: str | None = None) -> None:
    """Curate the reviews as they stand at the end of ``day`` and publish the result as one version.

    An edited review's earlier text is gone, so the next valid review with that text takes its
    place. Tables: leaks, accepted, rejected and counters. ``version`` is the label on the accepted
    rows; it defaults to the version's own label, the day. The version builds on that of the last day
    before it, if there is one. If the rows of a day have changed, apply and publish it again, and
    then publish the days after it.
    """
    days = spark.read.parquet(store).where(F.col("dt") < F.lit(day)).agg(F.max("dt")).first()[0]
    base = None if days is None else version_label(days)
    if 0 < len(lineages(spark, root).get(base, ())) < LONGEST_LINEAGE:
        publish_changes(spark, store, root, day, version or version_label(day), base)
    else:
        publish_whole(spark, store, root, day, version or version_label(day))


def publish_by_day(spark: SparkSession, feed: DataFrame, out_dir: str, version: str | None = None) -> str:
    """Apply and publish every landing day of ``feed`` in order; the folder that holds the versions."""
    store, root = f"{out_dir}/reviews", f"{out_dir}/versions"
    for day in landing_days(feed):
        apply_day(feed, day, store)
        publish_day(spark, store, root, day, version)
    return root


def curate_current_reviews(spark: SparkSession, data_dir: str, version: str = DATASET_VERSION) -> DataFrame:
    """Accepted rows over each review's latest delivery, kept up to date one landing day at a time."""
    root = publish_by_day(spark, read_feed(spark, data_dir), new_run_dir(spark, "current_training_set"), version)
    return read_version(spark, root, "accepted", ACCEPTED_SCHEMA)


def version_report(spark: SparkSession, root: str) -> DataFrame:
    """Per published version its accepted and rejected rows, and the texts it adds and removes."""
    versions = lineages(spark, root)
    # A folder's place among those that its versions are made of, and these versions.
    depth = {folder: i for folders in versions.values() for i, folder in enumerate(folders)}
    folders = sorted(depth, key=depth.get)
    users = F.array(*[F.array(*[F.lit(i) for i, of in enumerate(versions.values()) if f in of]) for f in folders])
    depths = F.array(*[F.lit(depth[f]) for f in folders])

    def placed(table: str, schema: StructType | str, *columns: str) -> DataFrame:
        rows = read_tables(spark, folders, table, schema)
        return rows.select("seq", *columns, depths[F.col("at")].alias("depth"), users[F.col("at")].alias("versions"))

    changed = [f for f in folders if depth[f]]
    if changed:
        first_changed = folders.index(changed[0])
        at = F.col("at") + first_changed
        withdrawn = read_tables(spark, changed, "withdrawn", "seq long").select("seq", F.struct(depths[at].alias("depth"), users[at].alias("versions")).alias("out"))
    else:
        withdrawn = spark.createDataFrame([], "seq long, out struct<depth: int, versions: array<int>>")
    withdrawn = withdrawn.groupBy("seq").agg(F.collect_list("out").alias("outs"))

    accepted = placed("accepted", ACCEPTED_SCHEMA, "text")
    rejected = placed("rejected", REJECTED_VALIDATE_FIRST_SCHEMA).withColumn("text", F.lit(None).cast("string"))
    rows = accepted.withColumn("accepted", F.lit(True)).unionByName(rejected.withColumn("accepted", F.lit(False)))
    later = F.filter(F.coalesce("outs", F.array()), lambda out: out["depth"] > F.col("depth"))
    holding = F.array_except("versions", F.flatten(F.transform(later, lambda out: out["versions"])))
    # A row enters the first of consecutive versions that hold it and leaves the one after the last.
    held = F.col("holding")
    enters = F.filter(held, lambda v: ~F.array_contains(held, v - 1))
    leaves = F.filter(F.transform(held, lambda v: v + 1), lambda v: ~F.array_contains(held, v))
    steps = F.concat(
        F.transform(enters, lambda v: F.struct(v.alias("at"), F.lit(1).alias("step"))),
        F.transform(leaves, lambda v: F.struct(v.alias("at"), F.lit(-1).alias("step"))),
    )
    moves = rows.join(withdrawn, "seq", "left").select("accepted", "text", holding.alias("holding")).select("accepted", "text", F.inline(steps))
    # Another row may take over a text: then the version neither adds nor removes it.
    net = moves.groupBy("accepted", "text", "at").agg(F.sum("step").alias("net"))
    is_accepted, change = F.col("accepted"), F.col("net")
    per_version = net.groupBy("at").agg(
        F.sum(F.when(is_accepted, change).otherwise(0)).alias("accepted_count"),
        F.sum(F.when(is_accepted, 0).otherwise(change)).alias("rejected_count"),
        F.count_if(is_accepted & (change > 0)).alias("added"),
        F.count_if(is_accepted & (change < 0)).alias("removed"),
    )
    every = spark.createDataFrame(list(enumerate(versions)), "version int, dataset_version string")
    now = F.col("at") == F.col("version")
    return every.join(per_version, F.col("at") <= F.col("version"), "left").groupBy("dataset_version").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("accepted_count", "rejected_count")],
        *[F.coalesce(F.sum(F.when(now, F.col(c))), F.lit(0)).alias(c) for c in ("added", "removed")],
    )


def publish_dataset_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one version per landing day of the feed, then report on all of them as stored."""
    root = publish_by_day(spark, read_feed(spark, data_dir), new_run_dir(spark, "dataset_versions"))
    return version_report(spark, root)
