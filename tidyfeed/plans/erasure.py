"""Erasure of every review that holds a given contact, from the stored feed and its outputs.

Feed and outputs are stored as one published version. An erasure publishes a repaired version in its
place: a text whose accepted row is erased is taken from its next valid copy. The tables of the
replaced version are then emptied. Stopped at any point, an erasure can be repeated to the same end.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.functions.patterns import DATASET_VERSION
from tidyfeed.operators.annotate import accepted_rows, first_valid, first_valid_rows, judged, rejected_rows, validate_first_rules
from tidyfeed.operators.metrics import funnel_metrics
from tidyfeed.plans.contacts import contacts_in
from tidyfeed.plans.jobs import ACCEPTED_SCHEMA
from tidyfeed.sources.tables import FEED_SCHEMA, RAW_REVIEW_COLUMNS
from tidyfeed.sources.versions import empty_superseded, publish, read_version

LABEL = "curated_feed"
CHANGES_SCHEMA = "seq long, id string, before string, after string"


def holders(feed: DataFrame, requests: DataFrame) -> DataFrame:
    """The seq of every row of ``feed`` that holds a contact of ``requests`` (column contact, as in the index)."""
    held = feed.select("seq", F.explode(contacts_in(F.col("text"))).alias("found"))
    return held.join(requests.select("contact"), F.col("found.contact") == F.col("contact"), "left_semi").select("seq").distinct()


def publish_curated(spark: SparkSession, feed: DataFrame, root: str, changes: DataFrame | None = None, version: str = DATASET_VERSION) -> None:
    """Curate ``feed`` validate-first and publish it together with its outputs under ``root``."""
    ruled = validate_first_rules(feed).persist(StorageLevel.MEMORY_AND_DISK)
    # Rejected rows and counters both come from the verdicts.
    annotated = judged(ruled, first_valid(ruled)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = accepted_rows(first_valid_rows(ruled), version)
        tables = {
            "feed": feed, "accepted": accepted, "rejected": rejected_rows(annotated, RAW_REVIEW_COLUMNS), "counters": funnel_metrics(annotated),
        }
        if changes is not None:
            tables["changes"] = changes
        publish(spark, root, LABEL, tables)
    finally:
        annotated.unpersist()
        ruled.unpersist()


def erase_contacts(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """Erase the rows that hold a requested contact from what ``publish_curated`` stored under ``root``.

    Returns one row per feed row that is erased or changes place: seq, id, and its place before and
    after, which is ``accepted``, ``rejected`` or ``erased``. Without such rows nothing changes.
    """
    feed = read_version(spark, root, "feed", FEED_SCHEMA, LABEL)
    was_accepted = read_version(spark, root, "accepted", ACCEPTED_SCHEMA, LABEL).select("seq", F.lit(True).alias("was_accepted"))
    gone = holders(feed, requests).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        remaining = feed.join(gone, "seq", "left_anti")
        now_accepted = first_valid_rows(validate_first_rules(remaining)).select("seq", F.lit(True).alias("now_accepted"))
        marked = (
            gone.withColumn("erased", F.lit(True)).join(now_accepted, "seq", "full").join(was_accepted, "seq", "left")
            .where("erased or was_accepted is null")
        )
        changes = feed.join(marked, "seq").select(
            "seq", "id",
            F.when(F.col("was_accepted"), "accepted").otherwise("rejected").alias("before"),
            F.when(F.col("erased"), "erased").otherwise("accepted").alias("after"),
        )
        found = not gone.isEmpty()
        if found:
            publish_curated(spark, remaining, root, changes)
    finally:
        gone.unpersist()
    empty_superseded(spark, root)
    return read_version(spark, root, "changes", CHANGES_SCHEMA, LABEL) if found else spark.createDataFrame([], CHANGES_SCHEMA)
