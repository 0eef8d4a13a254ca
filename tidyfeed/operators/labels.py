"""Human language labels: tag cleanup, agreement and conflicts.

Labels arrive as one row per (review, annotator) act. Several annotators may
tag the same review, sometimes with the same tag written differently (``EN``,
``en-US``) and sometimes with different tags. Everything here is grouped by
the review's ``seq``; a review carries a handful of labels, so per-review
arrays stay small, and the per-tag counts are combined inside each task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyfeed.functions.patterns import WHITESPACE_CLASS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_tag(tag: Column | str) -> Column:
    """Lowercase, strip white space at both ends, keep the part before the first '-'."""
    stripped = F.regexp_replace(
        F.lower(_col(tag)), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", ""
    )
    return F.substring_index(stripped, "-", 1)


def normalized_labels(labels: DataFrame) -> DataFrame:
    """seq, annotator and the normalized tag of every non-null label."""
    return labels.filter(F.col("lang").isNotNull()).select(
        "seq", "annotator", normalize_tag("lang").alias("tag")
    )


def gold_language(labels: DataFrame) -> DataFrame:
    """One row per labelled review: label count, majority tag (null on a tie), agreement.

    The majority is found without collecting a review's labels: per review,
    ``max(struct(votes, tag))`` gives the top tag that sorts last and
    ``min(struct(-votes, tag))`` the top tag that sorts first; the two differ
    exactly when two or more tags share the highest vote count.
    """
    votes = (
        normalized_labels(labels)
        .groupBy("seq", "tag")
        .agg(F.count(F.lit(1)).alias("votes"))
    )
    per_review = votes.groupBy("seq").agg(
        F.sum("votes").alias("labels"),
        F.count(F.lit(1)).alias("tags"),
        F.max(F.struct("votes", "tag")).alias("top_last"),
        F.min(F.struct((-F.col("votes")).alias("neg"), "tag")).alias("top_first"),
    )
    tie = F.col("top_last.tag") != F.col("top_first.tag")
    return per_review.select(
        "seq",
        F.col("labels").cast("bigint").alias("labels"),
        F.when(tie, F.lit(None).cast("string")).otherwise(F.col("top_last.tag")).alias("lang"),
        (F.col("tags") == 1).alias("agreed"),
    )


def label_conflicts(labels: DataFrame) -> DataFrame:
    """Reviews whose normalized tags disagree: the distinct tags and their annotators, sorted.

    Null labels are ignored, as in ``gold_language``.
    """
    per_review = normalized_labels(labels).groupBy("seq").agg(
        F.sort_array(F.collect_set("tag")).alias("tags"),
        F.sort_array(F.collect_set("annotator")).alias("annotators"),
    )
    return per_review.filter(F.size("tags") >= 2)


def confusion_counts(rows: DataFrame, rule: str, predicted: Column, actual: Column) -> DataFrame:
    """One row of confusion counts, precision and recall for a boolean rule."""
    p, a = F.coalesce(predicted, F.lit(False)), actual
    counts = rows.agg(
        F.count(F.lit(1)).alias("labelled"),
        F.count_if(p & a).alias("tp"),
        F.count_if(p & ~a).alias("fp"),
        F.count_if(~p & a).alias("fn"),
        F.count_if(~p & ~a).alias("tn"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        F.lit(rule).alias("rule"),
        "labelled", "tp", "fp", "fn", "tn",
        F.when(tp + fp > 0, tp / (tp + fp)).cast("double").alias("precision"),
        F.when(tp + fn > 0, tp / (tp + fn)).cast("double").alias("recall"),
    )
