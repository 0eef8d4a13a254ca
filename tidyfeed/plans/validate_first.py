"""Queries of the validate-first profile over the typed review feed.

All queries agree on which row of a text is accepted: the lowest-``seq`` row
that passes the rating, length and English rules. Those that return accepted
rows take them from one aggregate (``first_valid_rows``); those that report on
every row start from ``annotate_validate_first``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyfeed.functions.patterns import ASCII, DATASET_VERSION
from tidyfeed.functions.rules import english_by_boundary, falsy_null
from tidyfeed.functions.times import utc_date
from tidyfeed.operators.annotate import (
    REASONS,
    accepted_rows,
    annotate_validate_first,
    dedup_first_survivors,
    dedup_first_verdicts,
    first_valid_rows,
    leaking_rows,
    passes_rules,
    rejected_rows,
    validate_first_rules,
    with_quality_score,
)
from tidyfeed.operators.metrics import fixed_buckets, funnel_metrics as funnel_counters
from tidyfeed.plans.reports import hourly_created_volume
from tidyfeed.sources.tables import RAW_REVIEW_COLUMNS, read_feed

ANNOTATED_COLUMNS = (
    "seq", "text_normalized", "text_length", "had_pii", "valid_rating", "valid_length",
    "english", "duplicate", "reject_reasons", "accepted",
)


def annotated_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row with all validate-first annotations (internal columns included)."""
    return annotate_validate_first(read_feed(spark, data_dir))


def annotated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized text, PII flag, rule results and reject reasons of every review."""
    return annotated_feed(spark, data_dir).select(*ANNOTATED_COLUMNS)


def curate_validate_first(spark: SparkSession, data_dir: str, version: str = DATASET_VERSION) -> DataFrame:
    """Accepted training rows: the first valid row per normalized text, scored."""
    return accepted_rows(first_valid_rows(validate_first_rules(read_feed(spark, data_dir))), version)


def rejected_validate_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows as received, with every rule they failed."""
    return rejected_rows(annotated_feed(spark, data_dir), RAW_REVIEW_COLUMNS)


def funnel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight run counters over all input rows, as one row."""
    return funnel_counters(annotated_feed(spark, data_dir))


def funnel_metrics_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counters per raw channel value; duplicates are decided over the whole feed."""
    return funnel_counters(annotated_feed(spark, data_dir), by=["source"])


def funnel_metrics_by_landing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counters per UTC landing date."""
    annotated = annotated_feed(spark, data_dir).withColumn("landing_day", utc_date("landed_at"))
    return funnel_counters(annotated, by=["landing_day"])


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row rejected as a duplicate, with the accepted row it repeats."""
    return (
        annotated_feed(spark, data_dir)
        .filter(F.col("duplicate"))
        .select("seq", "text_normalized", "winner_seq")
    )


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows hit by each rejection reason; a row counts under each of its reasons."""
    annotated = annotated_feed(spark, data_dir)
    counts = annotated.agg(
        *[F.count_if(F.array_contains("reject_reasons", r)).alias(f"_r{i}") for i, r in enumerate(REASONS)]
    )
    pairs = F.array(*[F.struct(F.lit(r).alias("reason"), F.col(f"_r{i}").alias("rows")) for i, r in enumerate(REASONS)])
    return counts.select(F.inline(pairs))


def reject_reason_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per exact combination of failed rules, written like 'invalid_length,non_english'."""
    return (
        annotated_feed(spark, data_dir)
        .filter(~F.col("accepted"))
        .groupBy(F.array_join("reject_reasons", ",").alias("reasons"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def preview_accepted(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` accepted rows by ``seq``, full text (a top-n, planned as TakeOrdered)."""
    return curate_validate_first(spark, data_dir).orderBy("seq").limit(n)


def preview_rejected(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` rejected rows by ``seq``, with their reasons."""
    return rejected_validate_first(spark, data_dir).orderBy("seq").limit(n)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows per quality score rounded half up to two decimals."""
    accepted = curate_validate_first(spark, data_dir)
    score = F.round(F.col("quality_score"), 2).cast("double").alias("score")
    return accepted.groupBy(score).agg(F.count(F.lit(1)).alias("rows"))


def accepted_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows and mean score per (raw channel value, rating)."""
    return (
        curate_validate_first(spark, data_dir)
        .groupBy("source", "rating")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("quality_score").alias("avg_quality_score"))
    )


def top_duplicate_texts(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most repeated normalized texts with the seq of their accepted row."""
    per_text = validate_first_rules(read_feed(spark, data_dir)).groupBy("text_normalized").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(F.when(passes_rules(), F.col("seq"))).alias("accepted_seq"),
    )
    top = per_text.orderBy(F.col("rows").desc(), F.col("text_normalized").asc()).limit(n)
    return top.select(
        F.row_number().over(_rank_window()).cast("int").alias("rank"),
        "text_normalized", "rows", "accepted_seq",
    )


def _rank_window():
    # Ranks at most ``n`` rows that a top-n already brought together.
    return Window.orderBy(F.col("rows").desc(), F.col("text_normalized").asc())


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalized text held by two or more rows: size, raw spellings and winner.

    ``raw_variants`` counts distinct raw texts with null as one value; it is
    computed as a count of distinct xxhash64 pairs over (is-null, text), in
    one aggregation together with the other columns.
    """
    annotated = annotated_feed(spark, data_dir)
    raw_key = F.struct(F.col("text").isNull().alias("n"), F.col("text").alias("t"))
    per_text = annotated.groupBy("text_normalized").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(raw_key).alias("raw_variants"),
        F.min("seq").alias("first_seq"),
        F.min(F.when(F.col("accepted"), F.col("seq"))).alias("accepted_seq"),
        F.count_if(F.col("duplicate")).alias("duplicates"),
    )
    return per_text.filter(F.col("rows") >= 2)


def length_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per normalized-length bucket against the length rule and the short-text penalty."""
    rows = validate_first_rules(read_feed(spark, data_dir))
    n = F.col("text_length")
    bucket = (
        F.when(n == 0, "0")
        .when(n <= 9, "1-9")
        .when(n <= 19, "10-19")
        .when(n <= 500, "20-500")
        .otherwise("501+")
    )
    return fixed_buckets(rows, bucket, ("0", "1-9", "10-19", "20-500", "501+"))


def pii_leak_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted texts that still contain an e-mail address or phone number."""
    return leaking_rows(curate_validate_first(spark, data_dir)).select("seq", "text")


def rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows and their mean score with each rule left out in turn, and with none left out.

    Rows of one text share its length and language, so only the rating tells them apart. Per
    text it is enough to know its first row, its first row with a valid rating and the sum over
    all rows with one; every setting follows from these, in one pass over the feed.
    """
    rows = with_quality_score(validate_first_rules(read_feed(spark, data_dir)))
    score, seq, rated = F.col("quality_score"), F.col("seq"), F.col("valid_rating")
    per_text = rows.groupBy("text_normalized", "valid_length", "english").agg(
        F.min_by(score, seq).alias("first"),
        F.min_by(F.when(rated, score), F.when(rated, seq)).alias("first_rated"),
        F.count_if(rated).alias("rated_rows"),
        F.sum(F.when(rated, score)).alias("rated_sum"),
    )
    length, english = F.col("valid_length"), F.col("english")
    one, first, first_rated = F.lit(1), F.col("first"), F.col("first_rated")
    settings = {
        "none": (length & english, one, first_rated),
        "duplicate": (length & english & (F.col("rated_rows") > 0), F.col("rated_rows"), F.col("rated_sum")),
        "invalid_rating": (length & english, one, first),
        "invalid_length": (english, one, first_rated),
        "non_english": (length, one, first_rated),
    }
    sums = per_text.agg(
        *[F.coalesce(F.sum(F.when(ok & total.isNotNull(), n)), F.lit(0)).alias(f"{name}_rows") for name, (ok, n, total) in settings.items()],
        *[F.sum(F.when(ok, total)).alias(f"{name}_score") for name, (ok, _, total) in settings.items()],
    )
    lines = [
        F.struct(
            F.lit(name).alias("rule_off"),
            F.col(f"{name}_rows").alias("accepted"),
            (F.col(f"{name}_rows") - F.col("none_rows")).alias("gained"),
            F.try_divide(f"{name}_score", f"{name}_rows").alias("avg_quality_score"),
        )
        for name in settings
    ]
    return sums.select(F.inline(F.array(*lines)))


def language_rule_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts on which the token rule and the whole-word rule for English disagree."""
    rows = validate_first_rules(read_feed(spark, data_dir))
    by_boundary = falsy_null(english_by_boundary(F.col("text_normalized"), ASCII))
    return (
        rows.select("seq", "text_normalized", F.col("english").alias("by_token"), by_boundary.alias("by_boundary"))
        .filter(F.col("by_token") != F.col("by_boundary"))
    )


def profile_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed row, the outcome under each profile (used to compare them)."""
    feed = read_feed(spark, data_dir)
    validate = annotate_validate_first(feed).select(
        "seq", F.when(F.col("accepted"), "accepted").otherwise("rejected").alias("validate_first")
    )
    survivors = dedup_first_verdicts(dedup_first_survivors(feed)).select("seq", F.col("status").alias("dedup_first"))
    joined = validate.join(survivors, "seq", "left")
    return joined.select("seq", "validate_first", F.coalesce("dedup_first", F.lit("removed")).alias("dedup_first"))


def profile_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows where exactly one profile accepts, or dedup-first cannot decide."""
    outcomes = profile_outcomes(spark, data_dir)
    one_accepts = (F.col("validate_first") == "accepted") != (F.col("dedup_first") == "accepted")
    return outcomes.filter(one_accepts | (F.col("dedup_first") == "undecided"))


__all__ = [
    "accepted_mix", "annotated_reviews", "curate_validate_first", "duplicate_groups",
    "duplicate_report", "funnel_metrics", "funnel_metrics_by_landing_day",
    "funnel_metrics_by_source", "language_rule_disagreement", "length_buckets",
    "pii_leak_check", "preview_accepted", "preview_rejected", "profile_disagreement",
    "reject_reason_counts", "reject_reason_sets", "rejected_validate_first",
    "reviews_per_created_hour", "score_histogram", "top_duplicate_texts",
]


def reviews_per_created_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and accepted reviews per UTC hour they were written; invalid times left out."""
    return hourly_created_volume(annotated_feed(spark, data_dir))
