"""Annotation of review rows under the two curation profiles.

validate-first
    Every rule is evaluated on every row (null fails), and a row is a duplicate
    only when an earlier row with the same normalized text was accepted. The
    first row of a text that passes the rating, length and English rules is
    the one accepted; every later row of that text is a duplicate.

dedup-first
    One row per normalized text survives (the first in feed order, all null
    texts forming one group), and only survivors are validated, with
    three-valued logic: a survivor is accepted, rejected or undecided as its
    combined verdict is true, false or null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyfeed.functions.patterns import ASCII, DATASET_VERSION, UNICODE
from tidyfeed.functions.rules import (
    contains_pii,
    english_by_boundary,
    english_by_token,
    falsy_null,
    quality_score,
    valid_length,
    valid_rating,
)
from tidyfeed.functions.text import normalize_dedup_first, normalize_validate_first
from tidyfeed.operators.keyed import first_per_key

# Reasons, in the order they are listed on a rejected row.
REASONS = ("duplicate", "invalid_rating", "invalid_length", "non_english")

ACCEPTED_COLUMNS = (
    "seq", "id", "source", "text", "rating", "text_length", "quality_score", "dataset_version",
)


def _order_key(order: Sequence[str]) -> Column:
    return F.col(order[0]) if len(order) == 1 else F.struct(*[F.col(c) for c in order])


def validate_first_rules(
    rows: DataFrame, text: str = "text", rating: str = "rating", language_ok: Column | None = None
) -> DataFrame:
    """Add the per-row rule columns of the validate-first profile.

    text_normalized, text_length, had_pii, valid_rating, valid_length and
    english; none of them is ever null. ``language_ok`` replaces the keyword
    rule for English by a boolean column of ``rows`` (null counts as false).
    """
    normalized = rows.select("*", normalize_validate_first(F.col(text)).alias("text_normalized"))
    return normalized.select(
        "*",
        F.length("text_normalized").cast("int").alias("text_length"),
        falsy_null(contains_pii(F.col(text), UNICODE)).alias("had_pii"),
        falsy_null(valid_rating(F.col(rating))).alias("valid_rating"),
        valid_length(F.length("text_normalized")).alias("valid_length"),
        falsy_null(english_by_token(F.col("text_normalized")) if language_ok is None else language_ok).alias("english"),
    )


def passes_rules() -> Column:
    """Whether a row passes the rating, length and English rules."""
    return F.col("valid_rating") & F.col("valid_length") & F.col("english")


def with_quality_score(rows: DataFrame) -> DataFrame:
    """Add quality_score to rows that have the columns of ``validate_first_rules``."""
    return rows.withColumn("quality_score", quality_score("text_normalized", "text_length", "had_pii", "rating"))


def first_valid(ruled: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """text_normalized and ``first``, the position of its first row that passes all rules (null if none does)."""
    return first_per_key(ruled, "text_normalized", F.when(passes_rules(), _order_key(order)))


def first_valid_rows(
    ruled: DataFrame, order: Sequence[str] = ("seq",), payload: Sequence[str] = ("id", "source")
) -> DataFrame:
    """The accepted rows alone: of each text, the first row that passes all rules.

    One aggregate over ``ruled`` (see ``validate_first_rules``) that reads its input once. Gives
    the order columns, ``payload``, rating and the columns that ``accepted_rows`` needs.
    """
    kept = [*order, *payload, "rating", "had_pii"]
    winners = first_per_key(ruled, "text_normalized", F.when(passes_rules(), F.struct(*kept))).where("first is not null")
    rows = winners.select(
        "text_normalized", F.length("text_normalized").cast("int").alias("text_length"), "first.*", F.lit(True).alias("accepted")
    )
    return with_quality_score(rows)


def judged(ruled: DataFrame, firsts: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Every row of ``ruled`` with its verdict, given the ``firsts`` of the texts (see ``first_valid``).

    Adds duplicate, winner_seq, accepted, reject_reasons and quality_score.
    """
    order_key, winner = _order_key(order), F.col("first")
    annotated = ruled.join(firsts.where("first is not null"), "text_normalized", "left").select(
        *ruled.columns,
        falsy_null(order_key > winner).alias("duplicate"),
        (winner if len(order) == 1 else winner.getField(order[-1])).cast("bigint").alias("winner_seq"),
        falsy_null(order_key == winner).alias("accepted"),
    )
    reasons = F.array_compact(
        F.array(
            F.when(F.col("duplicate"), F.lit(REASONS[0])),
            F.when(~F.col("valid_rating"), F.lit(REASONS[1])),
            F.when(~F.col("valid_length"), F.lit(REASONS[2])),
            F.when(~F.col("english"), F.lit(REASONS[3])),
        )
    )
    return with_quality_score(annotated.withColumn("reject_reasons", reasons))


def annotate_validate_first(rows: DataFrame, order: Sequence[str] = ("seq",), language_ok: Column | None = None) -> DataFrame:
    """Annotate every row under the validate-first rules.

    order: columns giving feed order; the last one must be unique and is the
        one reported as ``winner_seq``.
    language_ok: see ``validate_first_rules``.

    Adds the columns of ``validate_first_rules`` and of ``judged``. Where only accepted rows are
    wanted, ``first_valid_rows`` is cheaper, since it needs no join.
    """
    ruled = validate_first_rules(rows, language_ok=language_ok)
    return judged(ruled, first_valid(ruled, order), order)


def training_columns(version: str = DATASET_VERSION) -> dict[str, Column]:
    """The columns of a training row, taken from annotated rows: normalized text replaces the raw one."""
    kept = {c: F.col(c) for c in ACCEPTED_COLUMNS}
    return kept | {"text": F.col("text_normalized"), "dataset_version": F.lit(version)}


def accepted_rows(
    annotated: DataFrame, version: str = DATASET_VERSION, seq: str = "seq", keep: Sequence[str] = ()
) -> DataFrame:
    """Training projection of accepted rows: normalized text replaces the raw one; ``keep`` adds columns."""
    columns = training_columns(version) | {"seq": F.col(seq)}
    return annotated.filter(F.col("accepted")).select(
        *[column.alias(seq if name == "seq" else name) for name, column in columns.items()], *keep
    )


def leaking_rows(accepted: DataFrame) -> DataFrame:
    """Accepted rows whose text still holds an e-mail address or phone number: leaks to fix before an export."""
    return accepted.filter(falsy_null(contains_pii(F.col("text"), UNICODE)))


def rejected_rows(annotated: DataFrame, raw_columns: Sequence[str]) -> DataFrame:
    """Rejected rows as received, with every reason they failed."""
    return annotated.filter(~F.col("accepted")).select(*raw_columns, "reject_reasons")


# ---------------------------------------------------------------- dedup-first

SURVIVOR_FLAGS = (
    "text_normalized", "text_length", "had_pii", "valid_rating", "valid_length",
    "probably_english", "quality_score", "dataset_version",
)


def dedup_first_survivors(
    rows: DataFrame,
    order: Sequence[str] = ("seq",),
    payload: Sequence[str] = ("id", "source", "text", "created_at", "rating"),
    seen: DataFrame | None = None,
) -> DataFrame:
    """One row per dedup-first normalized text: the first in ``order``.

    Columns: text_normalized, the order columns, the payload columns, and
    copies (the group's row count). The first row is taken as the minimum of
    a struct led by the order columns, an aggregate Spark combines within each
    task before the shuffle, so a canned text costs one partial row per task.

    seen: rows of earlier runs, as text_normalized and the order columns; they compete without a payload.
    """
    order = list(order)
    keyed = rows.select(*order, *payload, normalize_dedup_first(F.col("text")).alias("text_normalized"))
    if seen is not None:
        keyed = keyed.unionByName(seen, allowMissingColumns=True)
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload]))
    grouped = keyed.groupBy("text_normalized").agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
    return grouped.select("text_normalized", *[F.col("_first").getField(c).alias(c) for c in (*order, *payload)], "copies")


def dedup_first_verdicts(survivors: DataFrame, version: str = DATASET_VERSION) -> DataFrame:
    """Evaluate the dedup-first rules on survivors, keeping SQL nulls.

    Adds text_length, had_pii, valid_rating, valid_length, probably_english,
    quality_score, dataset_version, ok and status ('accepted', 'rejected' or
    'undecided').
    """
    sized = survivors.withColumn("text_length", F.length("text_normalized").cast("int"))
    flagged = sized.select(
        "*",
        contains_pii(F.col("text"), ASCII).alias("had_pii"),
        valid_rating(F.col("rating")).alias("valid_rating"),
        valid_length(F.col("text_length")).alias("valid_length"),
        english_by_boundary(F.col("text_normalized"), ASCII).alias("probably_english"),
    )
    ok = F.col("valid_rating") & F.col("valid_length") & F.col("probably_english")
    return flagged.select(
        "*",
        quality_score("text_normalized", "text_length", "had_pii", "rating").alias("quality_score"),
        F.lit(version).alias("dataset_version"),
        ok.alias("ok"),
        F.when(ok, F.lit("accepted")).when(~ok, F.lit("rejected")).otherwise(F.lit("undecided")).alias("status"),
    )


def dedup_first_accepted(verdicts: DataFrame, seq: str = "seq") -> DataFrame:
    return verdicts.filter(F.col("status") == "accepted").select(
        F.col(seq), "id", "source", F.col("text_normalized").alias("text"), "rating",
        "text_length", "quality_score", "dataset_version",
    )


def dedup_first_side(verdicts: DataFrame, status: str, seq: str = "seq") -> DataFrame:
    """Rejected or undecided survivors with raw fields and every flag."""
    return verdicts.filter(F.col("status") == status).select(
        F.col(seq), "id", "source", "text", "created_at", "rating", *SURVIVOR_FLAGS,
    )
