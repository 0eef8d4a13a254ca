"""Rule predicates and the quality score.

Each predicate follows SQL three-valued logic: a null input gives a null
result. The validate-first profile wraps them with ``coalesce(..., false)`` so
that null fails every rule; the dedup-first profile keeps the nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyfeed.functions.patterns import (
    ENGLISH_WORDS,
    GIBBERISH_MARKER,
    GIBBERISH_PENALTY,
    MAX_LENGTH,
    MIN_LENGTH,
    MISSING_RATING_PENALTY,
    PII_PENALTY,
    SHORT_TEXT_BELOW,
    SHORT_TEXT_PENALTY,
    UNICODE,
    VALID_RATINGS,
    Dialect,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_email(text: Column | str, dialect: Dialect = UNICODE) -> Column:
    t = _col(text)
    return t.contains("@") & t.rlike(dialect.email)


def has_phone(text: Column | str, dialect: Dialect = UNICODE) -> Column:
    return _col(text).rlike(dialect.phone)


def contains_pii(text: Column | str, dialect: Dialect = UNICODE) -> Column:
    """True when the text holds an e-mail address or a phone number."""
    return has_email(text, dialect) | has_phone(text, dialect)


def valid_rating(rating: Column | str) -> Column:
    return _col(rating).isin(*VALID_RATINGS)


def valid_length(length: Column | str, lo: int = MIN_LENGTH, hi: int = MAX_LENGTH) -> Column:
    n = _col(length)
    return (n >= lo) & (n <= hi)


def english_by_token(text: Column | str) -> Column:
    """A space-separated token equals one of the keywords.

    Punctuation attached to a keyword (``service.``) defeats the match.
    """
    words = F.array(*[F.lit(w) for w in ENGLISH_WORDS])
    return F.arrays_overlap(F.split(_col(text), " "), words)


def english_by_boundary(text: Column | str, dialect: Dialect) -> Column:
    """One of the keywords occurs as a whole word."""
    return _col(text).rlike(dialect.english_word)


def quality_score(
    text: Column | str,
    length: Column | str,
    had_pii: Column | str,
    rating: Column | str,
) -> Column:
    """1.0 minus each penalty that applies, subtracted in order, floored at 0.

    A null condition subtracts nothing. The subtraction order is kept because
    double arithmetic is not associative (1.0 - 0.3 - 0.5 != 0.2).
    """
    zero = F.lit(0.0)
    score = (
        F.lit(1.0)
        - F.when(_col(length) < SHORT_TEXT_BELOW, F.lit(SHORT_TEXT_PENALTY)).otherwise(zero)
        - F.when(_col(had_pii), F.lit(PII_PENALTY)).otherwise(zero)
        - F.when(_col(rating).isNull(), F.lit(MISSING_RATING_PENALTY)).otherwise(zero)
        - F.when(_col(text).contains(GIBBERISH_MARKER), F.lit(GIBBERISH_PENALTY)).otherwise(zero)
    )
    return F.when(score < 0, zero).otherwise(score)


def falsy_null(c: Column) -> Column:
    """Null counts as false."""
    return F.coalesce(c, F.lit(False))
