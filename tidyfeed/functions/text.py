"""Text normalization and redaction as Spark column expressions.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyfeed.functions.patterns import (
    ASCII,
    EMAIL_TOKEN,
    PHONE_TOKEN,
    UNICODE,
    WHITESPACE_RUN,
    Dialect,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def redact_email(text: Column | str, dialect: Dialect = UNICODE) -> Column:
    """Replace every e-mail match with ``[EMAIL]``.

    Text without ``@`` cannot match, so the regex only runs where one occurs;
    this keeps long dotted runs from being scanned for nothing.
    """
    t = _col(text)
    return F.when(t.contains("@"), F.regexp_replace(t, dialect.email, EMAIL_TOKEN)).otherwise(t)


def redact_phone(text: Column | str, dialect: Dialect = UNICODE) -> Column:
    """Replace every phone match with ``[PHONE]``."""
    return F.regexp_replace(_col(text), dialect.phone, PHONE_TOKEN)


def redact(text: Column | str, dialect: Dialect = UNICODE) -> Column:
    """E-mail addresses first, then phone numbers of the result; null stays null."""
    return redact_phone(redact_email(text, dialect), dialect)


def collapse_whitespace(text: Column | str) -> Column:
    """Turn each run of white space into one space."""
    return F.regexp_replace(_col(text), WHITESPACE_RUN, " ")


def normalize_validate_first(text: Column | str) -> Column:
    """Normalized text under the validate-first profile.

    Null or empty text gives ``''``. Otherwise: lowercase, redact e-mail then
    phone with Unicode classes, collapse white space and strip the ends. The
    strip happens after collapsing, when the ends can only be single spaces;
    redaction is unaffected by outer white space, so the result equals
    stripping first.
    """
    lowered = F.lower(F.coalesce(_col(text), F.lit("")))
    return F.trim(collapse_whitespace(redact(lowered, UNICODE)))


def normalize_dedup_first(text: Column | str) -> Column:
    """Normalized text under the dedup-first profile.

    Trims U+0020 only, lowercases, and redacts with ASCII classes; tabs,
    newlines and inner runs of spaces stay. Null stays null.
    """
    return redact(F.lower(F.trim(_col(text))), ASCII)


def count_matches(text: Column | str, pattern: str) -> Column:
    """Number of non-overlapping matches, left to right; null for null text."""
    return F.regexp_count(_col(text), F.lit(pattern)).cast("int")
