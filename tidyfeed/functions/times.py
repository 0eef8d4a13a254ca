"""Time parsing and bucketing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted layout of a client review time: YYYY-MM-DDTHH:MM:SSZ.
CREATED_AT_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_created_at(created_at: Column | str) -> Column:
    """The instant named by a strict ``YYYY-MM-DDTHH:MM:SSZ`` value, else null.

    Offsets, fractions, space separators, bare dates, junk and impossible
    calendar values give null. The trailing ``Z`` is parsed as the UTC offset,
    so the result is the same instant under any session time zone.
    """
    c = _col(created_at)
    parsed = F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    return F.when(c.rlike(CREATED_AT_LAYOUT), parsed)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed whole-microsecond gap in seconds, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / 1_000_000.0
