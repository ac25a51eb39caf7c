"""Date and time column expressions.

Hour and day boundaries are computed from epoch seconds so that they are UTC
boundaries whatever ``spark.sql.session.timeZone`` the session runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR = 3600
_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour holding the timestamp."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(_HOUR)))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of the timestamp."""
    secs = F.unix_seconds(_col(ts))
    days = ((secs - F.pmod(secs, F.lit(_DAY))) / _DAY).cast("int")
    return F.date_from_unix_date(days)


def close_period_end(to_date: Column | str, days: int = 1) -> Column:
    """Move an exclusive period end back to the last day inside the period.

    Applied unconditionally: open ends such as 9999-01-01 move too and NULL
    stays NULL. Not idempotent, so apply it to staging data exactly once.
    """
    return F.date_sub(_col(to_date), days)


def period_days(to_date: Column | str, from_date: Column | str) -> Column:
    """Signed day count ``to_date - from_date`` (no +1); NULL if either is NULL."""
    return F.datediff(_col(to_date), _col(from_date))
