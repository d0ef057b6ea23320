"""Calendar dates of record times, always in UTC whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def utc_date(time: str) -> Column:
    """The UTC date of a timestamp column."""
    seconds = F.unix_seconds(time)
    return F.date_from_unix_date(((seconds - F.pmod(seconds, F.lit(DAY_SECONDS))) / DAY_SECONDS).cast("int"))


def utc_month(time: str) -> Column:
    """The first day of the UTC month of a timestamp column."""
    return F.trunc(utc_date(time), "month")


def utc_week(time: str) -> Column:
    """The Monday of the UTC week of a timestamp column."""
    return F.trunc(utc_date(time), "week")
