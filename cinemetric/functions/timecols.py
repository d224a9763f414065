"""UTC calendar fields from epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
SECONDS_PER_WEEK = 604_800


def utc_date(epoch_seconds: Column) -> Column:
    """Calendar date (UTC) of Unix seconds, as a DATE."""
    return F.date_from_unix_date(F.floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def utc_month(epoch_seconds: Column) -> Column:
    """``YYYY-MM`` of Unix seconds in UTC."""
    return F.date_format(utc_date(epoch_seconds), "yyyy-MM")


def utc_year(epoch_seconds: Column) -> Column:
    """Calendar year of Unix seconds in UTC."""
    return F.year(utc_date(epoch_seconds))


def month_index(epoch_seconds: Column) -> Column:
    """Months since 1970-01 (UTC) of Unix seconds."""
    d = utc_date(epoch_seconds)
    return (F.year(d) - 1970) * 12 + F.month(d) - 1


def instant_seconds(ts: Column) -> Column:
    """Unix seconds of a timestamp instant."""
    return F.unix_seconds(ts)


def floor_to(epoch_seconds: Column, width: int) -> Column:
    """Start (as a timestamp) of the fixed window of ``width`` seconds from Unix 0."""
    return F.timestamp_seconds(F.floor(epoch_seconds / width) * width)
