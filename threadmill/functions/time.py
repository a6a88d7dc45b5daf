"""Calendar fields of epoch seconds, computed arithmetically so they never depend on the
session or machine time zone: every field is a UTC field."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Epoch seconds of the first and the last second that a timestamp's calendar holds, 0001 to 9999.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def _on_calendar(epoch_seconds: Column) -> Column:
    return (epoch_seconds >= FIRST_SECOND) & (epoch_seconds <= LAST_SECOND)


def instant(epoch_seconds: Column) -> Column:
    """The UTC instant; null for null and for times outside the years 1 to 9999.

    A single time in another unit, such as microseconds, must not end a job.
    """
    return F.when(_on_calendar(epoch_seconds), F.timestamp_seconds(epoch_seconds))


def utc_day(epoch_seconds: Column) -> Column:
    """The UTC date holding the instant; null outside the years 1 to 9999."""
    return F.when(_on_calendar(epoch_seconds), F.date_from_unix_date(F.floor(epoch_seconds / 86400).cast("int")))


def utc_month(epoch_seconds: Column) -> Column:
    """First day of the UTC month holding the instant."""
    return F.trunc(utc_day(epoch_seconds), "month")


def utc_week_start(epoch_seconds: Column) -> Column:
    """The Monday (UTC) of the week holding the instant."""
    return F.trunc(utc_day(epoch_seconds), "week")


def utc_hour(epoch_seconds: Column) -> Column:
    """Hour of the UTC day, 0..23."""
    return F.pmod(F.floor(epoch_seconds / 3600), F.lit(24)).cast("int")


def iso_weekday(day: Column) -> Column:
    """ISO weekday of a date: 1 = Monday .. 7 = Sunday."""
    return (F.pmod(F.dayofweek(day) + 5, F.lit(7)) + 1).cast("int")
