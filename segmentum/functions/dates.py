"""Scalar column functions for dates and times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day first, then month, then a four-digit year; day and month take one or two
# digits.  '/' separators are turned into '-' before parsing.
DAY_FIRST_PATTERN = "d-M-yyyy"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def parse_day_first(text: Column, fail: bool = True) -> Column:
    """Parse a day-first date such as `04-09-2012`, `4-9-2012` or `04/09/2012`.

    Invalid text (no such calendar day, wrong layout) raises when `fail` is
    true, else gives NULL.  NULL text gives NULL.
    """
    parsed = F.try_to_date(F.translate(text, "/", "-"), DAY_FIRST_PATTERN)
    return fail_unless_day_first(text, parsed) if fail else parsed


def fail_unless_day_first(text: Column, value: Column) -> Column:
    """`value`, but raise an error where `text` is no valid day-first date.

    In a filter this checks the dates of rows that the filter drops, and of
    plans that never read the date itself.
    """
    parsed = F.try_to_date(F.translate(text, "/", "-"), DAY_FIRST_PATTERN)
    return F.when(
        parsed.isNull() & text.isNotNull(),
        F.raise_error(F.concat(F.lit("invalid day-first date: "), text)),
    ).otherwise(value)


def date_literal(value: dt.date | str) -> Column:
    """A DATE literal."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / _MICROS_PER_HOUR) * _MICROS_PER_HOUR)


def seconds_between(start: Column, end: Column) -> Column:
    """end − start in seconds, as a double with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)
