"""Date and time expressions over time-zone-free timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DDTHH:MM:SS', nothing before or after.
CALENDAR_TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def timestamp_literal(value: str | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal from text or a naive datetime."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down.

    23 hours gives 0 and one hour backwards gives -1, unlike ``datediff`` (calendar dates) or
    ``timestampdiff(DAY)`` (truncation toward zero). Integer arithmetic, so no rounding drift.
    """
    micros = F.timestamp_diff("MICROSECOND", start, end)
    day = F.lit(MICROS_PER_DAY)
    return ((micros - F.pmod(micros, day)) / day).cast("long")


def month_start(ts: Column) -> Column:
    """First day of the calendar month as a DATE (null stays null)."""
    return F.trunc(F.to_date(ts), "month")


def parse_calendar_time(text: Column) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' (or with 'T') into TIMESTAMP_NTZ; null when the text is not
    written that way or names no real calendar time (2024-02-30, month 13, hour 24, second 60)."""
    part = [F.regexp_extract(text, CALENDAR_TIME_PATTERN, i) for i in range(1, 7)]
    well_formed = text.rlike(CALENDAR_TIME_PATTERN)
    in_range = (
        (part[3].cast("int") <= 23) & (part[4].cast("int") <= 59) & (part[5].cast("int") <= 59)
    )
    made = F.try_make_timestamp_ntz(
        part[0].cast("int"),
        part[1].cast("int"),
        part[2].cast("int"),
        part[3].cast("int"),
        part[4].cast("int"),
        part[5].cast("int"),
    )
    return F.when(well_formed & in_range, made)
