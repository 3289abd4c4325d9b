"""Calendar attributes of a date column.

All are JVM expressions that stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel end of an open validity interval.
OPEN_END = "9999-12-31"


def instant(value: dt.datetime | dt.date | str) -> Column:
    """A TIMESTAMP_NTZ literal: a wall-clock instant that no session time zone shifts."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def sale_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp (no time zone shift for TIMESTAMP_NTZ)."""
    return F.to_date(ts)


def date_key(d: Column | str) -> Column:
    """Integer key yyyymmdd, e.g. 2026-01-31 -> 20260131."""
    d = F.col(d) if isinstance(d, str) else d
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_name(d: Column | str) -> Column:
    """English three-letter day name, Mon to Sun."""
    return F.date_format(d, "EEE")


def month_name(d: Column | str) -> Column:
    """English three-letter month name, Jan to Dec."""
    return F.date_format(d, "MMM")


def is_weekend(d: Column | str) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(d).isin(1, 7)


def iso_week(d: Column | str) -> Column:
    """ISO 8601 week number (weeks start on Monday; week 1 holds January 4)."""
    return F.weekofyear(d)


def iso_week_year(d: Column | str) -> Column:
    """ISO 8601 week-based year, which differs from the calendar year near New Year."""
    d = F.col(d) if isinstance(d, str) else d
    return F.date_part(F.lit("YEAROFWEEK"), d).cast("int")
