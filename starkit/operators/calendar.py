"""Generated calendar (date) dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.functions import dates


def calendar_between(days: DataFrame, date_col: str = "date") -> DataFrame:
    """Calendar attributes for a frame holding one date per row in ``date_col``."""
    d = F.col(date_col)
    return days.select(
        dates.date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.dayofmonth(d).cast("bigint").alias("day"),
        dates.day_name(d).alias("day_name"),
        dates.iso_week(d).cast("bigint").alias("week_no"),
        F.month(d).cast("bigint").alias("month"),
        dates.month_name(d).alias("month_name"),
        F.concat(F.lit("Q"), F.quarter(d)).alias("quarter"),
        F.year(d).cast("bigint").alias("year"),
        dates.is_weekend(d).alias("is_weekend"),
    )


def date_dimension(spark: SparkSession, start: str | dt.date, days: int) -> DataFrame:
    """One row per day for ``days`` days from ``start``: key yyyymmdd, date,
    day of month, day name, ISO week, month, month name, quarter Q1-Q4, year
    and weekend flag. Its size is the number of days asked for."""
    start_d = dt.date.fromisoformat(start) if isinstance(start, str) else start
    rows = spark.range(days).select(F.date_add(F.lit(start_d), F.col("id").cast("int")).alias("date"))
    return calendar_between(rows)


def date_span(spark: SparkSession, first: DataFrame, col: str) -> DataFrame:
    """Every date from the least to the greatest value of ``col`` in ``first``.

    The span is computed as a one-row aggregate and expanded with
    ``sequence``; the result has one row per calendar day, bounded by the
    range of dates rather than by the number of input rows.
    """
    bounds = first.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    return bounds.select(F.explode(F.sequence("_lo", "_hi")).alias("date")).where(F.col("date").isNotNull())
