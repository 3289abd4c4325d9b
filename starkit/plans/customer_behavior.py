"""How customers behave over time: spending before each sale, and memberships held."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starkit.functions.money import exact_ratio
from starkit.plans import retail_base as rb
from starkit.plans.customers import CUSTOMER_SCD2_HISTORY_SQL, type2_dimension
from starkit.plans.sqltext import ratio, with_current

#: Days before a sale that count as recent.
RECENT_DAYS = 28

CUSTOMER_RECENT_SPEND_SQL = with_current(f""",
s AS (SELECT sale_id, customer_id, CAST(sold_at AS DATE) AS sale_date, total_amount FROM cur WHERE customer_id IS NOT NULL),
w AS (
  SELECT *, count(*) OVER r AS n, coalesce(sum(total_amount) OVER r, 0) AS amount, count(total_amount) OVER r AS n_amounts,
         max(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS last
  FROM s WINDOW r AS (PARTITION BY customer_id ORDER BY sale_date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT sale_id, customer_id, sale_date, total_amount, n::BIGINT AS recent_sales, amount::DECIMAL(22,2) AS recent_amount,
       {ratio('amount', 'n_amounts', 2, 16)} AS recent_avg, (sale_date - last)::INT AS days_since_last
FROM w ORDER BY sale_id
""")


def customer_recent_spend(spark: SparkSession, root: str) -> DataFrame:
    """Each sale beside what its customer bought in the 28 days before, gaps in dates included.

    Sales are first summed per customer and day. So the windows hold one row for each day on
    which a customer bought, even for the account that all walk-in sales share.
    """
    sales = rb.current_sales(spark, root).where("customer_id is not null")
    sales = sales.select("sale_id", "customer_id", F.to_date("sold_at").alias("sale_date"), "total_amount")
    days = sales.groupBy("customer_id", "sale_date").agg(
        F.count("*").alias("n"), F.sum("total_amount").alias("amount"), F.count("total_amount").alias("n_amounts")
    )
    by_day = Window.partitionBy("customer_id").orderBy(F.unix_date("sale_date"))
    recent = by_day.rangeBetween(-RECENT_DAYS, -1)
    total = lambda c: F.coalesce(F.sum(c).over(recent), F.lit(0))
    days = days.select(
        "customer_id",
        "sale_date",
        total("n").alias("recent_sales"),
        total("amount").cast("decimal(22,2)").alias("recent_amount"),
        total("n_amounts").alias("n_recent_amounts"),
        F.datediff("sale_date", F.lag("sale_date").over(by_day)).alias("days_since_last"),
    )
    average = exact_ratio(F.col("recent_amount"), "n_recent_amounts", 2, 16).alias("recent_avg")
    return sales.join(days, ["customer_id", "sale_date"]).select(
        "sale_id", "customer_id", "sale_date", "total_amount", "recent_sales", "recent_amount", average, "days_since_last"
    ).orderBy("sale_id")


CENSUS_START, CENSUS_END = dt.date(2025, 1, 1), dt.date(2026, 6, 1)

MEMBERSHIP_CENSUS_SQL = f"""
WITH v AS (SELECT * FROM ({CUSTOMER_SCD2_HISTORY_SQL})),
m AS (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2026-06-01', INTERVAL 1 MONTH))::DATE AS month_start),
d AS (SELECT month_start, unnest(generate_series(month_start, last_day(month_start), INTERVAL 1 DAY))::DATE AS day FROM m)
SELECT month_start, membership, count(DISTINCT customer_id)::BIGINT AS customers, count(DISTINCT (customer_id, day))::BIGINT AS member_days,
       count(DISTINCT customer_id) FILTER (day = last_day(month_start))::BIGINT AS at_month_end
FROM d JOIN v ON day BETWEEN effective_date AND expiry_date GROUP BY month_start, membership ORDER BY month_start, membership
"""


def months_held(versions: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Customers, days and customers at the month's end per month and membership, still in parts that add up.

    A version that fills a month is its customer's only one there, as a customer's versions
    don't overlap; all of these make one row. Only those that begin or end within a month
    are brought together by customer.
    """
    start = F.greatest(F.trunc("effective_date", "month"), F.lit(first))
    end = F.least(F.trunc("expiry_date", "month"), F.lit(last))
    months = F.when(start <= end, F.sequence(start, end, F.expr("interval 1 month")))
    month_end = F.last_day("month_start")
    days = F.datediff(F.least("expiry_date", month_end), F.greatest("effective_date", "month_start")) + 1
    whole = (F.col("effective_date") <= F.col("month_start")) & (F.col("expiry_date") >= month_end)
    held = versions.withColumn("month_start", F.explode(months)).withColumn("whole", whole)
    held = held.groupBy("month_start", "membership", "whole", F.when(~F.col("whole"), F.col("customer_id")).alias("changed")).agg(
        F.count("*").alias("versions"), F.sum(days).alias("days"), F.max(F.col("expiry_date") >= month_end).alias("at_end")
    )
    customers = F.when(F.col("whole"), F.col("versions")).otherwise(1)
    at_end = F.when(F.col("at_end"), customers).otherwise(0)
    return held.select("month_start", "membership", customers.alias("customers"), "days", at_end.alias("at_end"))


def members_by_month(versions: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(month_start, membership, customers, member_days, at_month_end) for the months from ``first`` to ``last``."""
    return months_held(versions, first, last).groupBy("month_start", "membership").agg(
        F.sum("customers").alias("customers"), F.sum("days").alias("member_days"), F.sum("at_end").alias("at_month_end")
    )


def membership_census(spark: SparkSession, root: str) -> DataFrame:
    """Customers that held each membership in each month, for how many days, and at the month's end."""
    census = members_by_month(type2_dimension(spark, root), CENSUS_START, CENSUS_END)
    return census.orderBy("month_start", F.asc_nulls_last("membership"))
