"""How many different customers bought, per area and period.

Distinct counts don't add up: who buys on two days counts once in their month. So each
day keeps its buyers. With a customer's days in order, the first one in a month, quarter or
year is known, and these first days do add up. Sales are read once, and a new load rewrites
only the days it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starkit.operators.batch_log import BatchLog
from starkit.operators.history import state_from_feed
from starkit.plans import retail_base as rb
from starkit.plans.sales_loads import KEY, VERSION
from starkit.plans.sales_summaries import sales_snapshots, take_in_batches
from starkit.session import run_folder, write_table

BUYERS = f"{VERSION} long, sale_date date, branch_id long, customer_id long, sales long"
PERIODS = ("day", "month", "quarter", "year")
# Columns that tell the areas of a level apart.
AREAS = {"business": [], "region": ["region"], "branch": ["branch_id"]}
VIEW = "customer_reach"

CUSTOMER_REACH_SQL = """
WITH cur AS (
  SELECT customer_id, branch_id, CAST(sold_at AS DATE) AS d FROM (SELECT DISTINCT * FROM sales_batches)
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY batch_id DESC) = 1),
areas AS (
  SELECT 'business' AS area_level, 'all' AS area, customer_id, d FROM cur
  UNION ALL SELECT 'region', region, customer_id, d FROM cur JOIN branches USING (branch_id)
  UNION ALL SELECT 'branch', branch_id::VARCHAR, customer_id, d FROM cur JOIN branches USING (branch_id))
SELECT area_level, area, period, date_trunc(period, d)::DATE AS period_start, count(DISTINCT customer_id)::BIGINT AS customers,
       count(*)::BIGINT AS sales
FROM areas, (VALUES ('day'), ('month'), ('quarter'), ('year')) p(period)
WHERE customer_id IS NOT NULL GROUP BY ALL ORDER BY ALL
"""


def refresh_buyers(spark: SparkSession, history: DataFrame, path: str) -> DataFrame:
    """Buyers per day and branch with their number of sales, after storing anew the days that new batches touch."""
    feed = take_in_batches(spark, history, path)
    log = BatchLog(spark, f"{path}/daily_buyers", BUYERS, VERSION)
    if log.mark() != feed.mark():
        day = F.to_date("sold_at").alias("sale_date")
        days = feed.read(after=log.mark()).select(day).distinct()
        sales = state_from_feed(feed, KEY, sales_snapshots(spark, path)).select("customer_id", "branch_id", day)
        rows = (
            sales.where("customer_id is not null")
            .join(F.broadcast(days), "sale_date", "left_semi")
            .groupBy("sale_date", "branch_id", "customer_id")
            .agg(F.count("*").alias("sales"))
        )
        # A day's first row has no buyers: it replaces the day also when no sale is left there.
        rows = rows.unionByName(days.withColumn("sales", F.lit(0).cast("long")), allowMissingColumns=True)
        log.append(rows.withColumn(VERSION, F.lit(feed.mark()).cast("long")), feed.mark())
    stored = log.read()
    newest = stored.groupBy("sale_date").agg(F.max(VERSION).alias(VERSION))
    return stored.join(F.broadcast(newest), ["sale_date", VERSION]).where("sales > 0").drop(VERSION)


def _start(day: str | Column, period: str) -> Column:
    return F.col(day) if period == "day" else F.trunc(day, period)


def first_days(buyers: DataFrame) -> DataFrame:
    """Per day and branch: sales, and for each level and period the buyers who hadn't bought there earlier in the period.

    Rows are brought together by customer once, for all levels and periods. Even an account
    that many share has only one row for each day and branch.
    """
    for level, columns in AREAS.items():
        before = F.lag("sale_date").over(Window.partitionBy("customer_id", *columns).orderBy("sale_date"))
        buyers = buyers.withColumn(f"{level}_before", before)
    first = lambda level, period: ~_start(f"{level}_before", period).eqNullSafe(_start("sale_date", period))
    counts = [F.count_if(first(level, period)).alias(f"{level}_{period}") for level in AREAS for period in PERIODS]
    return buyers.groupBy("sale_date", "branch_id", "region").agg(F.sum("sales").alias("sales"), *counts)


def customer_reach(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Different customers and sales per day, month, quarter and year: overall, per region and per branch.

    The report is also stored, and readable by name as the view ``customer_reach`` for as
    long as the session's catalog keeps views.
    """
    out = out or run_folder(spark, "customer_reach")
    buyers = refresh_buyers(spark, rb.sales_history(spark, root), out)
    branches = rb.branches(spark, root).select("branch_id", "region")
    run = run_folder(spark, "reach_periods")
    days = write_table(first_days(buyers.join(F.broadcast(branches), "branch_id", "left")), f"{run}/first_days")
    branch = F.when(F.col("region").isNotNull(), F.col("branch_id").cast("string"))
    areas = {"business": F.lit("all"), "region": F.col("region"), "branch": branch}
    figures = [
        F.struct(
            F.lit(level).alias("area_level"), area.alias("area"), F.lit(period).alias("period"),
            _start("sale_date", period).alias("period_start"), F.col(f"{level}_{period}").alias("customers"), "sales",
        )
        for level, area in areas.items()
        for period in PERIODS
    ]
    rows = days.select(F.inline(F.array(*figures))).where("area is not null")
    report = rows.groupBy("area_level", "area", "period", "period_start").agg(
        F.sum("customers").alias("customers"), F.sum("sales").alias("sales")
    )
    written = write_table(report, f"{run}/report")
    spark.sql(f"CREATE OR REPLACE VIEW {VIEW} AS SELECT * FROM parquet.`{run}/report`")
    return written.orderBy("area_level", "area", "period", "period_start")
