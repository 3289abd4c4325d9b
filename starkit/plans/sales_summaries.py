"""Sales summaries that follow each load batch, and the change feed they are made from.

``sales_batches`` delivers new and corrected sales day by day. A stored change feed
takes in each new batch once. Summaries by day and by branch read the feed's new part
and log the groups it changed, as they stand after each batch; so their state after any
batch can be read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starkit.functions.money import exact_ratio
from starkit.operators.batch_log import BatchLog
from starkit.operators.history import extend_feed
from starkit.operators.summary import refresh_summary, revenue, summary_at, summary_log
from starkit.operators.tables import with_scalars
from starkit.plans import retail_base as rb
from starkit.plans.sales_loads import COMPARED, KEY, VERSION
from starkit.plans.sqltext import ratio, with_current
from starkit.session import run_folder

_VALUES = """sale_id long, customer_id long, product_id long, branch_id long, quantity long, unit_price decimal(10,2),
 total_amount decimal(12,2), sold_at timestamp_ntz, status string"""

# Grouping columns as SQL over a changed sale.
BY_DAY = {"sale_date": "to_date(sold_at)"}
BY_BRANCH = {"branch_id": "branch_id"}


def sales_feed(spark: SparkSession, path: str) -> BatchLog:
    """The stored change feed of the sales table: (batch_id, action, is_update) and the sale's values."""
    return BatchLog(spark, f"{path}/feed", f"{VERSION} long, action string, is_update boolean, {_VALUES}", VERSION)


def sales_snapshots(spark: SparkSession, path: str) -> BatchLog:
    """States of the sales table that the feed's runs left behind."""
    return BatchLog(spark, f"{path}/snapshots", f"{VERSION} long, {_VALUES}", VERSION)


def take_in_batches(spark: SparkSession, history: DataFrame, path: str) -> BatchLog:
    """Add the changes of all new batches to the feed under ``path``."""
    feed = sales_feed(spark, path)
    extend_feed(feed, history, KEY, COMPARED, sales_snapshots(spark, path))
    return feed


def refresh_sales_summary(spark: SparkSession, history: DataFrame, path: str, name: str, group: dict[str, str], kind: str) -> BatchLog:
    """Bring the summary ``name`` under ``path`` up to the last batch of ``history``.

    Call it after each load, with the same ``path``: it reads only batches that it hasn't
    seen. ``group`` names the one grouping column, ``kind`` is its type.
    """
    feed = take_in_batches(spark, history, path)
    summary = summary_log(spark, f"{path}/{name}", {column: kind for column in group}, VERSION)
    refresh_summary(summary, feed, group, KEY, "quantity", "total_amount")
    return summary


def _daily_columns(s: DataFrame) -> list[Column]:
    average = exact_ratio(revenue(s), "amount_n", 2, 16).alias("avg_amount")
    return [F.col("sales"), F.col("quantity"), revenue(s).alias("revenue"), average, F.col("max_amount"), F.col("min_amount")]


DAILY_SALES_SUMMARY_REFRESH_SQL = with_current(f"""
SELECT CAST(sold_at AS DATE) AS sale_date, count(*)::BIGINT AS sales, sum(quantity)::BIGINT AS quantity,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
       {ratio('sum(total_amount)', 'count(total_amount)', 2, 16)} AS avg_amount,
       max(total_amount) AS max_amount, min(total_amount) AS min_amount
FROM cur GROUP BY sale_date ORDER BY sale_date
""")


def daily_sales_summary_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sales per day, from a summary that each load batch keeps current."""
    out = out or run_folder(spark, "sales_summaries")
    summary = refresh_sales_summary(spark, rb.sales_history(spark, root), out, "daily", BY_DAY, "date")
    days = summary_at(summary, ["sale_date"])
    return days.select("sale_date", *_daily_columns(days)).orderBy("sale_date")


BRANCH_REVENUE_SUMMARY_REFRESH_SQL = with_current("""
SELECT s.branch_id, b.branch_name, count(*)::BIGINT AS sales, CAST(sum(s.total_amount) AS DECIMAL(22,2)) AS revenue
FROM cur s JOIN branches b USING (branch_id) GROUP BY s.branch_id, b.branch_name ORDER BY s.branch_id
""")


def branch_revenue_summary_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Revenue per branch, from a summary that each load batch keeps current; names are joined on read."""
    out = out or run_folder(spark, "sales_summaries")
    summary = refresh_sales_summary(spark, rb.sales_history(spark, root), out, "branches", BY_BRANCH, "long")
    branches = summary_at(summary, ["branch_id"])
    named = branches.join(rb.branches(spark, root).select("branch_id", "branch_name"), "branch_id")
    return named.select("branch_id", "branch_name", "sales", revenue(branches).alias("revenue")).orderBy("branch_id")


SALES_SUMMARY_HISTORY_SQL = f"""
WITH h AS (SELECT DISTINCT sale_id, batch_id, quantity, total_amount, sold_at FROM sales_batches),
v AS (SELECT *, lead(batch_id) OVER (PARTITION BY sale_id ORDER BY batch_id) AS until FROM h)
SELECT b.batch_id, CAST(sold_at AS DATE) AS sale_date, count(*)::BIGINT AS sales, sum(quantity)::BIGINT AS quantity,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue, {ratio('sum(total_amount)', 'count(total_amount)', 2, 16)} AS avg_amount,
       max(total_amount) AS max_amount, min(total_amount) AS min_amount
FROM (SELECT DISTINCT batch_id FROM h) b JOIN v ON v.batch_id <= b.batch_id AND (until IS NULL OR until > b.batch_id)
GROUP BY b.batch_id, sale_date ORDER BY b.batch_id, sale_date
"""


def sales_summary_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The daily summary as it stood after each load batch, days that the batch didn't touch included.

    A logged day stands until the next batch that changes it. So the rows made are as many
    as the result's, whatever the number of sales.
    """
    out = out or run_folder(spark, "sales_summaries")
    history = rb.sales_history(spark, root)
    rows = refresh_sales_summary(spark, history, out, "daily", BY_DAY, "date").read()
    batches = history.select(VERSION).distinct().withColumn("n", F.row_number().over(Window.orderBy(VERSION)))  # one row per batch
    rows = with_scalars(rows.join(batches, VERSION).drop(VERSION), batches.agg(F.max("n").alias("last_n")))
    following = F.lead("n").over(Window.partitionBy("sale_date").orderBy("n"))
    standing = rows.withColumn("until", F.coalesce(following - 1, "last_n")).where("sales > 0")
    each = standing.withColumn("n", F.explode(F.sequence("n", "until"))).join(batches, "n")
    return each.select(VERSION, "sale_date", *_daily_columns(each)).orderBy(VERSION, "sale_date")
