"""Monthly close of the sales books.

Each close posts, for every month in which sales were made, what changed since the close
before: late sales and corrections show as adjustments of months closed earlier. The
journal of postings is a log; its own mark is the close up to which the change feed has
been consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starkit.operators.batch_log import BatchLog
from starkit.operators.history import DELETE, INSERT, state_from_feed
from starkit.operators.latest import latest_rows
from starkit.plans import retail_base as rb
from starkit.plans.sales_loads import KEY, VERSION
from starkit.plans.sales_summaries import sales_feed, sales_snapshots, take_in_batches
from starkit.session import run_folder

POSTING = """close_month long, sale_month date, added long, removed long, changed long, revenue_before decimal(22,2),
 revenue_after decimal(22,2), adjustment decimal(23,2)"""

MONTH_END_CLOSE_SQL = """
WITH h AS (SELECT DISTINCT sale_id, batch_id, total_amount, sold_at FROM sales_batches),
closes AS (SELECT DISTINCT batch_id // 100 AS close_month FROM h),
books AS (
  SELECT c.close_month, h.sale_id, arg_max(date_trunc('month', sold_at)::DATE, batch_id) AS sale_month,
         arg_max({'amount': total_amount}, batch_id).amount AS amount
  FROM closes c JOIN h ON h.batch_id // 100 <= c.close_month GROUP BY ALL),
steps AS (SELECT close_month, lag(close_month) OVER (ORDER BY close_month) AS previous FROM closes),
pairs AS (
  SELECT s.close_month, coalesce(n.sale_month, o.sale_month) AS sale_month, n.sale_id AS new_sale, o.sale_id AS old_sale,
         n.amount AS new_amount, o.amount AS old_amount
  FROM (SELECT s.close_month, b.* EXCLUDE (close_month) FROM steps s JOIN books b ON b.close_month = s.close_month) n
  FULL JOIN (SELECT s.close_month, b.* EXCLUDE (close_month) FROM steps s JOIN books b ON b.close_month = s.previous) o
    ON n.close_month = o.close_month AND n.sale_id = o.sale_id AND n.sale_month = o.sale_month
  JOIN steps s ON s.close_month = coalesce(n.close_month, o.close_month))
SELECT close_month, sale_month, count(*) FILTER (old_sale IS NULL)::BIGINT AS added,
       count(*) FILTER (new_sale IS NULL)::BIGINT AS removed,
       count(*) FILTER (new_sale IS NOT NULL AND old_sale IS NOT NULL AND new_amount IS DISTINCT FROM old_amount)::BIGINT AS changed,
       coalesce(sum(old_amount), 0)::DECIMAL(22,2) AS revenue_before, coalesce(sum(new_amount), 0)::DECIMAL(22,2) AS revenue_after,
       (coalesce(sum(new_amount), 0) - coalesce(sum(old_amount), 0))::DECIMAL(23,2) AS adjustment
FROM pairs GROUP BY close_month, sale_month HAVING added + removed + changed > 0 ORDER BY close_month, sale_month
"""


def journal(spark: SparkSession, path: str) -> BatchLog:
    """The postings of all closes so far."""
    return BatchLog(spark, f"{path}/journal", POSTING, "close_month")


def _last_batch(close: int | None) -> int | None:
    return None if close is None else close * 100 + 99


def pending_changes(spark: SparkSession, path: str) -> DataFrame:
    """Changes that no close has posted yet. Reading them leaves them pending."""
    return sales_feed(spark, path).read(after=_last_batch(journal(spark, path).mark()))


def books_at(spark: SparkSession, path: str, close: int) -> DataFrame:
    """The sales table as a close (yyyymm) found it."""
    return state_from_feed(sales_feed(spark, path), KEY, sales_snapshots(spark, path), _last_batch(close))


def _net_changes(changes: DataFrame) -> DataFrame:
    """One row per close and sale: (old, new), its month and amount before and after; old is null for a new sale."""
    close = F.expr(f"{VERSION} div 100").alias("close_month")
    book = F.struct(F.trunc("sold_at", "month").alias("sale_month"), F.coalesce("total_amount", F.lit(0)).alias("amount"), "total_amount")
    deleted, inserted = F.col("action") == DELETE, F.col("action") == INSERT
    return (
        changes.groupBy(close, KEY)
        .agg(
            F.min_by("is_update", VERSION).alias("existed"),
            F.min_by(F.when(deleted, book), F.when(deleted, F.col(VERSION))).alias("old"),
            F.max_by(F.when(inserted, book), F.when(inserted, F.col(VERSION))).alias("new"),
        )
        .withColumn("old", F.when(F.col("existed"), F.col("old")))
    )


def close_books(spark: SparkSession, history: DataFrame, path: str, upto: int | None = None) -> BatchLog:
    """Post each close after the last one, up to ``upto`` (yyyymm; all of them if None), and return the journal.

    A month is closed once all of its batches are there. The postings and the journal's
    mark are written together: a close that stops is done anew, one that is repeated
    finds nothing to post.
    """
    feed, posted = take_in_batches(spark, history, path), journal(spark, path)
    mark = posted.mark()
    changes = feed.read(after=_last_batch(mark), upto=_last_batch(upto))
    last = changes.agg(F.max(F.expr(f"{VERSION} div 100"))).first()[0]
    if last is None:
        return posted
    old, new = F.col("old"), F.col("new")
    none = F.lit(0).cast("long")

    def posting(month, added, removed, changed, amount):
        values = (month, F.lit(added).cast("long"), F.lit(removed).cast("long"), changed, amount)
        return F.struct(*[v.alias(n) for n, v in zip(("sale_month", "added", "removed", "changed", "adjustment"), values)])

    stays = old["sale_month"] == new["sale_month"]
    differs = (~old["total_amount"].eqNullSafe(new["total_amount"])).cast("long")
    arrives, leaves = posting(new["sale_month"], 1, 0, none, new["amount"]), posting(old["sale_month"], 0, 1, none, -old["amount"])
    lines = (
        F.when(old.isNull(), F.array(arrives))
        .when(stays, F.array(posting(new["sale_month"], 0, 0, differs, new["amount"] - old["amount"])))
        .otherwise(F.array(arrives, leaves))
    )
    totals = _net_changes(changes).select("close_month", F.inline(lines)).groupBy("close_month", "sale_month")
    totals = totals.agg(*[F.sum(c).alias(c) for c in ("added", "removed", "changed", "adjustment")])
    totals = totals.where("added + removed + changed > 0")
    # Revenue goes on from the month's last posting in the journal.
    earlier = latest_rows(posted.read(), ["sale_month"], [F.desc("close_month")]).select("sale_month", F.col("revenue_after").alias("brought"))
    before = Window.partitionBy("sale_month").orderBy("close_month").rowsBetween(Window.unboundedPreceding, -1)
    revenue = F.coalesce("brought", F.lit(0)) + F.coalesce(F.sum("adjustment").over(before), F.lit(0))
    rows = totals.join(earlier, "sale_month", "left").withColumn("revenue_before", revenue.cast("decimal(22,2)"))
    rows = rows.withColumn("revenue_after", (F.col("revenue_before") + F.col("adjustment")).cast("decimal(22,2)"))
    posted.append(rows.withColumn("adjustment", F.col("adjustment").cast("decimal(23,2)")), last)
    return posted


def month_end_close(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What each monthly close posted for each month of sales."""
    out = out or run_folder(spark, "month_end")
    return close_books(spark, rb.sales_history(spark, root), out).read().orderBy("close_month", "sale_month")
