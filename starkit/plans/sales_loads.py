"""Incremental sales loads: merge, change feed, audits, recovery and what-if copies.

``sales_batches`` is the load history of the sales table: each daily batch
(``batch_id`` = load day as yyyymmdd) delivers new sales and re-sends
corrected ones. Merging the batches in order keeps, per sale, the row of its
greatest batch. Every job below derives its per-batch answer for all batches
at once with windows over each sale's deliveries, never with a loop over
batches on the Spark driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starkit.functions import dates
from starkit.operators import history as hist
from starkit.operators.mutate import delete_where, restore, update_where
from starkit.operators.table_copy import TableCopy
from starkit.plans import retail_base as rb
from starkit.plans.sqltext import with_current
from starkit.session import VersionedTable, run_folder, write_table, write_tables
from starkit.streaming.merge_stream import compact_when_grown, read_upsert_table, run_merge_stream, stream_of_table
from starkit.sources.tables import read_table

KEY, VERSION = "sale_id", "batch_id"
# Values that make up a sale's state; a re-sent sale with equal values is no change.
COMPARED = ["customer_id", "product_id", "branch_id", "quantity", "unit_price", "total_amount", "sold_at", "status"]
TABLE_COLUMNS = ["sale_id", "customer_id", "product_id", "branch_id", "quantity", "total_amount", "sold_at", "status"]


def _history(spark: SparkSession, root: str) -> DataFrame:
    return rb.sales_history(spark, root)


# ---------------------------------------------------------------- merge and its audits


SALES_INCREMENTAL_LOAD_SQL = with_current("""
SELECT sale_id, customer_id, product_id, branch_id, quantity, CAST(sold_at AS DATE) AS sale_date, total_amount,
       status, batch_id AS last_batch_id
FROM cur ORDER BY sale_id
""")


def load_incrementally(spark: SparkSession, root: str, out: str | None = None) -> dict[str, DataFrame]:
    """Merge all batches in load order into one sales table and audit it.

    Writes the table and, beside it, the audits, and returns them: row count after each batch,
    duplicate sale ids (must be empty), orphan sales, and per batch the rows
    beyond the previous high-water mark of ``loaded_at``.
    """
    out = out or run_folder(spark, "sales_incremental")
    history = _history(spark, root)
    merged = hist.state_as_of(history, KEY, VERSION)
    table = write_table(
        merged.select(
            "sale_id", "customer_id", "product_id", "branch_id", "quantity",
            dates.sale_date("sold_at").alias("sale_date"), "total_amount", "status",
            F.col(VERSION).alias("last_batch_id"),
        ),
        f"{out}/sales",
    )
    # Row count after each batch: sales first seen up to that batch (one row per batch).
    firsts = hist.first_loads(history, KEY, VERSION).groupBy("_first_version").agg(F.count(F.lit(1)).alias("new_rows"))
    batches = history.select(VERSION).distinct()
    per_batch = batches.join(firsts.withColumnRenamed("_first_version", VERSION), VERSION, "left").fillna(0, ["new_rows"])
    # One row per batch (hundreds per year), so a window over all batches is small.
    upto = F.sum("new_rows").over(Window.orderBy(VERSION).rowsBetween(Window.unboundedPreceding, 0))
    row_counts = per_batch.select(VERSION, upto.cast("bigint").alias("rows_after_batch"))
    duplicates = table.groupBy("sale_id").count().where(F.col("count") > 1)
    customers = read_table(spark, root, "customer_master").select("customer_id").distinct()
    products = read_table(spark, root, "products").select("product_id")
    orphans = orphan_rows(table, customers, products)
    # Rows of each batch loaded after the greatest loaded_at of all earlier batches.
    per_batch_mark = history.groupBy(VERSION).agg(F.max("loaded_at").alias("_batch_max"))
    prior_mark = F.max("_batch_max").over(Window.orderBy(VERSION).rowsBetween(Window.unboundedPreceding, -1))
    marks = per_batch_mark.select(VERSION, prior_mark.alias("high_water_mark"))
    beyond = (
        history.join(F.broadcast(marks), VERSION)
        .groupBy(VERSION, "high_water_mark")
        .agg(F.count_if(F.col("high_water_mark").isNull() | (F.col("loaded_at") > F.col("high_water_mark"))).alias("rows_beyond_mark"))
    )
    audits = {"row_counts": row_counts, "duplicates": duplicates, "orphans": orphans, "beyond_mark": beyond}
    return {"table": table} | write_tables({name: (df, f"{out}/audit_{name}") for name, df in audits.items()})


def sales_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Merge every load batch in order into one sales table keyed by sale_id."""
    return load_incrementally(spark, root)["table"].orderBy("sale_id")


def orphan_rows(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """(sale_id, missing, missing_id): sales whose customer or product is NULL or unknown.

    Ids are checked once each; only unknown ones go back to the single sales, so a
    customer with a large share of all sales is looked up once. There each task keeps the
    unknown ids in memory and lets the sales pass by, unsorted.
    """
    found = []
    for what, known in (("customer", customers), ("product", products)):
        column = f"{what}_id"
        unknown = sales.select(column).distinct().join(known, column, "left_anti").where(F.col(column).isNotNull())
        missing = sales.join(unknown.hint("shuffle_hash"), column, "left_semi").unionByName(sales.where(F.col(column).isNull()))
        found.append(missing.select("sale_id", F.lit(what).alias("missing"), F.col(column).alias("missing_id")))
    return found[0].unionByName(found[1])


SALES_MERGE_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT sale_id, batch_id FROM sales_batches),
f AS (SELECT sale_id, min(batch_id) AS fb FROM p GROUP BY sale_id)
SELECT batch_id, (count(*) FILTER (WHERE batch_id = fb))::BIGINT AS rows_inserted,
       (count(*) FILTER (WHERE batch_id > fb))::BIGINT AS rows_updated
FROM p JOIN f USING (sale_id) GROUP BY batch_id ORDER BY batch_id
"""


def sales_merge_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per load batch: sales the merge inserted and sales it updated."""
    return hist.merge_counts(_history(spark, root), KEY, VERSION).orderBy(VERSION)


# ---------------------------------------------------------------- change feed


def _feed_sql(select_tail: str) -> str:
    cols = ", ".join(COMPARED)
    prev = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in COMPARED)
    same = " AND ".join(f"{c} IS NOT DISTINCT FROM p_{c}" for c in COMPARED)
    pcols = ", ".join(f"p_{c}" for c in COMPARED)
    return f"""
WITH d AS (SELECT DISTINCT sale_id, batch_id, {cols} FROM sales_batches),
l AS (SELECT *, lag(batch_id) OVER w AS pb, {prev} FROM d WINDOW w AS (PARTITION BY sale_id ORDER BY batch_id)),
feed AS (
  SELECT batch_id, sale_id, 'INSERT' AS action, false AS is_update, {cols} FROM l WHERE pb IS NULL
  UNION ALL SELECT batch_id, sale_id, 'DELETE', true, {pcols} FROM l WHERE pb IS NOT NULL AND NOT ({same})
  UNION ALL SELECT batch_id, sale_id, 'INSERT', true, {cols} FROM l WHERE pb IS NOT NULL AND NOT ({same}))
{select_tail}
"""


SALES_CHANGE_FEED_SQL = _feed_sql("SELECT * FROM feed ORDER BY batch_id, sale_id, action")


def sales_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Net row changes each load batch makes to the sales table, with action and is_update."""
    return hist.change_feed(_history(spark, root), KEY, VERSION, COMPARED)


PENDING_INSERTS_SQL = _feed_sql("""
SELECT b.batch_id, coalesce(i.n, 0)::BIGINT AS insert_rows, coalesce(i.fresh, 0)::BIGINT AS new_sales
FROM (SELECT DISTINCT batch_id FROM sales_batches) b
LEFT JOIN (SELECT batch_id, count(*) AS n, count(*) FILTER (WHERE NOT is_update) AS fresh
           FROM feed WHERE action = 'INSERT' GROUP BY batch_id) i USING (batch_id)
ORDER BY b.batch_id
""")


def pending_inserts(spark: SparkSession, root: str) -> DataFrame:
    """Per load batch, the INSERT rows waiting in the change feed (reading consumes nothing)."""
    history = _history(spark, root)
    feed = hist.change_feed(history, KEY, VERSION, COMPARED).where(F.col("action") == hist.INSERT)
    counts = feed.groupBy(VERSION).agg(
        F.count(F.lit(1)).alias("insert_rows"), F.count_if(~F.col("is_update")).alias("new_sales")
    )
    batches = history.select(VERSION).distinct()
    return batches.join(counts, VERSION, "left").fillna(0, ["insert_rows", "new_sales"]).orderBy(VERSION)


# ---------------------------------------------------------------- marks and past states

MARK = dt.datetime(2026, 3, 1)

ROWS_AFTER_MARK_SQL = """
WITH r AS (SELECT DISTINCT * FROM sales_batches WHERE loaded_at > TIMESTAMP '2026-03-01 00:00:00')
SELECT TIMESTAMP '2026-03-01 00:00:00' AS mark, count(*)::BIGINT AS rows_after, count(DISTINCT sale_id)::BIGINT AS sales_after,
       (count(*) FILTER (WHERE sold_at < TIMESTAMP '2026-03-01 00:00:00'))::BIGINT AS late_rows
FROM r
"""


def rows_after_mark(spark: SparkSession, root: str, mark: dt.datetime = MARK) -> DataFrame:
    """Rows loaded after a high-water mark: a check that an incremental load picked them up."""
    m = dates.instant(mark)
    rows = _history(spark, root).where(F.col("loaded_at") > m).distinct()
    return rows.agg(
        F.count(F.lit(1)).alias("rows_after"),
        F.count_distinct("sale_id").alias("sales_after"),
        F.count_if(F.col("sold_at") < m).alias("late_rows"),
    ).select(m.alias("mark"), "rows_after", "sales_after", "late_rows")


AS_OF = dt.datetime(2025, 10, 1)

SALES_TABLE_AS_OF_SQL = """
SELECT sale_id, customer_id, product_id, branch_id, quantity, total_amount, sold_at, status, batch_id AS last_batch_id
FROM (SELECT DISTINCT * FROM sales_batches WHERE loaded_at <= TIMESTAMP '2025-10-01 00:00:00')
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY batch_id DESC) = 1
ORDER BY sale_id
"""


def sales_table_as_of(spark: SparkSession, root: str, at: dt.datetime = AS_OF) -> DataFrame:
    """The sales table as it stood at a past instant, rebuilt from the load history."""
    upto = F.col("loaded_at") <= dates.instant(at)
    state = hist.state_as_of(_history(spark, root), KEY, VERSION, upto)
    return state.select(*TABLE_COLUMNS, F.col(VERSION).alias("last_batch_id")).orderBy("sale_id")


# ---------------------------------------------------------------- delete, recover, branch

CANCELLED = "CANCELLED"

CANCELLED_SALES_PURGE_SQL = with_current("""
SELECT sale_id, customer_id, product_id, branch_id, quantity, total_amount, sold_at, status
FROM cur WHERE status IS DISTINCT FROM 'CANCELLED' ORDER BY sale_id
""")


def purge_cancelled(spark: SparkSession, root: str, out: str | None = None) -> VersionedTable:
    """Write the current sales as version 1 and, without cancelled sales, as version 2."""
    table = VersionedTable(spark, out or run_folder(spark, "sales_table"))
    before = table.write(rb.current_sales(spark, root).select(*TABLE_COLUMNS), 1)
    table.write(delete_where(before, F.col("status") == F.lit(CANCELLED)), 2)
    return table


def cancelled_sales_purge(spark: SparkSession, root: str) -> DataFrame:
    """Delete cancelled sales (status exactly CANCELLED) from the current sales table."""
    return purge_cancelled(spark, root).read(2).orderBy("sale_id")


RESTORE_DELETED_SALES_SQL = with_current("""
SELECT sale_id, customer_id, product_id, branch_id, quantity, total_amount, sold_at, status
FROM cur WHERE status IS DISTINCT FROM 'CANCELLED'
   OR (sold_at >= TIMESTAMP '2025-12-01 00:00:00' AND sold_at < TIMESTAMP '2026-01-01 00:00:00')
ORDER BY sale_id
""")


def restore_deleted_sales(spark: SparkSession, root: str) -> DataFrame:
    """Recover deleted sales sold in December 2025 from the state before the delete.

    Restoring is keyed: sale ids already present are never added twice, so
    running the recovery again changes nothing.
    """
    table = purge_cancelled(spark, root)
    past, present = table.read(1), table.read(2)
    december = (F.col("sold_at") >= dates.instant(dt.datetime(2025, 12, 1))) & (
        F.col("sold_at") < dates.instant(dt.datetime(2026, 1, 1))
    )
    restored = table.write(restore(present, past, [KEY], december), 3)
    return restored.orderBy("sale_id")


SALES_WHAT_IF_COPY_SQL = """
WITH h AS (SELECT DISTINCT * FROM sales_batches),
base AS (SELECT * FROM h WHERE batch_id <= 20260331 QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY batch_id DESC) = 1),
apr AS (SELECT * FROM h WHERE batch_id BETWEEN 20260401 AND 20260430
        QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY batch_id DESC) = 1),
cp AS (SELECT * FROM base WHERE sale_id NOT IN (SELECT sale_id FROM apr) UNION ALL SELECT * FROM apr)
SELECT 'base' AS table_copy, branch_id, count(*)::BIGINT AS sales, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
FROM base GROUP BY branch_id
UNION ALL
SELECT 'copy', branch_id, count(*)::BIGINT, CAST(sum(total_amount) AS DECIMAL(22,2)) FROM cp GROUP BY branch_id
ORDER BY table_copy, branch_id
"""


def sales_what_if_copy(spark: SparkSession, root: str, base_upto: int = 20260331, apply_from: int = 20260401,
                       apply_to: int = 20260430) -> DataFrame:
    """A what-if copy that takes April's batches while the base table stays as it was.

    The copy stores only the latest April row of each changed sale, and reads all
    others from the base. Both are then summarized per branch.
    """
    history = _history(spark, root)
    out = run_folder(spark, "sales_what_if")
    base = write_table(
        hist.state_as_of(history, KEY, VERSION, F.col(VERSION) <= base_upto).select(*TABLE_COLUMNS, VERSION),
        f"{out}/base",
    )
    april = hist.state_as_of(history, KEY, VERSION, F.col(VERSION).between(apply_from, apply_to))
    copy = TableCopy(base, f"{out}/copy", [KEY])
    copy.upsert(april)

    def per_branch(df: DataFrame, label: str) -> DataFrame:
        return df.groupBy("branch_id").agg(
            F.count(F.lit(1)).alias("sales"), F.sum("total_amount").cast("decimal(22,2)").alias("revenue")
        ).select(F.lit(label).alias("table_copy"), "branch_id", "sales", "revenue")

    return per_branch(base, "base").unionByName(per_branch(copy.read(), "copy")).orderBy("table_copy", "branch_id")


STATUSES = ["COMPLETED", "PENDING", "CANCELLED", "RETURNED"]

SALES_STATUS_REPAIR_SQL = with_current("""
SELECT sale_id, customer_id, product_id, branch_id, quantity, total_amount, sold_at,
       CASE WHEN upper(trim(status, ' ')) IN ('COMPLETED', 'PENDING', 'CANCELLED', 'RETURNED')
            THEN upper(trim(status, ' ')) ELSE status END AS status,
       upper(trim(status, ' ')) IN ('COMPLETED', 'PENDING', 'CANCELLED', 'RETURNED') AND status <> upper(trim(status, ' '))
         AS corrected
FROM cur ORDER BY sale_id
""")


def sales_status_repair(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Give status variants (case, outer blanks) their standard spelling in the stored sales.

    Writes the table before and after as versions 1 and 2, and the number of
    corrected rows beside them.
    """
    table = VersionedTable(spark, out or run_folder(spark, "sales_status"))
    stored = table.write(rb.current_sales(spark, root).select(*TABLE_COLUMNS, F.lit(False).alias("corrected")), 1)
    # Only A to Z change: a word with another letter that upper() would turn into one of these stays as it is.
    capitals = F.translate(F.btrim("status"), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    wrong = capitals.isin(*STATUSES) & (F.col("status") != capitals)
    repaired = table.write(update_where(stored, {"status": capitals, "corrected": F.lit(True)}, wrong), 2)
    write_table(repaired.agg(F.count_if("corrected").alias("corrected_rows")), f"{table.path}/corrected_rows")
    return repaired.orderBy("sale_id")


# ---------------------------------------------------------------- streaming merge

SALES_STREAM_MERGE_SQL = with_current("""
SELECT sale_id, customer_id, product_id, branch_id, quantity, total_amount, sold_at, status, batch_id AS last_batch_id
FROM cur ORDER BY sale_id
""")


def sales_stream_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read the sales history as a stream and upsert each new set of rows into a persistent table.

    The table and the stream's checkpoint lie in ``out``, by default a folder of
    their own for each ``root`` in the shared folder. A later call goes on from
    the last committed offset and, with no new files, writes nothing. Now and then it
    stores a snapshot, so that reads needn't go through the whole log.
    """
    source, out = stream_of_table(spark, root, "sales_batches", "sales_stream", out)
    run_merge_stream(spark, source, _history(spark, root).schema, f"{out}/table", f"{out}/checkpoint", KEY, VERSION)
    compact_when_grown(spark, f"{out}/table", KEY, VERSION)
    merged = read_upsert_table(spark, f"{out}/table", KEY, VERSION)
    return merged.select(*TABLE_COLUMNS, F.col(VERSION).alias("last_batch_id")).orderBy("sale_id")
