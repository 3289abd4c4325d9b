"""Sales batches that reach the sales table only after an audit.

Each batch is written aside and audited there. One that passes is published: its
changes join the log that readers of the sales table see. One that fails is held as a
whole, with its orphans marked, and leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starkit.operators.batch_log import BatchLog
from starkit.operators.history import DELETE, INSERT, extend_feed, state_from_feed
from starkit.operators.tables import append_values, conform, empty_like, with_scalars
from starkit.plans import retail_base as rb
from starkit.plans.sales_loads import COMPARED, KEY, VERSION
from starkit.plans.sales_summaries import sales_feed, sales_snapshots
from starkit.session import run_folder, write_table
from starkit.sources.delimited import Field
from starkit.sources.tables import read_table

#: Most orphans that a batch may bring, in percent of its rows.
ORPHAN_LIMIT = 1

OUTCOME = [
    Field("batch_id", "bigint"),
    Field("batch_rows", "bigint"),
    Field("orphans", "bigint"),
    Field("published", "boolean"),
    Field("table_sales", "bigint"),
    Field("table_revenue", "decimal(22,2)"),
]

AUDITED_BATCH_PUBLISH_SQL = """
WITH h AS (SELECT DISTINCT * FROM sales_batches),
b AS (
  SELECT batch_id, count(*)::BIGINT AS batch_rows,
         count(*) FILTER (customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customer_master)
                          OR product_id NOT IN (SELECT product_id FROM products))::BIGINT AS orphans
  FROM h GROUP BY batch_id),
p AS (SELECT sale_id, batch_id, total_amount, lead(batch_id) OVER (PARTITION BY sale_id ORDER BY batch_id) AS until
      FROM h JOIN b USING (batch_id) WHERE orphans * 100 <= batch_rows)
SELECT b.batch_id, batch_rows, orphans, orphans * 100 <= batch_rows AS published, count(p.sale_id)::BIGINT AS table_sales,
       coalesce(sum(p.total_amount), 0)::DECIMAL(22,2) AS table_revenue
FROM b LEFT JOIN p ON p.batch_id <= b.batch_id AND (until IS NULL OR until > b.batch_id)
GROUP BY ALL ORDER BY b.batch_id
"""


def _audited(rows: DataFrame, spark: SparkSession, root: str) -> DataFrame:
    """``rows`` with ``orphan``: the customer or product is null or not on file. Each id is looked up once.

    Tasks keep only the missing ids in memory; the rows pass by unsorted.
    """
    known = {
        "customer_id": read_table(spark, root, "customer_master").select("customer_id").distinct(),
        "product_id": read_table(spark, root, "products").select("product_id"),
    }
    orphan = F.lit(False)
    for column, ids in known.items():
        missing = rows.select(column).distinct().join(ids, column, "left_anti").where(F.col(column).isNotNull())
        rows = rows.join(missing.withColumn(f"no_{column}", F.lit(True)).hint("shuffle_hash"), column, "left")
        orphan = orphan | F.col(column).isNull() | F.col(f"no_{column}").isNotNull()
    return rows.select(KEY, VERSION, *COMPARED, orphan.alias("orphan"))


def publish_batches(spark: SparkSession, root: str, out: str, limit_percent: int = ORPHAN_LIMIT) -> BatchLog:
    """Audit every new batch, publish those that pass, and return the log of outcomes.

    ``published_sales`` reads the table under ``out``. Held batches lie in ``out/held``, the
    limits of each run beside its candidates. A run that stopped is taken up where it was:
    what it had published is neither lost nor merged twice.
    """
    schema = ", ".join(f"{f.name} {f.type}" for f in OUTCOME)
    outcomes = BatchLog(spark, f"{out}/outcomes", schema, VERSION)
    mark = outcomes.mark()
    history = rb.sales_history(spark, root).select(KEY, VERSION, *COMPARED)
    new = (history if mark is None else history.where(F.col(VERSION) > mark)).distinct()
    run = run_folder(spark, "audited_batches")
    candidates = write_table(_audited(new, spark, root), f"{run}/candidates")
    rules = empty_like(spark.range(1).selectExpr("'' as rule", "0 as limit_percent"))
    rules = write_table(append_values(spark, rules, [("orphans", str(limit_percent))], ["rule", "limit_percent"]), f"{run}/rules")
    audits = candidates.groupBy(VERSION).agg(F.count("*").alias("batch_rows"), F.count_if("orphan").alias("orphans"))
    passes = F.col("orphans") * 100 <= F.col("batch_rows") * F.col("limit_percent")
    audits = with_scalars(audits, rules.where("rule = 'orphans'").agg(F.max("limit_percent").alias("limit_percent")))
    audits = write_table(audits.withColumn("published", passes).drop("limit_percent"), f"{run}/audits")
    upto = audits.agg(F.max(VERSION)).first()[0]
    if upto is None:
        return outcomes
    held = BatchLog(spark, f"{out}/held", candidates._jdf.schema().toDDL(), VERSION)
    if held.mark() is None or held.mark() < upto:
        held.append(candidates.join(audits.where("not published"), VERSION, "left_semi"), upto)
    feed = sales_feed(spark, out)
    extend_feed(feed, candidates.drop("orphan").join(audits.where("published"), VERSION, "left_semi"), KEY, COMPARED)

    amount = F.coalesce("total_amount", F.lit(0))
    changes = feed.read(after=mark).groupBy(VERSION).agg(
        F.count_if(~F.col("is_update")).alias("new_sales"),
        F.sum(F.when(F.col("action") == INSERT, amount).when(F.col("action") == DELETE, -amount)).alias("new_revenue"),
    )
    _, last = outcomes.last_append()
    before = last.agg(
        F.coalesce(F.max_by("table_sales", VERSION), F.lit(0)).alias("sales_before"),
        F.coalesce(F.max_by("table_revenue", VERSION), F.lit(0)).alias("revenue_before"),
    )
    so_far = Window.orderBy(VERSION).rowsBetween(Window.unboundedPreceding, 0)  # one row per load batch
    total = lambda before, change: F.col(before) + F.coalesce(F.sum(change).over(so_far), F.lit(0))
    rows = with_scalars(audits.join(changes, VERSION, "left"), before)
    rows = rows.withColumn("table_sales", total("sales_before", "new_sales")).withColumn("table_revenue", total("revenue_before", "new_revenue"))
    outcomes.append(conform(rows, OUTCOME), upto)
    return outcomes


def published_sales(spark: SparkSession, out: str) -> DataFrame:
    """The sales table as its readers see it: published batches alone."""
    return state_from_feed(sales_feed(spark, out), KEY, sales_snapshots(spark, out))


def audited_batch_publish(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The outcome of each batch's audit and the sales table's size after it."""
    return publish_batches(spark, root, out or run_folder(spark, "audited_publish")).read().orderBy(VERSION)
