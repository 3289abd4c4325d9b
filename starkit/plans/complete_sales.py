"""A sales fact that keeps every sale, whatever its customer, product or branch.

Customers of the master are merged with their latest update. Ids that no file
knows get placeholder members, and sales without a customer share one member,
so each surrogate key of the fact is filled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.functions import dates
from starkit.operators.keys import assign_keys
from starkit.operators.latest import latest_by
from starkit.operators.mutate import merge_upsert
from starkit.operators.quality import Rule, check_constraints, row_counts
from starkit.plans import retail_base as rb
from starkit.plans.sqltext import with_current
from starkit.session import run_folder, write_table, write_tables
from starkit.sources.tables import read_table

UNKNOWN, NO_CUSTOMER = "Unknown", "No customer"


@dataclass
class CompleteSales:
    dimensions: dict[str, DataFrame]
    fact: DataFrame
    named: DataFrame
    row_counts: DataFrame
    audit: DataFrame


def merged_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers of the master and the updates, with ``customer_source``."""
    master = rb.customers(spark, root)
    updates = read_table(spark, root, "customer_updates").where(F.col("customer_id").isNotNull())
    merged = merge_upsert(master, latest_by(updates, "customer_id", "update_id").select(*master.columns), ["customer_id"])
    in_master = master.select("customer_id", F.lit("master").alias("customer_source"))
    return merged.join(in_master, "customer_id", "left").fillna("update", ["customer_source"])


def _with_placeholders(members: DataFrame, sales: DataFrame, key: str, name: str, **extra: str) -> DataFrame:
    """``members`` and one named 'Unknown' for each id of ``sales`` that they lack."""
    ids = sales.select(key).where(F.col(key).isNotNull()).distinct()
    added = {name: F.lit(UNKNOWN)} | {c: F.lit(v) for c, v in extra.items()}
    missing = ids.join(members.select(key), key, "left_anti").withColumns(added)
    return members.unionByName(missing, allowMissingColumns=True)


def build_complete_sales(spark: SparkSession, root: str, out: str | None = None) -> CompleteSales:
    """Write the three dimensions, the fact on their keys, row counts and a check that no key is missing."""
    out = out or run_folder(spark, "complete_sales")
    sales = write_table(rb.current_sales(spark, root), f"{out}/stg_sales")
    customers = _with_placeholders(
        merged_customers(spark, root), sales, "customer_id", "customer_name", customer_source="placeholder"
    )
    nobody = spark.range(1).select(
        F.lit(None).cast("long").alias("customer_id"), F.lit(NO_CUSTOMER).alias("customer_name"), F.lit("none").alias("customer_source")
    )
    customers = customers.unionByName(nobody, allowMissingColumns=True)
    products = _with_placeholders(rb.products(spark, root), sales, "product_id", "product_name")
    branches = _with_placeholders(rb.branches(spark, root), sales, "branch_id", "branch_name")
    dims = write_tables(
        {
            "customer": (assign_keys(customers, [F.col("customer_id").asc_nulls_first()], "customer_key"), f"{out}/dim_customer"),
            "product": (assign_keys(products, ["product_id"], "product_key"), f"{out}/dim_product"),
            "branch": (assign_keys(branches, ["branch_id"], "branch_key"), f"{out}/dim_branch"),
        }
    )
    people = dims["customer"].withColumnRenamed("customer_id", "member_id")
    named = (
        sales.join(people, F.col("customer_id").eqNullSafe(F.col("member_id")), "left")
        .join(dims["product"].select("product_id", "product_key", "product_name"), "product_id", "left")
        .join(dims["branch"].select("branch_id", "branch_key", "branch_name"), "branch_id", "left")
        .withColumn("sale_date", dates.sale_date("sold_at"))
        .select(
            "sale_id", "sale_date", "customer_id", "customer_name", "city", "membership", "customer_source", "product_id",
            "product_name", "branch_id", "branch_name", "quantity", "total_amount", "customer_key", "product_key", "branch_key",
        )
    )
    named = write_table(named, f"{out}/stg_sales_named")
    keys = ["customer_key", "product_key", "branch_key"]
    fact = write_table(named.select("sale_id", "sale_date", *keys, "quantity", "total_amount"), f"{out}/fact_sales")
    tables = {f"dim_{name}": df for name, df in dims.items()} | {"fact_sales": fact}
    rules = [Rule("fact_sales", "primary_key", "sale_id"), *[Rule("fact_sales", "not_null", key) for key in keys]]
    checks = write_tables(
        {
            "row_counts": (row_counts(tables), f"{out}/row_counts"),
            "audit": (check_constraints(tables, rules), f"{out}/constraint_audit"),
        }
    )
    return CompleteSales(dims, fact, named.drop(*keys), checks["row_counts"], checks["audit"])


COMPLETE_SALES_FACT_BUILD_SQL = with_current(""",
u AS (SELECT * FROM (SELECT DISTINCT * FROM customer_updates WHERE customer_id IS NOT NULL)
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY update_id DESC) = 1),
c AS (SELECT coalesce(m.customer_id, u.customer_id) AS customer_id,
             CASE WHEN u.customer_id IS NULL THEN m.customer_name ELSE u.customer_name END AS customer_name,
             CASE WHEN u.customer_id IS NULL THEN m.city ELSE u.city END AS city,
             CASE WHEN u.customer_id IS NULL THEN m.membership ELSE u.membership END AS membership,
             CASE WHEN m.customer_id IS NULL THEN 'update' ELSE 'master' END AS customer_source
      FROM cust m FULL JOIN u ON m.customer_id = u.customer_id)
SELECT sale_id, CAST(sold_at AS DATE) AS sale_date, s.customer_id,
       CASE WHEN s.customer_id IS NULL THEN 'No customer' WHEN c.customer_id IS NULL THEN 'Unknown' ELSE c.customer_name END,
       c.city, c.membership,
       CASE WHEN s.customer_id IS NULL THEN 'none' ELSE coalesce(customer_source, 'placeholder') END AS customer_source,
       s.product_id, coalesce(product_name, 'Unknown') AS product_name, s.branch_id, coalesce(branch_name, 'Unknown') AS branch_name,
       quantity, total_amount
FROM cur s LEFT JOIN c ON s.customer_id = c.customer_id LEFT JOIN products p ON s.product_id = p.product_id
     LEFT JOIN branches b ON s.branch_id = b.branch_id ORDER BY sale_id
""")


def complete_sales_fact_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the sales fact without losing a sale; return it with the names of its members."""
    return build_complete_sales(spark, root).named.orderBy("sale_id")
