"""A sales fact bound to the customer version in force when each sale was loaded.

The customer dimension is the hybrid one (a version per accepted update,
with the latest city and memberships synced to every version). A sale binds
to the version opened by the latest accepted update received at or before
the sale's ``loaded_at`` (the first version when none was received yet), so
reports can show the membership and segment a customer held at purchase next
to the customer's latest city.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.functions import dates
from starkit.operators.asof import asof_join
from starkit.operators.keys import assign_keys
from starkit.operators.quality import row_counts
from starkit.plans import customers as cu
from starkit.plans import retail_base as rb
from starkit.session import run_folder, write_table, write_tables

# What a sale keeps of its customer version; names and memberships are read from the dimension by its key.
VERSION_COLUMNS = ["customer_key", "effective_date"]
FACT_COLUMNS = ["sale_id", "sale_date", "customer_key", "store_key", "product_key", "quantity", "unit_price", "total_amount"]


def version_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """When the update that opened each (customer, effective date) version arrived.

    Among updates sharing a customer and effective date only the earliest
    can be accepted (a later one is not later than the version it would
    replace), so the arrival of the earliest is the version's arrival. A
    partial aggregate, with no second acceptance scan.
    """
    return (
        cu.updates(spark, root)
        .groupBy("customer_id", "effective_date")
        .agg(F.min_by("received_at", "update_id").alias("received_at"))
    )


@dataclass
class VersionedSales:
    customers: DataFrame
    stores: DataFrame
    products: DataFrame
    fact: DataFrame
    fact_natural: DataFrame
    row_counts: DataFrame


def build_versioned_sales(spark: SparkSession, root: str, out: str | None = None) -> VersionedSales:
    """Write the hybrid customer, store and product dimensions and the version-bound fact."""
    out = out or run_folder(spark, "versioned_sales")
    customers = cu.hybrid_dimension(spark, root, f"{out}/customer")
    # First versions (2025-01-01) were in force from the start: no arrival time.
    arrivals = version_arrivals(spark, root).where(F.col("effective_date") > F.lit(cu.FIRST_EFFECTIVE))
    versions = customers.join(arrivals, ["customer_id", "effective_date"], "left")
    # Stores and products are reference tables the data keeps small.
    small = write_tables(
        {
            "stores": (
                assign_keys(rb.branches(spark, root), ["branch_id"], "store_key", bounded=True),
                f"{out}/dim_store",
            ),
            "products": (
                assign_keys(rb.products(spark, root), ["product_id"], "product_key", bounded=True),
                f"{out}/dim_product",
            ),
        }
    )
    stores, products = small["stores"], small["products"]
    sales = rb.current_sales(spark, root).select(
        "sale_id", "customer_id", "product_id", "branch_id", "quantity", dates.sale_date("sold_at").alias("sale_date"), "loaded_at"
    )
    sales = sales.join(products.select("product_id"), "product_id", "left_semi").join(
        stores.select("branch_id"), "branch_id", "left_semi"
    )
    bound = asof_join(
        sales,
        versions,
        "customer_id",
        F.col("loaded_at"),
        F.col("received_at"),
        VERSION_COLUMNS,
        salt_by=["sale_id"],
        pick="effective_date",
        counted=rb.sales_history(spark, root),
    ).where(F.col("customer_key").isNotNull())
    priced = (
        bound.join(products.select("product_id", "product_key", "unit_price"), "product_id")
        .join(stores.select("branch_id", "store_key"), "branch_id")
        .withColumn("total_amount", (F.col("quantity") * F.col("unit_price")).cast("decimal(21,2)"))
    )
    bound_rows = write_table(priced.drop("loaded_at"), f"{out}/stg_sales_bound")
    fact = write_table(
        assign_keys(bound_rows.select(*FACT_COLUMNS), ["sale_id"], "sales_key").select(
            "sales_key",
            F.col("sale_id").alias("transaction_id"),
            F.col("sale_date").alias("transaction_date"),
            "customer_key",
            "store_key",
            "product_key",
            "quantity",
            "unit_price",
            "total_amount",
        ),
        f"{out}/fact_sales",
    )
    natural = bound_rows.select(
        "sale_id",
        "sale_date",
        "customer_id",
        F.col("effective_date").alias("version_effective_date"),
        "branch_id",
        "product_id",
        "quantity",
        "unit_price",
        "total_amount",
    )
    counts = row_counts({"dim_customer": customers, "dim_store": stores, "dim_product": products, "fact_sales": fact})
    return VersionedSales(customers, stores, products, fact, natural, write_table(counts, f"{out}/row_counts"))


_BOUND_SQL = "WITH " + cu._SCD_SQL_BASE + """,
vv AS (
  SELECT customer_id, DATE '2025-01-01' AS eff, CAST(NULL AS TIMESTAMP) AS recv, customer_name, city, membership, segment
  FROM m
  UNION ALL
  SELECT customer_id, effective_date, received_at, customer_name, city, membership, segment FROM acc WHERE known),
latest AS (SELECT customer_id, city AS current_city FROM vv
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY eff DESC) = 1),
cur AS (SELECT * FROM (SELECT DISTINCT * FROM sales_batches)
        QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY batch_id DESC) = 1),
s AS (SELECT cur.*, p.unit_price AS price, p.product_name, br.branch_name FROM cur
      JOIN products p USING (product_id) JOIN branches br USING (branch_id)
      WHERE customer_id IN (SELECT customer_id FROM m)),
bound AS (
  SELECT s.*, vv.eff, vv.customer_name AS vname, vv.membership AS vmem, vv.segment AS vseg
  FROM s JOIN vv ON vv.customer_id = s.customer_id AND (vv.recv IS NULL OR vv.recv <= s.loaded_at)
  QUALIFY row_number() OVER (PARTITION BY s.sale_id ORDER BY vv.eff DESC) = 1)
"""

VERSIONED_SALES_FACT_BUILD_SQL = _BOUND_SQL + """
SELECT sale_id, CAST(sold_at AS DATE) AS sale_date, customer_id, eff AS version_effective_date, branch_id, product_id,
       quantity, price AS unit_price, CAST(quantity * price AS DECIMAL(21,2)) AS total_amount
FROM bound ORDER BY sale_id
"""


def versioned_sales_fact_build(spark: SparkSession, root: str) -> DataFrame:
    """Bind each sale to the customer version in force when it was loaded, plus store and product."""
    return build_versioned_sales(spark, root).fact_natural.orderBy("sale_id")


SALES_AS_PURCHASED_SQL = _BOUND_SQL + """
SELECT b.sale_id, CAST(b.sold_at AS DATE) AS sale_date, b.customer_id, b.vname AS customer_name, l.current_city,
       b.vmem AS membership_at_purchase, b.vseg AS segment_at_purchase, b.branch_name, b.product_name,
       CAST(b.quantity * b.price AS DECIMAL(21,2)) AS total_amount
FROM bound b JOIN latest l USING (customer_id) ORDER BY b.sale_id
"""


def sales_as_purchased(spark: SparkSession, root: str) -> DataFrame:
    """Each versioned sale with the customer's latest city but the membership and segment held at purchase.

    Reads the written fact and dimensions on surrogate keys: the bound
    version gives name, historical membership and segment; the synced city
    on that version is the customer's latest.
    """
    built = build_versioned_sales(spark, root)
    cust = built.customers.select(
        "customer_key", "customer_id", "customer_name", F.col("city").alias("current_city"),
        F.col("historical_membership").alias("membership_at_purchase"), F.col("segment").alias("segment_at_purchase"),
    )
    stores = built.stores.select("store_key", "branch_name")
    prods = built.products.select("product_key", "product_name")
    return (
        built.fact.join(cust, "customer_key")
        .join(stores, "store_key")
        .join(prods, "product_key")
        .select(
            F.col("transaction_id").alias("sale_id"),
            F.col("transaction_date").alias("sale_date"),
            "customer_id",
            "customer_name",
            "current_city",
            "membership_at_purchase",
            "segment_at_purchase",
            "branch_name",
            "product_name",
            "total_amount",
        )
        .orderBy("sale_id")
    )


SALES_AT_SALE_DATE_VERSION_SQL = "WITH " + cu._SCD_SQL_BASE + cu._VERSIONS_SQL.format(insert_new="true") + """,
cur AS (SELECT * FROM (SELECT DISTINCT * FROM sales_batches)
        QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY batch_id DESC) = 1)
SELECT s.sale_id, CAST(s.sold_at AS DATE) AS sale_date, s.customer_id, w.customer_key::BIGINT AS customer_key,
       w.effective_date AS version_effective_date, w.city, w.membership, w.segment, s.total_amount
FROM cur s JOIN w ON w.customer_id = s.customer_id AND w.effective_date <= CAST(s.sold_at AS DATE)
QUALIFY row_number() OVER (PARTITION BY s.sale_id ORDER BY w.effective_date DESC) = 1
ORDER BY s.sale_id
"""


def sales_at_sale_date_version(spark: SparkSession, root: str) -> DataFrame:
    """Each current sale with the Type 2 customer version valid on its sale date.

    The point-in-time counterpart of binding at load time: the version whose
    validity interval holds the sale date, found with the salted as-of join
    (effective date at or before the sale date, greatest wins). Sales dated
    before a customer's first version, and sales without a known customer,
    have no version and are left out.
    """
    dim = cu.type2_dimension(spark, root)
    sales = rb.current_sales(spark, root).select(
        "sale_id", "customer_id", dates.sale_date("sold_at").alias("sale_date"), "total_amount"
    )
    bound = asof_join(
        sales,
        dim.withColumnRenamed("effective_date", "version_effective_date"),
        "customer_id",
        F.col("sale_date"),
        F.col("version_effective_date"),
        ["customer_key", "version_effective_date", "city", "membership", "segment"],
        salt_by=["sale_id"],
    ).where(F.col("customer_key").isNotNull())
    return bound.select(
        "sale_id", "sale_date", "customer_id", "customer_key", "version_effective_date", "city", "membership",
        "segment", "total_amount",
    ).orderBy("sale_id")
