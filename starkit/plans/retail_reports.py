"""Retail reports over current sales.

Every report reads the current sales (one row per sale) and, where it shows
dimension attributes, sums the sales per foreign key first and joins the
dimension afterwards. The join then meets one row per key on each side, so a
customer holding a large share of all sales (the walk-in account) never makes
a skewed join, and the shuffle carries partial sums instead of sale rows.

``rev`` is the sum of ``total_amount`` (NULLs skipped, NULL if all are NULL),
``qty`` the sum of quantity and ``n`` the number of sales. Ratios are exact
decimals rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starkit.functions import dates
from starkit.functions.money import exact_ratio, percent
from starkit.operators.ordered import with_ranks, with_running_stats
from starkit.plans import retail_base as rb
from starkit.plans.sqltext import ratio, with_current
from starkit.operators.tables import with_scalars



def _rev_desc(*ties: str):
    return [F.col("rev").desc_nulls_last(), *[F.col(t).asc() for t in ties]]


def _with_dates(cur: DataFrame) -> DataFrame:
    return cur.withColumn("sale_date", dates.sale_date("sold_at"))


# ---------------------------------------------------------------- totals


TOTAL_REVENUE_SQL = with_current("""
SELECT CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue FROM cur
""")


def total_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Business total revenue over all current sales."""
    cur = rb.current_sales(spark, root)
    return cur.agg(F.sum("total_amount").cast("decimal(22,2)").alias("total_revenue"))


SALES_DASHBOARD_SQL = with_current(f"""
SELECT CAST(count(DISTINCT sale_id) AS BIGINT) AS total_sales,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS total_customers,
       CAST(count(DISTINCT product_id) AS BIGINT) AS total_products,
       CAST(count(DISTINCT branch_id) AS BIGINT) AS total_branches,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
       {ratio('sum(total_amount)', 'count(total_amount)', 2, 16)} AS avg_sale,
       CAST(max(total_amount) AS DECIMAL(12,2)) AS largest_sale,
       CAST(min(sold_at) AS DATE) AS first_sale_date,
       CAST(max(sold_at) AS DATE) AS last_sale_date
FROM cur
""")


def sales_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures over all current sales.

    Sale ids are unique after taking the current rows, so counting rows
    gives the distinct sales without a distinct aggregate.
    """
    cur = rb.current_sales(spark, root)
    agg = cur.agg(
        F.count(F.lit(1)).alias("total_sales"),
        F.count_distinct("customer_id").alias("total_customers"),
        F.count_distinct("product_id").alias("total_products"),
        F.count_distinct("branch_id").alias("total_branches"),
        F.sum("total_amount").cast("decimal(22,2)").alias("total_revenue"),
        F.count("total_amount").alias("n_amt"),
        F.max("total_amount").alias("largest_sale"),
        F.min("sold_at").alias("first_ts"),
        F.max("sold_at").alias("last_ts"),
    )
    return agg.select(
        "total_sales",
        "total_customers",
        "total_products",
        "total_branches",
        "total_revenue",
        exact_ratio("total_revenue", "n_amt", 2, 16).alias("avg_sale"),
        F.col("largest_sale").cast("decimal(12,2)").alias("largest_sale"),
        F.to_date("first_ts").alias("first_sale_date"),
        F.to_date("last_ts").alias("last_sale_date"),
    )


# ---------------------------------------------------------------- customers


def _customer_totals(spark: SparkSession, root: str, *attributes: str) -> DataFrame:
    """One row per buying customer: the given attributes and the sale measures."""
    per_customer = rb.per_key(rb.current_sales(spark, root), "customer_id")
    return per_customer.join(rb.customers(spark, root, *attributes), "customer_id")


CUSTOMER_SALES_SQL = with_current("""
SELECT c.customer_id, c.customer_name, c.city, c.state, c.membership,
       CAST(count(*) AS BIGINT) AS n, CAST(sum(s.quantity) AS BIGINT) AS qty,
       CAST(sum(s.total_amount) AS DECIMAL(22,2)) AS rev
FROM cur s JOIN cust c ON s.customer_id = c.customer_id
GROUP BY c.customer_id, c.customer_name, c.city, c.state, c.membership
ORDER BY rev DESC NULLS LAST, c.customer_id
""")


def customer_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales count, quantity and revenue per customer."""
    return (
        _customer_totals(spark, root, "customer_name", "city", "state", "membership")
        .select("customer_id", "customer_name", "city", "state", "membership", "n", "qty", "rev")
        .orderBy(*_rev_desc("customer_id"))
    )


CUSTOMER_PURCHASE_PROFILE_SQL = with_current("""
SELECT customer_name, membership, n, qty, rev FROM (
  SELECT c.customer_id, c.customer_name, c.membership,
         CAST(count(*) AS BIGINT) AS n, CAST(sum(s.quantity) AS BIGINT) AS qty,
         CAST(sum(s.total_amount) AS DECIMAL(22,2)) AS rev
  FROM cur s JOIN cust c ON s.customer_id = c.customer_id
  GROUP BY c.customer_id, c.customer_name, c.membership)
ORDER BY rev DESC NULLS LAST, customer_id
""")


def customer_purchase_profile(spark: SparkSession, root: str) -> DataFrame:
    """Purchase profile per customer, shown by name and membership only.

    Grouping is by customer id, so namesakes stay apart; the id is hidden.
    """
    return (
        _customer_totals(spark, root, "customer_name", "membership")
        .orderBy(*_rev_desc("customer_id"))
        .select("customer_name", "membership", "n", "qty", "rev")
    )


CUSTOMER_FREQUENCY_SQL = with_current("""
SELECT c.customer_id, c.customer_name, CAST(count(*) AS BIGINT) AS n
FROM cur s JOIN cust c ON s.customer_id = c.customer_id
GROUP BY c.customer_id, c.customer_name
ORDER BY n DESC, c.customer_id
""")


def customer_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Number of purchases per customer, most frequent first."""
    return (
        _customer_totals(spark, root, "customer_name")
        .select("customer_id", "customer_name", "n")
        .orderBy(F.col("n").desc(), "customer_id")
    )


TOP_CUSTOMERS_SQL = with_current("""
SELECT c.customer_id, c.customer_name, c.city, c.state, c.membership,
       CAST(sum(s.total_amount) AS DECIMAL(22,2)) AS rev
FROM cur s JOIN cust c ON s.customer_id = c.customer_id
GROUP BY c.customer_id, c.customer_name, c.city, c.state, c.membership
ORDER BY rev DESC NULLS LAST, c.customer_id
LIMIT 10
""")


def top_customers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue (ties by customer id).

    Ordering then limiting plans as a top-k: each task keeps its best ``k``
    and only those reach the final task.
    """
    return (
        _customer_totals(spark, root, "customer_name", "city", "state", "membership")
        .select("customer_id", "customer_name", "city", "state", "membership", "rev")
        .orderBy(*_rev_desc("customer_id"))
        .limit(k)
    )


CUSTOMER_RANKING_SQL = with_current("""
SELECT *, row_number() OVER (ORDER BY rev DESC NULLS LAST, customer_id) AS row_num,
       rank() OVER (ORDER BY rev DESC NULLS LAST) AS rnk,
       dense_rank() OVER (ORDER BY rev DESC NULLS LAST) AS dense_rnk
FROM (
  SELECT c.customer_id, c.customer_name, c.city, CAST(sum(s.total_amount) AS DECIMAL(22,2)) AS rev
  FROM cur s JOIN cust c ON s.customer_id = c.customer_id
  GROUP BY c.customer_id, c.customer_name, c.city)
ORDER BY row_num
""")


def customer_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Customers ranked by spend: row number, rank with gaps and dense rank."""
    totals = _customer_totals(spark, root, "customer_name", "city").select("customer_id", "customer_name", "city", "rev")
    return with_ranks(totals, "rev", ["customer_id"]).orderBy("row_num")


CUSTOMER_VALUE_SEGMENTS_SQL = with_current(f""",
t AS (
  SELECT c.customer_id, c.customer_name, c.membership, CAST(sum(s.total_amount) AS DECIMAL(22,2)) AS rev
  FROM cur s JOIN cust c ON s.customer_id = c.customer_id
  GROUP BY c.customer_id, c.customer_name, c.membership),
m AS (SELECT sum(rev) AS s, count(rev) AS k FROM t)
SELECT t.customer_id, t.customer_name, t.membership, t.rev,
       {ratio('m.s', 'm.k', 6, 28)} AS avg_spend,
       CASE WHEN CAST(t.rev AS DECIMAL(38,2)) * m.k > m.s THEN 'HIGH VALUE' ELSE 'REGULAR' END AS segment
FROM t, m
ORDER BY t.rev DESC NULLS LAST, t.customer_id
""")


def customer_value_segments(spark: SparkSession, root: str) -> DataFrame:
    """Label buying customers HIGH VALUE when spend is above the mean of all buyers' totals.

    The mean is one row computed by a global aggregate and attached to every
    customer with a broadcast join. The test ``rev > sum / count`` runs as
    ``rev * count > sum`` so it is exact.
    """
    totals = _customer_totals(spark, root, "customer_name", "membership").select("customer_id", "customer_name", "membership", "rev")
    mean = totals.agg(F.sum("rev").alias("_s"), F.count("rev").alias("_k"))
    high = (F.col("rev").cast("decimal(38,2)") * F.col("_k")) > F.col("_s")
    return (
        with_scalars(totals, mean)
        .select(
            "customer_id",
            "customer_name",
            "membership",
            "rev",
            exact_ratio("_s", "_k", 6, 28).alias("avg_spend"),
            F.when(high, F.lit("HIGH VALUE")).otherwise(F.lit("REGULAR")).alias("segment"),
        )
        .orderBy(*_rev_desc("customer_id"))
    )


MEMBERSHIP_BEHAVIOR_SQL = with_current(f""",
t AS (
  SELECT c.membership, count(*) AS n, sum(s.total_amount) AS rev, count(s.total_amount) AS n_amt,
         count(DISTINCT c.customer_id) AS customers
  FROM cur s JOIN cust c ON s.customer_id = c.customer_id
  GROUP BY c.membership)
SELECT membership, CAST(n AS BIGINT) AS n, CAST(rev AS DECIMAL(22,2)) AS rev, CAST(customers AS BIGINT) AS customers,
       {ratio('rev', 'customers', 2, 24)} AS rev_per_customer,
       {ratio('rev', 'n_amt', 2, 16)} AS avg_sale
FROM t ORDER BY rev DESC NULLS LAST, membership
""")


def membership_behavior(spark: SparkSession, root: str) -> DataFrame:
    """Buying behaviour per membership tier (membership text taken exactly)."""
    per_tier = (
        _customer_totals(spark, root, "membership")
        .groupBy("membership")
        .agg(*rb.merged_measures(), F.count(F.lit(1)).alias("customers"))
    )
    return per_tier.select(
        "membership",
        "n",
        "rev",
        "customers",
        exact_ratio("rev", "customers", 2, 24).alias("rev_per_customer"),
        exact_ratio("rev", "n_amt", 2, 16).alias("avg_sale"),
    ).orderBy(*_rev_desc("membership"))


CUSTOMER_MONTHLY_TREND_SQL = with_current("""
SELECT c.customer_id, CAST(year(s.sold_at) AS INT) AS year, CAST(month(s.sold_at) AS INT) AS month,
       c.customer_name, CAST(sum(s.quantity) AS BIGINT) AS qty, CAST(sum(s.total_amount) AS DECIMAL(22,2)) AS rev
FROM cur s JOIN cust c ON s.customer_id = c.customer_id
GROUP BY c.customer_id, year, month, c.customer_name
ORDER BY c.customer_id, year, month
""")


def customer_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Quantity and revenue per customer per calendar month of the sale date."""
    cur = _with_dates(rb.current_sales(spark, root))
    per = rb.per_key(
        cur.withColumn("year", F.year("sale_date")).withColumn("month", F.month("sale_date")),
        ["customer_id", "year", "month"],
    )
    names = rb.customers(spark, root, "customer_name")
    return (
        per.join(names, "customer_id")
        .select("customer_id", "year", "month", "customer_name", "qty", "rev")
        .orderBy("customer_id", "year", "month")
    )


CUSTOMER_WEEKLY_TREND_SQL = with_current("""
SELECT c.customer_id, CAST(isoyear(s.sold_at) AS INT) AS week_year, CAST(week(s.sold_at) AS INT) AS week_no,
       c.customer_name, CAST(count(*) AS BIGINT) AS n, CAST(sum(s.total_amount) AS DECIMAL(22,2)) AS rev
FROM cur s JOIN cust c ON s.customer_id = c.customer_id
GROUP BY c.customer_id, week_year, week_no, c.customer_name
ORDER BY c.customer_id, week_year, week_no
""")


def customer_weekly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Sales count and revenue per customer per ISO week (with its ISO week-year)."""
    cur = _with_dates(rb.current_sales(spark, root))
    per = rb.per_key(
        cur.withColumn("week_year", dates.iso_week_year("sale_date")).withColumn(
            "week_no", dates.iso_week("sale_date")
        ),
        ["customer_id", "week_year", "week_no"],
    )
    names = rb.customers(spark, root, "customer_name")
    return (
        per.join(names, "customer_id")
        .select("customer_id", "week_year", "week_no", "customer_name", "n", "rev")
        .orderBy("customer_id", "week_year", "week_no")
    )


CUSTOMER_STATE_REVENUE_SQL = with_current("""
SELECT c.state, CAST(sum(s.total_amount) AS DECIMAL(22,2)) AS rev
FROM cur s JOIN cust c ON s.customer_id = c.customer_id
GROUP BY c.state ORDER BY rev DESC NULLS LAST, c.state
""")


def customer_state_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by the customer's state; a NULL state is its own row."""
    return (
        _customer_totals(spark, root, "state")
        .groupBy("state")
        .agg(F.sum("rev").cast("decimal(22,2)").alias("rev"))
        .orderBy(F.col("rev").desc_nulls_last(), F.col("state").asc_nulls_last())
    )


CUSTOMER_REVENUE_VIEW_SQL = with_current("""
SELECT c.customer_id, c.customer_name, CAST(sum(s.total_amount) AS DECIMAL(22,2)) AS total_revenue
FROM cur s JOIN cust c ON s.customer_id = c.customer_id
GROUP BY c.customer_id, c.customer_name
ORDER BY total_revenue DESC NULLS LAST, c.customer_id
""")

CUSTOMER_REVENUE_VIEW_NAME = "customer_revenue"


def customer_revenue_view(spark: SparkSession, root: str) -> DataFrame:
    """Register revenue per customer as a named view, then read it sorted.

    The view is a global temporary view, readable by every session of the
    application as ``global_temp.customer_revenue``; it stays lazy, so each
    read sees the tables as they are then.
    """
    view = _customer_totals(spark, root, "customer_name").select(
        "customer_id", "customer_name", F.col("rev").alias("total_revenue")
    )
    view.createOrReplaceGlobalTempView(CUSTOMER_REVENUE_VIEW_NAME)
    return spark.table(f"global_temp.{CUSTOMER_REVENUE_VIEW_NAME}").orderBy(
        F.col("total_revenue").desc_nulls_last(), "customer_id"
    )


# ---------------------------------------------------------------- products


def _product_totals(spark: SparkSession, root: str) -> DataFrame:
    per_product = rb.per_key(rb.current_sales(spark, root), "product_id")
    return per_product.join(rb.products(spark, root), "product_id")


PRODUCT_SALES_SQL = with_current("""
SELECT p.product_id, p.product_name, p.category, p.brand, p.unit_price,
       CAST(sum(s.quantity) AS BIGINT) AS qty, CAST(sum(s.total_amount) AS DECIMAL(22,2)) AS rev
FROM cur s JOIN products p ON s.product_id = p.product_id
GROUP BY p.product_id, p.product_name, p.category, p.brand, p.unit_price
ORDER BY rev DESC NULLS LAST, p.product_id
""")


def product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Quantity and revenue per product (products sharing a name stay apart)."""
    return (
        _product_totals(spark, root)
        .select("product_id", "product_name", "category", "brand", "unit_price", "qty", "rev")
        .orderBy(*_rev_desc("product_id"))
    )


PRODUCT_PERFORMANCE_SQL = with_current(f"""
SELECT p.product_id, p.product_name, p.category, p.brand, p.unit_price,
       CAST(count(*) AS BIGINT) AS n, CAST(sum(s.quantity) AS BIGINT) AS qty,
       CAST(sum(s.total_amount) AS DECIMAL(22,2)) AS rev,
       {ratio('sum(s.total_amount)', 'count(s.total_amount)', 2, 16)} AS avg
FROM cur s JOIN products p ON s.product_id = p.product_id
GROUP BY p.product_id, p.product_name, p.category, p.brand, p.unit_price
ORDER BY rev DESC NULLS LAST, p.product_id
""")


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    """Product dashboard: sales count, quantity, revenue and average sale."""
    return (
        _product_totals(spark, root)
        .select(
            "product_id", "product_name", "category", "brand", "unit_price", "n", "qty", "rev",
            exact_ratio("rev", "n_amt", 2, 16).alias("avg"),
        )
        .orderBy(*_rev_desc("product_id"))
    )


TOP_PRODUCTS_SQL = with_current("""
SELECT p.product_id, p.product_name, p.category, p.brand,
       CAST(sum(s.quantity) AS BIGINT) AS qty, CAST(sum(s.total_amount) AS DECIMAL(22,2)) AS rev
FROM cur s JOIN products p ON s.product_id = p.product_id
GROUP BY p.product_id, p.product_name, p.category, p.brand
ORDER BY rev DESC NULLS LAST, p.product_id
LIMIT 10
""")


def top_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue (ties by product id)."""
    return (
        _product_totals(spark, root)
        .select("product_id", "product_name", "category", "brand", "qty", "rev")
        .orderBy(*_rev_desc("product_id"))
        .limit(k)
    )


PRODUCT_CONTRIBUTION_SQL = with_current(f""",
t AS (
  SELECT p.product_id, p.product_name, p.category, CAST(sum(s.total_amount) AS DECIMAL(22,2)) AS rev
  FROM cur s JOIN products p ON s.product_id = p.product_id
  GROUP BY p.product_id, p.product_name, p.category),
g AS (SELECT sum(rev) AS total FROM t)
SELECT t.product_id, t.product_name, t.category, t.rev,
       {ratio('t.rev * 100', 'g.total', 2, 10)} AS revenue_pct,
       row_number() OVER (PARTITION BY t.category ORDER BY t.rev DESC NULLS LAST, t.product_id) AS rank_in_category
FROM t, g
ORDER BY t.category, rank_in_category
""")


def product_contribution(spark: SparkSession, root: str) -> DataFrame:
    """Each product's share of total revenue and its position within its category.

    The grand total is a one-row aggregate attached by a broadcast join; the
    position is a window partitioned by category over per-product rows.
    """
    totals = _product_totals(spark, root).select("product_id", "product_name", "category", "rev")
    grand = totals.agg(F.sum("rev").alias("_total"))
    pos = Window.partitionBy("category").orderBy(*_rev_desc("product_id"))
    return (
        with_scalars(totals, grand)
        .select(
            "product_id",
            "product_name",
            "category",
            "rev",
            percent("rev", "_total").alias("revenue_pct"),
            F.row_number().over(pos).cast("bigint").alias("rank_in_category"),
        )
        .orderBy("category", "rank_in_category")
    )


CATEGORY_REVENUE_SQL = with_current("""
SELECT p.category, CAST(count(*) AS BIGINT) AS n, CAST(sum(s.quantity) AS BIGINT) AS qty,
       CAST(sum(s.total_amount) AS DECIMAL(22,2)) AS rev
FROM cur s JOIN products p ON s.product_id = p.product_id
GROUP BY p.category ORDER BY rev DESC NULLS LAST, p.category
""")


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Sales count, quantity and revenue per product category."""
    return (
        _product_totals(spark, root)
        .groupBy("category")
        .agg(*rb.merged_measures())
        .select("category", "n", "qty", "rev")
        .orderBy(*_rev_desc("category"))
    )


BRAND_REVENUE_SQL = with_current("""
SELECT p.brand, p.category, CAST(sum(s.total_amount) AS DECIMAL(22,2)) AS rev, CAST(sum(s.quantity) AS BIGINT) AS qty
FROM cur s JOIN products p ON s.product_id = p.product_id
GROUP BY p.brand, p.category ORDER BY rev DESC NULLS LAST, p.brand, p.category
""")


def brand_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and quantity per brand within each category."""
    return (
        _product_totals(spark, root)
        .groupBy("brand", "category")
        .agg(*rb.merged_measures())
        .select("brand", "category", "rev", "qty")
        .orderBy(*_rev_desc("brand", "category"))
    )


# ---------------------------------------------------------------- branches


def _branch_totals(spark: SparkSession, root: str) -> DataFrame:
    per_branch = rb.per_key(rb.current_sales(spark, root), "branch_id")
    return per_branch.join(rb.branches(spark, root), "branch_id")


BRANCH_SALES_SQL = with_current("""
SELECT b.branch_id, b.branch_name, b.city, b.state, b.region, b.manager_name,
       CAST(count(*) AS BIGINT) AS n, CAST(sum(s.quantity) AS BIGINT) AS qty,
       CAST(sum(s.total_amount) AS DECIMAL(22,2)) AS rev
FROM cur s JOIN branches b ON s.branch_id = b.branch_id
GROUP BY b.branch_id, b.branch_name, b.city, b.state, b.region, b.manager_name
ORDER BY rev DESC NULLS LAST, b.branch_id
""")


def branch_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales count, quantity and revenue per branch."""
    return (
        _branch_totals(spark, root)
        .select("branch_id", "branch_name", "city", "state", "region", "manager_name", "n", "qty", "rev")
        .orderBy(*_rev_desc("branch_id"))
    )


BRANCH_PERFORMANCE_SQL = with_current(f"""
SELECT b.branch_id, b.branch_name, b.manager_name, b.city, b.state, b.region,
       CAST(count(*) AS BIGINT) AS n, CAST(sum(s.quantity) AS BIGINT) AS qty,
       CAST(sum(s.total_amount) AS DECIMAL(22,2)) AS rev,
       {ratio('sum(s.total_amount)', 'count(s.total_amount)', 2, 16)} AS avg
FROM cur s JOIN branches b ON s.branch_id = b.branch_id
GROUP BY b.branch_id, b.branch_name, b.manager_name, b.city, b.state, b.region
ORDER BY rev DESC NULLS LAST, b.branch_id
""")


def branch_performance(spark: SparkSession, root: str) -> DataFrame:
    """Branch dashboard: sales count, quantity, revenue and average sale."""
    return (
        _branch_totals(spark, root)
        .select(
            "branch_id", "branch_name", "manager_name", "city", "state", "region", "n", "qty", "rev",
            exact_ratio("rev", "n_amt", 2, 16).alias("avg"),
        )
        .orderBy(*_rev_desc("branch_id"))
    )


TOP_BRANCHES_SQL = with_current("""
SELECT b.branch_id, b.branch_name, b.city, b.state, b.region, CAST(sum(s.total_amount) AS DECIMAL(22,2)) AS rev
FROM cur s JOIN branches b ON s.branch_id = b.branch_id
GROUP BY b.branch_id, b.branch_name, b.city, b.state, b.region
ORDER BY rev DESC NULLS LAST, b.branch_id
LIMIT 10
""")


def top_branches(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` branches with the highest revenue (ties by branch id)."""
    return (
        _branch_totals(spark, root)
        .select("branch_id", "branch_name", "city", "state", "region", "rev")
        .orderBy(*_rev_desc("branch_id"))
        .limit(k)
    )


BRANCH_CATEGORY_MIX_SQL = with_current(f""",
t AS (
  SELECT s.branch_id, p.category, b.branch_name, CAST(sum(s.total_amount) AS DECIMAL(22,2)) AS rev
  FROM cur s JOIN branches b ON s.branch_id = b.branch_id JOIN products p ON s.product_id = p.product_id
  GROUP BY s.branch_id, p.category, b.branch_name)
SELECT branch_id, category, branch_name, rev, CAST(branch_total AS DECIMAL(22,2)) AS branch_total,
       {ratio('rev * 100', 'branch_total', 2, 10)} AS pct
FROM (SELECT *, sum(rev) OVER (PARTITION BY branch_id) AS branch_total FROM t)
ORDER BY branch_id, rev DESC NULLS LAST, category
""")


def branch_category_mix(spark: SparkSession, root: str) -> DataFrame:
    """Each category's share of revenue within each branch.

    Sales are summed per (branch, product) first; the branch total is a
    window partitioned by branch over the per-category rows.
    """
    cur = rb.current_sales(spark, root)
    per = rb.per_key(cur, ["branch_id", "product_id"])
    mix = (
        per.join(rb.products(spark, root).select("product_id", "category"), "product_id")
        .join(rb.branches(spark, root).select("branch_id", "branch_name"), "branch_id")
        .groupBy("branch_id", "category", "branch_name")
        .agg(F.sum("rev").cast("decimal(22,2)").alias("rev"))
    )
    total = F.sum("rev").over(Window.partitionBy("branch_id")).cast("decimal(22,2)")
    return (
        mix.withColumn("branch_total", total)
        .withColumn("pct", percent("rev", "branch_total"))
        .orderBy("branch_id", F.col("rev").desc_nulls_last(), "category")
    )


BRANCH_STATE_REVENUE_SQL = with_current("""
SELECT b.state, b.region, CAST(count(*) AS BIGINT) AS n, CAST(sum(s.quantity) AS BIGINT) AS qty,
       CAST(sum(s.total_amount) AS DECIMAL(22,2)) AS rev
FROM cur s JOIN branches b ON s.branch_id = b.branch_id
GROUP BY b.state, b.region ORDER BY rev DESC NULLS LAST, b.state, b.region
""")


def branch_state_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Sales count, quantity and revenue by the branch's state and region."""
    return (
        _branch_totals(spark, root)
        .groupBy("state", "region")
        .agg(*rb.merged_measures())
        .select("state", "region", "n", "qty", "rev")
        .orderBy(*_rev_desc("state", "region"))
    )


CITY_REVENUE_SQL = with_current("""
SELECT b.city, b.state, CAST(count(*) AS BIGINT) AS n, CAST(sum(s.total_amount) AS DECIMAL(22,2)) AS rev
FROM cur s JOIN branches b ON s.branch_id = b.branch_id
GROUP BY b.city, b.state ORDER BY rev DESC NULLS LAST, b.city, b.state
""")


def city_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Sales count and revenue by the branch's city."""
    return (
        _branch_totals(spark, root)
        .groupBy("city", "state")
        .agg(*rb.merged_measures())
        .select("city", "state", "n", "rev")
        .orderBy(*_rev_desc("city", "state"))
    )


REGION_REVENUE_SQL = with_current("""
SELECT b.region, CAST(count(*) AS BIGINT) AS n, CAST(sum(s.quantity) AS BIGINT) AS qty,
       CAST(sum(s.total_amount) AS DECIMAL(22,2)) AS rev, CAST(count(DISTINCT b.branch_id) AS BIGINT) AS branches
FROM cur s JOIN branches b ON s.branch_id = b.branch_id
GROUP BY b.region ORDER BY rev DESC NULLS LAST, b.region
""")


def region_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Branches with a sale, sales count, quantity and revenue per region."""
    return (
        _branch_totals(spark, root)
        .groupBy("region")
        .agg(*rb.merged_measures(), F.count(F.lit(1)).alias("branches"))
        .select("region", "n", "qty", "rev", "branches")
        .orderBy(*_rev_desc("region"))
    )


# ---------------------------------------------------------------- calendar


def _per_date(spark: SparkSession, root: str) -> DataFrame:
    return rb.per_key(_with_dates(rb.current_sales(spark, root)), "sale_date")


DAILY_SALES_SQL = with_current("""
SELECT CAST(sold_at AS DATE) AS sale_date, strftime(CAST(sold_at AS DATE), '%a') AS day_name,
       dayofweek(CAST(sold_at AS DATE)) IN (0, 6) AS is_weekend,
       CAST(count(*) AS BIGINT) AS n, CAST(sum(quantity) AS BIGINT) AS qty,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS rev
FROM cur GROUP BY sale_date, day_name, is_weekend ORDER BY sale_date
""")


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales count, quantity and revenue per sale date, with day name and weekend flag."""
    return (
        _per_date(spark, root)
        .select(
            "sale_date",
            dates.day_name("sale_date").alias("day_name"),
            dates.is_weekend("sale_date").alias("is_weekend"),
            "n",
            "qty",
            "rev",
        )
        .orderBy("sale_date")
    )


DAILY_CUMULATIVE_REVENUE_SQL = with_current("""
SELECT sale_date, n, rev,
       CAST(sum(rev) OVER (ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(32,2)) AS cumulative_rev
FROM (SELECT CAST(sold_at AS DATE) AS sale_date, CAST(count(*) AS BIGINT) AS n,
             CAST(sum(total_amount) AS DECIMAL(22,2)) AS rev
      FROM cur GROUP BY sale_date)
ORDER BY sale_date
""")


def daily_cumulative_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per sale date with the running total over dates.

    The running total is a window over one row per calendar day, a number
    bounded by the span of dates rather than by the sales.
    """
    per = _per_date(spark, root)
    upto = Window.orderBy("sale_date").rowsBetween(Window.unboundedPreceding, 0)
    return per.select(
        "sale_date", "n", "rev", F.sum("rev").over(upto).cast("decimal(32,2)").alias("cumulative_rev")
    ).orderBy("sale_date")


RUNNING_REVENUE_SQL = with_current("""
SELECT sale_id, CAST(sold_at AS DATE) AS sale_date, total_amount,
       CAST(sum(total_amount) OVER w AS DECIMAL(22,2)) AS running_total,
       CAST(avg(total_amount) OVER (ORDER BY CAST(sold_at AS DATE), sale_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE) AS moving_avg_3
FROM cur
WINDOW w AS (ORDER BY CAST(sold_at AS DATE), sale_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY sale_date, sale_id
""")


def running_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per sale, the running revenue and the mean of this and the two previous sales.

    Sales are ordered by sale date then id across the whole table; see
    :func:`starkit.operators.ordered.with_running_stats` for how this avoids a
    single-task window.
    """
    cur = _with_dates(rb.current_sales(spark, root)).select("sale_id", "sale_date", "total_amount")
    order = [F.col("sale_date").asc(), F.col("sale_id").asc()]
    out = with_running_stats(cur, order, "total_amount", "running_total", "moving_avg_3")
    return out.select("sale_id", "sale_date", "total_amount", "running_total", "moving_avg_3").orderBy(*order)


WEEKLY_REVENUE_SQL = with_current("""
SELECT CAST(year(d) AS INT) AS year, CAST(quarter(d) AS INT) AS quarter, CAST(month(d) AS INT) AS month,
       CAST(week(d) AS INT) AS week_no, CAST(sum(total_amount) AS DECIMAL(22,2)) AS rev
FROM (SELECT CAST(sold_at AS DATE) AS d, total_amount FROM cur)
GROUP BY year, quarter, month, week_no ORDER BY year, month, week_no
""")


def weekly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per ISO week, split where a week spans two months."""
    per = _per_date(spark, root)
    return (
        per.groupBy(
            F.year("sale_date").alias("year"),
            F.quarter("sale_date").alias("quarter"),
            F.month("sale_date").alias("month"),
            dates.iso_week("sale_date").alias("week_no"),
        )
        .agg(F.sum("rev").cast("decimal(22,2)").alias("rev"))
        .orderBy("year", "month", "week_no")
    )


MONTHLY_REVENUE_SQL = with_current("""
SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, CAST(quarter(d) AS INT) AS quarter,
       CAST(count(*) AS BIGINT) AS n, CAST(sum(quantity) AS BIGINT) AS qty, CAST(sum(total_amount) AS DECIMAL(22,2)) AS rev
FROM (SELECT CAST(sold_at AS DATE) AS d, quantity, total_amount FROM cur)
GROUP BY year, month, quarter ORDER BY year, month
""")


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Sales count, quantity and revenue per calendar month, in month order."""
    per = _per_date(spark, root)
    return (
        per.groupBy(
            F.year("sale_date").alias("year"), F.month("sale_date").alias("month"), F.quarter("sale_date").alias("quarter")
        )
        .agg(*rb.merged_measures())
        .select("year", "month", "quarter", "n", "qty", "rev")
        .orderBy("year", "month")
    )


QUARTERLY_REVENUE_SQL = with_current("""
SELECT CAST(year(d) AS INT) AS year, CAST(quarter(d) AS INT) AS quarter,
       CAST(sum(quantity) AS BIGINT) AS qty, CAST(sum(total_amount) AS DECIMAL(22,2)) AS rev
FROM (SELECT CAST(sold_at AS DATE) AS d, quantity, total_amount FROM cur)
GROUP BY year, quarter ORDER BY year, quarter
""")


def quarterly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Quantity and revenue per calendar quarter."""
    per = _per_date(spark, root)
    return (
        per.groupBy(F.year("sale_date").alias("year"), F.quarter("sale_date").alias("quarter"))
        .agg(*rb.merged_measures())
        .select("year", "quarter", "qty", "rev")
        .orderBy("year", "quarter")
    )


WEEKEND_VS_WEEKDAY_SQL = with_current(f"""
SELECT dayofweek(CAST(sold_at AS DATE)) IN (0, 6) AS is_weekend, CAST(count(*) AS BIGINT) AS n,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS rev,
       {ratio('sum(total_amount)', 'count(total_amount)', 2, 16)} AS avg
FROM cur GROUP BY is_weekend ORDER BY is_weekend
""")


def weekend_vs_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Sales count, revenue and average sale on weekend days against weekdays."""
    per = _per_date(spark, root)
    return (
        per.groupBy(dates.is_weekend("sale_date").alias("is_weekend"))
        .agg(*rb.merged_measures())
        .select("is_weekend", "n", "rev", exact_ratio("rev", "n_amt", 2, 16).alias("avg"))
        .orderBy("is_weekend")
    )


# ---------------------------------------------------------------- status and lookups


STATUS_REVENUE_SQL = with_current("""
SELECT status, CAST(sum(total_amount) AS DECIMAL(22,2)) AS rev FROM cur
GROUP BY status ORDER BY rev DESC NULLS LAST, status
""")


def status_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per sale status, status text taken exactly."""
    return (
        rb.current_sales(spark, root)
        .groupBy("status")
        .agg(F.sum("total_amount").cast("decimal(22,2)").alias("rev"))
        .orderBy(*_rev_desc("status"))
    )


ORDERS_WITH_STATUS_SQL = with_current("""
SELECT sale_id, customer_id, product_id, status, total_amount FROM cur
WHERE status = 'PENDING' ORDER BY sale_id
""")


def orders_with_status(spark: SparkSession, root: str, status: str = "PENDING") -> DataFrame:
    """All current sales in one status, matched exactly."""
    return (
        rb.current_sales(spark, root)
        .where(F.col("status") == F.lit(status))
        .select("sale_id", "customer_id", "product_id", "status", "total_amount")
        .orderBy("sale_id")
    )


ORDERS_AFTER_SQL = with_current("""
SELECT s.sale_id, c.customer_name, s.sold_at, s.status, s.total_amount
FROM cur s JOIN cust c ON s.customer_id = c.customer_id
WHERE s.sold_at > TIMESTAMP '2026-06-15 00:00:00'
ORDER BY s.sale_id
""")


def orders_after(spark: SparkSession, root: str, after: str = "2026-06-15 00:00:00") -> DataFrame:
    """Current sales made strictly after an instant, with the customer's name."""
    cur = rb.current_sales(spark, root).where(F.col("sold_at") > dates.instant(after))
    names = rb.customers(spark, root, "customer_name")
    return (
        cur.join(names, "customer_id")
        .select("sale_id", "customer_name", "sold_at", "status", "total_amount")
        .orderBy("sale_id")
    )


SALES_WIDE_SQL = with_current("""
SELECT s.sale_id, CAST(s.sold_at AS DATE) AS sale_date, c.customer_name, c.city AS customer_city, c.membership,
       p.product_name, p.category, p.unit_price, b.branch_name, b.city AS branch_city, s.quantity, s.total_amount
FROM cur s JOIN cust c ON s.customer_id = c.customer_id
JOIN products p ON s.product_id = p.product_id JOIN branches b ON s.branch_id = b.branch_id
ORDER BY s.sale_id
""")


def sales_wide(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per sale with customer, product and branch attributes.

    Products and branches are small reference tables and join by broadcast.
    The customer join is a sort-merge join when the customer table is large;
    adaptive execution splits the walk-in account's oversized partition.
    """
    cur = _with_dates(rb.current_sales(spark, root))
    cust = rb.customers(spark, root, "customer_name", "city", "membership").withColumnRenamed("city", "customer_city")
    prod = rb.products(spark, root).select("product_id", "product_name", "category", "unit_price")
    br = rb.branches(spark, root).select("branch_id", "branch_name", F.col("city").alias("branch_city"))
    return (
        cur.select("sale_id", "sale_date", "customer_id", "product_id", "branch_id", "quantity", "total_amount")
        .join(cust, "customer_id")
        .join(prod, "product_id")
        .join(br, "branch_id")
        .select(
            "sale_id", "sale_date", "customer_name", "customer_city", "membership", "product_name", "category",
            "unit_price", "branch_name", "branch_city", "quantity", "total_amount",
        )
    )


CUSTOMER_RETENTION_COHORTS_SQL = with_current(f""",
m AS (SELECT customer_id, CAST(date_trunc('month', sold_at) AS DATE) AS month, sum(total_amount) AS revenue
      FROM cur WHERE customer_id IS NOT NULL GROUP BY ALL),
c AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM m),
n AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, datediff('month', cohort_month, month)::INT AS months_since, cohort_size::BIGINT AS cohort_size,
       count(*)::BIGINT AS customers, {ratio('count(*) * 100', 'cohort_size', 2, 5)} AS retention_pct,
       CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue
FROM c JOIN n USING (cohort_month) GROUP BY cohort_month, month, cohort_size ORDER BY cohort_month, months_since
""")


def customer_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first-purchase month buy again in later months, and what they spend.

    Sales become one row per customer and month before anything is joined.
    """
    sales = rb.current_sales(spark, root).where(F.col("customer_id").isNotNull())
    months = sales.groupBy("customer_id", F.trunc("sold_at", "month").alias("month")).agg(F.sum("total_amount").alias("revenue"))
    firsts = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = firsts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    bought = months.join(firsts, "customer_id").groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").cast("decimal(22,2)").alias("revenue")
    )
    return bought.join(sizes, "cohort_month").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        "customers",
        percent("customers", "cohort_size", 2, 5).alias("retention_pct"),
        "revenue",
    ).orderBy("cohort_month", "months_since")
