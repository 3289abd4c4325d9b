"""Retail star and normalized (snowflake) builds.

The star keeps four flat dimensions (customer, product, branch, calendar)
beside a sales fact that holds the current state of every sale. The
normalized build splits the flat dimensions into keyed hierarchy levels:
region > state > city, category > brand and year > quarter > month, each
member identified by its whole path, so a brand selling in two categories is
two members and a month belongs to one quarter of one year.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.functions import dates
from starkit.operators.calendar import calendar_between, date_span
from starkit.operators.keys import assign_keys
from starkit.operators.quality import Rule, check_constraints, row_counts
from starkit.plans import retail_base as rb
from starkit.session import run_folder, write_table, write_tables

# ---------------------------------------------------------------- retail star


@dataclass
class RetailStar:
    customers: DataFrame
    products: DataFrame
    branches: DataFrame
    calendar: DataFrame
    fact: DataFrame
    row_counts: DataFrame


def build_retail_star(spark: SparkSession, root: str, out: str | None = None) -> RetailStar:
    """Write the four dimensions and the sales fact; count the rows of each.

    The calendar spans the first to the last sale date (one row per day, so
    its size is bounded by the date range) and is derived from a one-row
    min/max aggregate of the fact, never from collected data.
    """
    out = out or run_folder(spark, "retail_star")
    cur = rb.current_sales(spark, root)
    days = date_span(spark, cur.select(dates.sale_date("sold_at").alias("d")), "d")
    written = write_tables(
        {
            "fact": (
                cur.select(
                    "sale_id",
                    "customer_id",
                    "product_id",
                    "branch_id",
                    dates.date_key(dates.sale_date("sold_at")).alias("date_id"),
                    "quantity",
                    F.col("total_amount").cast("decimal(15,2)").alias("total_amount"),
                ),
                f"{out}/fact_sales",
            ),
            "customers": (
                rb.customers(spark, root, "customer_name", "city", "state", "membership"),
                f"{out}/dim_customer",
            ),
            "products": (rb.products(spark, root), f"{out}/dim_product"),
            "branches": (rb.branches(spark, root), f"{out}/dim_branch"),
            "calendar": (
                calendar_between(days).select(
                    F.col("date_key").alias("date_id"),
                    F.col("full_date").alias("date"),
                    "day",
                    "day_name",
                    "week_no",
                    "month",
                    "quarter",
                    "year",
                    "is_weekend",
                ),
                f"{out}/dim_date",
            ),
        }
    )
    fact, customers, products = written["fact"], written["customers"], written["products"]
    branches, calendar = written["branches"], written["calendar"]
    counts = row_counts(
        {
            "dim_customer": customers,
            "dim_product": products,
            "dim_branch": branches,
            "dim_date": calendar,
            "fact_sales": fact,
        }
    )
    return RetailStar(customers, products, branches, calendar, fact, write_table(counts, f"{out}/row_counts"))


RETAIL_STAR_BUILD_SQL = """
SELECT sale_id, customer_id, product_id, branch_id, CAST(strftime(CAST(sold_at AS DATE), '%Y%m%d') AS INT) AS date_id,
       quantity, CAST(total_amount AS DECIMAL(15,2)) AS total_amount
FROM (SELECT DISTINCT * FROM sales_batches)
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY batch_id DESC) = 1
ORDER BY sale_id
"""


def retail_star_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the retail sales star; return its fact."""
    return build_retail_star(spark, root).fact.orderBy("sale_id")


# ---------------------------------------------------------------- normalized build

SEP = " > "


def _path(*parts: Column) -> Column:
    """Names from the top joined by ' > ' (NULL if any name is NULL)."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        pieces.extend([p] if i == 0 else [F.lit(SEP), p])
    return F.concat(*pieces)


@dataclass
class NormalizedStar:
    levels: dict[str, DataFrame]
    customers: DataFrame
    products: DataFrame
    branches: DataFrame
    days: DataFrame
    fact: DataFrame
    audit: DataFrame
    members: DataFrame


def build_normalized_star(spark: SparkSession, root: str, out: str | None = None) -> NormalizedStar:
    """Write one keyed table per hierarchy level, the leaf-keyed dimensions and the fact."""
    out = out or run_folder(spark, "normalized_star")
    br = rb.branches(spark, root)
    pr = rb.products(spark, root)
    sold = rb.sales_history(spark, root).select(dates.sale_date("sold_at").alias("d")).distinct()

    people = rb.customers(spark, root, "customer_name", "state", "city", "membership")
    # Customers bring cities without a branch; their region is the one branches give to the state.
    regions = br.groupBy("state").agg(F.min("region").alias("region"))
    homes = people.select("state", "city").distinct().join(regions, "state", "left").fillna("Unknown", ["region"])
    geo = (
        br.select("region", "state", "city")
        .unionByName(homes)
        .where(F.col("region").isNotNull() & F.col("state").isNotNull() & F.col("city").isNotNull())
        .distinct()
    )
    cat = pr.select("category", "brand").where(F.col("category").isNotNull() & F.col("brand").isNotNull())
    cal = sold.where(F.col("d").isNotNull()).select(
        F.format_string("%04d", F.year("d")).alias("year"),
        F.concat(F.lit("Q"), F.quarter("d")).alias("quarter"),
        dates.month_name("d").alias("month"),
        F.month("d").alias("month_no"),
    ).distinct()

    levels: dict[str, DataFrame] = {}

    def level(name: str, frame: DataFrame, parts: list[str], parent: str | None) -> DataFrame:
        cols = [F.col(p) for p in parts]
        members = frame.select(
            _path(*cols).alias("path"),
            F.col(parts[-1]).alias(f"{name}_name"),
            (_path(*cols[:-1]) if parent else F.lit(None).cast("string")).alias("_parent_path"),
        ).distinct()
        keyed = assign_keys(members, ["path"], f"{name}_id")
        if parent:
            up = levels[parent].select(F.col("path").alias("_parent_path"), f"{parent}_id")
            keyed = keyed.join(up, "_parent_path", "left")
        return keyed.drop("_parent_path")

    # The three hierarchies are independent: each depth is written in one concurrent batch.
    depths = [
        [("region", geo, ["region"], None), ("category", cat, ["category"], None), ("year", cal, ["year"], None)],
        [
            ("state", geo, ["region", "state"], "region"),
            ("brand", cat, ["category", "brand"], "category"),
            ("quarter", cal, ["year", "quarter"], "year"),
        ],
        [("city", geo, ["region", "state", "city"], "state"), ("month", cal, ["year", "quarter", "month"], "quarter")],
    ]
    for depth in depths:
        levels.update(
            write_tables({name: (level(name, frame, parts, parent), f"{out}/dim_{name}") for name, frame, parts, parent in depth})
        )
    levels = {n: levels[n] for n in ["region", "state", "city", "category", "brand", "year", "quarter", "month"]}

    city_keys = levels["city"].select(F.col("path").alias("_city_path"), "city_id")
    brand_keys = levels["brand"].select(F.col("path").alias("_brand_path"), "brand_id")
    home_keys = (
        homes.withColumn("_city_path", _path(F.col("region"), F.col("state"), F.col("city")))
        .join(city_keys, "_city_path")
        .select("state", "city", "city_id")
    )
    month_path = _path(F.format_string("%04d", F.year("d")), F.concat(F.lit("Q"), F.quarter("d")), dates.month_name("d"))
    cur = rb.current_sales(spark, root)
    leaf = write_tables(
        {
            "branches": (
                br.withColumn("_city_path", _path(F.col("region"), F.col("state"), F.col("city")))
                .join(city_keys, "_city_path", "left")
                .select("branch_id", "branch_name", "city_id", "manager_name"),
                f"{out}/dim_branch",
            ),
            "products": (
                pr.withColumn("_brand_path", _path(F.col("category"), F.col("brand")))
                .join(brand_keys, "_brand_path", "left")
                .select("product_id", "product_name", "brand_id", F.col("unit_price").alias("price")),
                f"{out}/dim_product",
            ),
            "customers": (
                people.join(home_keys, ["state", "city"], "left")
                .select("customer_id", "customer_name", "city_id", "membership"),
                f"{out}/dim_customer",
            ),
            "days": (
                sold.where(F.col("d").isNotNull())
                .withColumn("path", month_path)
                .join(levels["month"].select("path", "month_id"), "path")
                .select(dates.date_key("d").alias("date_id"), F.col("d").alias("date"), "month_id"),
                f"{out}/dim_date",
            ),
            "fact": (
                cur.select(
                    "sale_id", "customer_id", "product_id", "branch_id",
                    dates.date_key(dates.sale_date("sold_at")).alias("date_id"), "quantity", "total_amount",
                ),
                f"{out}/fact_sales",
            ),
        }
    )
    branches, products, customers, fact = leaf["branches"], leaf["products"], leaf["customers"], leaf["fact"]
    rules = [Rule(f"dim_{n}", "primary_key", f"{n}_id") for n in levels] + [
        Rule(f"dim_{n}", "not_null", f"{n}_name") for n in levels
    ] + [
        Rule("dim_state", "not_null", "region_id"),
        Rule("dim_city", "not_null", "state_id"),
        Rule("dim_brand", "not_null", "category_id"),
        Rule("dim_quarter", "not_null", "year_id"),
        Rule("dim_month", "not_null", "quarter_id"),
        Rule("dim_branch", "not_null", "city_id"),
        Rule("dim_product", "not_null", "brand_id"),
        Rule("dim_date", "primary_key", "date_id"),
        Rule("dim_date", "not_null", "month_id"),
        Rule("fact_sales", "primary_key", "sale_id"),
    ]
    tables = {f"dim_{n}": df for n, df in levels.items()}
    tables.update({"dim_branch": branches, "dim_product": products, "dim_customer": customers, "fact_sales": fact})
    tables["dim_date"] = leaf["days"]
    audit = write_table(check_constraints(tables, rules), f"{out}/constraint_audit")
    members = None
    for n, df in levels.items():
        one = df.select(F.lit(n).alias("level"), "path")
        members = one if members is None else members.unionByName(one)
    return NormalizedStar(levels, customers, products, branches, leaf["days"], fact, audit, members)


NORMALIZED_STAR_BUILD_SQL = """
WITH r AS (SELECT state, min(region) AS region FROM branches GROUP BY state),
g AS (SELECT region, state, city FROM branches WHERE region IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL
      UNION SELECT coalesce(region, 'Unknown'), c.state, city FROM customer_master c LEFT JOIN r USING (state)
      WHERE c.state IS NOT NULL AND city IS NOT NULL),
c AS (SELECT DISTINCT category, brand FROM products WHERE category IS NOT NULL AND brand IS NOT NULL),
d AS (SELECT DISTINCT CAST(sold_at AS DATE) AS d FROM sales_batches WHERE sold_at IS NOT NULL),
t AS (SELECT DISTINCT strftime(d, '%Y') AS y, 'Q' || quarter(d) AS q, strftime(d, '%b') AS m FROM d)
SELECT DISTINCT 'region' AS level, region AS path FROM g
UNION ALL SELECT DISTINCT 'state', region || ' > ' || state FROM g
UNION ALL SELECT DISTINCT 'city', region || ' > ' || state || ' > ' || city FROM g
UNION ALL SELECT DISTINCT 'category', category FROM c
UNION ALL SELECT DISTINCT 'brand', category || ' > ' || brand FROM c
UNION ALL SELECT DISTINCT 'year', y FROM t
UNION ALL SELECT DISTINCT 'quarter', y || ' > ' || q FROM t
UNION ALL SELECT DISTINCT 'month', y || ' > ' || q || ' > ' || m FROM t
"""


def normalized_star_build(spark: SparkSession, root: str) -> DataFrame:
    """Split flat dimensions into normalized hierarchy levels; return (level, path) members."""
    return build_normalized_star(spark, root).members


# ---------------------------------------------------------------- drill-down report

HIERARCHY_SALES_REPORT_SQL = """
WITH cur AS (SELECT * FROM (SELECT DISTINCT * FROM sales_batches)
             QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY batch_id DESC) = 1),
p AS (
  SELECT quantity, total_amount, ['region', 'state', 'city', 'branch'] AS levels,
         [region, state, city, CAST(branch_id AS VARCHAR)] AS names FROM cur JOIN branches USING (branch_id)
  UNION ALL SELECT quantity, total_amount, ['category', 'brand', 'product'], [category, brand, CAST(product_id AS VARCHAR)]
  FROM cur JOIN products USING (product_id)
  UNION ALL SELECT quantity, total_amount, ['year', 'quarter', 'month', 'date'],
         [strftime(sold_at, '%Y'), 'Q' || quarter(sold_at), strftime(sold_at, '%b'), strftime(sold_at, '%Y-%m-%d')] FROM cur),
d AS (SELECT *, unnest(range(1, len(levels) + 1)) AS depth FROM p)
SELECT levels[depth] AS level, array_to_string(names[1:depth], ' > ') AS path,
       CASE WHEN depth > 1 THEN array_to_string(names[1:depth - 1], ' > ') END AS parent_path,
       count(*)::BIGINT AS sales, sum(quantity)::BIGINT AS quantity, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
FROM d GROUP BY ALL ORDER BY level, path
"""


def hierarchy_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Sales per member of every hierarchy level, from region to branch, category to product and year to date.

    Sales are summed per branch, product and date first; each step up joins the
    sums to the next level's table and adds them, so no level reads the fact again.
    """
    star = build_normalized_star(spark, root)
    measures = [F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("quantity"), F.sum("total_amount").alias("revenue")]
    sums = [F.sum(c).alias(c) for c in ("sales", "quantity", "revenue")]
    leaves = [
        ("branch", star.branches, "branch_id", F.col("branch_id").cast("string"), ["city", "state", "region"]),
        ("product", star.products, "product_id", F.col("product_id").cast("string"), ["brand", "category"]),
        ("date", star.days, "date_id", F.date_format("date", "yyyy-MM-dd"), ["month", "quarter", "year"]),
    ]
    out = None
    for leaf, table, key, name, above in leaves:
        rows = star.fact.groupBy(key).agg(*measures).join(table, key)
        up = star.levels[above[0]].select(f"{above[0]}_id", F.col("path").alias("parent_path"))
        rows = rows.join(up, f"{above[0]}_id").withColumn("path", _path(F.col("parent_path"), name))
        steps = [(leaf, rows)]
        for level, parent in zip(above, [*above[1:], None]):
            rows = rows.groupBy(f"{level}_id").agg(*sums).join(star.levels[level], f"{level}_id")
            if parent:
                up = star.levels[parent].select(f"{parent}_id", F.col("path").alias("parent_path"))
                rows = rows.join(up, f"{parent}_id")
            else:
                rows = rows.withColumn("parent_path", F.lit(None).cast("string"))
            steps.append((level, rows))
        for level, rows_ in steps:
            part = rows_.select(
                F.lit(level).alias("level"), "path", "parent_path", "sales", F.col("quantity").cast("bigint").alias("quantity"),
                F.col("revenue").cast("decimal(22,2)").alias("revenue"),
            )
            out = part if out is None else out.unionByName(part)
    return out.orderBy("level", "path")
