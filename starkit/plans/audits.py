"""Load checks over the raw warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkit.operators import quality as q
from starkit.plans import retail_base as rb
from starkit.plans.sales_loads import orphan_rows
from starkit.plans.sqltext import with_current
from starkit.session import run_folder, write_table
from starkit.sources.tables import read_table

RAW_TABLES = [
    "customer_master",
    "customer_updates",
    "products",
    "branches",
    "sales_batches",
    "patients",
    "doctors",
    "hospitals",
    "departments",
    "treatments",
    "admissions",
    "billing_files",
]
# Natural key of each raw table: its first column.
NATURAL_KEYS = {
    "customer_master": "customer_id",
    "customer_updates": "update_id",
    "products": "product_id",
    "branches": "branch_id",
    "sales_batches": "sale_id",
    "patients": "patient_id",
    "doctors": "doctor_id",
    "hospitals": "hospital_id",
    "departments": "department_id",
    "treatments": "treatment_id",
    "admissions": "admission_id",
}

AUDIT_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count FROM {t}" for t in RAW_TABLES
)


def audit_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row count per raw table, as a load check."""
    return q.row_counts({t: read_table(spark, root, t) for t in RAW_TABLES})


AUDIT_DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(k AS VARCHAR) AS key_value, count(*)::BIGINT AS occurrences,
       count(DISTINCT r)::BIGINT AS distinct_rows
FROM (SELECT {k} AS k, {t} AS r FROM {t}) GROUP BY k HAVING count(*) > 1"""
    for t, k in NATURAL_KEYS.items()
)


def audit_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Natural key values held by more than one row of a raw table."""
    out = None
    for t, k in NATURAL_KEYS.items():
        one = q.duplicate_keys(read_table(spark, root, t), k, t)
        out = one if out is None else out.unionByName(one)
    return out


AUDIT_ORPHANS_SQL = with_current("""
SELECT sale_id, 'customer' AS missing, customer_id AS missing_id FROM cur
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customer_master)
UNION ALL
SELECT sale_id, 'product', product_id FROM cur
WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products)
""")


def audit_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Current sales whose customer or product is NULL or missing, one row per missing parent."""
    cur = rb.current_sales(spark, root).select("sale_id", "customer_id", "product_id")
    cur = write_table(cur, f"{run_folder(spark, 'audit_orphans')}/current_sales")  # read once for each check below
    customers = read_table(spark, root, "customer_master").select("customer_id").distinct()
    products = read_table(spark, root, "products").select("product_id")
    return orphan_rows(cur, customers, products)


RETAIL_RULES = [
    q.Rule("customer_master", "primary_key", "customer_id"),
    q.Rule("products", "primary_key", "product_id"),
    q.Rule("branches", "primary_key", "branch_id"),
    q.Rule("customer_master", "not_null", "customer_name"),
    q.Rule("customer_master", "not_null", "city"),
    q.Rule("products", "not_null", "unit_price"),
    q.Rule("branches", "not_null", "manager_name"),
    q.Rule("sales_batches", "foreign_key", "customer_id", "customer_master", "customer_id"),
    q.Rule("sales_batches", "foreign_key", "product_id", "products", "product_id"),
    q.Rule("sales_batches", "foreign_key", "branch_id", "branches", "branch_id"),
    q.Rule("customer_master", "length", "customer_name", max_length=50),
    q.Rule("products", "length", "product_name", max_length=100),
]

AUDIT_CONSTRAINTS_SQL = """
SELECT 'customer_master' AS table_name, 'primary_key' AS rule_name, 'customer_id' AS column_name, CAST(NULL AS VARCHAR) AS parent,
       (count(*) - count(DISTINCT customer_id))::BIGINT AS violations FROM customer_master
UNION ALL SELECT 'products', 'primary_key', 'product_id', NULL, (count(*) - count(DISTINCT product_id))::BIGINT FROM products
UNION ALL SELECT 'branches', 'primary_key', 'branch_id', NULL, (count(*) - count(DISTINCT branch_id))::BIGINT FROM branches
UNION ALL SELECT 'customer_master', 'not_null', 'customer_name', NULL, count(*) FILTER (WHERE customer_name IS NULL)::BIGINT FROM customer_master
UNION ALL SELECT 'customer_master', 'not_null', 'city', NULL, count(*) FILTER (WHERE city IS NULL)::BIGINT FROM customer_master
UNION ALL SELECT 'products', 'not_null', 'unit_price', NULL, count(*) FILTER (WHERE unit_price IS NULL)::BIGINT FROM products
UNION ALL SELECT 'branches', 'not_null', 'manager_name', NULL, count(*) FILTER (WHERE manager_name IS NULL)::BIGINT FROM branches
UNION ALL SELECT 'sales_batches', 'foreign_key', 'customer_id', 'customer_master',
       count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_master))::BIGINT FROM sales_batches
UNION ALL SELECT 'sales_batches', 'foreign_key', 'product_id', 'products',
       count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products))::BIGINT FROM sales_batches
UNION ALL SELECT 'sales_batches', 'foreign_key', 'branch_id', 'branches',
       count(*) FILTER (WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branches))::BIGINT FROM sales_batches
UNION ALL SELECT 'customer_master', 'length', 'customer_name', NULL, count(*) FILTER (WHERE length(customer_name) > 50)::BIGINT FROM customer_master
UNION ALL SELECT 'products', 'length', 'product_name', NULL, count(*) FILTER (WHERE length(product_name) > 100)::BIGINT FROM products
"""


def audit_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violations of declared key, not-null, foreign-key and length rules on the retail tables."""
    tables = {t: read_table(spark, root, t) for t in ["customer_master", "products", "branches", "sales_batches"]}
    return q.check_constraints(tables, RETAIL_RULES)
