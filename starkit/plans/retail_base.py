"""Shared inputs of the retail jobs: current sales and clean dimensions.

``sales_batches`` is a load history: a sale may be delivered twice in one
batch and re-sent with corrections in later batches. The current state of a
sale is its row from the greatest ``batch_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.operators.latest import latest_by
from starkit.sources.tables import read_table


def sales_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sales_batches")


def current_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per sale_id, the row of its greatest batch_id."""
    return latest_by(sales_history(spark, root), "sale_id", "batch_id")


CUSTOMER_COLUMNS = ["customer_id", "customer_name", "city", "state", "membership", "segment"]


def customers(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """customer_master without verbatim repeats: one row per customer_id.

    Rows that share a customer_id are verbatim copies, so the columns a job
    reads are selected first and the distinct runs on those alone: contact
    fields nobody reads never reach the shuffle.
    """
    cols = list(columns) or CUSTOMER_COLUMNS
    if "customer_id" not in cols:
        cols = ["customer_id", *cols]
    return read_table(spark, root, "customer_master").select(*cols).distinct()


def products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "products")


def branches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "branches")


# Measures over current sale rows; re-aggregated after a join they give the
# same values, so facts are summed per key before meeting a dimension.
def sale_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum("quantity").alias("qty"),
        F.sum("total_amount").alias("rev"),
        F.count("total_amount").alias("n_amt"),
    ]


def merged_measures() -> list[Column]:
    return [
        F.sum("n").alias("n"),
        F.sum("qty").alias("qty"),
        F.sum("rev").cast("decimal(22,2)").alias("rev"),
        F.sum("n_amt").alias("n_amt"),
    ]


def per_key(cur: DataFrame, key: str | list[str]) -> DataFrame:
    """Measures per foreign key value of the current sales (partial then final hash aggregate)."""
    keys = [key] if isinstance(key, str) else key
    return cur.groupBy(*keys).agg(*sale_measures())
