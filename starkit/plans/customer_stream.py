"""The customer history kept from a stream of updates that may arrive late.

What is stored are openings: a customer's attributes from one day on. A late opening
takes its place among those already there, and so splits the version it falls into. When
a version ends follows from the next opening, so nothing stored ever has to be changed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.functions.dates import OPEN_END
from starkit.operators.ordered import segmented_window
from starkit.plans import retail_base as rb
from starkit.session import path_exists
from starkit.sources.tables import read_table
from starkit.streaming.merge_stream import compact_when_grown, read_upsert_table, run_merge_stream, stream_of_table

#: The day from which customers of the master have their attributes.
FIRST_DAY = dt.date(2025, 1, 1)

COLUMNS = ["customer_key", *rb.CUSTOMER_COLUMNS, "effective_date", "update_id"]

CUSTOMER_HISTORY_STREAM_SQL = """
WITH o AS (
  SELECT customer_id, customer_name, city, state, membership, segment, DATE '2025-01-01' AS effective_date, NULL AS update_id
  FROM (SELECT DISTINCT customer_id, customer_name, city, state, membership, segment FROM customer_master)
  UNION ALL
  SELECT DISTINCT customer_id, customer_name, city, state, membership, segment, effective_date, update_id
  FROM customer_updates WHERE customer_id IS NOT NULL),
k AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY customer_id, effective_date ORDER BY update_id DESC NULLS LAST) = 1)
SELECT customer_id * 1048576 + (effective_date - DATE '1970-01-01') + 524288 AS customer_key, customer_id, customer_name, city,
       state, membership, segment, effective_date, coalesce((lead(effective_date) OVER w - 1)::DATE, DATE '9999-12-31') AS expiry_date,
       lead(effective_date) OVER w IS NULL AS is_current
FROM k WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date)
"""


def _openings(rows: DataFrame) -> DataFrame:
    """Rows with the key of the version they open.

    The key is made up of customer and day: unique, and the same however the stream is
    cut into runs. 2^20 days reach from the year 534 to 3405.
    """
    key = F.col("customer_id") * F.lit(1 << 20) + F.unix_date("effective_date") + F.lit(1 << 19)
    return rows.where("customer_id is not null").withColumn("customer_key", key).select(*COLUMNS)


def keep_customer_history(spark: SparkSession, root: str, out: str | None = None) -> str:
    """Take in all new updates and return the folder of the stored openings.

    The first run also stores the customers of the master, below any update. A later run
    reads only files of updates that arrived since; without any, it writes nothing.
    """
    source, out = stream_of_table(spark, root, "customer_updates", "customer_stream", out)
    table = f"{out}/table"
    if not path_exists(spark, f"{out}/master_loaded"):
        # Should a run stop before the record below, the next one's copy of these rows collapses with the first.
        master = rb.customers(spark, root).withColumn("effective_date", F.lit(FIRST_DAY)).withColumn("update_id", F.lit(-(1 << 62)))
        _openings(master).write.parquet(f"{table}/log/batch=-1/attempt={uuid.uuid4().hex}")
        spark.range(1).write.parquet(f"{out}/master_loaded")
    schema = read_table(spark, root, "customer_updates").schema
    run_merge_stream(spark, source, schema, table, f"{out}/checkpoint", "customer_key", "update_id", COLUMNS, prepare=_openings)
    compact_when_grown(spark, table, "customer_key", "update_id")
    return table


def customer_versions(spark: SparkSession, table: str) -> DataFrame:
    """The customer dimension from its stored openings: each version lasts until the day before the next."""
    openings = read_upsert_table(spark, table, "customer_key", "update_id")
    versions = segmented_window(openings, "customer_id", "effective_date", lead={"next_date": "effective_date"})
    return versions.select(
        "customer_key",
        *rb.CUSTOMER_COLUMNS,
        "effective_date",
        F.coalesce(F.date_sub("next_date", 1), F.lit(OPEN_END)).alias("expiry_date"),
        F.col("next_date").isNull().alias("is_current"),
    )


def customer_history_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every customer version, from the master and a stream of updates in any order."""
    return customer_versions(spark, keep_customer_history(spark, root, out)).orderBy("customer_id", "effective_date")
