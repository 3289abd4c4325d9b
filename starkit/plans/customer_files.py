"""A customer dimension kept from landed CSV exports.

The first full export, split over many files, fills the dimension; update files
then overwrite it. A file with a bad record is refused whole and reported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.operators.keys import assign_keys
from starkit.operators.latest import latest_rows
from starkit.operators.mutate import update_from
from starkit.operators.tables import with_scalars
from starkit.session import run_folder, write_table, write_tables
from starkit.sources.delimited import CsvFormat, Field, RecordSpec, file_lines, parse_records
from starkit.sources.tables import read_table

ATTRIBUTES = ["customer_name", "city", "state", "membership", "segment"]
FORMAT = CsvFormat()
SPEC = RecordSpec((Field("customer_id"), *[Field(c) for c in ATTRIBUTES]))
INITIAL, UPDATES = "customers/initial", "customers/updates"


def parsed_customers(spark: SparkSession, root: str) -> DataFrame:
    """Every data record of every landed customer file as text fields, with its line and ``reject_reason``."""
    files = read_table(spark, root, "customer_files").select("file_name", "landed_at", "content")
    parsed = parse_records(file_lines(files, "content", FORMAT), SPEC, FORMAT)
    bad_id = ~F.coalesce(F.col("customer_id").rlike(r"^[0-9]{1,18}\z"), F.lit(False))
    return parsed.withColumn("reject_reason", F.coalesce("reject_reason", F.when(bad_id, F.lit("bad customer_id"))))


@dataclass
class CustomerRefresh:
    """The refreshed dimension, what the update changed, the files refused and the record counts."""

    dimension: DataFrame
    changes: DataFrame
    refused: DataFrame
    counts: DataFrame


def refresh_customers(spark: SparkSession, root: str, out: str | None = None) -> CustomerRefresh:
    """Load the initial files, overwrite them from the update files, and write all results.

    Within each kind of file, records apply by landing time, file name and line.
    """
    out = out or run_folder(spark, "customer_files")
    records = write_table(parsed_customers(spark, root).drop("line"), f"{out}/stg_records")
    refused = (
        records.where(F.col("reject_reason").isNotNull())
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("bad_records"), F.min_by("reject_reason", "line_no").alias("reason"))
    )
    refused = write_table(refused, f"{out}/refused_files")
    accepted = records.join(refused, "file_name", "left_anti").withColumn("customer_id", F.col("customer_id").try_cast("bigint"))
    order = [F.desc("landed_at"), F.desc("file_name"), F.desc("line_no")]
    last = lambda kind: latest_rows(accepted.where(F.col("file_name").startswith(kind)), ["customer_id"], order)

    start = assign_keys(last(INITIAL).select("customer_id", *ATTRIBUTES), ["customer_id"], "customer_key")
    start = write_table(start.withColumn("updates_applied", F.lit(0).cast("long")), f"{out}/dim_customer_v1")
    received = accepted.where(F.col("file_name").startswith(UPDATES)).groupBy("customer_id").agg(F.count(F.lit(1)).alias("updates_applied"))
    update = write_table(last(UPDATES).select("customer_id", *ATTRIBUTES).join(received, "customer_id"), f"{out}/stg_updates")
    new = F.struct(*[F.col(f"new.{c}") for c in ATTRIBUTES])
    old = F.struct(*[F.col(f"old.{c}") for c in ATTRIBUTES])
    changes = (
        start.alias("old")
        .join(update.alias("new"), "customer_id")
        .select("customer_id", old.alias("old"), new.alias("new"))
        .where(~F.col("old").eqNullSafe(F.col("new")))
    )
    counts = with_scalars(
        start.agg(F.count(F.lit(1)).alias("customers_loaded")),
        update.agg(F.coalesce(F.sum("updates_applied"), F.lit(0)).alias("update_records_received")),
    )
    assignments = {c: F.col(f"src_{c}") for c in [*ATTRIBUTES, "updates_applied"]}
    written = write_tables(
        {
            "changes": (changes, f"{out}/changed_customers"),
            "counts": (counts, f"{out}/record_counts"),
            "dimension": (update_from(start, update, ["customer_id"], assignments), f"{out}/dim_customer_v2"),
        }
    )
    return CustomerRefresh(written["dimension"], written["changes"], refused, written["counts"])


def customer_file_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The customer dimension after all landed files, with generated keys and the updates each customer got."""
    refreshed = refresh_customers(spark, root).dimension
    return refreshed.select("customer_key", "customer_id", *ATTRIBUTES, "updates_applied").orderBy("customer_id")


# What senders read, for each reason a record is rejected for.
REASONS = {"wrong field count": "field count", "bad customer_id": "customer_id", "malformed quoting": "quoting"}


def customer_file_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Each refused customer file with its number of bad records, the first bad line and why it is bad."""
    records = parsed_customers(spark, root).select("file_name", "landed_at", "line_no", "line", "reject_reason")
    reason = F.coalesce(*[F.when(F.col("reject_reason") == k, F.lit(v)) for k, v in REASONS.items()])
    bad = F.col("reject_reason").isNotNull()
    first = F.min_by(F.when(bad, F.struct("line_no", "line", reason.alias("reason"))), F.when(bad, F.col("line_no")))
    files = records.groupBy("file_name", "landed_at").agg(
        F.count("*").alias("records"), F.count_if(bad).alias("bad_records"), first.alias("first")
    )
    return files.where("bad_records > 0").select(
        "file_name",
        "landed_at",
        "records",
        "bad_records",
        F.col("first.line_no").cast("bigint").alias("line_no"),
        F.col("first.line").alias("line_text"),
        F.col("first.reason").alias("reason"),
    ).orderBy("file_name")
