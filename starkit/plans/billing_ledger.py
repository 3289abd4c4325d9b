"""Landed billing files loaded one after another, each once, with a ledger of what they brought.

One log holds everything a load makes of its files: new records, repeated ones, bad ones
and the files themselves. The billing table, the rejects and the ledger are views of it,
so they can't disagree, wherever a load stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.operators.batch_log import BatchLog
from starkit.operators.latest import latest_rows
from starkit.operators.ordered import with_running_stats
from starkit.plans.billing import BILLING_FORMAT, BILLING_SPEC
from starkit.session import run_folder, write_table
from starkit.sources.delimited import file_lines, parse_records
from starkit.sources.tables import read_table

FIELDS = BILLING_SPEC.names
LOAD = ", ".join(
    ["load_no long", "file_name string", "landed_at timestamp_ntz", "kind string", "line_no int"]
    + [f"{f.name} {f.type}" for f in BILLING_SPEC.columns]
    + ["line string", "reject_reason string"]
)
FILE, NEW, REPEATED, BAD = "file", "new", "repeated", "bad"


def billing_loads(spark: SparkSession, out: str) -> BatchLog:
    return BatchLog(spark, f"{out}/loads", LOAD, "load_no")


def load_new_files(spark: SparkSession, files: DataFrame, out: str) -> BatchLog:
    """Load every file of ``files`` that wasn't loaded before, in order of landing time and name.

    A good record that equals an earlier one in all fields, from whatever file, is repeated.
    """
    log = billing_loads(spark, out)
    files = files.join(log.read().where(F.col("kind") == FILE).select("file_name"), "file_name", "left_anti")
    files = files.select("file_name", "landed_at", "content")
    if files.isEmpty():
        return log
    parsed = parse_records(file_lines(files, "content", BILLING_FORMAT), BILLING_SPEC, BILLING_FORMAT)
    good = F.col("reject_reason").isNull()
    parsed = write_table(parsed.withColumn("line", F.when(~good, F.col("line"))), run_folder(spark, "billing_records"))
    place = ["landed_at", "file_name", "line_no"]
    first = latest_rows(parsed.where(good), FIELDS, [F.asc(c) for c in place])
    stored = log.read().where(F.col("kind") == NEW)
    same = [F.col(f"first.{c}").eqNullSafe(F.col(f"stored.{c}")) for c in FIELDS]
    new = first.alias("first").join(stored.alias("stored"), same, "left_anti").select("file_name", "line_no", F.lit(NEW).alias("kind"))
    kind = F.when(~good, F.lit(BAD)).otherwise(F.coalesce("kind", F.lit(REPEATED)))
    records = parsed.join(new, ["file_name", "line_no"], "left").withColumn("kind", kind)
    rows = records.unionByName(files.drop("content").withColumn("kind", F.lit(FILE)), allowMissingColumns=True)
    load_no = (log.mark() or 0) + 1
    log.append(rows.withColumn("load_no", F.lit(load_no).cast("long")), load_no)
    return log


def ledger(log: BatchLog) -> DataFrame:
    """One row per loaded file: its records by kind, what the new ones are worth, and new records so far."""
    count = lambda kind: F.count_if(F.col("kind") == kind).alias(f"{kind}_records")
    amount = F.sum(F.when(F.col("kind") == NEW, F.col("treatment_amount")))
    files = log.read().groupBy("load_no", "file_name", "landed_at").agg(
        F.count_if(F.col("kind") != FILE).alias("records"), count(BAD), count(REPEATED), count(NEW),
        F.coalesce(amount, F.lit(0)).cast("decimal(22,2)").alias("treatment_amount"),
    )
    order = [F.asc(c) for c in ("load_no", "landed_at", "file_name")]
    return with_running_stats(files, order, "new_records", "loaded_so_far", "mean").drop("mean", "load_no")


def billing_load_ledger(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What each landed billing file brought, and how many records were loaded up to it."""
    log = load_new_files(spark, read_table(spark, root, "billing_files"), out or run_folder(spark, "billing_loads"))
    return ledger(log).orderBy("landed_at", "file_name")
