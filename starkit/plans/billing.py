"""Billing files: inventory, lenient and strict loads, and the billing fact.

Billing exports land as rows of ``billing_files`` (file name, landing time,
whole CSV text). A lenient load keeps every good record and sets bad ones
aside with a reason; a strict load treats each file as one all-or-nothing
load. The billing fact keeps good records whose ids all exist and whose date
lies in the 90-day calendar, with net amount = treatment amount - discount.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.functions import dates
from starkit.functions.money import exact_ratio
from starkit.operators.keys import assign_keys
from starkit.plans.healthcare import CALENDAR_END, CALENDAR_START, SMALL_DIMENSIONS, admission_fact, staged
from starkit.session import run_folder, write_table, write_tables
from starkit.sources.delimited import CsvFormat, Field, RecordSpec, file_lines, parse_records
from starkit.sources.tables import read_table

BILLING_FORMAT = CsvFormat(sep=",", header=True, quote='"', null_if=("NULL", "null", ""))
BILLING_SPEC = RecordSpec(
    (
        Field("billing_id"),
        Field("patient_id"),
        Field("doctor_id"),
        Field("hospital_id"),
        Field("department_id"),
        Field("treatment_id"),
        Field("billing_date", "date"),
        Field("quantity", "bigint"),
        Field("treatment_amount", "decimal(12,2)"),
        Field("discount", "decimal(12,2)"),
    )
)
OUTPUT = ["file_name", *BILLING_SPEC.names]


LANDING_INVENTORY_SQL = """
SELECT file_name, octet_length(encode(content))::BIGINT AS size_bytes, md5(content) AS md5, landed_at
FROM billing_files ORDER BY file_name
"""


def landing_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Landed billing files with size in UTF-8 bytes, MD5 checksum and landing time."""
    files = read_table(spark, root, "billing_files")
    return files.select(
        "file_name",
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        F.md5(F.encode("content", "UTF-8")).alias("md5"),
        "landed_at",
    ).orderBy("file_name")


def parsed_billing(spark: SparkSession, root: str) -> DataFrame:
    """Every data line of every landed file, typed, with ``reject_reason``."""
    files = read_table(spark, root, "billing_files").select("file_name", "content")
    return parse_records(file_lines(files, "content", BILLING_FORMAT), BILLING_SPEC, BILLING_FORMAT)


@dataclass
class BillingLoad:
    good: DataFrame
    rejected: DataFrame
    line_count: DataFrame


def load_billing(spark: SparkSession, root: str, out: str | None = None) -> BillingLoad:
    """Lenient load: write the staged billing records and the rejects beside them."""
    out = out or run_folder(spark, "billing_load")
    parsed = write_table(parsed_billing(spark, root), f"{out}/billing_parsed")
    good = write_table(parsed.where(F.col("reject_reason").isNull()).select(*OUTPUT, "line_no"), f"{out}/stg_billing")
    rejected = write_table(
        parsed.where(F.col("reject_reason").isNotNull()).select("file_name", "line_no", "line", "reject_reason"),
        f"{out}/billing_rejects",
    )
    counts = parsed.agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("reject_reason").isNull()).alias("good"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("bad"),
    )
    counts = write_table(counts, f"{out}/line_counts")
    lines = counts.first()
    if lines["good"] != good.count() or lines["bad"] != rejected.count():
        raise RuntimeError(f"written records don't add up to the data lines: {lines}")
    return BillingLoad(good, rejected, counts)


def billing_csv_load(spark: SparkSession, root: str) -> DataFrame:
    """Parse every landed billing file into typed records; bad records are set aside."""
    return load_billing(spark, root).good.select(*OUTPUT)


@dataclass
class StrictLoad:
    loaded: DataFrame
    refused: DataFrame


def load_billing_strict(spark: SparkSession, root: str, out: str | None = None) -> StrictLoad:
    """All-or-nothing per file: a file with any bad record loads nothing.

    The per-file outcome is an aggregate (one row per file, partial counts
    map-side) joined back to the parsed records, so a file with a large share
    of all records is never windowed in one task. Refused files are reported
    with their first reason.
    """
    out = out or run_folder(spark, "billing_strict")
    parsed = write_table(parsed_billing(spark, root), f"{out}/billing_parsed")
    per_file = parsed.groupBy("file_name").agg(F.count_if(F.col("reject_reason").isNotNull()).alias("_bad_lines"))
    clean = per_file.where(F.col("_bad_lines") == 0).select("file_name")
    loaded = write_table(parsed.join(clean, "file_name", "left_semi").select(*OUTPUT), f"{out}/stg_billing")
    refused = (
        parsed.where(F.col("reject_reason").isNotNull())
        .groupBy("file_name")
        .agg(
            F.min_by(F.struct("line_no", "reject_reason"), "line_no").alias("_first"),
            F.count(F.lit(1)).alias("bad_records"),
        )
        .select(
            "file_name",
            "bad_records",
            F.col("_first.line_no").alias("first_bad_line"),
            F.col("_first.reject_reason").alias("reason"),
        )
    )
    return StrictLoad(loaded, write_table(refused, f"{out}/refused_files"))


def billing_csv_load_strict(spark: SparkSession, root: str) -> DataFrame:
    """Load each billing file all-or-nothing."""
    return load_billing_strict(spark, root).loaded


# Lookups of a billing record: (dimension table, natural key).
BILLING_LOOKUPS = [
    ("patients", "patient_id"),
    ("doctors", "doctor_id"),
    ("hospitals", "hospital_id"),
    ("departments", "department_id"),
    ("treatments", "treatment_id"),
]


@dataclass
class BillingFact:
    classified: DataFrame
    fact: DataFrame
    fact_natural: DataFrame
    dropped: DataFrame


def build_billing_fact(spark: SparkSession, root: str, out: str | None = None) -> BillingFact:
    """Billing fact on surrogate keys over six dimensions (five lookups and the calendar).

    Good records count once per distinct ten-field value (re-sent records
    collapse). Lookups are left joins so that each dropped record carries its
    reason; net_amount = treatment_amount - discount.
    """
    out = out or run_folder(spark, "billing_fact")
    good = load_billing(spark, root, f"{out}/load").good.select(*BILLING_SPEC.names).distinct()
    keyed = {}
    for table, nat in BILLING_LOOKUPS:
        key = nat.replace("_id", "_key")
        dim = assign_keys(staged(spark, root, table).select(nat).distinct(), [nat], key, bounded=table in SMALL_DIMENSIONS)
        keyed[table] = (dim, f"{out}/dim_{table}")
    dims = write_tables(keyed)
    recs = good
    reason = None
    for table, nat in BILLING_LOOKUPS:
        key = nat.replace("_id", "_key")
        dim = dims[table]
        recs = recs.join(dim, nat, "left")
        cond = F.col(key).isNull()
        reason = F.when(cond, F.lit(f"unknown {nat}")) if reason is None else reason.when(cond, F.lit(f"unknown {nat}"))
    in_cal = F.col("billing_date").between(F.lit(CALENDAR_START), F.lit(CALENDAR_END))
    reason = reason.when(~in_cal | F.col("billing_date").isNull(), F.lit("billing date outside calendar"))
    classified = write_table(
        recs.withColumn("drop_reason", reason)
        .withColumn("date_key", dates.date_key("billing_date"))
        .withColumn("net_amount", (F.col("treatment_amount") - F.col("discount")).cast("decimal(13,2)")),
        f"{out}/billing_classified",
    )
    loaded = classified.where(F.col("drop_reason").isNull())
    keyed = assign_keys(
        loaded, [F.col(c).asc_nulls_first() for c in BILLING_SPEC.names], "billing_key"
    )
    fact = write_table(
        keyed.select(
            "billing_key", "billing_id", "patient_key", "doctor_key", "hospital_key", "department_key",
            "treatment_key", "date_key", "quantity", "treatment_amount", "discount", "net_amount",
        ),
        f"{out}/fact_billing",
    )
    natural = loaded.select(
        "billing_id", "patient_id", "doctor_id", "hospital_id", "department_id", "treatment_id", "date_key",
        "quantity", "treatment_amount", "discount", "net_amount",
    )
    dropped = classified.where(F.col("drop_reason").isNotNull()).select(*BILLING_SPEC.names, "drop_reason")
    return BillingFact(classified, fact, natural, dropped)


def billing_fact_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the billing fact; return it on natural ids."""
    return build_billing_fact(spark, root).fact_natural


def billing_control_totals(spark: SparkSession, root: str) -> DataFrame:
    """Records and measure sums of the billing fact load: staged = loaded + dropped.

    The three rows come from one pass and are there even where no record is.
    """
    classified = build_billing_fact(spark, root).classified
    loaded = F.col("drop_reason").isNull()
    stages = {"staged": F.lit(True), "loaded": loaded, "dropped": ~loaded}
    measures = {
        "quantity": "bigint", "treatment_amount": "decimal(22,2)", "discount": "decimal(22,2)", "net_amount": "decimal(23,2)",
    }
    totals = classified.agg(
        *[
            F.struct(
                F.lit(stage).alias("stage"),
                F.count_if(rows).alias("records"),
                *[F.coalesce(F.sum(F.when(rows, F.col(m))), F.lit(0)).cast(t).alias(m) for m, t in measures.items()],
            ).alias(stage)
            for stage, rows in stages.items()
        ]
    )
    return totals.select(F.inline(F.array(*stages)))


def hospital_monthly_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Admissions, patient days and net billing side by side per hospital and month.

    Each fact is summed per hospital and month on its own before they meet, so
    no record counts twice.
    """
    month = lambda day: F.trunc(day, "month").alias("month_start")
    stays = admission_fact(spark, root, "length_of_stay").groupBy("hospital_id", month("admission_date")).agg(
        F.count(F.lit(1)).alias("admissions"), F.sum("length_of_stay").alias("patient_days")
    )
    bills = build_billing_fact(spark, root).fact_natural
    billed = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    bills = bills.groupBy("hospital_id", month(billed)).agg(
        F.count(F.lit(1)).alias("billing_records"), F.sum("net_amount").alias("net_amount")
    )
    both = stays.join(bills, ["hospital_id", "month_start"], "full_outer").fillna(
        0, ["admissions", "patient_days", "billing_records"]
    )
    net = F.coalesce("net_amount", F.lit(0)).cast("decimal(23,2)")
    names = read_table(spark, root, "hospitals").select("hospital_id", "hospital_name")
    return both.join(names, "hospital_id").select(
        "hospital_id", "month_start", "hospital_name", "admissions", "patient_days", "billing_records",
        net.alias("net_amount"), exact_ratio(net, "admissions", 2, 25).alias("net_per_admission"),
    ).orderBy("hospital_id", "month_start")
