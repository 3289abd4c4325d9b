"""Totals, counts and reports that jobs write beside their tables, read back and compared with the raw tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from starkit.plans import billing as bl
from starkit.plans import healthcare as hc
from starkit.plans import sales_loads as sl
from starkit.session import run_folder


def test_billing_control_totals_add_up(spark, root):
    totals = {r.stage: r for r in bl.billing_control_totals(spark, root).collect()}
    assert set(totals) == {"staged", "loaded", "dropped"}
    for measure in ("records", "quantity", "treatment_amount", "discount", "net_amount"):
        assert totals["staged"][measure] == totals["loaded"][measure] + totals["dropped"][measure]
    staged = bl.billing_csv_load(spark, root).drop("file_name").distinct()
    assert staged.agg(F.count("*"), F.sum("quantity")).first() == (totals["staged"].records, totals["staged"].quantity)
    fact = bl.billing_fact_build(spark, root).agg(F.count("*"), F.sum("net_amount")).first()
    assert fact == (totals["loaded"].records, totals["loaded"].net_amount)


def test_scorecard_counts_each_fact_once(spark, root):
    card = bl.hospital_monthly_scorecard(spark, root)
    sums = card.agg(*[F.sum(c) for c in ("admissions", "patient_days", "billing_records", "net_amount")]).first()
    stays = hc.healthcare_admissions_build(spark, root).agg(F.count("*"), F.sum("length_of_stay")).first()
    bills = bl.billing_fact_build(spark, root).agg(F.count("*"), F.sum("net_amount")).first()
    assert tuple(sums) == (*stays, *bills)


def test_incremental_load_writes_its_audits(spark, root, duck):
    out = run_folder(spark, "test_incremental")
    sl.load_incrementally(spark, root, out)
    read = lambda name: spark.read.parquet(f"{out}/audit_{name}")
    assert read("duplicates").count() == 0
    assert read("row_counts").agg(F.max("rows_after_batch")).first()[0] == spark.read.parquet(f"{out}/sales").count()
    orphans = duck.execute("""
        WITH cur AS (SELECT * FROM (SELECT DISTINCT * FROM sales_batches)
                     QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY batch_id DESC) = 1)
        SELECT (SELECT count(*) FROM cur WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customer_master))
             + (SELECT count(*) FROM cur WHERE product_id NOT IN (SELECT product_id FROM products))
    """).fetchone()[0]
    assert read("orphans").count() == orphans > 0


def test_strict_load_reports_refused_files(spark, root):
    out = run_folder(spark, "test_strict")
    bl.load_billing_strict(spark, root, out)
    refused = {r.file_name: r.reason for r in spark.read.parquet(f"{out}/refused_files").collect()}
    loaded = {r.file_name for r in spark.read.parquet(f"{out}/stg_billing").select("file_name").distinct().collect()}
    assert refused and all(refused.values()) and not loaded & set(refused)
