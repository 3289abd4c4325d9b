"""Streaming merge: incremental runs, idle runs and a replay after a lost commit.

The batch files are small rows made up for the test.
"""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

from starkit.plans.sales_loads import sales_stream_merge
from starkit.streaming.merge_stream import compact, read_upsert_table, run_merge_stream

SCHEMA = "sale_id long, batch_id long, quantity long, status string"


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def _state(spark, table):
    return sorted(tuple(r) for r in read_upsert_table(spark, table, "sale_id", "batch_id").collect())


def test_stream_merge_is_incremental_and_exactly_once(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing, table, ckpt = (os.path.join(work, p) for p in ("landing", "table", "checkpoint"))
    os.makedirs(landing)
    schema = spark.createDataFrame([], SCHEMA).schema

    def run():
        run_merge_stream(spark, landing + "/*", schema, table, ckpt, "sale_id", "batch_id")

    _land(spark, landing, "b1", [(1, 1, 5, "PENDING"), (2, 1, 1, "PENDING"), (2, 1, 1, "PENDING"), (3, 1, 2, "COMPLETED")])
    run()
    assert _state(spark, table) == [(1, 1, 5, "PENDING"), (2, 1, 1, "PENDING"), (3, 1, 2, "COMPLETED")]
    logged = sorted(os.listdir(os.path.join(table, "log")))

    run()  # nothing new: no new micro-batch, nothing written
    assert sorted(os.listdir(os.path.join(table, "log"))) == logged

    # A correction, a new sale, and a late copy of an older version that must not win.
    _land(spark, landing, "b2", [(2, 2, 3, "COMPLETED"), (4, 2, 7, "PENDING"), (3, 0, 9, "CANCELLED")])
    run()
    expected = [(1, 1, 5, "PENDING"), (2, 2, 3, "COMPLETED"), (3, 1, 2, "COMPLETED"), (4, 2, 7, "PENDING")]
    assert _state(spark, table) == expected

    # Lose the last offset commit after its write: the restart replays that micro-batch.
    commits = os.path.join(ckpt, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    run()
    assert _state(spark, table) == expected
    assert len(os.listdir(os.path.join(table, "log"))) == len(logged) + 1
    replayed = os.path.join(table, "log", f"batch={last}")
    assert len([a for a in os.listdir(replayed) if a.startswith("attempt=")]) == 2
    compact(spark, table, "sale_id", "batch_id")
    assert _state(spark, table) == expected
    _land(spark, landing, "b3", [(1, 3, 6, "COMPLETED")])
    run()
    assert _state(spark, table) == [(1, 3, 6, "COMPLETED"), *expected[1:]]


def test_job_reads_a_file_or_a_folder_and_resumes(spark, root):
    work = tempfile.mkdtemp(prefix="stream-test-")
    sales = spark.read.parquet(f"{root}/sales_batches.parquet")
    sales.repartition(3).write.parquet(f"{work}/tables/sales_batches.parquet")
    from_file = sales_stream_merge(spark, root, f"{work}/from_file").collect()
    from_folder = sales_stream_merge(spark, f"{work}/tables", f"{work}/from_folder").collect()
    assert from_file == from_folder and len(from_file) == sales.select("sale_id").distinct().count()
    logged = sorted(os.listdir(f"{work}/from_folder/table/log"))
    assert sales_stream_merge(spark, f"{work}/tables", f"{work}/from_folder").collect() == from_folder
    assert sorted(os.listdir(f"{work}/from_folder/table/log")) == logged


def test_job_merges_a_rewritten_file(spark, root):
    work = tempfile.mkdtemp(prefix="stream-test-")
    sales = spark.read.parquet(f"{root}/sales_batches.parquet")
    middle = sales.approxQuantile("batch_id", [0.5], 0.1)[0]
    os.makedirs(f"{work}/tables")
    for out in (None, f"{work}/merged"):
        for name, rows in (("half", sales.where(sales.batch_id <= middle)), ("all", sales)):
            rows.coalesce(1).write.mode("overwrite").parquet(f"{work}/{name}")
            shutil.copyfile(glob.glob(f"{work}/{name}/*.parquet")[0], f"{work}/tables/sales_batches.parquet")
            merged = sales_stream_merge(spark, f"{work}/tables", out)
            found = merged.selectExpr("count(*)", "max(last_batch_id)").first()
            assert tuple(found) == tuple(rows.selectExpr("count(distinct sale_id)", "max(batch_id)").first())
