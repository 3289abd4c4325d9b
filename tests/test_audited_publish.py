"""The audit of sales batches."""

from __future__ import annotations

from starkit.plans.audited_publish import _audited


def test_rows_are_not_sorted_to_find_orphans(spark, tmp_path):
    spark.createDataFrame([(7,)], "customer_id long").write.parquet(f"{tmp_path}/customer_master.parquet")
    spark.createDataFrame([(5,)], "product_id long").write.parquet(f"{tmp_path}/products.parquet")
    rows = spark.createDataFrame(
        [(1, 7, 5), (2, 8, 5), (3, None, 5), (4, 7, 6)], "sale_id long, customer_id long, product_id long"
    ).selectExpr(
        "*", "1L batch_id", "1L branch_id", "1L quantity", "1.0 unit_price", "1.0 total_amount",
        "timestamp_ntz'2025-01-01' sold_at", "'COMPLETED' status",
    )
    audited = _audited(rows, spark, str(tmp_path))
    assert {r.sale_id: r.orphan for r in audited.collect()} == {1: False, 2: True, 3: True, 4: True}
    joins = [x for x in audited._jdf.queryExecution().executedPlan().toString().splitlines() if "LeftOuter" in x]
    assert joins and all("ShuffledHashJoin" in x for x in joins)
