"""Counts of different buyers per period."""

from __future__ import annotations

from pyspark.sql import functions as F

from starkit.plans.customer_reach import first_days


def test_a_buyer_counts_on_the_first_day_of_each_period(spark):
    rows = [("2025-01-30", 1, "N", 7, 2), ("2025-01-31", 2, "N", 7, 1), ("2025-02-01", 1, "N", 7, 1), ("2025-02-01", 1, "N", 10**12, 1)]
    buyers = spark.createDataFrame(rows, "d string, branch_id long, region string, customer_id long, sales long")
    days = first_days(buyers.withColumn("sale_date", F.to_date("d")).drop("d")).orderBy("sale_date").collect()
    assert [r.sales for r in days] == [2, 1, 2]
    assert [r.business_day for r in days] == [1, 1, 2]
    assert [r.business_month for r in days] == [1, 0, 2]
    assert [r.region_year for r in days] == [1, 0, 1]
    assert [r.branch_year for r in days] == [1, 1, 1]
