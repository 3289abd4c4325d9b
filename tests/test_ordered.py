"""Global-order windows equal plain single-partition windows, whatever the partitioning."""

from __future__ import annotations

import decimal
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starkit.operators.ordered import segmented_window, with_ranks, with_row_number, with_running_stats


def _frame(spark, n, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # few distinct values so that ties are common; some NULLs
        v = None if rnd.random() < 0.1 else decimal.Decimal(rnd.randint(-5, 20)) / 4
        rows.append((i, rnd.randint(0, 9), v))
    return spark.createDataFrame(rows, "id long, grp long, v decimal(12,2)").repartition(5)


@pytest.mark.parametrize("parts,hot", [(1, False), (3, False), (16, False), (7, True), (29, True)])
def test_ranks_match_plain_windows(spark, parts, hot):
    df = _frame(spark, 400, parts)
    if hot:
        # one value (and NULL) held by most rows, so ties straddle many ranges
        df = df.withColumn("v", F.when(F.col("id") % 5 != 0, F.lit(3).cast("decimal(12,2)")).otherwise(F.col("v")))
    got = with_ranks(df, "v", ["id"], parts=parts).select("id", "row_num", "rnk", "dense_rnk")
    order = Window.orderBy(F.col("v").desc_nulls_last())
    plain = df.select(
        "id",
        F.row_number().over(Window.orderBy(F.col("v").desc_nulls_last(), "id")).alias("row_num"),
        F.rank().over(order).alias("rnk"),
        F.dense_rank().over(order).alias("dense_rnk"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))


def test_ranks_when_every_value_is_null(spark):
    df = spark.range(3).withColumn("v", F.lit(None).cast("decimal(12,2)"))
    got = with_ranks(df, "v", ["id"], parts=3).select("id", "row_num", "rnk", "dense_rnk")
    assert sorted(map(tuple, got.collect())) == [(0, 1, 1, 1), (1, 2, 1, 1), (2, 3, 1, 1)]


def test_windows_over_ranges_shuffle_once(spark):
    df = with_row_number(_frame(spark, 50, 1), [F.col("id").asc()], "k", parts=4)
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The stored ranges aren't shuffled again; what is exchanged are their counts, one row for each.
    assert "REPARTITION" not in plan, plan
    assert plan.count("hashpartitioning") == plan.count("partial_count") == 1, plan


@pytest.mark.parametrize("parts", [1, 4, 16])
def test_row_number_and_running_stats(spark, parts):
    df = _frame(spark, 300, 100 + parts)
    order = [F.col("grp").asc(), F.col("id").asc()]
    rn = with_row_number(df, order, "k", parts=parts).select("id", "k")
    plain_rn = df.select("id", F.row_number().over(Window.orderBy(*order)).alias("k"))
    assert sorted(map(tuple, rn.collect())) == sorted(map(tuple, plain_rn.collect()))

    got = with_running_stats(df, order, "v", "run", "mov", parts=parts).select("id", "run", "mov")
    w = Window.orderBy(*order)
    plain = df.select(
        "id",
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(22,2)").alias("run"),
        (F.sum("v").over(w.rowsBetween(-2, 0)).cast("double") / F.count("v").over(w.rowsBetween(-2, 0))).alias("mov"),
    )

    def norm(rows):
        return sorted((r[0], r[1], None if r[2] is None else round(r[2], 9)) for r in rows)

    assert norm(got.collect()) == norm(plain.collect())


@pytest.mark.parametrize("parts", [1, 5, 8, 23])
def test_segmented_window_with_a_hot_key(spark, parts):
    rnd = random.Random(parts)
    rows = []
    for i in range(500):
        k = 7 if rnd.random() < 0.4 else rnd.randint(1, 30)  # key 7 holds about 40% of the rows
        rows.append((k, i, rnd.randint(0, 50), None if rnd.random() < 0.1 else f"v{rnd.randint(0, 9)}"))
    df = spark.createDataFrame(rows, "k long, s long, e long, t string")
    got = segmented_window(
        df, "k", "s", prior_max={"pm": "e"}, lag={"lg": "t"}, lead={"ld": "e"}, parts=parts
    )
    w = Window.partitionBy("k").orderBy("s")
    plain = df.select(
        "k", "s", "e", "t",
        F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("pm"),
        F.lag("t").over(w).alias("lg"),
        F.lead("e").over(w).alias("ld"),
    )
    cols = ["k", "s", "e", "t", "pm", "lg", "ld"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, plain.collect()))
