"""As-of join equals a brute-force pairwise search, with and without hot-key salting."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from starkit.operators.asof import asof_join


@pytest.mark.parametrize("rows_per_task", [1_000_000, 7])
def test_asof_matches_brute_force(spark, rows_per_task):
    rnd = random.Random(rows_per_task)
    left = [(i, 1 if rnd.random() < 0.4 else rnd.randint(2, 12), rnd.randint(0, 40)) for i in range(300)]
    right = [(k, None if j == 0 else rnd.randint(0, 40), j, rnd.randint(0, 99)) for k in range(1, 11) for j in range(4)]
    ldf = spark.createDataFrame(left, "id long, k long, t long")
    rdf = spark.createDataFrame(right, "k long, t long, v long, payload long")
    got = asof_join(ldf, rdf, "k", F.col("t"), F.col("t"), ["v", "payload"], salt_by=["id"],
                    rows_per_task=rows_per_task, pick="v")
    expected = []
    for i, k, t in left:
        live = [(v, p) for kk, tt, v, p in right if kk == k and (tt is None or tt <= t)]
        best = max(live) if live else (None, None)
        expected.append((i, k, t, *best))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_hot_keys_counted_on_another_table(spark):
    left = spark.createDataFrame([(i, 1, i) for i in range(9)] + [(9, 2, 0), (10, None, 3)], "id long, k long, t long")
    right = spark.createDataFrame([(1, 0, "a"), (1, 5, "b"), (2, 1, "c")], "k long, t long, v string")
    counted = left.select("k").union(left.select("k"))
    got = asof_join(left, right, "k", F.col("t"), F.col("t"), ["v"], salt_by=["id"], rows_per_task=2, counted=counted)
    assert got.columns == ["id", "k", "t", "v"]
    expected = [(i, 1, i, "a" if i < 5 else "b") for i in range(9)] + [(9, 2, 0, None), (10, None, 3, None)]
    assert sorted(map(tuple, got.collect())) == expected
