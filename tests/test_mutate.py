"""Row mutation, recovery and what-if copies on small built tables (values made up for the test)."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from starkit.operators import history as hist
from starkit.operators.mutate import delete_where, merge_upsert, overlay, restore, update_from, update_where

SCHEMA = "sale_id long, branch_id long, amount decimal(12,2), sale_date date"
D = dt.date(2026, 7, 1)


def _rows(ids, branch=1):
    return [(i, branch, decimal.Decimal(i * 10), D) for i in ids]


def test_incremental_merge_delete_restore_and_copy(spark):
    history = spark.createDataFrame(_rows(range(1, 6)), SCHEMA)
    increment = spark.createDataFrame(_rows(range(6, 11)), SCHEMA)
    merged = merge_upsert(history, increment, ["sale_id"])
    assert merged.count() == 10
    # Merging the same increment again changes nothing.
    again = merge_upsert(merged, increment, ["sale_id"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    # An update to NULL is applied, not lost.
    to_null = spark.createDataFrame([(3, 1, None, D)], SCHEMA)
    assert merge_upsert(merged, to_null, ["sale_id"]).where("sale_id = 3").first().amount is None

    deleted = delete_where(merged, F.col("sale_id") == 10)
    assert deleted.count() == 9
    restored = restore(deleted, merged, ["sale_id"], F.col("sale_id") == 10)
    assert restored.count() == 10
    assert restore(restored, merged, ["sale_id"], F.col("sale_id") == 10).count() == 10

    extra = spark.createDataFrame([(999, 1, decimal.Decimal(5), D)], SCHEMA)
    copy = overlay(merged, extra, ["sale_id"])
    assert copy.where("branch_id = 1").count() == 11
    assert merged.where("branch_id = 1").count() == 10


def test_merge_refuses_duplicate_source_keys(spark):
    target = spark.createDataFrame(_rows([1]), SCHEMA)
    source = spark.createDataFrame(_rows([2, 2]), SCHEMA)
    with pytest.raises(Exception, match="duplicate keys"):
        merge_upsert(target, source, ["sale_id"]).collect()


def test_merge_by_version_keeps_the_newest(spark):
    schema = "sale_id long, batch_id long, amount long"
    target = spark.createDataFrame([(1, 5, 100), (2, 5, 200)], schema)
    source = spark.createDataFrame([(1, 4, 111), (2, 6, 222), (2, 6, 222), (3, 6, 333), (None, 6, 0)], schema)
    out = sorted(map(tuple, merge_upsert(target, source, ["sale_id"], version="batch_id").collect()), key=str)
    assert out == sorted([(1, 5, 100), (2, 6, 222), (3, 6, 333), (None, 6, 0)], key=str)


def test_update_where_sees_old_values(spark):
    df = spark.createDataFrame([(1, 10, 20), (2, None, 5)], "k long, a long, b long")
    out = update_where(df, {"a": F.col("b"), "b": F.col("a")}, F.col("k") == 1).orderBy("k").collect()
    assert [tuple(r) for r in out] == [(1, 20, 10), (2, None, 5)]


def test_change_feed_replays_to_the_next_state(spark, root):
    """Applying batch B's feed to the state before B gives the state as of B."""
    sales = spark.read.parquet(f"{root}/sales_batches.parquet")
    compared = ["customer_id", "product_id", "branch_id", "quantity", "unit_price", "total_amount", "sold_at", "status"]
    batches = sorted(r.batch_id for r in sales.select("batch_id").distinct().collect())
    b = batches[len(batches) // 2]
    before = hist.state_as_of(sales, "sale_id", "batch_id", F.col("batch_id") < b).select("sale_id", *compared)
    after = hist.state_as_of(sales, "sale_id", "batch_id", F.col("batch_id") <= b).select("sale_id", *compared)
    feed = hist.change_feed(sales, "sale_id", "batch_id", compared).where(F.col("batch_id") == b)
    gone = feed.where("action = 'DELETE'").select("sale_id")
    added = feed.where("action = 'INSERT'").select("sale_id", *compared)
    replayed = before.join(gone, "sale_id", "left_anti").unionByName(added)
    assert sorted(map(tuple, replayed.collect()), key=str) == sorted(map(tuple, after.collect()), key=str)


def test_update_from_and_dimension_load(spark):
    from starkit.operators.keys import load_dimension

    dim = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (None, "n", "z")], "k long, name string, city string")
    src = spark.createDataFrame([(1, "A", "X"), (3, "C", "Z"), (None, "N", "Q")], "k long, name string, city string")
    out = update_from(dim, src, ["k"], {"name": F.col("src_name"), "city": F.col("name")})
    assert sorted(map(tuple, out.collect()), key=str) == sorted([(1, "A", "a"), (2, "b", "y"), (None, "n", "z")], key=str)
    limited = update_from(dim, src, ["k"], {"name": F.col("src_name")}, where=F.col("city") == "nope")
    assert sorted(map(tuple, limited.collect()), key=str) == sorted(map(tuple, dim.collect()), key=str)

    first = load_dimension(spark.createDataFrame([(10, "p"), (20, "q")], "id long, v string"), "id", "key", bounded=True)
    assert sorted(map(tuple, first.collect())) == [(1, 10, "p"), (2, 20, "q")]
    second = load_dimension(spark.createDataFrame([(20, "q"), (5, "r")], "id long, v string"), "id", "key", first, True)
    assert sorted(map(tuple, second.collect())) == [(1, 10, "p"), (2, 20, "q"), (3, 5, "r")]
