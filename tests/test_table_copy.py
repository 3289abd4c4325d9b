"""Copies that store only their changes (values made up for the test)."""

from __future__ import annotations

import pytest

from starkit.operators.table_copy import TableCopy
from starkit.session import run_folder, write_table

SCHEMA = "id long, row string, layer int, deleted boolean"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_copy_takes_changes_and_base_stays(spark):
    folder = run_folder(spark, "test_table_copy")
    before = [(i, "base", 7, True) for i in range(1000)] + [(None, "base", None, None)]
    base = write_table(spark.createDataFrame(before, SCHEMA), f"{folder}/base")
    copy = TableCopy(base, f"{folder}/copy", ["id"])
    assert _rows(copy.read()) == _rows(base)

    copy.upsert(spark.createDataFrame([(1, "first", 1, None), (2000, "new", 1, False), (None, "new", 1, False)], SCHEMA))
    copy.upsert(spark.createDataFrame([(1, "second", 2, None), (3, None, None, None)], SCHEMA))
    copy.delete(spark.createDataFrame([(2, "any", 0, False), (2000, "any", 0, False), (5000, "any", 0, False)], SCHEMA))
    copy.upsert(spark.createDataFrame([], SCHEMA))
    expected = [r for r in before if r[0] not in (1, 2, 3)]
    expected += [(1, "second", 2, None), (3, None, None, None), (None, "new", 1, False)]

    again = TableCopy(spark.read.parquet(f"{folder}/base"), f"{folder}/copy", ["id"])
    assert _rows(again.read()) == sorted(expected, key=str)
    assert _rows(base) == sorted(before, key=str)
    assert spark.read.parquet(f"{folder}/copy").count() == 8  # the changed rows alone are stored

    again.upsert(spark.createDataFrame([(2, "back", 4, False)], SCHEMA))
    assert again.read().where("id = 2").first()["row"] == "back"


def test_copy_refuses_repeated_keys(spark):
    folder = run_folder(spark, "test_table_copy")
    copy = TableCopy(spark.createDataFrame([(1, "a", 1, False)], SCHEMA), f"{folder}/copy", ["id"])
    with pytest.raises(Exception, match="repeats a key"):
        copy.upsert(spark.createDataFrame([(2, "a", 1, False), (2, "b", 1, False)], SCHEMA))
    assert copy.read().count() == 1
