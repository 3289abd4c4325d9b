"""CSV loads from files: lenient, strict, column subsets and split reads (rows made up for the test)."""

from __future__ import annotations

import decimal
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starkit.operators.tables import append, append_values, conform, empty_like
from starkit.sources.csv import LoadRefused, list_files, load_csv, load_csv_columns, split_lines, split_records
from starkit.sources.delimited import CsvFormat, Field, RecordSpec

SPEC = RecordSpec((Field("k", "bigint"), Field("v"), Field("m", "decimal(12,2)")))
GOOD = [
    '1,"a, ""quoted"" comma",1.50',
    "2,NULL,2.00",
    "3,null,3.00",
    "4,,4.00",
    '5,"",5.00',
]
MULTILINE = '6,"line one\nline two",6.00'
BAD = ["x7,v,7.00", "8,v", "9,v,9.00,extra"]
D = decimal.Decimal


def _folder(lines, name="part-0.csv", crlf=False):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    end = "\r\n" if crlf else "\n"
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write("\ufeff" + end.join(["k,v,m", *lines]) + end + end)
    return folder


def test_lenient_load_with_quoted_newline(spark):
    folder = _folder([*GOOD, MULTILINE, *BAD], crlf=True)
    fmt = CsvFormat(multiline=True)
    out = load_csv(spark, folder, SPEC, fmt)
    rows = sorted((r.k, r.v, r.m) for r in out.rows.collect())
    assert rows == [
        (1, 'a, "quoted" comma', D("1.50")),
        (2, None, D("2.00")),
        (3, None, D("3.00")),
        (4, None, D("4.00")),
        (5, "", D("5.00")),
        (6, "line one\nline two", D("6.00")),
    ]
    reasons = sorted(r.reject_reason for r in out.rejects.collect())
    assert reasons == ["bad k", "wrong field count", "wrong field count"]


def test_strict_load_refuses(spark):
    folder = _folder([*GOOD, *BAD])
    with pytest.raises(LoadRefused):
        load_csv(spark, folder, SPEC, on_error="abort")
    assert load_csv(spark, _folder(GOOD), SPEC, on_error="abort").rows.count() == 5


def test_split_reads_match_whole_file_reads(spark):
    folder = tempfile.mkdtemp(prefix="csv-split-")
    for i in range(3):
        with open(os.path.join(folder, f"part-{i}.csv"), "w", encoding="utf-8") as f:
            f.write("k,v,m\n" + "\n".join(f"{i * 1000 + j},t{j},{j}.25" for j in range(400)) + "\n")
    split = load_csv(spark, folder, SPEC)
    whole = load_csv(spark, folder, SPEC, whole_files=True)
    assert split.rows.count() == 1200 and split.rejects.count() == 0
    assert sorted(map(tuple, split.rows.select("k", "v", "m").collect())) == sorted(
        map(tuple, whole.rows.select("k", "v", "m").collect())
    )
    listed = list_files(spark, folder).collect()
    assert len(listed) == 3 and all(len(r.md5) == 32 for r in listed)


def test_column_subset_with_generated_key(spark):
    folder = _folder(["1,x", "2,y"])
    target = [Field("row_key", "bigint"), Field("k", "bigint"), Field("v"), Field("m", "decimal(12,2)")]
    out = load_csv_columns(spark, folder, target, ["k", "v"], generated_key="row_key").rows
    assert out.columns == ["row_key", "k", "v", "m"]
    assert sorted(map(tuple, out.collect())) == [(1, 1, "x", None), (2, 2, "y", None)]


def test_conform_and_append(spark):
    raw = spark.createDataFrame([("1", "2026-01-31", "x")], "a string, b string, c string")
    typed = conform(raw, [Field("a", "bigint"), Field("b", "date"), Field("d", "string")])
    assert typed.dtypes == [("a", "bigint"), ("b", "date"), ("d", "string")]
    more = append_values(spark, typed, [("5", None, "q")], ["a", "b", "d"])
    assert sorted((r.a, str(r.b), r.d) for r in more.collect()) == [(1, "2026-01-31", None), (5, "None", "q")]
    with pytest.raises(Exception, match="b can't hold the value bad date"):
        append_values(spark, typed, [("5", "bad date", "q")], ["a", "b", "d"]).collect()
    assert append(typed, raw.select("a")).count() == 2
    assert empty_like(typed).count() == 0


def test_one_file_read_in_many_splits(spark):
    folder = tempfile.mkdtemp(prefix="csv-big-")
    with open(os.path.join(folder, "big.csv"), "w", encoding="utf-8") as f:
        f.write("k,v,m\n" + "\n".join(f"{j},text {j},{j % 100}.50" for j in range(3000)) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        lines = spark.read.text(folder)
        assert lines.rdd.getNumPartitions() > 5
        out = load_csv(spark, folder, SPEC)
        assert out.rejects.count() == 0
        assert sorted(r.k for r in out.rows.collect()) == list(range(3000))
        keyed = load_csv_columns(spark, folder, [Field("row_key", "bigint"), *SPEC.columns], ["k", "v", "m"],
                                 generated_key="row_key").rows
        # keys follow file order
        assert [r.k for r in keyed.orderBy("row_key").collect()] == list(range(3000))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("multiline", [False, True])
def test_lines_of_one_file_stay_spread_over_tasks(spark, multiline):
    """Leaving out the header doesn't bring a whole file to one task, also where no table is small enough to broadcast."""
    folder = _folder([f"{j},text {j},1.00" for j in range(2000)])
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        read = split_records if multiline else split_lines
        lines = read(spark, folder, CsvFormat(multiline=multiline))
        sizes = [r["count"] for r in lines.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert sum(sizes) == 2000 and max(sizes) < 1000


def test_fields_of_any_length_and_many_quotes(spark):
    long, quotes = "x," * 50_000, '"' * 5_000
    lines = [f'1,"{long}",1.00', f'2,"{quotes * 2}",2.00', f'3,"{quotes + chr(34)}",3.00', '4,a"b,4.00']
    out = load_csv(spark, _folder(lines), SPEC, CsvFormat())
    assert sorted((r.k, r.v) for r in out.rows.collect()) == [(1, long), (2, quotes)]
    assert out.rejects.count() == 2


def test_a_stray_line_end_is_not_part_of_a_number(spark):
    """Fields and records that end with a carriage return too many, in files read whole."""
    rows = ["1,a,1.00", '"2\r",b,2.00', "3,c,3.00\r", '4,d,"4.00\r"']
    loaded = load_csv(spark, _folder(rows, crlf=True), SPEC, whole_files=True)
    assert [r.k for r in loaded.rows.collect()] == [1]
    assert sorted(r.reject_reason for r in loaded.rejects.collect()) == ["bad k", "bad m", "bad m"]


def test_quoted_line_breaks_are_read_by_many_tasks(spark):
    """Records far longer than a split, and splits that begin inside quotes, give the same rows as whole files."""
    texts = [("x" * n + '\n"",,\r\n') * 3 for n in (1, 40, 700, 3)] + ["plain", "\n\n\n"]
    folder = _folder([f'{i},"{t}",{i}.00' for i, t in enumerate(texts * 5)])
    whole = load_csv(spark, folder, SPEC, CsvFormat(multiline=True)).rows.select("k", "v", "m").collect()
    assert sorted(whole) == [(i, t.replace('""', '"'), D(i)) for i, t in enumerate(texts * 5)]
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        split = load_csv(spark, folder, SPEC, CsvFormat(multiline=True)).rows
        assert sorted(split.select("k", "v", "m").collect()) == sorted(whole)
        assert split.select("line_no._block").distinct().count() > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)
