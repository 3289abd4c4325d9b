"""The customer dimension from landed CSV files, against a plain Python load of the same files."""

from __future__ import annotations

import csv
import re

from starkit.plans.customer_files import ATTRIBUTES, customer_file_rejects, refresh_customers


def _records(content):
    """(fields, good) of each data line; unquoted null tokens become None."""
    for line in content.removeprefix("﻿").split("\n")[1:]:
        line = line.removesuffix("\r")
        if not line:
            continue
        fields = next(csv.reader([line.replace("\0", "")]))
        quoted = [m.startswith('"') for m in re.findall(r'(?:^|,)("(?:[^"]|"")*"|[^,]*)', line)]
        fields = [None if not q and f in ("NULL", "null", "") else f for f, q in zip(fields, quoted)]
        yield fields, len(fields) == 6 and re.fullmatch("[0-9]{1,18}", fields[0] or "", re.A) is not None


def test_refresh_equals_a_plain_load(spark, root):
    files = spark.read.parquet(f"{root}/customer_files.parquet").orderBy("landed_at", "file_name").collect()
    expected, applied, refused, received = {}, {}, set(), 0
    for kind in ("customers/initial", "customers/updates"):
        for file in (f for f in files if f.file_name.startswith(kind)):
            records = list(_records(file.content))
            if not all(good for _, good in records):
                refused.add(file.file_name)
                continue
            for (key, *values), _ in records:
                received += kind.endswith("updates")
                if kind.endswith("initial") or int(key) in expected:
                    expected[int(key)] = tuple(values)
                    applied[int(key)] = applied.get(int(key), 0) + kind.endswith("updates")
    found = refresh_customers(spark, root)
    rows = found.dimension.collect()
    assert {r.customer_id: tuple(r[c] for c in ATTRIBUTES) for r in rows} == expected
    assert {r.customer_id: r.updates_applied for r in rows} == applied
    assert len({r.customer_key for r in rows}) == len(rows) == len(expected)
    assert {r.file_name for r in found.refused.collect()} == refused and refused
    counts = found.counts.first()
    assert (counts.customers_loaded, counts.update_records_received) == (len(expected), received)
    assert all(r.old != r.new for r in found.changes.collect())


def test_rejects_name_the_first_bad_line(spark, root):
    expected = set()
    for file in spark.read.parquet(f"{root}/customer_files.parquet").collect():
        records = list(_records(file.content))
        bad = [fields for fields, good in records if not good]
        if bad:
            lines = file.content.split("\n")
            good_line = lambda line: all(good for _, good in _records("header\n" + line))
            at = next(n for n, line in enumerate(lines) if n and not good_line(line))
            reason = "customer_id" if len(bad[0]) == 6 else "field count"
            expected.add((file.file_name, file.landed_at, len(records), len(bad), at + 1, lines[at].removesuffix("\r"), reason))
    assert {tuple(r) for r in customer_file_rejects(spark, root).collect()} == expected and expected
