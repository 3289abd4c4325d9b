"""Healthcare star and its reports against reference SQL; billing against a plain parser."""

from __future__ import annotations

import datetime as dt
import decimal
import re

import pytest

from starkit.plans import billing as bl
from starkit.plans import healthcare as hc
from starkit.plans import hospital_flow as hf
from tests.conftest import rows_equal

CASES = {
    "admissions_by_hospital": (hc.admissions_by_hospital, hc.ADMISSIONS_BY_HOSPITAL_SQL, True),
    "admissions_by_department": (hc.admissions_by_department, hc.ADMISSIONS_BY_DEPARTMENT_SQL, True),
    "admissions_by_doctor": (hc.admissions_by_doctor, hc.ADMISSIONS_BY_DOCTOR_SQL, True),
    "admissions_by_month": (hc.admissions_by_month, hc.ADMISSIONS_BY_MONTH_SQL, True),
    "average_stay": (hc.average_stay, hc.AVERAGE_STAY_SQL, False),
    "stay_by_hospital": (hc.stay_by_hospital, hc.STAY_BY_HOSPITAL_SQL, True),
    "admissions_wide": (hc.admissions_wide, hc.ADMISSIONS_WIDE_SQL, False),
    "audit_control_totals": (hc.audit_control_totals, hc.AUDIT_CONTROL_TOTALS_SQL, False),
    "patient_dimension_load": (hc.patient_dimension_load, hc.PATIENT_DIMENSION_LOAD_SQL, True),
    "healthcare_admissions_build": (hc.healthcare_admissions_build, hc.HEALTHCARE_ADMISSIONS_BUILD_SQL, False),
    "landing_inventory": (bl.landing_inventory, bl.LANDING_INVENTORY_SQL, True),
    "hospital_daily_census": (hf.hospital_daily_census, hf.HOSPITAL_DAILY_CENSUS_SQL, True),
    "hospital_readmissions": (hf.hospital_readmissions, hf.HOSPITAL_READMISSIONS_SQL, True),
    "admissions_dropped": (hc.admissions_dropped, hc.ADMISSIONS_DROPPED_SQL, True),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, duck, root, name):
    job, sql, ordered = CASES[name]
    rows_equal(job(spark, root).collect(), duck.execute(sql).fetchall(), ordered=ordered)


def test_admissions_build_writes_the_star(spark, root):
    star = hc.build_admissions_star(spark, root)
    totals = star.control_totals.collect()[0]
    assert totals.staged_rows == totals.fact_rows + totals.dropped_rows
    assert star.fact.count() == totals.fact_rows == star.fact_natural.count()
    assert star.dropped.count() == totals.dropped_rows
    assert star.calendar.count() == 90
    cal = {r.date_key: r for r in star.calendar.collect()}
    first, last = cal[20260101], cal[20260331]
    assert (first.day_name, first.week_no, first.month_name, first.quarter) == ("Thu", 1, "Jan", "Q1")
    assert (last.day_name, last.week_no, last.month_name, last.quarter) == ("Tue", 14, "Mar", "Q1")
    keys = [r.patient_key for r in star.dimensions["patients"].orderBy("patient_id").collect()]
    assert keys == list(range(1, len(keys) + 1))
    counts = {r.table_name: r.row_count for r in star.row_counts.collect()}
    assert counts["fact_admission"] == totals.fact_rows


# ---------------------------------------------------------------- billing

NULLS = {"NULL", "null", ""}
MONEY = re.compile(r"^[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})$")


def _fields(line: str):
    """Split one CSV line by scanning characters; None when quoting is malformed."""
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            out.append(("q", "".join(buf)))
            j += 1
            if j < n and line[j] != ",":
                return None
            i = j
        else:
            j = line.find(",", i)
            tok = line[i:] if j < 0 else line[i:j]
            if '"' in tok:
                return None
            out.append(("u", tok))
            i = n if j < 0 else j
        if i >= n:
            return out
        i += 1
        if i == n:
            out.append(("u", ""))
            return out


def _typed(kind, text, typ):
    if kind == "u" and text in NULLS:
        return True, None
    if typ == "string":
        return True, text
    if typ == "bigint":
        return (True, int(text)) if re.fullmatch(r"[+-]?[0-9]+", text) else (False, None)
    if typ == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return False, None
        try:
            return True, dt.date.fromisoformat(text)
        except ValueError:
            return False, None
    if MONEY.fullmatch(text):
        v = decimal.Decimal(text)
        return (abs(v) < decimal.Decimal(10) ** 10), v.quantize(decimal.Decimal("0.01"))
    return False, None


def reference_parse(files):
    good, bad = [], 0
    types = [f.type for f in bl.BILLING_SPEC.columns]
    for name, content in files:
        text = content[1:] if content.startswith("\ufeff") else content
        for ln in text.split("\n")[1:]:
            if ln.endswith("\r"):
                ln = ln[:-1]
            if ln == "":
                continue
            fields = _fields(ln)
            if fields is None or len(fields) != len(types):
                bad += 1
                continue
            vals = [_typed(k, t, typ) for (k, t), typ in zip(fields, types)]
            if all(ok for ok, _ in vals):
                good.append((name, *[v for _, v in vals]))
            else:
                bad += 1
    return good, bad


@pytest.fixture(scope="module")
def reference_billing(duck):
    return reference_parse(duck.execute("SELECT file_name, content FROM billing_files").fetchall())


def test_billing_lenient_load_matches_plain_parser(spark, root, reference_billing):
    good, bad = reference_billing
    load = bl.load_billing(spark, root)
    rows_equal(load.good.select(*bl.OUTPUT).collect(), good)
    assert load.rejected.count() == bad
    counts = load.line_count.collect()[0]
    assert counts.data_lines == counts.good + counts.bad == len(good) + bad


def test_billing_strict_load_refuses_whole_files(spark, root, reference_billing, duck):
    good, _ = reference_billing
    strict = bl.load_billing_strict(spark, root)
    files = duck.execute("SELECT file_name, content FROM billing_files").fetchall()
    clean = {name for name, content in files if reference_parse([(name, content)])[1] == 0}
    rows_equal(strict.loaded.collect(), [r for r in good if r[0] in clean])
    refused = {r.file_name for r in strict.refused.collect()}
    assert refused == {name for name, _ in files} - clean


def test_billing_fact(spark, root, reference_billing, duck):
    good, _ = reference_billing
    ids = {
        t: {r[0] for r in duck.execute(f"SELECT {c} FROM {t}").fetchall()}
        for t, c in bl.BILLING_LOOKUPS
    }
    expected = set()
    for r in good:
        rec = r[1:]
        if all(rec[i + 1] in ids[t] for i, (t, _) in enumerate(bl.BILLING_LOOKUPS)) and rec[6] is not None:
            if dt.date(2026, 1, 1) <= rec[6] <= dt.date(2026, 3, 31):
                net = None if rec[8] is None or rec[9] is None else rec[8] - rec[9]
                key = int(rec[6].strftime("%Y%m%d"))
                expected.add((*rec[:6], key, rec[7], rec[8], rec[9], net))
    built = bl.build_billing_fact(spark, root)
    rows_equal(built.fact_natural.collect(), sorted(expected, key=str))
    assert built.fact.count() == len(expected)


def test_billing_on_odd_tables_matches_plain_parser(spark):
    import os

    import duckdb

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    files = duckdb.connect().execute(f"SELECT file_name, content FROM '{odd}/billing_files.parquet'").fetchall()
    good, bad = reference_parse(files)
    load = bl.load_billing(spark, odd)
    rows_equal(load.good.select(*bl.OUTPUT).collect(), good)
    assert load.rejected.count() == bad
