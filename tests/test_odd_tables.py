"""Every job with reference SQL, run over the odd table set (nulls, repeated rows and keys)."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests import test_audits, test_customers, test_healthcare, test_retail_reports, test_sales_loads, test_stars
from tests import test_versioned_sales
from tests.conftest import RAW_TABLES, rows_equal

CASES = {}
for module in (test_retail_reports, test_healthcare, test_customers, test_sales_loads, test_audits, test_stars,
               test_versioned_sales):
    for name, case in module.CASES.items():
        CASES[name] = case[:2]


@pytest.fixture(scope="module")
def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def odd_duck(odd_root):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_root}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_duck, odd_root, name):
    job, sql = CASES[name]
    rows_equal(job(spark, odd_root).collect(), odd_duck.execute(sql).fetchall())
