"""Audits against reference SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest

from starkit.plans import audits as au
from tests.conftest import rows_equal

CASES = {
    "audit_row_counts": (au.audit_row_counts, au.AUDIT_ROW_COUNTS_SQL),
    "audit_duplicate_keys": (au.audit_duplicate_keys, au.AUDIT_DUPLICATE_KEYS_SQL),
    "audit_orphans": (au.audit_orphans, au.AUDIT_ORPHANS_SQL),
    "audit_constraints": (au.audit_constraints, au.AUDIT_CONSTRAINTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, duck, root, name):
    job, sql = CASES[name]
    rows_equal(job(spark, root).collect(), duck.execute(sql).fetchall())


def test_orphan_audit_finds_current_sales_once(spark, root):
    plan = au.audit_orphans(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "sales_batches" not in plan
