"""Customer dimension jobs against reference SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest

from starkit.plans import customer_behavior as cb
from starkit.plans import customers as cu
from tests.conftest import rows_equal

CASES = {
    "customer_version_history": (cu.customer_version_history, cu.CUSTOMER_VERSION_HISTORY_SQL, True),
    "customer_change_detection": (cu.customer_change_detection, cu.CUSTOMER_CHANGE_DETECTION_SQL, True),
    "customer_attribute_diff": (cu.customer_attribute_diff, cu.CUSTOMER_ATTRIBUTE_DIFF_SQL, False),
    "customer_surrogate_keys": (cu.customer_surrogate_keys, cu.CUSTOMER_SURROGATE_KEYS_SQL, True),
    "customer_scd_initial_load": (cu.customer_scd_initial_load, cu.CUSTOMER_SCD_INITIAL_LOAD_SQL, True),
    "customer_scd1_refresh": (cu.customer_scd1_refresh, cu.CUSTOMER_SCD1_REFRESH_SQL, True),
    "customer_scd3_refresh": (cu.customer_scd3_refresh, cu.CUSTOMER_SCD3_REFRESH_SQL, True),
    "customer_scd2_history": (cu.customer_scd2_history, cu.CUSTOMER_SCD2_HISTORY_SQL, True),
    "customer_scd6_history": (cu.customer_scd6_history, cu.CUSTOMER_SCD6_HISTORY_SQL, True),
    "customer_hybrid_history": (cu.customer_hybrid_history, cu.CUSTOMER_HYBRID_HISTORY_SQL, True),
    "customer_current_versions": (cu.customer_current_versions, cu.CUSTOMER_CURRENT_VERSIONS_SQL, True),
    "customer_as_of": (cu.customer_as_of, cu.CUSTOMER_AS_OF_SQL, True),
    "membership_census": (cb.membership_census, cb.MEMBERSHIP_CENSUS_SQL, True),
    "audit_scd_counts": (cu.audit_scd_counts, cu.AUDIT_SCD_COUNTS_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, duck, root, name):
    job, sql, ordered = CASES[name]
    rows_equal(job(spark, root).collect(), duck.execute(sql).fetchall(), ordered=ordered)


def test_type1_counts_and_hybrid_counts(spark, root, duck):
    run = cu.refresh_type1(spark, root)
    counts = {r.table_name: r.row_count for r in run.counts.collect()}
    assert counts["before"] == counts["after"] == duck.execute(
        "SELECT count(DISTINCT customer_id) FROM customer_master"
    ).fetchone()[0]
    hy = cu.hybrid_with_counts(spark, root)
    c = {r.metric: r.value for r in hy.counts.collect()}
    assert c["total_rows"] == c["current_rows"] + c["historical_rows"] == hy.dimension.count()
    assert c["current_rows"] == counts["after"]
