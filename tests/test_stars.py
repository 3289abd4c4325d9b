"""Star and normalized builds against reference SQL, plus their written tables."""

from __future__ import annotations

import pytest

from starkit.plans import stars as st
from tests.conftest import rows_equal

CASES = {
    "retail_star_build": (st.retail_star_build, st.RETAIL_STAR_BUILD_SQL, True),
    "normalized_star_build": (st.normalized_star_build, st.NORMALIZED_STAR_BUILD_SQL, False),
    "hierarchy_sales_report": (st.hierarchy_sales_report, st.HIERARCHY_SALES_REPORT_SQL, True),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, duck, root, name):
    job, sql, ordered = CASES[name]
    rows_equal(job(spark, root).collect(), duck.execute(sql).fetchall(), ordered=ordered)


def test_retail_star_tables(spark, root, duck):
    star = st.build_retail_star(spark, root)
    counts = {r.table_name: r.row_count for r in star.row_counts.collect()}
    lo, hi = duck.execute("SELECT min(CAST(sold_at AS DATE)), max(CAST(sold_at AS DATE)) FROM sales_batches").fetchone()
    assert counts["dim_date"] == (hi - lo).days + 1
    assert counts["fact_sales"] == duck.execute("SELECT count(DISTINCT sale_id) FROM sales_batches").fetchone()[0]


def test_normalized_levels_link_to_parents(spark, root):
    star = st.build_normalized_star(spark, root)
    audit = {(r.table_name, r.rule_name, r.column_name): r.violations for r in star.audit.collect()}
    for (table, rule, col), n in audit.items():
        if table.startswith("dim_") and table not in ("dim_customer",):
            assert n == 0, (table, rule, col)
    brands = star.levels["brand"].collect()
    assert all(b.category_id is not None for b in brands)
    homes = spark.read.parquet(f"{root}/customer_master.parquet").where("city is not null and state is not null")
    assert star.customers.where("city_id is not null").count() == homes.select("customer_id").distinct().count()
    assert star.days.where("month_id is null").count() == 0
