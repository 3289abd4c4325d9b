"""Version-bound sales fact against reference SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest

from starkit.plans import versioned_sales as vs
from tests.conftest import rows_equal

CASES = {
    "versioned_sales_fact_build": (vs.versioned_sales_fact_build, vs.VERSIONED_SALES_FACT_BUILD_SQL),
    "sales_as_purchased": (vs.sales_as_purchased, vs.SALES_AS_PURCHASED_SQL),
    "sales_at_sale_date_version": (vs.sales_at_sale_date_version, vs.SALES_AT_SALE_DATE_VERSION_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, duck, root, name):
    job, sql = CASES[name]
    rows_equal(job(spark, root).collect(), duck.execute(sql).fetchall(), ordered=True)


def test_bound_sales_carry_keys_not_names(spark, root, tmp_path):
    vs.build_versioned_sales(spark, root, f"{tmp_path}/out")
    columns = spark.read.parquet(f"{tmp_path}/out/stg_sales_bound").columns
    assert "customer_key" in columns and not {"customer_name", "city", "historical_membership", "segment"} & set(columns)
