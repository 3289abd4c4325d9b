"""Retail reports against their reference SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest

from starkit.plans import retail_reports as rr
from tests.conftest import rows_equal

# (job, reference SQL, whether row order is part of the result)
CASES = {
    "total_revenue": (rr.total_revenue, rr.TOTAL_REVENUE_SQL, False),
    "sales_dashboard": (rr.sales_dashboard, rr.SALES_DASHBOARD_SQL, False),
    "customer_sales": (rr.customer_sales, rr.CUSTOMER_SALES_SQL, True),
    "customer_purchase_profile": (rr.customer_purchase_profile, rr.CUSTOMER_PURCHASE_PROFILE_SQL, True),
    "customer_frequency": (rr.customer_frequency, rr.CUSTOMER_FREQUENCY_SQL, True),
    "top_customers": (rr.top_customers, rr.TOP_CUSTOMERS_SQL, True),
    "customer_ranking": (rr.customer_ranking, rr.CUSTOMER_RANKING_SQL, True),
    "customer_value_segments": (rr.customer_value_segments, rr.CUSTOMER_VALUE_SEGMENTS_SQL, True),
    "membership_behavior": (rr.membership_behavior, rr.MEMBERSHIP_BEHAVIOR_SQL, True),
    "customer_monthly_trend": (rr.customer_monthly_trend, rr.CUSTOMER_MONTHLY_TREND_SQL, True),
    "customer_weekly_trend": (rr.customer_weekly_trend, rr.CUSTOMER_WEEKLY_TREND_SQL, True),
    "customer_state_revenue": (rr.customer_state_revenue, rr.CUSTOMER_STATE_REVENUE_SQL, True),
    "customer_revenue_view": (rr.customer_revenue_view, rr.CUSTOMER_REVENUE_VIEW_SQL, True),
    "product_sales": (rr.product_sales, rr.PRODUCT_SALES_SQL, True),
    "product_performance": (rr.product_performance, rr.PRODUCT_PERFORMANCE_SQL, True),
    "top_products": (rr.top_products, rr.TOP_PRODUCTS_SQL, True),
    "product_contribution": (rr.product_contribution, rr.PRODUCT_CONTRIBUTION_SQL, True),
    "category_revenue": (rr.category_revenue, rr.CATEGORY_REVENUE_SQL, True),
    "brand_revenue": (rr.brand_revenue, rr.BRAND_REVENUE_SQL, True),
    "branch_sales": (rr.branch_sales, rr.BRANCH_SALES_SQL, True),
    "branch_performance": (rr.branch_performance, rr.BRANCH_PERFORMANCE_SQL, True),
    "top_branches": (rr.top_branches, rr.TOP_BRANCHES_SQL, True),
    "branch_category_mix": (rr.branch_category_mix, rr.BRANCH_CATEGORY_MIX_SQL, True),
    "branch_state_revenue": (rr.branch_state_revenue, rr.BRANCH_STATE_REVENUE_SQL, True),
    "city_revenue": (rr.city_revenue, rr.CITY_REVENUE_SQL, True),
    "region_revenue": (rr.region_revenue, rr.REGION_REVENUE_SQL, True),
    "daily_sales": (rr.daily_sales, rr.DAILY_SALES_SQL, True),
    "daily_cumulative_revenue": (rr.daily_cumulative_revenue, rr.DAILY_CUMULATIVE_REVENUE_SQL, True),
    "running_revenue": (rr.running_revenue, rr.RUNNING_REVENUE_SQL, True),
    "weekly_revenue": (rr.weekly_revenue, rr.WEEKLY_REVENUE_SQL, True),
    "monthly_revenue": (rr.monthly_revenue, rr.MONTHLY_REVENUE_SQL, True),
    "quarterly_revenue": (rr.quarterly_revenue, rr.QUARTERLY_REVENUE_SQL, True),
    "weekend_vs_weekday": (rr.weekend_vs_weekday, rr.WEEKEND_VS_WEEKDAY_SQL, False),
    "status_revenue": (rr.status_revenue, rr.STATUS_REVENUE_SQL, True),
    "orders_with_status": (rr.orders_with_status, rr.ORDERS_WITH_STATUS_SQL, True),
    "orders_after": (rr.orders_after, rr.ORDERS_AFTER_SQL, True),
    "customer_retention_cohorts": (rr.customer_retention_cohorts, rr.CUSTOMER_RETENTION_COHORTS_SQL, True),
    "sales_wide": (rr.sales_wide, rr.SALES_WIDE_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, duck, root, name):
    job, sql, ordered = CASES[name]
    actual = job(spark, root).collect()
    expected = duck.execute(sql).fetchall()
    rows_equal(actual, expected, ordered=ordered)
