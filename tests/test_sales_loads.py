"""Incremental sales loads against reference SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest

from starkit.plans import customer_behavior as cb
from starkit.plans import customer_reach, month_end
from starkit.plans import sales_loads as sl
from starkit.plans import sales_summaries as ss
from tests.conftest import rows_equal

CASES = {
    "sales_incremental_load": (sl.sales_incremental_load, sl.SALES_INCREMENTAL_LOAD_SQL, True),
    "sales_merge_counts": (sl.sales_merge_counts, sl.SALES_MERGE_COUNTS_SQL, True),
    "sales_change_feed": (sl.sales_change_feed, sl.SALES_CHANGE_FEED_SQL, False),
    "pending_inserts": (sl.pending_inserts, sl.PENDING_INSERTS_SQL, True),
    "rows_after_mark": (sl.rows_after_mark, sl.ROWS_AFTER_MARK_SQL, False),
    "sales_table_as_of": (sl.sales_table_as_of, sl.SALES_TABLE_AS_OF_SQL, True),
    "cancelled_sales_purge": (sl.cancelled_sales_purge, sl.CANCELLED_SALES_PURGE_SQL, True),
    "restore_deleted_sales": (sl.restore_deleted_sales, sl.RESTORE_DELETED_SALES_SQL, True),
    "sales_what_if_copy": (sl.sales_what_if_copy, sl.SALES_WHAT_IF_COPY_SQL, True),
    "daily_sales_summary_refresh": (ss.daily_sales_summary_refresh, ss.DAILY_SALES_SUMMARY_REFRESH_SQL, True),
    "branch_revenue_summary_refresh": (ss.branch_revenue_summary_refresh, ss.BRANCH_REVENUE_SUMMARY_REFRESH_SQL, True),
    "sales_summary_history": (ss.sales_summary_history, ss.SALES_SUMMARY_HISTORY_SQL, True),
    "month_end_close": (month_end.month_end_close, month_end.MONTH_END_CLOSE_SQL, True),
    "customer_reach": (customer_reach.customer_reach, customer_reach.CUSTOMER_REACH_SQL, True),
    "customer_recent_spend": (cb.customer_recent_spend, cb.CUSTOMER_RECENT_SPEND_SQL, True),
    "sales_stream_merge": (sl.sales_stream_merge, sl.SALES_STREAM_MERGE_SQL, True),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, duck, root, name):
    job, sql, ordered = CASES[name]
    rows_equal(job(spark, root).collect(), duck.execute(sql).fetchall(), ordered=ordered)


def test_incremental_load_audits(spark, root):
    out = sl.load_incrementally(spark, root)
    assert out["duplicates"].count() == 0
    counts = [r.rows_after_batch for r in out["row_counts"].orderBy("batch_id").collect()]
    assert counts == sorted(counts) and counts[-1] == out["table"].count()


def test_orphan_check_does_not_sort_sales(spark):
    sales = spark.createDataFrame([(1, 7, 5), (2, 8, 5), (3, None, 6)], "sale_id long, customer_id long, product_id long")
    customers, products = spark.createDataFrame([(7,)], "customer_id long"), spark.createDataFrame([(5,)], "product_id long")
    found = sl.orphan_rows(sales, customers, products)
    assert sorted((r.sale_id, r.missing, r.missing_id) for r in found.collect()) == [(2, "customer", 8), (3, "customer", None), (3, "product", 6)]
    joins = [x for x in found._jdf.queryExecution().executedPlan().toString().splitlines() if "LeftSemi" in x]
    assert joins and all("ShuffledHashJoin" in x for x in joins)
