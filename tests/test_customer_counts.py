"""Counts of customers per membership and month."""

from __future__ import annotations

import datetime as dt

from starkit.plans.customer_behavior import members_by_month, months_held


def test_unchanged_members_make_one_row_a_month(spark):
    versions = spark.range(100).selectExpr("id customer_id", "'GOLD' membership", "date'2025-01-01' effective_date", "date'9999-12-31' expiry_date")
    changed = spark.sql("""select * from values (100L, 'GOLD', date'2025-01-01', date'2025-02-09'), (100L, 'GOLD', date'2025-02-10', date'2025-02-19'),
                           (100L, 'BASIC', date'2025-02-20', date'9999-12-31') as v(customer_id, membership, effective_date, expiry_date)""")
    months = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    assert months_held(versions.union(changed), *months).count() == 4
    found = {(r.month_start.month, r.membership): tuple(r)[2:] for r in members_by_month(versions.union(changed), *months).collect()}
    assert found == {(1, "GOLD"): (101, 3131, 101), (2, "GOLD"): (101, 2819, 100), (2, "BASIC"): (1, 9, 1)}
