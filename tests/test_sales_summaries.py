"""Summaries and the monthly close, load by load, against plain recomputation.

The sales are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from starkit.operators.history import take_snapshot
from starkit.operators.summary import summary_at
from starkit.plans import month_end, sales_summaries as ss
from starkit.plans.sales_loads import KEY
from tests.conftest import rows_equal

SCHEMA = """sale_id long, batch_id long, customer_id long, product_id long, branch_id long, quantity long,
 unit_price decimal(10,2), total_amount decimal(12,2), sold_at timestamp_ntz, status string, loaded_at timestamp_ntz"""
BATCHES = [20250130, 20250131, 20250201, 20250215, 20250301, 20250302, 20250305]


@pytest.fixture(scope="module")
def deliveries():
    """Per batch: new sales, corrections of amount, day or branch, repeats without a change, and verbatim copies."""
    rng, current, batches = random.Random(5), {}, {}
    for n, batch in enumerate(BATCHES):
        rows = []
        for sale in set(rng.sample(range(60), 20)) if n else set(range(25)):
            day = dt.datetime(2025, 1, 28, 12) + dt.timedelta(days=rng.choice([0, 1, 2, 5, 33]))
            amount = rng.choice([None, *map(Decimal, ("1.00", "2.50", "99.99"))])
            old = current.get(sale)
            row = old if old and rng.random() < 0.3 else (rng.choice([1, None]), 1, rng.choice([1, 2]), rng.choice([1, 3]), None, amount, day, "PENDING")
            current[sale] = row
            rows += [(sale, batch, *row, day)] * rng.choice([1, 1, 2])
        batches[batch] = rows
    return batches


def books(deliveries, upto):
    state = {}
    for batch, rows in deliveries.items():
        state |= {r[0]: r[2:10] for r in rows if batch <= upto}
    return state


def daily(state):
    days = defaultdict(list)
    for row in state.values():
        days[row[6].date()].append(row)
    amounts = {day: [r[5] for r in rows if r[5] is not None] for day, rows in days.items()}
    return [
        (day, len(rows), sum(r[3] for r in rows), sum(amounts[day]), len(amounts[day]),
         max(amounts[day], default=None), min(amounts[day], default=None))
        for day, rows in days.items()
    ]


def test_summary_follows_each_batch(spark, deliveries, tmp_path):
    path, seen = str(tmp_path), []
    for run in (BATCHES[:3], BATCHES[3:4], [], BATCHES[4:5], BATCHES[5:]):
        # A run gets its new batches alone: it can't read earlier ones again.
        history = spark.createDataFrame([r for b in run for r in deliveries[b]], SCHEMA)
        summary = ss.refresh_sales_summary(spark, history, path, "daily", ss.BY_DAY, "date")
        seen += run
        assert summary.mark() == seen[-1]
        for batch in seen:
            found = summary_at(summary, ["sale_date"], batch).drop("batch_id").collect()
            rows_equal(found, daily(books(deliveries, batch)))
        if run == BATCHES[3:4]:
            take_snapshot(ss.sales_feed(spark, path), KEY, ss.sales_snapshots(spark, path))
            # What a stopped run leaves behind has no record, so no one reads it.
            spark.range(3).write.parquet(f"{path}/daily/rows/stopped")
    for before, batch in zip(BATCHES, BATCHES[1:]):
        changed = {r.sale_date for r in summary.read(after=before, upto=batch).collect()}
        touched = {r[1][6].date() for r in books(deliveries, before).items() ^ books(deliveries, batch).items()}
        assert changed == touched


def test_months_are_closed_once(spark, deliveries, tmp_path):
    path = str(tmp_path)
    history = spark.createDataFrame([r for rows in deliveries.values() for r in rows], SCHEMA)
    month_end.close_books(spark, history, path, upto=202501)
    pending = month_end.pending_changes(spark, path)
    count = pending.count()
    assert count and pending.agg({"batch_id": "min"}).first()[0] == 20250201
    assert month_end.pending_changes(spark, path).count() == count
    for _ in range(2):  # the second call finds nothing to post
        posted = month_end.close_books(spark, history, path)
        assert posted.mark() == 202503 and month_end.pending_changes(spark, path).count() == 0
    assert len(os.listdir(f"{path}/journal/rows")) == 2
    expected, old = [], {}
    for close in (202501, 202502, 202503):
        new = {k: (r[6].date().replace(day=1), r[5]) for k, r in books(deliveries, close * 100 + 99).items()}
        assert {r.sale_id for r in month_end.books_at(spark, path, close).collect()} == set(new)
        for month in {m for m, _ in [*old.values(), *new.values()]}:
            a, b = ({k: v for k, (m, v) in book.items() if m == month} for book in (old, new))
            changes = len(b.keys() - a.keys()), len(a.keys() - b.keys()), sum(a[k] != b[k] for k in a.keys() & b.keys())
            before, after = (sum(v or 0 for v in x.values()) for x in (a, b))
            if any(changes):
                expected.append((close, month, *changes, Decimal(before), Decimal(after), Decimal(after - before)))
        old = new
    rows_equal(posted.read().collect(), expected)
