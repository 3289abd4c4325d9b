"""Reports over a small bookshop data set with known answers.

Four readers, four books and nine orders of March 2026; prices and expected
totals are worked out by hand. All of it is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pytest

from starkit.plans import retail_reports as rr

D = decimal.Decimal
BOOKS = {1: ("Atlases", 80), 2: ("Novels", 15), 3: ("Novels", 22), 4: ("Poetry", 9)}
# order, reader, book, copies, March day and hour, whether it was picked up
ORDERS = [
    (21, 3, 1, 1, 2, 10, True),
    (22, 1, 2, 4, 2, 16, True),
    (23, 4, 4, 3, 5, 9, False),
    (24, 3, 3, 2, 9, 11, True),
    (25, 2, 2, 1, 9, 0, True),
    (26, 1, 1, 2, 14, 18, True),
    (27, 3, 4, 7, 20, 12, False),
    (28, 2, 3, 5, 21, 15, True),
    (29, 3, 2, 2, 30, 8, True),
]


@pytest.fixture(scope="module")
def orders_root(spark):
    root = tempfile.mkdtemp(prefix="orders-")
    readers = [(i, f"Reader {i}", None, None, "Tartu", "Estonia", "Gold", "Retail", dt.date(2026, 1, 1)) for i in range(1, 5)]
    spark.createDataFrame(
        readers,
        "customer_id long, customer_name string, email string, phone string, city string, state string, "
        "membership string, segment string, signup_date date",
    ).write.parquet(os.path.join(root, "customer_master.parquet"))
    spark.createDataFrame(
        [(i, f"Book {i}", shelf, "Press", D(price)) for i, (shelf, price) in BOOKS.items()],
        "product_id long, product_name string, category string, brand string, unit_price decimal(10,2)",
    ).write.parquet(os.path.join(root, "products.parquet"))
    spark.createDataFrame(
        [(1, "Corner shop", "Tartu", "Estonia", "North", None)],
        "branch_id long, branch_name string, city string, state string, region string, manager_name string",
    ).write.parquet(os.path.join(root, "branches.parquet"))
    rows = []
    for order, reader, book, copies, day, hour, done in ORDERS:
        price = D(BOOKS[book][1])
        at = dt.datetime(2026, 3, day, hour)
        status = "PICKED UP" if done else "WAITING"
        rows.append((order, 20260401, reader, book, 1, copies, price, price * copies, at, status, dt.datetime(2026, 4, 1)))
    spark.createDataFrame(
        rows,
        "sale_id long, batch_id long, customer_id long, product_id long, branch_id long, quantity long, "
        "unit_price decimal(10,2), total_amount decimal(12,2), sold_at timestamp_ntz, status string, "
        "loaded_at timestamp_ntz",
    ).write.parquet(os.path.join(root, "sales_batches.parquet"))
    return root


def test_totals(spark, orders_root):
    assert rr.total_revenue(spark, orders_root).first().total_revenue == D(589)
    by_reader = {r.customer_id: (r.n, r.rev) for r in rr.customer_sales(spark, orders_root).collect()}
    assert by_reader == {1: (2, D(220)), 2: (2, D(125)), 3: (4, D(217)), 4: (1, D(27))}
    assert [(r.customer_id, r.n) for r in rr.customer_frequency(spark, orders_root).collect()] == [(3, 4), (1, 2), (2, 2), (4, 1)]
    assert [r.customer_id for r in rr.top_customers(spark, orders_root, k=3).collect()] == [1, 3, 2]
    ranked = [(r.customer_id, r.row_num) for r in rr.customer_ranking(spark, orders_root).collect()]
    assert ranked == [(1, 1), (3, 2), (2, 3), (4, 4)]


def test_shelves_and_statuses(spark, orders_root):
    shelves = [(r.category, r.rev) for r in rr.category_revenue(spark, orders_root).collect()]
    assert shelves == [("Novels", D(259)), ("Atlases", D(240)), ("Poetry", D(90))]
    assert {r.status: r.rev for r in rr.status_revenue(spark, orders_root).collect()} == {"PICKED UP": D(499), "WAITING": D(90)}
    assert [r.sale_id for r in rr.orders_with_status(spark, orders_root, "WAITING").collect()] == [23, 27]
    # The order made at midnight of 9 March is not after it.
    after = [r.sale_id for r in rr.orders_after(spark, orders_root, "2026-03-09 00:00:00").collect()]
    assert after == [24, 26, 27, 28, 29]
