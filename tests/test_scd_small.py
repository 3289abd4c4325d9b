"""SCD operators on small hand-built dimensions (values invented for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starkit.operators import scd
from starkit.plans.customers import HYBRID_POLICY, TYPE2_POLICY, TYPE6_POLICY

D = dt.date
OPEN = D(9999, 12, 31)
UPD_SCHEMA = (
    "update_id long, customer_id long, customer_name string, city string, state string, "
    "membership string, segment string, effective_date date"
)


def _type2_start(spark):
    rows = [
        (1, 101, "Asha", "Pune", "MH", "Silver", "Retail", D(2026, 1, 1), OPEN, True),
        (2, 102, "Ravi", "Kochi", "KL", "Gold", "Retail", D(2026, 1, 1), OPEN, True),
    ]
    return spark.createDataFrame(
        rows,
        "customer_key long, customer_id long, customer_name string, city string, state string, membership string, "
        "segment string, effective_date date, expiry_date date, is_current boolean",
    )


def _hybrid_start(spark):
    return _type2_start(spark).select(
        "customer_key", "customer_id", "customer_name", "city",
        F.lit(None).cast("string").alias("previous_city"), "state",
        F.col("membership").alias("current_membership"),
        F.lit(None).cast("string").alias("previous_membership"),
        F.col("membership").alias("historical_membership"),
        "segment", "effective_date", "expiry_date", "is_current",
    )


def _updates(spark, rows):
    return spark.createDataFrame(rows, UPD_SCHEMA)


BASIC = [
    (1, 101, "Asha", "Mysuru", "KA", "Gold", "Premium", D(2026, 4, 1)),
    (2, 105, "Neel", "Goa", "GA", "Bronze", "Retail", D(2026, 4, 1)),
]


def test_type2_expires_and_inserts(spark):
    out = scd.add_versions(_type2_start(spark), _updates(spark, BASIC), "customer_id", "customer_key", "update_id", TYPE2_POLICY)
    rows = {(r.customer_id, r.effective_date): r for r in out.collect()}
    assert len(rows) == 4
    old, new = rows[(101, D(2026, 1, 1))], rows[(101, D(2026, 4, 1))]
    assert (old.city, old.expiry_date, old.is_current) == ("Pune", D(2026, 3, 31), False)
    assert (new.city, new.membership, new.expiry_date, new.is_current) == ("Mysuru", "Gold", OPEN, True)
    assert rows[(105, D(2026, 4, 1))].is_current
    assert sorted(r.customer_key for r in rows.values()) == [1, 2, 3, 4]
    assert old.customer_key == 1


def test_type6_and_hybrid(spark):
    t6 = scd.add_versions(_hybrid_start(spark).drop("previous_city"), _updates(spark, BASIC), "customer_id",
                          "customer_key", "update_id", TYPE6_POLICY)
    r6 = {(r.customer_id, r.effective_date): r for r in t6.collect()}
    assert len(r6) == 3
    old, new = r6[(101, D(2026, 1, 1))], r6[(101, D(2026, 4, 1))]
    assert (old.current_membership, old.previous_membership, old.historical_membership) == ("Silver", None, "Silver")
    assert (new.current_membership, new.previous_membership, new.historical_membership) == ("Gold", "Silver", "Gold")
    hy = scd.add_versions(_hybrid_start(spark), _updates(spark, BASIC), "customer_id", "customer_key", "update_id",
                          HYBRID_POLICY)
    rh = {(r.customer_id, r.effective_date): r for r in hy.collect()}
    for r in (rh[(101, D(2026, 1, 1))], rh[(101, D(2026, 4, 1))]):
        assert (r.city, r.previous_city, r.state, r.current_membership, r.previous_membership) == (
            "Mysuru", "Pune", "KA", "Gold", "Silver")
    assert (rh[(101, D(2026, 1, 1))].historical_membership, rh[(101, D(2026, 1, 1))].segment) == ("Silver", "Retail")
    assert (rh[(101, D(2026, 4, 1))].historical_membership, rh[(101, D(2026, 4, 1))].segment) == ("Gold", "Premium")


def test_backdated_replayed_and_same_day_updates_change_nothing(spark):
    rows = [
        (1, 101, "Asha", "Mysuru", "KA", "Gold", "Premium", D(2026, 4, 1)),
        (2, 101, "Asha", "Delhi", "DL", "Gold", "Premium", D(2026, 4, 1)),  # same day again
        (3, 101, "Asha", "Agra", "UP", "Gold", "Premium", D(2026, 2, 1)),  # back-dated
        (4, 101, "Asha", None, "KA", "Gold", "", D(2026, 5, 1)),  # value to NULL, segment to empty
        (5, 102, "Ravi", "Kochi", "KL", "Gold", "Retail", D(2025, 12, 1)),  # before the first version
    ]
    once = scd.add_versions(_type2_start(spark), _updates(spark, rows), "customer_id", "customer_key", "update_id",
                            TYPE2_POLICY)
    got = sorted((r.customer_id, r.effective_date, r.city, r.segment, r.is_current) for r in once.collect())
    assert got == [
        (101, D(2026, 1, 1), "Pune", "Retail", False),
        (101, D(2026, 4, 1), "Mysuru", "Premium", False),
        (101, D(2026, 5, 1), None, "", True),
        (102, D(2026, 1, 1), "Kochi", "Retail", True),
    ]
    # Replaying the same batch on the stored result changes nothing.
    once = once.checkpoint()
    twice = scd.add_versions(once, _updates(spark, rows), "customer_id", "customer_key", "update_id", TYPE2_POLICY)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    # History of one key in effective-date order; the version valid on a day.
    hist = [(r.effective_date, r.expiry_date) for r in scd.history(twice, "customer_id", [101]).collect()]
    assert hist == [(D(2026, 1, 1), D(2026, 3, 31)), (D(2026, 4, 1), D(2026, 4, 30)), (D(2026, 5, 1), OPEN)]
    assert [r.city for r in scd.as_of(twice, D(2026, 4, 30)).where("customer_id = 101").collect()] == ["Mysuru"]
    # Intervals are contiguous and there is one current row per key.
    cur = twice.groupBy("customer_id").agg(F.count_if("is_current").alias("n")).collect()
    assert all(r.n == 1 for r in cur)


def test_type1_and_type3_in_place(spark):
    dim = _type2_start(spark).select("customer_key", "customer_id", "customer_name", "city", "state",
                                     F.col("membership").alias("current_membership"),
                                     F.lit(None).cast("string").alias("previous_membership"), "segment")
    rows = BASIC + [(3, 101, "Asha", "Mysuru", "KA", "Gold", "Premium", D(2026, 5, 1))]
    t3 = scd.overwrite_in_place(
        dim, _updates(spark, rows), "customer_id", "effective_date", "update_id",
        {"city": "city", "state": "state", "current_membership": "membership", "segment": "segment"},
        since=F.lit(D(2026, 1, 1)), previous={"previous_membership": "current_membership"},
    )
    got = {r.customer_id: r for r in t3.collect()}
    assert len(got) == 2
    assert (got[101].city, got[101].current_membership, got[101].previous_membership) == ("Mysuru", "Gold", "Gold")
    assert got[101].customer_key == 1 and got[102].previous_membership is None


def test_customer_with_a_third_of_all_updates(spark):
    """Its versions span several ranges and still follow one another without gap or overlap."""
    days = [D(2026, 1 + i // 28, 1 + i % 28) for i in range(90)]
    rows = [(2 * i, 101, f"Asha {i}", "Mysuru", "KA", "Gold", "Premium", d) for i, d in enumerate(days)]
    rows += [(2 * i + 1, 101, "Late", "Agra", "UP", "Gold", "Premium", D(2025, 6, 1)) for i in range(0, 90, 9)]
    rows += [(1000 + i, 102 + i % 4, "Neel", "Goa", "GA", "Bronze", "Retail", D(2026, 6, 1)) for i in range(180)]
    dim = scd.add_versions(
        _hybrid_start(spark), _updates(spark, rows), "customer_id", "customer_key", "update_id", HYBRID_POLICY
    )
    got = sorted((r.effective_date, r.expiry_date, r.is_current) for r in dim.where("customer_id = 101").collect())
    assert [g[0] for g in got[1:]] == [d for d in days if d > got[0][0]]
    assert all(a[1] + dt.timedelta(days=1) == b[0] for a, b in zip(got, got[1:]))
    assert [g[2] for g in got] == [False] * (len(got) - 1) + [True]
