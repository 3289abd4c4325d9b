"""Customer dimension jobs: change detection, surrogate keys and SCD Types 1, 2, 3, 6 and hybrid.

Inputs: ``customer_master`` (the initial export; verbatim repeats count once)
and ``customer_updates`` (change records in arrival order, ``update_id``
being the arrival sequence; verbatim repeats count once and rows without a
customer id are ignored). The first version of every master customer takes
effect on 2025-01-01 and stays open until 9999-12-31.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.functions.dates import OPEN_END
from starkit.operators import scd
from starkit.operators.keys import assign_keys, continue_keys
from starkit.operators.quality import row_counts
from starkit.session import run_folder, write_table
from starkit.sources.tables import read_table

FIRST_EFFECTIVE = dt.date(2025, 1, 1)
ATTRIBUTES = ["customer_name", "city", "state", "membership", "segment"]
TRACKED = ["city", "state", "membership", "segment"]


def master(spark: SparkSession, root: str) -> DataFrame:
    """Master customers without verbatim repeats, with the attributes the dimensions keep."""
    return read_table(spark, root, "customer_master").select("customer_id", *ATTRIBUTES).distinct()


def updates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "customer_updates").where(F.col("customer_id").isNotNull()).distinct()


def _validity(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("effective_date", F.lit(FIRST_EFFECTIVE))
        .withColumn("expiry_date", F.lit(OPEN_END).cast("date"))
        .withColumn("is_current", F.lit(True))
    )


# ---------------------------------------------------------------- change detection


def _blank_as_null_differs(a: str, b: str):
    return F.coalesce(F.col(a), F.lit("")) != F.coalesce(F.col(b), F.lit(""))


def _compared(spark: SparkSession, root: str) -> DataFrame:
    """Each update beside its customer's master row (inner join: absent customers give nothing)."""
    old = master(spark, root).select("customer_id", *[F.col(c).alias(f"old_{c}") for c in TRACKED])
    new = updates(spark, root).select("update_id", "customer_id", *[F.col(c).alias(f"new_{c}") for c in TRACKED])
    return new.join(old, "customer_id")


CUSTOMER_CHANGE_DETECTION_SQL = """
WITH m AS (SELECT DISTINCT * FROM customer_master),
u AS (SELECT DISTINCT * FROM customer_updates WHERE customer_id IS NOT NULL)
SELECT u.update_id, u.customer_id, m.city AS old_city, u.city AS new_city, m.state AS old_state, u.state AS new_state,
       m.membership AS old_membership, u.membership AS new_membership, m.segment AS old_segment, u.segment AS new_segment
FROM u JOIN m USING (customer_id)
WHERE coalesce(m.city, '') <> coalesce(u.city, '') OR coalesce(m.state, '') <> coalesce(u.state, '')
   OR coalesce(m.membership, '') <> coalesce(u.membership, '') OR coalesce(m.segment, '') <> coalesce(u.segment, '')
ORDER BY u.update_id
"""


def customer_change_detection(spark: SparkSession, root: str) -> DataFrame:
    """Updates that change a tracked attribute, with old and new values side by side.

    Text compares exactly, except that NULL and empty text count as equal;
    the name is not tracked.
    """
    cmp = _compared(spark, root)
    changed = None
    for c in TRACKED:
        d = _blank_as_null_differs(f"old_{c}", f"new_{c}")
        changed = d if changed is None else changed | d
    cols = ["update_id", "customer_id"] + [f"{p}_{c}" for c in TRACKED for p in ("old", "new")]
    return cmp.where(changed).select(*cols).orderBy("update_id")


CUSTOMER_ATTRIBUTE_DIFF_SQL = """
WITH m AS (SELECT DISTINCT * FROM customer_master),
u AS (SELECT DISTINCT * FROM customer_updates WHERE customer_id IS NOT NULL),
j AS (SELECT u.update_id, u.customer_id, m.city AS oc, u.city AS nc, m.state AS os, u.state AS ns,
             m.membership AS om, u.membership AS nm, m.segment AS og, u.segment AS ng
      FROM u JOIN m USING (customer_id))
SELECT update_id, customer_id, 'city' AS attribute, oc AS old_value, nc AS new_value FROM j WHERE coalesce(oc,'') <> coalesce(nc,'')
UNION ALL SELECT update_id, customer_id, 'state', os, ns FROM j WHERE coalesce(os,'') <> coalesce(ns,'')
UNION ALL SELECT update_id, customer_id, 'membership', om, nm FROM j WHERE coalesce(om,'') <> coalesce(nm,'')
UNION ALL SELECT update_id, customer_id, 'segment', og, ng FROM j WHERE coalesce(og,'') <> coalesce(ng,'')
"""


def customer_attribute_diff(spark: SparkSession, root: str) -> DataFrame:
    """One (update, attribute, old, new) row per changed attribute.

    One join and an ``inline`` of four (name, old, new) structs replace four
    separate joins: the update/master pair is read once.
    """
    cmp = _compared(spark, root)
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("attribute"), F.col(f"old_{c}").alias("old_value"), F.col(f"new_{c}").alias("new_value"))
            for c in TRACKED
        ]
    )
    long = cmp.select("update_id", "customer_id", F.inline(pairs))
    return long.where(_blank_as_null_differs("old_value", "new_value"))


# ---------------------------------------------------------------- surrogate keys


CUSTOMER_SURROGATE_KEYS_SQL = """
WITH m AS (SELECT DISTINCT customer_id FROM customer_master),
u AS (SELECT DISTINCT customer_id FROM customer_updates
      WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM m))
SELECT customer_id, row_number() OVER (ORDER BY customer_id)::BIGINT AS customer_key, 1 AS load_no FROM m
UNION ALL
SELECT customer_id, ((SELECT count(*) FROM m) + row_number() OVER (ORDER BY customer_id))::BIGINT, 2 FROM u
ORDER BY customer_key
"""


def customer_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Dense keys for master customers, then for new customers of the updates continuing from the maximum."""
    first = assign_keys(
        read_table(spark, root, "customer_master").select("customer_id").distinct(), ["customer_id"], "customer_key"
    ).withColumn("load_no", F.lit(1))
    first = write_table(first, f"{run_folder(spark, 'customer_keys')}/load_1")
    arriving = read_table(spark, root, "customer_updates").where(F.col("customer_id").isNotNull())
    second = continue_keys(first, arriving.select("customer_id").distinct(), "customer_id", "customer_key").withColumn(
        "load_no", F.lit(2)
    )
    return first.unionByName(second.select("customer_id", "customer_key", "load_no")).orderBy("customer_key")


# ---------------------------------------------------------------- initial versioned load


def initial_hybrid(spark: SparkSession, root: str) -> DataFrame:
    """First versioned load: one open, current version per master customer, keyed by customer id order."""
    keyed = assign_keys(master(spark, root), ["customer_id"], "customer_key")
    return _validity(
        keyed.select(
            "customer_key",
            "customer_id",
            "customer_name",
            "city",
            F.lit(None).cast("string").alias("previous_city"),
            "state",
            F.col("membership").alias("current_membership"),
            F.lit(None).cast("string").alias("previous_membership"),
            F.col("membership").alias("historical_membership"),
            "segment",
        )
    )


CUSTOMER_SCD_INITIAL_LOAD_SQL = """
SELECT row_number() OVER (ORDER BY customer_id)::BIGINT AS customer_key, customer_id, customer_name, city, state,
       membership AS current_membership, CAST(NULL AS VARCHAR) AS previous_membership, membership AS historical_membership,
       segment, DATE '2025-01-01' AS effective_date, DATE '9999-12-31' AS expiry_date, true AS is_current
FROM (SELECT DISTINCT * FROM customer_master) ORDER BY customer_key
"""


def customer_scd_initial_load(spark: SparkSession, root: str) -> DataFrame:
    """First load of the versioned customer dimension."""
    return initial_hybrid(spark, root).drop("previous_city").orderBy("customer_key")


# ---------------------------------------------------------------- Types 1 and 3

_SCD_SQL_BASE = """
m AS (SELECT DISTINCT * FROM customer_master),
u AS (SELECT DISTINCT * FROM customer_updates WHERE customer_id IS NOT NULL),
a AS (
  SELECT u.*, m.customer_id IS NOT NULL AS known,
         max(u.effective_date) OVER (PARTITION BY u.customer_id ORDER BY u.update_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM u LEFT JOIN (SELECT customer_id FROM m) m USING (customer_id)),
b AS (SELECT *, CASE WHEN known THEN greatest(coalesce(prev_max, DATE '2025-01-01'), DATE '2025-01-01')
                     ELSE prev_max END AS bar FROM a),
acc AS (SELECT * FROM b WHERE bar IS NULL OR effective_date > bar),
keys AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_key FROM m)
"""

CUSTOMER_SCD1_REFRESH_SQL = "WITH " + _SCD_SQL_BASE + """,
last AS (SELECT * FROM acc WHERE known QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY update_id DESC) = 1)
SELECT k.customer_key::BIGINT AS customer_key, m.customer_id, m.customer_name,
       CASE WHEN l.customer_id IS NULL THEN m.city ELSE l.city END AS city,
       CASE WHEN l.customer_id IS NULL THEN m.state ELSE l.state END AS state,
       CASE WHEN l.customer_id IS NULL THEN m.membership ELSE l.membership END AS membership,
       CASE WHEN l.customer_id IS NULL THEN m.segment ELSE l.segment END AS segment
FROM m JOIN keys k USING (customer_id) LEFT JOIN last l USING (customer_id)
ORDER BY customer_key
"""


def _type1_start(spark: SparkSession, root: str) -> DataFrame:
    return assign_keys(master(spark, root), ["customer_id"], "customer_key").select("customer_key", *master(spark, root).columns)


@dataclass
class Refreshed:
    """A refreshed dimension and the row counts taken around the refresh."""

    dimension: DataFrame
    counts: DataFrame


def refresh_type1(spark: SparkSession, root: str, out: str | None = None) -> Refreshed:
    """Type 1: write the keyed master, overwrite it from accepted updates, count rows before and after."""
    out = out or run_folder(spark, "customer_scd1")
    dim = write_table(
        _type1_start(spark, root).select("customer_key", "customer_id", *ATTRIBUTES), f"{out}/dim_customer_v1"
    )
    refreshed = scd.overwrite_in_place(
        dim,
        updates(spark, root),
        "customer_id",
        "effective_date",
        "update_id",
        {c: c for c in TRACKED},
        since=F.lit(FIRST_EFFECTIVE),
    )
    after = write_table(refreshed, f"{out}/dim_customer_v2")
    return Refreshed(after, write_table(row_counts({"before": dim, "after": after}), f"{out}/row_counts"))


def customer_scd1_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Type 1: accepted updates overwrite city, state, membership and segment; keys stay."""
    return refresh_type1(spark, root).dimension.orderBy("customer_key")


CUSTOMER_SCD3_REFRESH_SQL = "WITH " + _SCD_SQL_BASE + """,
r AS (SELECT *, count(*) OVER (PARTITION BY customer_id) AS k,
             lag(membership) OVER (PARTITION BY customer_id ORDER BY update_id) AS prior
      FROM acc WHERE known),
last AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY update_id DESC) = 1)
SELECT k.customer_key::BIGINT AS customer_key, m.customer_id, m.customer_name,
       CASE WHEN l.customer_id IS NULL THEN m.city ELSE l.city END AS city,
       CASE WHEN l.customer_id IS NULL THEN m.state ELSE l.state END AS state,
       CASE WHEN l.customer_id IS NULL THEN m.membership ELSE l.membership END AS current_membership,
       CASE WHEN l.customer_id IS NULL THEN NULL WHEN l.k = 1 THEN m.membership ELSE l.prior END AS previous_membership,
       CASE WHEN l.customer_id IS NULL THEN m.segment ELSE l.segment END AS segment
FROM m JOIN keys k USING (customer_id) LEFT JOIN last l USING (customer_id)
ORDER BY customer_key
"""


def customer_scd3_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Type 3: current and previous membership; city, state and segment overwritten."""
    start = _type1_start(spark, root).select(
        "customer_key",
        "customer_id",
        "customer_name",
        "city",
        "state",
        F.col("membership").alias("current_membership"),
        F.lit(None).cast("string").alias("previous_membership"),
        "segment",
    )
    out = run_folder(spark, "customer_scd3")
    dim = write_table(start, f"{out}/dim_customer_v1")
    refreshed = scd.overwrite_in_place(
        dim,
        updates(spark, root),
        "customer_id",
        "effective_date",
        "update_id",
        {"city": "city", "state": "state", "current_membership": "membership", "segment": "segment"},
        since=F.lit(FIRST_EFFECTIVE),
        previous={"previous_membership": "current_membership"},
    )
    return write_table(refreshed, f"{out}/dim_customer_v2").orderBy("customer_key")


# ---------------------------------------------------------------- Types 2, 6 and hybrid

TYPE2_POLICY = scd.VersionPolicy(new_values={c: c for c in ATTRIBUTES}, insert_new=True)
TYPE6_POLICY = scd.VersionPolicy(
    new_values={
        "customer_name": "customer_name",
        "city": "city",
        "state": "state",
        "current_membership": "membership",
        "historical_membership": "membership",
        "segment": "segment",
    },
    previous={"previous_membership": "current_membership"},
)
HYBRID_POLICY = scd.VersionPolicy(
    new_values={
        "customer_name": "customer_name",
        "city": "city",
        "state": "state",
        "current_membership": "membership",
        "historical_membership": "membership",
        "segment": "segment",
    },
    previous={"previous_city": "city", "previous_membership": "current_membership"},
    synced=["city", "previous_city", "state", "current_membership", "previous_membership"],
)


def type2_dimension(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Type 2 customer dimension after applying every update; written, then read back."""
    out = out or run_folder(spark, "customer_scd2")
    start = _validity(assign_keys(master(spark, root), ["customer_id"], "customer_key").select("customer_key", "customer_id", *ATTRIBUTES))
    dim = write_table(start, f"{out}/dim_customer_v1")
    nxt = scd.add_versions(dim, updates(spark, root), "customer_id", "customer_key", "update_id", TYPE2_POLICY)
    return write_table(nxt, f"{out}/dim_customer_v2")


def type6_dimension(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "customer_scd6")
    dim = write_table(initial_hybrid(spark, root).drop("previous_city"), f"{out}/dim_customer_v1")
    nxt = scd.add_versions(dim, updates(spark, root), "customer_id", "customer_key", "update_id", TYPE6_POLICY)
    return write_table(nxt, f"{out}/dim_customer_v2")


def hybrid_dimension(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "customer_hybrid")
    dim = write_table(initial_hybrid(spark, root), f"{out}/dim_customer_v1")
    nxt = scd.add_versions(dim, updates(spark, root), "customer_id", "customer_key", "update_id", HYBRID_POLICY)
    return write_table(nxt, f"{out}/dim_customer_v2")


_VERSIONS_SQL = """,
v AS (
  SELECT k.customer_key, m.customer_id, m.customer_name, m.city, m.state, m.membership, m.segment,
         DATE '2025-01-01' AS effective_date, 0 AS seq
  FROM m JOIN keys k USING (customer_id)
  UNION ALL
  SELECT (SELECT count(*) FROM m) + row_number() OVER (ORDER BY update_id), customer_id, customer_name, city, state,
         membership, segment, effective_date, update_id
  FROM acc WHERE known OR {insert_new}),
w AS (
  SELECT *, lead(effective_date) OVER (PARTITION BY customer_id ORDER BY effective_date) AS nxt,
         lag(membership) OVER (PARTITION BY customer_id ORDER BY effective_date) AS prior_membership,
         lag(city) OVER (PARTITION BY customer_id ORDER BY effective_date) AS prior_city
  FROM v)
"""

CUSTOMER_SCD2_HISTORY_SQL = "WITH " + _SCD_SQL_BASE + _VERSIONS_SQL.format(insert_new="true") + """
SELECT customer_key::BIGINT AS customer_key, customer_id, customer_name, city, state, membership, segment, effective_date,
       coalesce(CAST(nxt - 1 AS DATE), DATE '9999-12-31') AS expiry_date, nxt IS NULL AS is_current
FROM w ORDER BY customer_id, effective_date
"""


def customer_scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Type 2: each accepted update closes the current version and opens a new one."""
    return type2_dimension(spark, root).orderBy("customer_id", "effective_date")


CUSTOMER_SCD6_HISTORY_SQL = "WITH " + _SCD_SQL_BASE + _VERSIONS_SQL.format(insert_new="false") + """
SELECT customer_key::BIGINT AS customer_key, customer_id, customer_name, city, state, membership AS current_membership,
       prior_membership AS previous_membership, membership AS historical_membership, segment, effective_date,
       coalesce(CAST(nxt - 1 AS DATE), DATE '9999-12-31') AS expiry_date, nxt IS NULL AS is_current
FROM w ORDER BY customer_id, effective_date
"""


def customer_scd6_history(spark: SparkSession, root: str) -> DataFrame:
    """Type 6: Type 2 versions carrying current, previous and historical membership."""
    return type6_dimension(spark, root).orderBy("customer_id", "effective_date")


CUSTOMER_HYBRID_HISTORY_SQL = "WITH " + _SCD_SQL_BASE + _VERSIONS_SQL.format(insert_new="false") + """
SELECT customer_key::BIGINT AS customer_key, customer_id, customer_name,
       last_value(city) OVER whole AS city, last_value(prior_city) OVER whole AS previous_city,
       last_value(state) OVER whole AS state, last_value(membership) OVER whole AS current_membership,
       last_value(prior_membership) OVER whole AS previous_membership, membership AS historical_membership, segment,
       effective_date, coalesce(CAST(nxt - 1 AS DATE), DATE '9999-12-31') AS expiry_date, nxt IS NULL AS is_current
FROM w
WINDOW whole AS (PARTITION BY customer_id ORDER BY effective_date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
ORDER BY customer_id, effective_date
"""


def hybrid_with_counts(spark: SparkSession, root: str, out: str | None = None) -> Refreshed:
    """Write the hybrid dimension and its total, current and historical row counts."""
    out = out or run_folder(spark, "customer_hybrid")
    dim = hybrid_dimension(spark, root, out)
    return Refreshed(dim, write_table(scd.version_counts(dim), f"{out}/row_counts"))


def customer_hybrid_history(spark: SparkSession, root: str) -> DataFrame:
    """Hybrid: versions per update, with city, state and current/previous values synced to all versions."""
    return hybrid_with_counts(spark, root).dimension.orderBy("customer_id", "effective_date")


CUSTOMER_CURRENT_VERSIONS_SQL = "WITH " + _SCD_SQL_BASE + _VERSIONS_SQL.format(insert_new="true") + """
SELECT customer_id, customer_name, city, state, membership, segment, effective_date FROM w WHERE nxt IS NULL
ORDER BY customer_id
"""


def customer_current_versions(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every customer in the Type 2 dimension."""
    dim = type2_dimension(spark, root)
    return scd.current_versions(dim).select(
        "customer_id", "customer_name", "city", "state", "membership", "segment", "effective_date"
    ).orderBy("customer_id")


AS_OF_DAY = dt.date(2025, 9, 30)

CUSTOMER_AS_OF_SQL = "WITH " + _SCD_SQL_BASE + _VERSIONS_SQL.format(insert_new="true") + """
SELECT customer_id, customer_name, city, state, membership, segment, effective_date,
       coalesce(CAST(nxt - 1 AS DATE), DATE '9999-12-31') AS expiry_date
FROM w WHERE DATE '2025-09-30' BETWEEN effective_date AND coalesce(CAST(nxt - 1 AS DATE), DATE '9999-12-31')
ORDER BY customer_id
"""


def customer_as_of(spark: SparkSession, root: str, day: dt.date = AS_OF_DAY) -> DataFrame:
    """The Type 2 version of each customer valid on ``day``."""
    dim = type2_dimension(spark, root)
    return scd.as_of(dim, day).select(
        "customer_id", "customer_name", "city", "state", "membership", "segment", "effective_date", "expiry_date"
    ).orderBy("customer_id")


AUDIT_SCD_COUNTS_SQL = "WITH " + _SCD_SQL_BASE + _VERSIONS_SQL.format(insert_new="true") + """
SELECT 'total_rows' AS metric, count(*)::BIGINT AS value FROM w
UNION ALL SELECT 'current_rows', count(*)::BIGINT FROM w WHERE nxt IS NULL
UNION ALL SELECT 'historical_rows', count(*)::BIGINT FROM w WHERE nxt IS NOT NULL
"""


def audit_scd_counts(spark: SparkSession, root: str) -> DataFrame:
    """Total, current and historical rows of the Type 2 customer dimension."""
    return scd.version_counts(type2_dimension(spark, root))


CUSTOMER_VERSION_HISTORY_SQL = "WITH " + _SCD_SQL_BASE + _VERSIONS_SQL.format(insert_new="true") + """,
most AS (SELECT customer_id FROM w GROUP BY customer_id ORDER BY count(*) DESC, customer_id LIMIT 1)
SELECT customer_id, customer_name, city, state, membership, segment, effective_date,
       coalesce(CAST(nxt - 1 AS DATE), DATE '9999-12-31') AS expiry_date, nxt IS NULL AS is_current
FROM w WHERE customer_id IN (SELECT customer_id FROM most) ORDER BY effective_date
"""


def customer_version_history(spark: SparkSession, root: str, customer_id: int | None = None) -> DataFrame:
    """All versions of one customer in effective-date order; by default of the customer with the most versions."""
    dim = type2_dimension(spark, root)
    if customer_id is None:
        versions = dim.groupBy("customer_id").agg(F.count(F.lit(1)).alias("versions"))
        most = versions.orderBy(F.desc("versions"), "customer_id").first()
        customer_id = most["customer_id"] if most else None
    return scd.history(dim, "customer_id", [customer_id]).select(
        "customer_id", *ATTRIBUTES, "effective_date", "expiry_date", "is_current"
    )
