"""Slowly changing dimensions: Types 1, 2, 3, 6 and hybrid, applied in batches.

A batch of updates is applied to an existing dimension frame and the next
dimension frame is returned; keys of existing rows never change. Sequences
within a key (running maxima, previous and next versions) are segmented
scans over range partitions, and per-key results (last update, latest
values) are partial aggregates, so a key holding a large share of all
updates never lands whole in one task.

Updates of one key apply in sequence order. An update is *accepted* only if
its effective date is later than that of the version it would replace and of
every earlier update of the batch; this makes a replayed or back-dated update
a no-op and leaves exactly one current version per key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkit.functions.dates import OPEN_END
from starkit.operators.keys import assign_keys
from starkit.operators.ordered import in_key_ranges, segmented_window
from starkit.operators.tables import with_scalars
from starkit.session import run_folder, write_table


@dataclass(frozen=True)
class Validity:
    """Column names of a versioned dimension's validity interval."""

    effective: str = "effective_date"
    expiry: str = "expiry_date"
    current: str = "is_current"


def accept_in_order(
    updates: DataFrame,
    key: str,
    effective: str,
    sequence: str,
    threshold: Column | None = None,
) -> DataFrame:
    """Add ``_accepted``: the update's date is later than ``threshold`` and every earlier update's.

    ``threshold`` is the effective date already in force for the key (NULL
    when the key has no row yet, in which case the first update is accepted).
    Earlier rejected updates never raise the bar above an accepted one, so a
    running maximum over all earlier updates is the bar. The running maximum
    is a segmented scan, so a key with a large share of all updates is split
    across tasks.
    """
    scanned = segmented_window(updates, key, sequence, prior_max={"_earlier_max": effective})
    bar = F.col("_earlier_max")
    if threshold is not None:
        bar = F.greatest(bar, threshold)
    return scanned.withColumn("_accepted", bar.isNull() | (F.col(effective) > bar)).drop("_earlier_max")


def overwrite_in_place(
    dim: DataFrame,
    updates: DataFrame,
    key: str,
    effective: str,
    sequence: str,
    set_columns: Mapping[str, str],
    since: Column,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Types 1 and 3: update matched rows in place from accepted updates.

    ``set_columns`` maps a dimension column to the update column that
    overwrites it. ``previous`` maps a column that keeps the prior value to
    the column it shadows (Type 3: previous_membership <- current_membership).
    Each accepted update shifts the shadowed value into ``previous``, changed
    or not, so after k updates it holds the value set by update k-1, or the
    row's old value when k = 1. Updates for keys absent from ``dim`` are
    ignored; every other column, the surrogate key among them, is kept.
    """
    previous = dict(previous or {})
    upd = updates.join(dim.select(key), key, "left_semi")
    acc = accept_in_order(upd, key, effective, sequence, since).where("_accepted")
    if previous:
        # The value the shadowed column took from the update before the last one.
        acc = segmented_window(
            acc, key, sequence, lag={f"_prior_{dst}": set_columns[shadow] for dst, shadow in previous.items()}
        )
    carried = F.struct(
        *[F.col(src).alias(f"_new_{dst}") for dst, src in set_columns.items()],
        *[F.col(f"_prior_{dst}").alias(f"_prior_{dst}") for dst in previous],
    )
    # One row per key: the last accepted update and how many there were (a
    # partial aggregate, so a key with many updates is reduced map-side).
    last = acc.groupBy(key).agg(F.max_by(carried, sequence).alias("_last"), F.count(F.lit(1)).alias("_k"))
    last = last.select(key, "_k", "_last.*")
    joined = dim.join(last, key, "left")
    hit = F.col("_k").isNotNull()
    out = []
    for c in dim.columns:
        if c in set_columns:
            out.append(F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        elif c in previous:
            shifted = F.when(F.col("_k") == 1, F.col(previous[c])).otherwise(F.col(f"_prior_{c}"))
            out.append(F.when(hit, shifted).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


@dataclass(frozen=True)
class VersionPolicy:
    """How a new version is filled and which values travel across versions.

    ``new_values``: dimension column -> update column (or expression) giving a
    new version's value. ``previous``: column -> the column whose value in the
    prior version it takes. ``synced``: columns that every version of a key
    shows as in its latest version (hybrid dimensions). ``insert_new``: whether
    updates for keys absent from the dimension open a first version.
    """

    new_values: Mapping[str, Column | str]
    previous: Mapping[str, str] = field(default_factory=dict)
    synced: Sequence[str] = ()
    insert_new: bool = False


def add_versions(
    dim: DataFrame,
    updates: DataFrame,
    key: str,
    surrogate: str,
    sequence: str,
    policy: VersionPolicy,
    validity: Validity = Validity(),
    open_end: str = OPEN_END,
) -> DataFrame:
    """Types 2 and 6 and hybrid: accepted updates open versions; the current one expires.

    An accepted update closes the version in force the day before its own
    effective date. New versions get surrogate keys after the existing
    maximum, in sequence order.

    Old versions and updates are laid out once, by key: a key's versions first, then its
    updates in sequence order. Accepted updates stand in date order there, so the same
    layout serves their acceptance and each version's neighbours.
    """
    eff, exp, cur = validity.effective, validity.expiry, validity.current
    upd = updates if policy.insert_new else updates.join(dim.select(key).distinct(), key, "left_semi")
    place = lambda new, date, number: F.struct(F.lit(new).alias("new"), date.alias("date"), number.alias("number")).alias("_place")
    types, seq_type = dict(dim.dtypes), dict(updates.dtypes)[sequence]
    new_cols = {key: F.col(key), eff: F.col(eff), **{c: F.col(v) if isinstance(v, str) else v for c, v in policy.new_values.items()}}
    fresh = upd.select(
        *[new_cols.get(c, F.lit(None)).cast(types[c]).alias(c) for c in dim.columns],
        place(True, F.lit(None).cast("date"), F.col(sequence)),
    )
    old = dim.select("*", place(False, F.col(eff), F.lit(None).cast(seq_type)))
    rows = in_key_ranges(old.unionByName(fresh), key, "_place")
    rows = accept_in_order(rows, key, eff, "_place").where(~F.col("_place.new") | F.col("_accepted"))

    # Neighbours within each key's versions, a scan that splits a key with very many versions.
    prev_src = {f"_prior_{c}": src for c, src in policy.previous.items()}
    chain = segmented_window(rows, key, eff, lag=prev_src, lead={"_next_eff": eff}).withColumn("_new", F.col("_place.new"))
    nxt = F.col("_next_eff")
    is_new = F.col("_new")
    reopened = F.col(cur) | is_new
    cols = {}
    for c in dim.columns:
        if c == exp:
            cols[c] = F.when(reopened, F.coalesce(F.date_sub(nxt, 1), F.lit(open_end).cast("date"))).otherwise(F.col(c))
        elif c == cur:
            cols[c] = nxt.isNull()
        elif c in policy.previous:
            cols[c] = F.when(is_new, F.col(f"_prior_{c}")).otherwise(F.col(c))
        else:
            cols[c] = F.col(c)
    stepped = chain.select(*[v.alias(c) for c, v in cols.items()], "_new", F.col("_place.number").alias("_seq"))
    stepped = write_table(stepped, run_folder(dim.sparkSession, "versions"))
    top = dim.agg(F.coalesce(F.max(surrogate), F.lit(0)).alias("_key_base"))
    keyed = with_scalars(assign_keys(stepped.where("_new"), ["_seq"], "_key_local"), top)
    keyed = keyed.withColumn(surrogate, (F.col("_key_base") + F.col("_key_local")).cast("bigint"))
    stepped = stepped.where("not _new").select(*dim.columns).unionByName(keyed.select(*dim.columns))
    if policy.synced:
        # Every version shows its key's latest values: one row per key (a
        # partial aggregate) joined back.
        latest = stepped.groupBy(key).agg(
            F.max_by(F.struct(*[F.col(c).alias(f"_sync_{c}") for c in policy.synced]), eff).alias("_sync")
        )
        stepped = stepped.join(latest.select(key, "_sync.*"), key).select(
            *[(F.col(f"_sync_{c}") if c in policy.synced else F.col(c)).alias(c) for c in dim.columns]
        )
    return stepped


def current_versions(dim: DataFrame, validity: Validity = Validity()) -> DataFrame:
    """The current row of every key."""
    return dim.where(F.col(validity.current))


def as_of(dim: DataFrame, day, validity: Validity = Validity()) -> DataFrame:
    """Versions valid on ``day`` (both interval ends inclusive)."""
    d = F.lit(day).cast("date")
    return dim.where(d.between(F.col(validity.effective), F.col(validity.expiry)))


def history(dim: DataFrame, key: str, keys: list | None = None, validity: Validity = Validity()) -> DataFrame:
    """Versions in effective-date order, for the given natural keys or for all."""
    rows = dim if keys is None else dim.where(F.col(key).isin(*keys))
    return rows.orderBy(key, validity.effective)


def version_counts(dim: DataFrame, validity: Validity = Validity(), as_row: bool = False) -> DataFrame:
    """Total, current and historical versions from one pass: (metric, value) rows, or one row."""
    counts = dim.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(validity.current)).alias("current_rows"),
        F.count_if(~F.col(validity.current)).alias("historical_rows"),
    )
    if as_row:
        return counts
    return counts.unpivot([], ["total_rows", "current_rows", "historical_rows"], "metric", "value")
