"""Tables kept as a load history: every delivery of a key, tagged with its load.

A history row is one delivery of a key in one load (``version``, e.g. a
batch id); a later delivery replaces the earlier one. From the history alone
the table's state after any load, the changes each load made and the first
load of every key follow with windows partitioned by key, which is why no
per-load loop on the Spark driver is ever needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkit.operators.batch_log import BatchLog
from starkit.operators.latest import latest_by, latest_rows

INSERT, DELETE = "INSERT", "DELETE"


def state_as_of(history: DataFrame, key: str, version: str, upto: Column | None = None) -> DataFrame:
    """The table after the last load satisfying ``upto`` (all loads when None).

    ``upto`` is a filter on the history (e.g. ``batch_id <= 20260331`` or
    ``loaded_at <= ts``); it is pushed into the scan.
    """
    rows = history if upto is None else history.where(upto)
    return latest_by(rows, key, version)


def deliveries(history: DataFrame, key: str, version: str, compared: Sequence[str]) -> DataFrame:
    """One row per (key, load) with the previous delivery's values beside the new ones.

    Adds ``_prev_version`` and ``_prev_<col>`` for every compared column; the
    previous delivery is the key's row from its greatest earlier load.
    """
    once = history.select(key, version, *compared).distinct()
    w = Window.partitionBy(key).orderBy(version)
    return once.select(
        key,
        version,
        *compared,
        F.lag(version).over(w).alias("_prev_version"),
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in compared],
    )


def change_feed(history: DataFrame, key: str, version: str, compared: Sequence[str]) -> DataFrame:
    """Net changes each load makes: (version, key, action, is_update, compared columns).

    A key new to the table gives (INSERT, false) with the new values. A key
    whose compared values differ (NULLs equal) gives (DELETE, true) with the
    old values and (INSERT, true) with the new. An unchanged re-delivery
    gives nothing.
    """
    d = deliveries(history, key, version, compared)
    is_new = F.col("_prev_version").isNull()
    same = None
    for c in compared:
        eq = F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
        same = eq if same is None else same & eq
    changed = d.where(is_new | ~same)
    new_vals = F.struct(
        F.lit(INSERT).alias("action"), (~is_new).alias("is_update"), *[F.col(c).alias(c) for c in compared]
    )
    old_vals = F.struct(
        F.lit(DELETE).alias("action"), F.lit(True).alias("is_update"), *[F.col(f"_prev_{c}").alias(c) for c in compared]
    )
    events = F.when(is_new, F.array(new_vals)).otherwise(F.array(old_vals, new_vals))
    return changed.select(version, key, F.inline(events))


def first_loads(history: DataFrame, key: str, version: str) -> DataFrame:
    """(key, first version) for every key: the load that inserted it."""
    return history.groupBy(key).agg(F.min(version).alias("_first_version"))


def merge_counts(history: DataFrame, key: str, version: str) -> DataFrame:
    """Per load: keys it inserted (first delivery) and keys it updated (delivered before).

    Each (key, load) pair counts once; an update counts whether or not a
    value changed.
    """
    pairs = history.select(key, version).distinct()
    first = first_loads(history, key, version)
    tagged = pairs.join(first, key)
    inserted = F.col(version) == F.col("_first_version")
    return tagged.groupBy(version).agg(
        F.count_if(inserted).alias("rows_inserted"), F.count_if(~inserted).alias("rows_updated")
    )


def state_from_feed(feed: BatchLog, key: str, snapshots: BatchLog | None = None, upto: int | None = None) -> DataFrame:
    """The table after batch ``upto`` (the last one if None), from the newest earlier snapshot and the changes since.

    Each row has the batch that last changed it. Keys whose last change is a delete are gone.
    """
    mark, start = snapshots.last_append(upto) if snapshots else (None, None)
    rows = feed.read(after=mark, upto=upto)
    if start is not None:
        rows = rows.unionByName(start.select("*", F.lit(INSERT).alias("action"), F.lit(False).alias("is_update")))
    last = latest_rows(rows, [key], [F.col(feed.batch).desc(), (F.col("action") == INSERT).desc()])
    return last.where(F.col("action") == INSERT).drop("action", "is_update")


def extend_feed(feed: BatchLog, history: DataFrame, key: str, compared: Sequence[str], snapshots: BatchLog | None = None) -> None:
    """Append the changes of all batches of ``history`` that ``feed`` hasn't taken in yet.

    Only these batches are read. What the table held before comes from the feed
    itself and its newest snapshot, for the keys they deliver.
    """
    version, mark = feed.batch, feed.mark()
    new = history if mark is None else history.where(F.col(version) > mark)
    upto = new.agg(F.max(version)).first()[0]
    if upto is not None:
        rows = new.select(key, version, *compared)
        if mark is not None:
            before = state_from_feed(feed, key, snapshots)
            rows = rows.unionByName(before.join(rows.select(key).distinct(), key, "left_semi"))
        changes = change_feed(rows, key, version, compared)
        feed.append(changes if mark is None else changes.where(F.col(version) > mark), upto)


def take_snapshot(feed: BatchLog, key: str, snapshots: BatchLog) -> None:
    """Store the table's state at the feed's mark, so that later reads start from there.

    Call it now and then, as it writes the whole table: after a week of daily loads, say.
    """
    if feed.mark() != snapshots.mark():
        snapshots.append(state_from_feed(feed, key, snapshots), feed.mark())
