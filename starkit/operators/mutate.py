"""Row mutation as functions from one table state to the next.

Parquet files are immutable, so MERGE, UPDATE and DELETE each return the
next state as a DataFrame; callers write it to a new version folder (see
:class:`starkit.session.VersionedTable`) and the previous version stays
readable for recovery.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    version: str | None = None,
) -> DataFrame:
    """MERGE: matched rows take the source's values; unmatched source rows are inserted.

    The source must hold one row per key, or a ``version`` column that picks
    the winner (greatest wins; verbatim repeats collapse). With ``version``, a
    source row replaces a target row only if its version is not smaller, so
    merging the same source twice changes nothing. NULL keys never match.

    Implemented as a union and one window per key rather than a full outer
    join: matched detection uses a marker column, so an update to NULL is
    not lost.
    """
    cols = target.columns
    src = source.select(*cols).withColumn("_src", F.lit(1))
    tgt = target.withColumn("_src", F.lit(0))
    both = tgt.unionByName(src)
    order = ([F.col(version).desc()] if version else []) + [F.col("_src").desc()]
    w = Window.partitionBy(*keys).orderBy(*order)
    has_null_key = None
    for k in keys:
        c = F.col(k).isNull()
        has_null_key = c if has_null_key is None else has_null_key | c
    ranked = both.withColumn("_rn", F.when(has_null_key, F.lit(1)).otherwise(F.row_number().over(w)))
    if version is None:
        dup = F.count(F.lit(1)).over(Window.partitionBy(*keys, "_src"))
        ranked = ranked.withColumn("_dup", F.when(has_null_key, F.lit(1)).otherwise(dup))
        ranked = ranked.withColumn(
            "_rn",
            F.when((F.col("_src") == 1) & (F.col("_dup") > 1), F.raise_error(F.lit("merge source has duplicate keys")))
            .otherwise(F.col("_rn")),
        )
    return ranked.where(F.col("_rn") == 1).select(*cols)


def update_from(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, Column],
    where: Column | None = None,
) -> DataFrame:
    """UPDATE target SET ... FROM source: matched rows take the assignments; nothing is inserted.

    Source columns are visible as ``src_<name>``; every right-hand side sees
    the old target row, so assignments may swap or shift columns. ``where``
    further limits the matched rows. The source must hold one row per key
    (checked; a duplicate raises), and NULL keys never match. This is also
    the update-only form of MERGE.
    """
    src = source.select(
        *keys, *[F.col(c).alias(f"src_{c}") for c in source.columns if c not in keys]
    ).withColumn("_matched", F.lit(True))
    dup = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    src = src.withColumn(
        "_matched", F.when(dup > 1, F.raise_error(F.lit("update source has duplicate keys"))).otherwise(F.col("_matched"))
    )
    joined = target.join(src, list(keys), "left")
    hit = F.coalesce(F.col("_matched"), F.lit(False))
    if where is not None:
        hit = hit & F.coalesce(where, F.lit(False))
    return joined.select(
        *[(F.when(hit, assignments[c]).otherwise(F.col(c)) if c in assignments else F.col(c)).alias(c) for c in target.columns]
    )


def update_where(target: DataFrame, assignments: Mapping[str, Column], where: Column) -> DataFrame:
    """UPDATE ... SET ... WHERE: all right-hand sides see the old row."""
    hit = F.coalesce(where, F.lit(False))
    return target.select(
        *[(F.when(hit, assignments[c]).otherwise(F.col(c)) if c in assignments else F.col(c)).alias(c) for c in target.columns]
    )


def delete_where(target: DataFrame, where: Column) -> DataFrame:
    """DELETE ... WHERE: removes rows where the predicate is true; NULL keeps the row."""
    return target.where(~F.coalesce(where, F.lit(False)))


def restore(current: DataFrame, past: DataFrame, keys: Sequence[str], where: Column | None = None) -> DataFrame:
    """Re-insert chosen rows of a past state whose keys are missing now.

    Keys already present are never added again, so restoring twice changes
    nothing.
    """
    chosen = past if where is None else past.where(where)
    missing = chosen.join(current.select(*keys), list(keys), "left_anti").select(*current.columns)
    return current.unionByName(missing)


def overlay(base: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A what-if copy: ``base`` with every key in ``changes`` replaced (or added).

    ``base`` itself is never modified; the copy is a new DataFrame over it.
    """
    kept = base.join(changes.select(*keys), list(keys), "left_anti")
    return kept.unionByName(changes.select(*base.columns))
