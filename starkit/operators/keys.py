"""Surrogate keys: dense, repeatable numbers that continue across loads.

Keys number rows 1, 2, 3 ... in the order of their natural key, starting
after the previous load's maximum, and never change once given: facts hold
them. ``monotonically_increasing_id`` is neither dense nor repeatable after a
recomputation, so it is not used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkit.operators.ordered import with_row_number
from starkit.operators.tables import with_scalars


def assign_keys(
    df: DataFrame,
    order: Sequence[Column | str],
    key: str,
    start: int | Column = 0,
    bounded: bool = False,
) -> DataFrame:
    """Add ``key`` = start + 1, start + 2, ... in ``order`` (which must be total).

    ``bounded=True`` is for reference tables whose size the data promises to
    keep small (a few thousand rows at most): one plain window numbers them.
    Otherwise the numbering runs over range partitions with per-range offsets,
    so no task ever holds the whole table.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    base = start if isinstance(start, Column) else F.lit(start)
    if bounded:
        numbered = df.withColumn("_key_rn", F.row_number().over(Window.orderBy(*cols)))
    else:
        numbered = with_row_number(df, cols, "_key_rn")
    return numbered.withColumn(key, (base + F.col("_key_rn")).cast("bigint")).drop("_key_rn")


def continue_keys(
    existing: DataFrame,
    new_rows: DataFrame,
    natural_key: str,
    key: str,
    bounded: bool = False,
) -> DataFrame:
    """Key the rows of ``new_rows`` whose natural key is not yet in ``existing``.

    Numbering starts at the existing maximum + 1; rows already keyed keep
    their keys. Returns only the newly keyed rows. The maximum is a one-row
    aggregate read as a scalar subquery: a single value, computed once.
    """
    fresh = new_rows.join(existing.select(natural_key), natural_key, "left_anti")
    top = existing.agg(F.coalesce(F.max(key), F.lit(0)).alias("_key_base"))
    keyed = assign_keys(fresh, [natural_key], "_key_local", bounded=bounded)
    return (
        with_scalars(keyed, top)
        .withColumn(key, (F.col("_key_base") + F.col("_key_local")).cast("bigint"))
        .drop("_key_base", "_key_local")
    )


def load_dimension(
    staged: DataFrame,
    natural_key: str,
    key: str,
    existing: DataFrame | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Staged rows to a keyed dimension; with ``existing``, new members continue its keys.

    Members already in ``existing`` keep their rows and keys; only natural
    keys not seen before are appended, numbered after the existing maximum.
    """
    if existing is None:
        keyed = assign_keys(staged, [natural_key], key, bounded=bounded)
        return keyed.select(key, *staged.columns)
    fresh = continue_keys(existing, staged, natural_key, key, bounded=bounded)
    return existing.unionByName(fresh.select(*existing.columns))
