"""As-of (point-in-time) join without emitting pairs.

Each left row takes the right row of the same key with the greatest time at
or before its own. Instead of joining every left row to every right row of
its key and filtering (pairs grow as left x right per key), both sides are
unioned and sorted by time inside each key, and the right row in force is
carried forward with a running maximum over the key's rows.

Skew: one key may hold a large share of the left rows (a walk-in customer
holding a third of all sales). The left rows are counted per key (a partial
aggregate); a key with more than ``rows_per_task`` rows is spread over
``ceil(rows / rows_per_task)`` salts by a hash of the left row's own columns,
and only that key's right rows are copied into each of its salts. Every
other key keeps one salt and its right rows are not copied. The table of
hot keys has at most (left rows / ``rows_per_task``) entries, which bounds
its broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: Column,
    right_time: Column,
    right_columns: Sequence[str],
    salt_by: Sequence[str],
    rows_per_task: int = 1_000_000,
    pick: str | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Left rows with the ``right_columns`` of their key's right row in force at ``left_time``.

    Right rows whose time is at or before the left time are in force; a right
    time of NULL sorts first (in force since the beginning) and right rows win
    ties with left rows of the same time. Among the rows in force the one
    with the greatest ``pick`` column wins (by default the latest in time).
    Left rows with no right row in force get NULLs. ``salt_by`` names left
    columns whose hash spreads a hot key's left rows; it must be
    deterministic (e.g. the left row's own id). ``counted`` may name a table that is cheaper
    to count than ``left`` and has at least as many rows of each key.
    """
    order_by = F.col(pick) if pick else right_time
    packed = F.struct(order_by.alias("_order"), *[F.col(c).alias(c) for c in right_columns])
    hot = (
        (left if counted is None else counted).where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("_k"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > rows_per_task)
        .select("_k", F.ceil(F.col("_n") / F.lit(rows_per_task)).cast("int").alias("_salts"))
    )
    salts = F.coalesce(F.col("_salts"), F.lit(1))
    r = (
        right.select(F.col(key).alias("_k"), right_time.alias("_t"), F.lit(0).alias("_side"), packed.alias("_r"))
        .join(F.broadcast(hot), "_k", "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1)))
        .drop("_salts")
    )
    lcols = [c for c in left.columns if c != key]  # the key travels as `_k`
    l_ = (
        left.select(
            F.col(key).alias("_k"),
            left_time.alias("_t"),
            F.lit(1).alias("_side"),
            F.lit(None).cast(right.select(packed.alias("s")).schema["s"].dataType).alias("_r"),
            F.xxhash64(*[F.col(c) for c in salt_by]).alias("_h"),
            F.struct(*[F.col(c) for c in lcols]).alias("_l"),
        )
        .join(F.broadcast(hot), "_k", "left")
        .withColumn("_salt", F.pmod(F.col("_h"), salts.cast("long")).cast("int"))
        # A NULL key matches nothing: such rows are spread over salts that no right row has.
        .withColumn("_salt", F.when(F.col("_k").isNull(), -1 - F.pmod("_h", F.lit(10_000))).otherwise(F.col("_salt")).cast("int"))
        .drop("_h", "_salts")
    )
    r = r.withColumn("_l", F.lit(None).cast(l_.schema["_l"].dataType))
    both = l_.unionByName(r.select(*l_.columns))
    w = (
        Window.partitionBy("_k", "_salt")
        .orderBy(F.col("_t").asc_nulls_first(), F.col("_side").asc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Structs compare field by field, so the maximum is the row with the greatest `_order`.
    carried = both.withColumn("_in_force", F.max("_r").over(w))
    out = carried.where(F.col("_side") == 1)
    own = [F.col("_k" if c == key else f"_l.{c}").alias(c) for c in left.columns]
    return out.select(*own, *[F.col(f"_in_force.{c}").alias(c) for c in right_columns])
