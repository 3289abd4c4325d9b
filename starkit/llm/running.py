"""Running totals within a key whose rows may be too many for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkit.session import run_folder, write_table


def in_ranges(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """``df`` stored in ranges of (key, order), each of which one task reads; ``range`` numbers them."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, key, *order).withColumn("range", F.spark_partition_id())
    return write_table(ranged, run_folder(df.sparkSession, "ranges")).repartitionById(n, "range")


def with_running(rows: DataFrame, key: str, order: Sequence[str], totals: dict[str, tuple[str, Column]]) -> DataFrame:
    """Add running totals per ``key``, each row included; ``rows`` come from :func:`in_ranges`.

    ``totals`` names, for each new column, the aggregate ("sum" or "bit_xor") and its
    value. Each range is summed for itself. A key that goes on from earlier ranges takes
    over their totals from a table with one row per range.
    """
    within = Window.partitionBy("range", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = rows.select("*", *[getattr(F, kind)(value).over(within).alias(name) for name, (kind, value) in totals.items()])
    last = F.max_by(F.struct(F.col(key).alias("key"), *totals), F.struct(key, *order))
    ends = local.groupBy("range").agg(F.min(key).alias("first_key"), last.alias("last"))
    so_far = Window.partitionBy("last.key").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("range")
    ends = ends.select(
        "range", "first_key", "last.key", *[getattr(F, kind)(f"last.{name}").over(so_far).alias(name) for name, (kind, _) in totals.items()]
    ).select(
        "range",
        "first_key",
        (F.lag("key").over(before) == F.col("first_key")).alias("goes_on"),
        *[F.lag(name).over(before).alias(f"earlier_{name}") for name in totals],
    )
    joined = local.join(F.broadcast(ends), "range")  # one row for each shuffle partition
    taken = F.col("goes_on") & (F.col(key) == F.col("first_key"))
    both = {"sum": lambda a, b: a + b, "bit_xor": lambda a, b: a.bitwiseXOR(b)}
    return joined.select(
        *rows.columns,
        *[
            F.when(taken, both[kind](F.col(name), F.col(f"earlier_{name}"))).otherwise(F.col(name)).alias(name)
            for name, (kind, _) in totals.items()
        ],
    )
