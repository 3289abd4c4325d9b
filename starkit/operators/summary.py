"""Summary tables refreshed from change feeds instead of recomputed.

A summary stores mergeable partials per group: row count, sums, the count of
non-NULL amounts (so that a sum of nothing stays NULL and averages are exact)
and the minimum and maximum. Inserts add to the partials; deletes subtract.
Minimum and maximum cannot be undone, so they are found anew, from the group's own
changes, for every group that lost a row.

The summary is a log: each load batch writes the groups that it changed, as they stand
after it. Reading takes the last row of each group, up to any batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starkit.operators.batch_log import BatchLog
from starkit.operators.history import DELETE, INSERT
from starkit.operators.latest import latest_rows
from starkit.session import write_table

PARTIALS = {
    "sales": "long",
    "quantity": "long",
    "amount_sum": "decimal(22,2)",
    "amount_n": "long",
    "max_amount": "decimal(12,2)",
    "min_amount": "decimal(12,2)",
}
SUMS = ["sales", "quantity", "amount_sum", "amount_n"]


def summary_log(spark: SparkSession, path: str, group: Mapping[str, str], batch: str) -> BatchLog:
    """A summary under ``path``; ``group`` gives the names and types of its grouping columns."""
    columns = {**group, batch: "long", **PARTIALS}
    return BatchLog(spark, path, ", ".join(f"{name} {kind}" for name, kind in columns.items()), batch)


def _blocks(periods: DataFrame, levels: int, keep: Sequence[str]) -> DataFrame:
    """Blocks (k, i) of 2^k whole numbers from i * 2^k on that together make up each period [lo, hi).

    They are as few as can be: of each size, at most one at either end of the period.
    """
    inside = "(shiftleft({i}, {k}) >= lo and shiftleft({i} + 1, {k}) <= hi)"
    return (
        periods.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(levels))))
        .withColumn("i", F.explode(F.array_distinct(F.expr("array(shiftright(lo + shiftleft(1L, k) - 1, k), shiftright(hi, k) - 1)"))))
        .where(inside.format(i="i", k="k") + " and not " + inside.format(i="shiftright(i, 1)", k="(k + 1)"))
        .select("k", "i", *keep)
    )


def extremes_at(changes: DataFrame, points: DataFrame, group: Sequence[str], key: str, batch: str, amount: str) -> DataFrame:
    """Return (group, batch, max_amount, min_amount) for each row of ``points`` (group, batch).

    An amount counts from the batch that inserts it to the one that deletes it. Each such
    period is cut into blocks of batches whose sizes are powers of two, and each point
    looks up the one block of each size that holds it. So the work grows with the periods
    and the points, not with their product.
    """
    events = Window.partitionBy(*group, key).orderBy(batch, F.col("action") == INSERT)
    low, high = points.agg(F.min(batch), F.max(batch)).first()
    if low is None:
        return points.select(*group, batch, *[F.lit(None).cast("decimal(12,2)").alias(c) for c in ("max_amount", "min_amount")])
    levels = (high + 1 - low).bit_length()
    merged = [F.max("max_amount").alias("max_amount"), F.min("min_amount").alias("min_amount")]
    periods = (
        changes.withColumn("hi", F.coalesce(F.lead(batch).over(events), F.lit(high + 1)))
        .where(F.col("action") == INSERT)
        .select(*group, (F.greatest(batch, F.lit(low)) - low).alias("lo"), (F.least("hi", F.lit(high + 1)) - low).alias("hi"), F.col(amount).alias("amount"))
        .where("lo < hi")
        .groupBy(*group, "lo", "hi")
        .agg(F.max("amount").alias("max_amount"), F.min("amount").alias("min_amount"))
    )
    blocks = _blocks(periods, levels, [*group, "max_amount", "min_amount"]).groupBy(*group, "k", "i").agg(*merged)
    holding = points.select(*group, batch, F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("k"))
    holding = holding.withColumn("i", F.expr(f"shiftright({batch} - {low}, k)"))
    return holding.join(blocks, [*group, "k", "i"]).groupBy(*group, batch).agg(*merged)


def refresh_summary(summary: BatchLog, feed: BatchLog, group: Mapping[str, str], key: str, quantity: str, amount: str) -> None:
    """Bring ``summary`` up to the feed's last batch: one row for each group and batch that changed it.

    Reads the changes of new batches only, and of groups that lost a row, their earlier
    ones. ``group`` names the grouping columns and gives them as SQL over a changed row.
    A group left without rows is logged with 0 sales.
    """
    mark, upto = summary.mark(), feed.mark()
    if upto == mark:
        return
    by, batch = list(group), feed.batch
    changed = lambda rows: rows.select("*", *[F.expr(e).alias(n) for n, e in group.items() if n not in rows.columns])
    ins = F.col("action") == INSERT
    sign = F.when(ins, 1).otherwise(-1)
    per_batch = changed(feed.read(after=mark)).groupBy(*by, batch).agg(
        F.sum(sign).alias("sales"),
        F.sum(sign * F.col(quantity)).alias("quantity"),
        F.sum(sign * F.coalesce(amount, F.lit(0))).alias("amount_sum"),
        F.sum(F.when(F.col(amount).isNotNull(), sign).otherwise(0)).alias("amount_n"),
        F.max(F.when(ins, F.col(amount))).alias("max_amount"),
        F.min(F.when(ins, F.col(amount))).alias("min_amount"),
        F.max(F.col("action") == DELETE).alias("lost"),
    )
    # The stored row of each group stands before its new batches; running totals go on from it.
    stored = summary_at(summary, by).select(*by, batch, *SUMS, "max_amount", "min_amount", F.lit(False).alias("lost"))
    so_far = Window.partitionBy(*by).orderBy(batch).rowsBetween(Window.unboundedPreceding, 0)
    rows = per_batch.unionByName(stored).select(
        *by,
        batch,
        *[F.sum(c).over(so_far).alias(c) for c in SUMS],
        F.max("max_amount").over(so_far).alias("max_amount"),
        F.min("min_amount").over(so_far).alias("min_amount"),
        F.max("lost").over(so_far).alias("lost"),
    )
    rows = rows if mark is None else rows.where(F.col(batch) > mark)
    rows = write_table(rows, f"{summary.path}/refreshes/{uuid.uuid4().hex}")
    lost = rows.where("lost").select(*by, batch)
    whole = changed(feed.read()).join(lost.select(*by).distinct(), by, "left_semi")
    again = extremes_at(whole, lost, by, key, batch, amount)
    mended = rows.where("lost").drop("max_amount", "min_amount").join(again, [*by, batch], "left")
    rows = rows.where("not lost").unionByName(mended)
    summary.append(rows.select(*by, batch, *[F.col(name).cast(kind).alias(name) for name, kind in PARTIALS.items()]), upto)


def summary_at(summary: BatchLog, group: Sequence[str], upto: int | None = None) -> DataFrame:
    """The summary after batch ``upto`` (the last one if None); groups without rows are absent."""
    last = latest_rows(summary.read(upto=upto), group, [F.col(summary.batch).desc()])
    return last.where("sales > 0")


def revenue(summary: DataFrame) -> Column:
    """Sum of amounts, NULL when every amount of the group was NULL."""
    return F.when(F.col("amount_n") > 0, F.col("amount_sum")).cast("decimal(22,2)")
