"""Sums over the subtrees of a large tree, from its Euler tour.

The tour enters and leaves each node once: it is a list of arcs, each of which knows
only the next. Ranking that list gives each arc the totals of all arcs from it to the
end, and a subtree's total is the difference between its top's two arcs.

A node is named by (conv_id, depth). The nodes of one conv_id form a chain, each the
parent of the next.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkit.llm.arrow_tasks import give_back_memory
from starkit.session import run_folder, write_table

#: Arcs that one task joins into stretches.
BLOCK_ARCS = 1_000_000

_ARC = "struct<conv_id: bigint, depth: bigint, leaves: boolean>"


def arcs_of(nodes: DataFrame) -> DataFrame:
    """Return (arc, next, leaves, saved): the tour through ``nodes``, whose last arc has no next.

    ``nodes`` has (conv_id, depth, parent_conv_id, first_child, next_sibling, is_leaf, saved),
    the last four null where they don't apply. Values count at the arc that enters a node.
    """

    def arc(conv_id: str, depth: str, leaves: bool):
        return F.expr(f"cast(named_struct('conv_id', {conv_id}, 'depth', {depth}, 'leaves', {str(leaves).lower()}) as {_ARC})")

    down = F.when(F.col("first_child").isNotNull(), arc("first_child", "depth + 1", False)).otherwise(arc("conv_id", "depth", True))
    on = (
        F.when(F.col("next_sibling").isNotNull(), arc("next_sibling", "depth", False))
        .when(F.col("parent_conv_id").isNotNull(), arc("parent_conv_id", "depth - 1", True))
    )
    zero = F.lit(0).cast("long")
    enter = F.struct(
        arc("conv_id", "depth", False).alias("arc"),
        down.alias("next"),
        F.col("first_child").isNull().cast("long").alias("n_leaves"),
        F.col("saved").cast("long").alias("saved"),
    )
    leave = F.struct(arc("conv_id", "depth", True).alias("arc"), on.alias("next"), zero.alias("n_leaves"), zero.alias("saved"))
    return nodes.select(F.inline(F.array(enter, leave)))


def _stretches(batches):
    """A task's work: follow each arc of its range to the last one before the tour leaves the range.

    Gives each arc the totals on that way and the arc behind it as ``next``; ``entry``
    marks arcs where the tour comes in.
    """
    batches = [b for b in batches if len(b)]
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    arc, following = (table[c].combine_chunks() for c in ("arc", "next"))
    conv, depth = (arc.field(c).to_numpy()[::2] for c in ("conv_id", "depth"))  # both arcs of a node lie side by side
    convs, first, length = np.unique(conv, return_index=True, return_counts=True)
    has_next = np.asarray(following.is_valid())
    to_conv, to_depth = (following.field(c).fill_null(0).to_numpy() for c in ("conv_id", "depth"))
    to_leaves = np.asarray(following.field("leaves").fill_null(False)).astype(np.int64)
    chain = np.minimum(np.searchsorted(convs, to_conv), len(convs) - 1)
    along = to_depth - depth[first[chain]]
    here = has_next & (convs[chain] == to_conv) & (along >= 0) & (along < length[chain])
    after = np.where(here, 2 * (first[chain] + along) + to_leaves, -1)
    entry = np.ones(len(after), dtype=bool)
    entry[after[here]] = False
    last = np.arange(len(after))
    totals = [table[c].to_numpy().copy() for c in ("n_leaves", "saved")]
    while (going := np.flatnonzero(after >= 0)).size:
        to = after[going]
        for total in totals:
            total[going] += total[to]
        last[going], after[going] = last[to], after[to]
    columns = [arc, following.take(pa.array(last)), *[pa.array(t) for t in totals], pa.array(entry)]
    yield from pa.Table.from_arrays(columns, ["arc", "next", "n_leaves", "saved", "entry"]).to_batches(100_000)
    give_back_memory()


def subtree_sums(nodes: DataFrame, block_arcs: int = BLOCK_ARCS) -> DataFrame:
    """Return (conv_id, depth, n_leaves, saved): leaves in each node's subtree and its sum of ``saved``.

    Arcs lie in ranges of about ``block_arcs``. Each task joins those of its range into
    stretches; then only the first arcs of stretches remain, and each round lets them
    jump over as many others as all rounds before, until all have reached the end.
    """
    folder = run_folder(nodes.sparkSession, "euler_tour")
    arcs = arcs_of(nodes)
    n_ranges = max(1, math.ceil(2 * nodes.count() / block_arcs))
    ranged = arcs.repartitionByRange(n_ranges, "arc.conv_id", "arc.depth").sortWithinPartitions("arc")
    kind = f"arc {_ARC}, next {_ARC}, n_leaves long, saved long, entry boolean"
    arcs = write_table(ranged.mapInArrow(_stretches, kind), f"{folder}/stretches")
    ways = arcs.filter("entry").drop("entry")
    step = 0
    while not ways.filter("next is not null").isEmpty():
        on = ways.select(F.col("arc").alias("next"), F.col("next").alias("then"), F.col("n_leaves").alias("l"), F.col("saved").alias("s"))
        jumped = ways.join(on, "next", "left").select(
            "arc",
            F.col("then").alias("next"),
            (F.col("n_leaves") + F.coalesce("l", F.lit(0))).alias("n_leaves"),
            (F.col("saved") + F.coalesce("s", F.lit(0))).alias("saved"),
        )
        ways = write_table(jumped, f"{folder}/jumps-{step}")
        step += 1
    rest = ways.select(F.col("arc").alias("next"), F.col("n_leaves").alias("l"), F.col("saved").alias("s"))
    sign = F.when(F.col("arc.leaves"), -1).otherwise(1)
    return (
        arcs.join(rest, "next", "left")
        .groupBy("arc.conv_id", "arc.depth")
        .agg(
            F.sum(sign * (F.col("n_leaves") + F.coalesce("l", F.lit(0)))).alias("n_leaves"),
            F.sum(sign * (F.col("saved") + F.coalesce("s", F.lit(0)))).alias("saved"),
        )
    )
