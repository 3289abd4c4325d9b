"""The trie of conversations that begin alike, and what sharing their prefixes saves."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkit.llm.euler_tour import BLOCK_ARCS, subtree_sums
from starkit.llm.running import in_ranges, with_running
from starkit.operators.ordered import segmented_window
from starkit.session import run_folder, write_table


def _digests(batches):
    """A task's work: one SHA-256 per node over the ids that end there; rows come sorted by node and id."""
    node, digest = None, None

    def done():
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, digest.hexdigest())], ["a", "b", "ends_sha256"])

    for batch in (b for b in batches if len(b)):
        a, b, ids = (batch[c].to_numpy() for c in ("a", "b", "conv_id"))
        starts = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
        for start, stop in zip(starts, [*starts[1:], len(ids)]):
            text = ",".join(map(str, ids[start:stop].tolist())).encode()
            if node == (int(a[start]), int(b[start])):
                digest.update(b"," + text)
                continue
            if node:
                yield done()
            node, digest = (int(a[start]), int(b[start])), hashlib.sha256(text)
    if node:
        yield done()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_arcs: int = BLOCK_ARCS) -> DataFrame:
    """Return one row for each distinct beginning of conversations: a node of their trie.

    ``turns`` has (conv_id, turn, role, text). Turns are ordered by ``turn``, null first;
    equal ones by a hash of their content. A null role or text equals an empty one. Rows
    without conv_id are left out. ``conversations`` (conv_id) may add some without turns.
    No conversation gives no row.

    Columns: ``conv_id``, the smallest of the conversations that begin so; ``depth``, the
    beginning's turns (0: the root); ``parent_conv_id``, the same of the beginning one turn
    shorter; ``n_convs``; ``n_children``; ``n_leaves`` and ``saved_chars`` over the node's
    subtree, where a node saves its last text once for each conversation but the first; and
    ``ends_sha256`` over the ids, ascending and with commas, of conversations that end there.
    """
    folder = run_folder(turns.sparkSession, "conversation_trie")
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    order = ["turn", "role_text", "text_role"]
    hashed = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.xxhash64(role, text).alias("role_text"),
        F.xxhash64(text, role, F.lit(1)).alias("text_role"),
        F.char_length(text).cast("long").alias("n_chars"),
    )
    rows = with_running(in_ranges(hashed, "conv_id", order), "conv_id", order, {"depth": ("sum", F.lit(1))})
    # A beginning is named by two exclusive-or sums of hashes of (depth, turn); without its last turn, by its parent's.
    own = {"a": F.xxhash64("depth", "role_text"), "b": F.xxhash64("text_role", "depth")}
    named = with_running(rows, "conv_id", order, {n: ("bit_xor", h) for n, h in own.items()})
    ids = hashed.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long")))
    zero = F.lit(0).cast("long")
    roots = ids.distinct().select("conv_id", *[zero.alias(c) for c in ("depth", "a", "b", "up_a", "up_b", "n_chars")])
    ups = [F.col(n).bitwiseXOR(h).alias(f"up_{n}") for n, h in own.items()]
    prefixes = write_table(named.select("conv_id", "depth", "a", "b", *ups, "n_chars").union(roots), f"{folder}/prefixes")

    ends = prefixes.groupBy("conv_id").agg(F.max_by(F.struct("a", "b"), "depth").alias("end")).select("end.*", "conv_id")
    digests = ends.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    digests = digests.mapInArrow(_digests, "a long, b long, ends_sha256 string")
    nodes = prefixes.groupBy("a", "b", "depth", "up_a", "up_b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_chars").alias("n_chars")
    )
    nodes = write_table(nodes.join(digests, ["a", "b"], "left"), f"{folder}/nodes")

    # Each node stands before its children, which are in the order of their ids: so it sees the first of them, a child
    # its next sibling, and both the id at the head.
    place = lambda n, conv_id: F.struct(F.lit(n).alias("n"), conv_id.alias("conv_id")).alias("place")
    none = F.lit(None).cast("long")
    heads = nodes.select(F.struct("a", "b").alias("family"), place(0, F.lit(0).cast("long")), "conv_id", "depth", F.col("conv_id").alias("head"), none.alias("child"))
    children = nodes.filter("depth > 0").select(
        F.struct(F.col("up_a").alias("a"), F.col("up_b").alias("b")).alias("family"),
        place(1, F.col("conv_id")),
        "conv_id",
        "depth",
        none.alias("head"),
        F.col("conv_id").alias("child"),
    )
    families = segmented_window(heads.union(children), "family", "place", prior_max={"parent": "head"}, lead={"next": "child"})
    is_head = F.col("head").isNotNull()
    families = write_table(families.select("conv_id", "depth", "parent", "next", is_head.alias("is_head")), f"{folder}/families")
    one_child = families.filter("not is_head").select(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth"), F.lit(1).alias("one"))
    links = (
        families.select("*", F.lit(0).alias("one"))
        .unionByName(one_child, allowMissingColumns=True)
        .groupBy("conv_id", "depth")
        .agg(
            F.max(F.when(~F.col("is_head"), F.col("parent"))).alias("parent_conv_id"),
            F.max(F.when(F.col("is_head"), F.col("next"))).alias("first_child"),
            F.max(F.when(~F.col("is_head"), F.col("next"))).alias("next_sibling"),
            F.sum("one").alias("n_children"),
        )
    )
    saved = ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved")
    nodes = nodes.select("conv_id", "depth", "n_convs", saved, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    nodes = write_table(nodes.join(links, ["conv_id", "depth"]), f"{folder}/linked")
    sums = subtree_sums(nodes, block_arcs)
    return nodes.drop("saved").join(sums, ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_chars"), "ends_sha256"
    )
