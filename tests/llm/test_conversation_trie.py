"""The trie of conversations against one built from plain tuples. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from starkit.llm.conversation_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth int, head string"


def trie(rows, more=()):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple(t[2:] for t in sorted(own)) for c, own in turns.items() if c is not None} | {c: () for c in more if c not in turns}
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv in sorted(whole):
        for depth in range(len(whole[conv]) + 1):
            members[whole[conv][:depth]].append(conv)
        ends[whole[conv]].append(conv)
    for node in members:
        children[node[:-1]] += [node] if node else []
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return {
        (m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(children[n]), leaves[n], saved[n],
         hashlib.sha256(",".join(map(str, ends.get(n, []))).encode()).hexdigest())
        for n, m in members.items()
    }


@pytest.mark.parametrize("seed, block_arcs", [(0, 4), (1, 30), (2, 10**6)])
def test_trie(spark, seed, block_arcs):
    rng = random.Random(seed)
    rows = []
    for conv in rng.sample(range(-20, 400), 60):
        rows += [(conv, turn, rng.choice(["user", None]), rng.choice(["hi", "hi", "", None, "日本"])) for turn in range(rng.choice([1, 2, 5]))]
    rows += [(500 + c, t, "user", "the same") for c in range(50) for t in range(3)]  # one large group of copies
    rows += [(600, t, "user", f"long {t}") for t in range(400)]  # one conversation with most of the turns
    rows += [(601, None, "user", "first"), (601, -5, "user", "second"), (None, 1, "user", "left out")]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], TURNS).repartition(3)
    more = spark.createDataFrame([(700,), (701,), (600,), (None,)], "conv_id long")
    found = prefix_trie(table, more, block_arcs=block_arcs).collect()
    assert {tuple(r) for r in found} == trie(rows, [700, 701, 600]) and len(found) == len({(r.conv_id, r.depth) for r in found})


def test_without_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie(none).count() == 0
    only_ids = prefix_trie(none, spark.createDataFrame([(3,), (2,)], "conv_id long")).collect()
    assert {tuple(r) for r in only_ids} == trie([], [2, 3])
