"""The shuffle into shards: exact sizes, no row lost, and the law of its random counts."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate
from math import comb

import pytest
from pyspark.sql import functions as F

from starkit.llm.hypergeometric import hypergeometric, uniform
from starkit.llm.sharding import communication_matrix, sharded_documents, shuffle_into_shards


@pytest.mark.parametrize("marked, total, picked", [(3, 10, 4), (5, 9, 7), (0, 5, 3), (5, 5, 5), (4, 4, 0), (400, 1000, 300)])
def test_counts_follow_the_law_of_draws_without_replacement(spark, marked, total, picked):
    n = 20_000
    numbers = [F.lit(x).cast("long") for x in (marked, total, picked)]
    drawn = spark.range(n).select(hypergeometric(*numbers, uniform(F.lit(1), "id")).alias("k")).groupBy("k").count()
    share = {r.k: r["count"] / n for r in drawn.collect()}
    law = {k: comb(marked, k) * comb(total - marked, picked - k) / comb(total, picked) for k in range(min(marked, picked) + 1) if picked - k <= total - marked}
    assert set(share) <= set(law)
    differences = accumulate(share.get(k, 0) - law[k] for k in sorted(law))
    assert max(map(abs, differences)) < 1.95 / n**0.5  # Kolmogorov's bound, exceeded by chance once in a thousand times


def test_matrix_sums_are_exact(spark):
    sizes = {part: rows for part, rows in enumerate([0, 1, 7, 1000, 3, 50_000, 12])} | {90: 5}
    table = spark.createDataFrame(list(sizes.items()), "part int, n_rows long")
    lines = {r.part: r.counts for r in communication_matrix(table, 6, seed=3).collect()}
    assert {part: sum(counts) for part, counts in lines.items()} == sizes
    columns = [sum(c) for c in zip(*lines.values())]
    assert sum(columns) == sum(sizes.values()) and max(columns) - min(columns) <= 1
    assert min(min(c) for c in lines.values()) >= 0 and len(set(lines[5])) > 1


@pytest.mark.parametrize("block_rows", [3, 50_000])
def test_every_row_gets_one_place(documents, odd_rows, block_rows):
    rows = odd_rows + [(5, "copy")] * 400 + [(i, "same text") for i in range(200)]
    placed = shuffle_into_shards(documents(rows), 7, seed=1, block_rows=block_rows).collect()
    assert Counter((r.row.doc_id, r.row.text) for r in placed) == Counter(rows)
    for shard in range(7):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) in (len(rows) // 7, len(rows) // 7 + 1)
    other = shuffle_into_shards(documents(rows), 7, seed=2, block_rows=block_rows).collect()
    order = lambda found: [r.row.doc_id for r in sorted(found, key=lambda r: (r.shard, r.slot))]
    assert order(placed) != order(other)


def test_few_or_no_rows(documents):
    assert shuffle_into_shards(documents([]), 4).count() == 0
    assert sorted((r.shard, r.slot) for r in shuffle_into_shards(documents([(1, "a"), (2, None)]), 4).collect()) == [(0, 0), (1, 0)]


def test_registered_query(spark, tmp_path):
    rows = [(i, None if i % 9 == 0 else f"É {i}") for i in range(100)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = sharded_documents(spark, str(tmp_path)).collect()
    expected = {(i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode()), "rows", None) for i, t in rows}
    assert {(r.doc_id, r["size"], r.text_crc32, r.law, r.grown_shard) for r in found} == expected
    assert Counter(r.shard for r in found) == {s: 5 if s < 4 else 4 for s in range(24)}
