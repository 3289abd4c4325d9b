"""Ranked search against a plain scoring of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from starkit.llm.lexical_search import benchmark_sources, search


def words(text):
    small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", small)


def ranked(docs, queries, k):
    """(query_id, rank, doc_id, score) of the ``k`` best documents of each query."""
    counts = [(i, Counter(words(t))) for i, t in docs]
    n_docs, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    holders = Counter(w for _, c in counts for w in c)
    rows = []
    for query_id, text in queries:
        found = []
        for i, c in counts:
            m = 25 + (75 * c.total() * n_docs) // max(1, total)
            score = 0
            for w in words(text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1)))
                score += weight * ((10**9 * c[w]) // (1000 * c[w] + 8 * m)) if c[w] else 0
            if score > 0:
                found.append((-score, i is None, i or 0))
        found.sort()
        rows += [(query_id, n + 1, None if none else i, -score) for n, (score, none, i) in enumerate(found[:k])]
    return rows


@pytest.mark.parametrize("seed", range(4))
def test_finds_the_best_documents(spark, documents, odd_rows, seed):
    rng = random.Random(seed)
    text = lambda n: " ".join(rng.choices("a b c d É 9 x! The the tokyo".split(), [9, 6, 3, 2, 1, 1, 1, 1, 1, 1], k=n))
    rows = odd_rows + [(100 + i, text(rng.choice([1, 2, 9, 40, 3000]))) for i in range(60)] + [(7, "a b"), (7, "a b"), (300, "a b")]
    queries = [(1, "a b c d"), (2, "the word"), (2, "9 9 É"), (None, "a a a"), (3, None), (4, "?"), (5, "absent"), (6, text(300))]
    table = spark.createDataFrame(queries, "query_id long, text string")
    found = search(documents(rows), table, k=5, query_bytes=rng.choice([5, 10**6]), block_entries=rng.choice([1, 20, 10**6]))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, ranked(rows, queries, 5)))


def test_common_words_do_not_stop_a_search_too_early(spark, documents):
    """Many equal texts tie at the threshold; the smallest ids must win."""
    rows = [(1000 - i, "same words here") for i in range(500)] + [(5000 + i, "other text") for i in range(700)]
    query = spark.createDataFrame([(1, "same words")], "query_id long, text string")
    found = search(documents(rows), query, k=3, block_entries=50).orderBy("rank").collect()
    assert [r.doc_id for r in found] == [501, 502, 503]


def test_registered_query_and_empty_tables(spark, tmp_path):
    docs, items = [(1, "red fox"), (2, "blue whale"), (3, None)], [("q1", "a red fox"), ("q2", "")]
    for name, d, b in (("some", docs, items), ("none", [], items), ("no_items", docs, [])):
        root = str(tmp_path / name)
        spark.createDataFrame(d, "doc_id long, text string").write.parquet(f"{root}/documents.parquet")
        spark.createDataFrame(b, "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
        found = benchmark_sources(spark, root)
        assert found.dtypes == [("item_id", "string"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
        assert [tuple(r) for r in found.collect()] == ranked(d, b, 10)
