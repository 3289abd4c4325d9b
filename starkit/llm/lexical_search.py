"""Ranked search for the documents that share the rarest and most frequent words with a query.

Three passes: the first stores, for each document, its length and how often it holds
each word of the queries; the second counts the documents with each word; the third
ranks. There, a task turns its documents, block by block, into impact lists, and takes
the best of each block with the Best Position Algorithm. What is shuffled are the best
few of each task.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starkit.llm.arrow_tasks import give_back_memory, texts_of
from starkit.llm.decontamination import words_of
from starkit.llm.impact_lists import ImpactLists
from starkit.session import run_folder, write_table
from starkit.sources.tables import read_table

#: Query text sent to the tasks at once; more queries take further searches.
QUERY_BYTES = 4_000_000
#: Entries of the impact lists that a task holds at once.
BLOCK_ENTRIES = 4_000_000
#: Numbers of the score: impact of a word, its saturation, and how much of it depends on the document's length (percent).
IMPACT_SCALE, SATURATION, LENGTH_PERCENT = 1_000_000_000, 8, 75

_COUNTED = "doc_id long, n_words long, terms array<int>, times array<long>"


def _blocks(queries: DataFrame, size: int) -> Iterator[list[tuple]]:
    """Queries with a text in blocks of ``size`` bytes, as (id, words)."""
    block, held = [], 0
    for query_id, text in queries.filter("text is not null").toLocalIterator():
        block.append((query_id, words_of(text)))
        held += len(text)
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


def _count_words(numbers):
    """A task's work: the length of each document and its counts of the words that ``numbers`` holds."""

    def run(batches):
        known = numbers.value
        for batch in batches:
            lengths, terms, times = [], [], []
            for text in batch["text"]:
                words = words_of(text.as_py())
                counts = Counter(filter(known.__contains__, words))
                lengths.append(len(words))
                terms.append([known[w] for w in counts])
                times.append(list(counts.values()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))],
                ["doc_id", "n_words", "terms", "times"],
            )
        give_back_memory()

    return run


def _rank(shared, k: int, block_entries: int):
    """A task's work: the ``k`` best of its documents for each query, as (query, doc_id, score)."""

    def blocks(batches):
        """Documents in turn until their entries fill a block."""
        held, entries = [], 0
        for batch in batches:
            sizes = np.cumsum(np.diff(batch["terms"].offsets.to_numpy()))
            start = 0
            while start < len(batch):
                limit = (sizes[start - 1] if start else 0) + block_entries - entries
                stop = max(start + 1, int(np.searchsorted(sizes, limit, side="right")))
                held.append(batch.slice(start, stop - start))
                entries += int(sizes[stop - 1] - (sizes[start - 1] if start else 0))
                start = stop
                if entries >= block_entries or start < len(batch):
                    yield pa.Table.from_batches(held).combine_chunks()
                    held, entries = [], 0
        if held:
            yield pa.Table.from_batches(held).combine_chunks()

    def run(batches):
        queries, n_terms, n_documents, total_words = shared.value
        best = [[] for _ in queries]
        for block in blocks(batches):
            # By id, rows without one last, so that a lower number wins among equal scores.
            block = block.sort_by([("doc_id", "ascending")])
            ids = block["doc_id"].to_pylist()
            words = block["n_words"].to_numpy()
            per_document = block["terms"].combine_chunks().value_lengths().to_numpy()
            documents = np.repeat(np.arange(len(ids)), per_document)
            terms = block["terms"].combine_chunks().flatten().to_numpy()
            times = block["times"].combine_chunks().flatten().to_numpy()
            length = 100 - LENGTH_PERCENT + (LENGTH_PERCENT * words * n_documents) // max(1, total_words)
            impacts = (IMPACT_SCALE * times) // (1000 * times + SATURATION * length[documents])
            lists = ImpactLists(documents, terms, impacts, len(ids), n_terms)
            for q, (own, weights) in enumerate(queries):
                found = [(score, ids[d]) for score, d in lists.search(own, weights, k, best[q])]
                if found:
                    best[q] = heapq.nsmallest(k, best[q] + found, key=lambda x: (-x[0], x[1] is None, x[1] or 0))
        rows = [(q, doc, score) for q, own in enumerate(best) for score, doc in own]
        numbers, docs, scores = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(numbers, pa.int32()), pa.array(docs, pa.int64()), pa.array(scores, pa.int64())],
            ["query", "doc_id", "score"],
        )
        give_back_memory()

    return run


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    query_bytes: int = QUERY_BYTES,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Return (query_id, rank, doc_id, score): the ``k`` best documents of each query with a score above 0.

    ``docs`` has (doc_id, text), ``queries`` (query_id, text). Words are runs of letters
    and digits; only A-Z equal their small letters. A word counts more the fewer
    documents hold it, the more often the document does and the shorter that is; a word
    that a query repeats counts as often. Equal scores rank by doc_id, null last. Null and
    empty texts have no words and are never found; a query without words has no rows. Each
    row of ``queries`` and ``docs`` counts for itself, also if its id repeats.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "lexical_search")
    kind = dict(queries.dtypes)["query_id"]
    found = spark.createDataFrame([], f"query_id {kind}, rank int, doc_id long, score long")
    for n, block in enumerate(_blocks(queries.select("query_id", "text"), query_bytes)):
        numbers = {w: i for i, w in enumerate(dict.fromkeys(w for _, words in block for w in words))}
        counts = docs.select("doc_id", "text").mapInArrow(_count_words(spark.sparkContext.broadcast(numbers)), _COUNTED)
        counts = write_table(counts, f"{folder}/{n}/counts")
        n_documents, total_words = counts.agg(F.count_if(F.col("n_words") > 0), F.coalesce(F.sum("n_words"), F.lit(0))).first()
        holders = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator())
        weight = [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders.get(t, 0) + 1))) for t in range(len(numbers))]
        terms = [Counter(numbers[w] for w in words) for _, words in block]
        vectors = [
            (np.array(list(own), dtype=np.int64), np.array([weight[t] * times for t, times in own.items()], dtype=np.int64))
            for own in terms
        ]
        shared = spark.sparkContext.broadcast((vectors, len(numbers), n_documents, total_words))
        best = counts.mapInArrow(_rank(shared, k, block_entries), "query int, doc_id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        ids = spark.createDataFrame([(i, query_id) for i, (query_id, _) in enumerate(block)], f"query int, query_id {kind}")
        found = found.union(best.join(ids, "query").select("query_id", "rank", "doc_id", "score"))
    return found


def benchmark_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item: where its text may come from."""
    items = read_table(spark, sf_dir, "benchmark").select(F.col("item_id").alias("query_id"), "text")
    docs = texts_of(read_table(spark, sf_dir, "documents"), "doc_id", "text")
    return search(docs, items).withColumnRenamed("query_id", "item_id")
