"""Finding and removing passages of benchmark texts in a corpus.

Each shard of documents gets an FM-index of its own. The benchmark's phrases are
searched in it backwards, their places are located, and overlapping places are
merged into spans.

A phrase is a run of ten consecutive words of an item (all its words, if it has
fewer). Words are runs of letters and digits, whatever their case.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.llm.arrow_tasks import give_back_memory
from starkit.llm.fm_index import FMIndex
from starkit.llm.subwords import gather
from starkit.sources.tables import read_table

#: Words of a phrase.
PHRASE_WORDS = 10
#: Text bytes indexed at once; a longer document is a shard of its own.
SHARD_BYTES = 2_000_000
#: Benchmark text searched in one pass; a larger benchmark takes several.
BLOCK_BYTES = 8_000_000

# Letters A-Z become small, other ASCII characters than letters and digits blank; the rest belongs to words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


class Phrases:
    """The distinct phrases of one block of items, as numbers of words."""

    def __init__(self, items: list[tuple[str | None, str]], phrase_words: int):
        self.words: dict[bytes, int] = {}
        phrases: dict[tuple[int, ...], set[int]] = {}
        self.items = sorted({i for i, _ in items if i is not None})
        place = {item: n for n, item in enumerate(self.items)}
        for item, text in items:
            own = [self.words.setdefault(w, len(self.words) + 1) for w in words_of(text)]
            for start in range(max(1, len(own) - phrase_words + 1) if own else 0):
                holders = phrases.setdefault(tuple(own[start : start + phrase_words]), set())
                if item is not None:
                    holders.add(place[item])
        self.lengths = np.array([len(p) for p in phrases], dtype=np.int64)
        self.rows = np.zeros((len(phrases), phrase_words), dtype=np.int64)
        for row, phrase in zip(self.rows, phrases):
            row[phrase_words - len(phrase) :] = phrase
        self.n_holders = np.array([len(h) for h in phrases.values()], dtype=np.int64)
        self.first_holder = np.cumsum(self.n_holders) - self.n_holders
        self.holders = np.array([i for h in phrases.values() for i in sorted(h)], dtype=np.int64)

    def find(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Places of all phrases in the texts laid end to end: first words and lengths, then (text, item) pairs."""
        counts = np.array([len(t) for t in texts], dtype=np.int64)
        get = self.words.get
        coded = np.fromiter((get(w, 0) for t in texts for w in t), dtype=np.int64, count=int(counts.sum()))
        none = np.empty(0, dtype=np.int64)
        if not len(coded) or not len(self.lengths):
            return none, none, none, none
        # Stretches of the phrases' own words that could hold the shortest phrase; other words match none.
        ends = np.cumsum(counts)
        begins_text = np.zeros(len(coded) + 1, dtype=bool)
        begins_text[ends - counts] = True
        known = coded > 0
        begins = np.flatnonzero(known & (begins_text[:-1] | ~np.concatenate(([False], known[:-1]))))
        stops = np.flatnonzero(known & (begins_text[1:] | ~np.append(known[1:], False))) + 1
        stops[-1:] = np.minimum(stops[-1:], len(coded))
        long_enough = stops - begins >= self.lengths.min()
        begins, sizes = begins[long_enough], (stops - begins)[long_enough]
        if not len(begins):
            return none, none, none, none
        at = gather(begins, sizes + 1)  # with the word after each stretch, which becomes its 0
        text = coded[np.minimum(at, len(coded) - 1)]
        text[np.cumsum(sizes + 1) - 1] = 0
        index = FMIndex(text, len(self.words))
        low, high = index.search(self.rows, self.lengths)
        hits = np.flatnonzero(high > low)
        times = (high - low)[hits]
        places = at[index.locate(gather(low[hits], times))]
        phrase = np.repeat(hits, times)
        document = np.searchsorted(ends, places, side="right")
        n = self.n_holders[phrase]
        holders = self.holders[gather(self.first_holder[phrase], n)]
        pairs = np.unique(np.repeat(document, n) * max(1, len(self.items)) + holders)
        return places, self.lengths[phrase], *np.divmod(pairs, max(1, len(self.items)))


def _blocks(benchmark: DataFrame, phrase_words: int, block_bytes: int):
    """Phrases of ``block_bytes`` of items each; of an empty benchmark, one block without phrases."""
    block, size, n = [], 0, 0
    for item, text in benchmark.toLocalIterator():
        block.append((item, text))
        size += len(text)
        if size >= block_bytes:
            yield Phrases(block, phrase_words)
            block, size, n = [], 0, n + 1
    if block or not n:
        yield Phrases(block, phrase_words)


def _search(phrases, shard_bytes: int):
    """A task's work: add the places of one block of phrases to the batch's spans and items."""

    def shards(batch: pa.RecordBatch):
        sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch["text"]), 0), dtype=np.int64))
        start = 0
        while start < len(batch):
            limit = (sizes[start - 1] if start else 0) + shard_bytes
            stop = max(start + 1, int(np.searchsorted(sizes, limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop

    def run(batches):
        for batch in (shard for whole in batches for shard in shards(whole)):
            texts = [words_of(t) for t in batch["text"].to_pylist()]
            counts = np.array([len(t) for t in texts], dtype=np.int64)
            ends = np.cumsum(counts)
            places, lengths, documents, items = phrases.value.find(texts)
            spans = [[] if s is None else s for s in batch["spans"].to_pylist()]
            earlier = [(ends[i] - counts[i] + s["first_word"], s["n_words"]) for i, own in enumerate(spans) for s in own]
            if earlier:
                places = np.concatenate((places, [p for p, _ in earlier])).astype(np.int64)
                lengths = np.concatenate((lengths, [n for _, n in earlier])).astype(np.int64)
            size = int(ends[-1]) + 1
            depth = np.cumsum(np.bincount(places, minlength=size) - np.bincount(places + lengths, minlength=size))
            hit = np.concatenate(([False], depth[:-1] > 0, [False]))
            edges = np.zeros(size, dtype=bool)
            edges[ends] = True  # a span ends with its document
            edges[ends - counts] = True
            begins = np.flatnonzero(hit[1:] & (~hit[:-1] | edges[: len(hit) - 1]))
            stops = np.flatnonzero(hit[1:-1] & (~hit[2:] | edges[1:])) + 1
            owner = np.searchsorted(ends, begins, side="right")
            spans = [[] for _ in texts]
            for i, begin, stop in zip(owner, begins, stops):
                spans[i].append({"first_word": int(begin - ends[i] + counts[i]), "n_words": int(stop - begin)})
            found = [list(own) for own in batch["items"].to_pylist()]
            for i, item in zip(documents, items):
                found[i].append(phrases.value.items[item])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["row"],
                    batch["text"],
                    pa.array(counts),
                    pa.array(spans, batch.schema.field("spans").type),
                    pa.array(found, pa.list_(pa.string())),
                ],
                batch.schema.names,
            )
        give_back_memory()

    return run


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: Column,
    phrase_words: int = PHRASE_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return (row, text, n_words, spans, items) for each row of ``docs``.

    ``benchmark`` has (item_id, text). ``row`` holds the row's columns, ``spans`` the
    merged places of phrases as (first_word, n_words), ``items`` the distinct ids, as
    text, of items with a phrase in the document. Items without an id are searched
    for, but not listed. Null and empty texts have no words. The benchmark is sent to
    the tasks in blocks of ``block_bytes``, one pass for each.
    """
    spark = docs.sparkSession
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    empty = "cast(array() as array<struct<first_word: bigint, n_words: bigint>>) as spans"
    found = docs.select(row.alias("row"), text.alias("text"), F.expr("0L as n_words"), F.expr(empty)).withColumn(
        "items", F.expr("cast(array() as array<string>)")
    )
    items = benchmark.select(F.col("item_id").cast("string"), "text").filter("text is not null")
    for phrases in _blocks(items, phrase_words, block_bytes):
        found = found.mapInArrow(_search(spark.sparkContext.broadcast(phrases), shard_bytes), found.schema)
    return found.withColumn("items", F.array_distinct("items"))


def without_spans(text: str, spans: list[dict]) -> str:
    """``text`` without the words of ``spans`` and what stands between them."""
    data = text.encode()
    blank = np.frombuffer(b" " + data.translate(_WORD_BYTES) + b" ", dtype=np.uint8) == 32
    begins = np.flatnonzero(blank[:-1] & ~blank[1:])
    ends = np.flatnonzero(~blank[:-1] & blank[1:])
    kept, at = [], 0
    for span in spans:
        kept.append(data[at : begins[span["first_word"]]])
        at = int(ends[span["first_word"] + span["n_words"] - 1])
    return b"".join([*kept, data[at:]]).decode()


def remove_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the benchmark's passages cut out of their texts; all other columns stay as they were."""
    found = find_passages(docs, benchmark, F.col(text_column)).select("row", "text", "spans")

    def cut(batches):
        for batch in batches:
            texts = [
                without_spans(t, s) if s else t for t, s in zip(batch["text"].to_pylist(), batch["spans"].to_pylist())
            ]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(texts, batch["text"].type), batch["spans"]], batch.schema.names
            )

    cleaned = found.mapInArrow(cut, found.schema)
    return cleaned.select(
        *[(F.col("text") if c == text_column else F.col("row")[c]).alias(c) for c in docs.columns]
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, sf_dir, "benchmark"), F.col("text"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["n_words"])
    return found.select(
        "row.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
