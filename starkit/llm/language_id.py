"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1. For each bit, a naive Bayes classifier
over letter n-grams tells the languages with +1 from those with -1. A text goes to
the language whose codeword its bits match best, where a bit weighs as much as its
classifier proved right on that language; close calls are flagged.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starkit.llm.subwords import slices
from starkit.session import run_folder, write_table
from starkit.sources.tables import read_table

#: Documents of each language that the classifiers are fitted on, at most.
TRAINING_ROWS = 1_000
#: N-gram lengths in bytes; n-grams share this many slots by hash.
LENGTHS = (2, 3, 4, 5)
SLOTS = 1 << 16
#: Probability below which a prediction is flagged as ambiguous.
SURE_FROM = 0.6
UNDETERMINED = "und"


def codewords(n_languages: int, seed: int = 5) -> np.ndarray:
    """One row of +1 and -1 per language: every split of up to five languages, else random splits that lie far apart."""
    if n_languages <= 5:
        splits = [c for c in product((1, -1), repeat=n_languages) if c[0] == 1 and -1 in c]
        return np.array(splits, dtype=np.int64).reshape(-1, n_languages).T
    rng = np.random.default_rng(seed)
    bits = 10 * int(np.ceil(np.log2(n_languages)))
    drawn = [rng.choice((1, -1), size=(n_languages, bits)) for _ in range(200)]
    return max(drawn, key=lambda c: -(c @ c.T - 2 * bits * np.eye(n_languages, dtype=np.int64)).max())


class Grams:
    """Letter n-grams of the texts of one slice, found once for each distinct word."""

    def __init__(self, texts: pa.Array):
        letters = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pM]+", " ")
        words = pc.ascii_split_whitespace(letters)
        self.counts = np.diff(words.offsets.to_numpy())
        coded = words.flatten().dictionary_encode()
        self.codes = coded.indices.to_numpy() if len(coded) else np.empty(0, dtype=np.int64)
        data = np.frombuffer((" " + " ".join(coded.dictionary.to_pylist()) + " ").encode(), dtype=np.uint8)
        blank = data == 32
        self.n_words = len(coded.dictionary)
        word = np.cumsum(blank) - 1  # the blank before a word is its first letter
        slots, owners = [], []
        hashed = data.astype(np.uint64) + np.uint64(1)
        inner = np.ones(len(data), dtype=bool)
        for n in range(2, max(LENGTHS) + 1):
            size = len(data) - n + 1
            if size <= 0:
                break
            hashed = hashed[:size] * np.uint64(0x100000001B3) + data[n - 1 :]
            inner = inner[:size] & (~blank[n - 2 : n - 2 + size] if n > 2 else True)
            if n in LENGTHS:
                at = np.flatnonzero(inner & (word[:size] < self.n_words))
                mixed = hashed[at] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)
                slots.append(mixed.astype(np.int64))
                owners.append(word[at])
        self.slots = np.concatenate(slots) if slots else np.empty(0, dtype=np.int64)
        self.owners = np.concatenate(owners) if owners else np.empty(0, dtype=np.int64)

    def profile(self, weights: np.ndarray) -> np.ndarray:
        """How often each slot occurs, texts weighted by ``weights``."""
        times = np.bincount(self.codes, weights=np.repeat(weights, self.counts), minlength=self.n_words)
        return np.bincount(self.slots, weights=times[self.owners], minlength=SLOTS)

    def margins(self, table: np.ndarray) -> np.ndarray:
        """Mean of the n-grams' rows of ``table`` over each text, a column for each bit."""
        ends = np.cumsum(self.counts)
        columns = []
        for weights in [*table.T, np.ones(SLOTS)]:
            per_word = np.bincount(self.owners, weights=weights[self.slots], minlength=self.n_words)
            sums = np.concatenate(([0.0], np.cumsum(per_word[self.codes])))
            columns.append(sums[ends] - sums[ends - self.counts])
        return np.stack(columns[:-1], axis=1) / np.maximum(columns[-1], 1)[:, None] if len(columns) > 1 else np.zeros((len(ends), 0))


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    table: np.ndarray  # log likelihood ratio of each slot for each bit
    trust: np.ndarray  # of each bit on each language; rows add up to 1

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Probability of each language for each text, by the weighted loss of its codeword."""
        loss = np.log1p(np.exp(-20 * margins[:, None, :] * self.codes[None, :, :]))
        fit = -(loss * self.trust[None, :, :]).sum(axis=2) * 5
        fit = np.exp(fit - fit.max(axis=1, keepdims=True))
        return fit / fit.sum(axis=1, keepdims=True)


def fit_languages(labelled: DataFrame) -> LanguageModel | None:
    """Fit on a stored table of (lang, text); None if it is empty.

    Half of the rows give the n-gram profiles, the other half the trust in each bit.
    """
    languages = sorted(r["lang"] for r in labelled.select("lang").distinct().collect())
    if not languages:
        return None
    place = {lang: i for i, lang in enumerate(languages)}
    codes = codewords(len(languages))
    halves = labelled.withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2))).select("half", "lang", "text").repartition(4)

    def profiles(batches):
        found = np.zeros((2 * len(languages), SLOTS))
        for batch in batches:
            for start, stop in slices(batch["text"]):
                part = batch.slice(start, stop - start)
                grams = Grams(part["text"])
                row = np.array([place[x] for x in part["lang"].to_pylist()]) + len(languages) * part["half"].to_numpy()
                for i in np.unique(row):
                    found[i] += grams.profile((row == i).astype(np.float64))
        rows = [row.tobytes() for row in found]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int32()), pa.array(rows, pa.binary())], ["i", "n"])

    counts = np.zeros((2 * len(languages), SLOTS))
    for row in halves.mapInArrow(profiles, "i int, n binary").toLocalIterator():
        counts[row["i"]] += np.frombuffer(row["n"])

    def table(of: np.ndarray) -> np.ndarray:
        shares = (of + 0.5) / (of.sum(axis=1, keepdims=True) + 0.5 * SLOTS)
        columns = [np.log(shares[c > 0].mean(axis=0)) - np.log(shares[c < 0].mean(axis=0)) for c in codes.T]
        return np.stack(columns, axis=1) if columns else np.zeros((SLOTS, 0))

    first = table(counts[: len(languages)])

    def right(batches):
        for batch in batches:
            for start, stop in slices(batch["text"]):
                part = batch.slice(start, stop - start)
                lang = np.array([place[x] for x in part["lang"].to_pylist()])
                agree = (Grams(part["text"]).margins(first) * codes[lang] > 0).astype(np.float64)
                lists = pa.array(list(agree), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([pa.array(lang, pa.int32()), lists], ["i", "bits"])

    trust = np.ones(codes.shape)
    seen = np.full((len(languages), 1), 2.0)
    tested = halves.filter("half = 1").mapInArrow(right, "i int, bits array<double>")
    for row in tested.toLocalIterator():
        trust[row["i"]] += row["bits"]
        seen[row["i"]] += 1
    trust = np.maximum(trust / seen - 0.5, 0.01)
    whole = table(counts[: len(languages)] + counts[len(languages) :])
    return LanguageModel(languages, codes, whole, trust / np.maximum(trust.sum(axis=1, keepdims=True), 1e-9))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Return (doc_id, lang_pred, score, ambiguous) for each row of ``docs`` (doc_id, text).

    Null texts and texts without a letter are ``und`` with score 0, as is every text if
    no language was learned.
    """
    if model is None:
        return docs.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        names = np.array([*model.value.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            for start, stop in slices(batch["text"]):
                part = batch.slice(start, stop - start)
                likely = model.value.decode(Grams(part["text"]).margins(model.value.table))
                best, score = likely.argmax(axis=1), likely.max(axis=1)
                letters = pc.match_substring_regex(pc.fill_null(part["text"], ""), r"\pL").to_numpy(zero_copy_only=False)
                best[~letters], score[~letters] = -1, 0.0
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(names[best], pa.string()), pa.array(score), pa.array(score < SURE_FROM)],
                    ["doc_id", "lang_pred", "score", "ambiguous"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, ambiguous boolean"
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's language is kept from training, for an honest test."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def labelled_sample(docs: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Stored (lang, text) of at most ``rows`` documents of each language that aren't held out, chosen by a hash."""
    usable = docs.filter(F.col("lang").isNotNull() & ~held_out()).select("doc_id", "lang", F.xxhash64("doc_id").alias("h"))
    # The smallest hashes are chosen. About twice as many as needed are brought together, however frequent a language is.
    known = usable.groupBy("lang").agg(F.approx_count_distinct("doc_id").alias("known"))
    near = usable.join(known, "lang").filter(F.col("h") / 2.0**64 + 0.5 <= 2.0 * (rows + 50) / F.col("known"))
    order = Window.partitionBy("lang").orderBy("h", "doc_id")
    chosen = near.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= rows).select("doc_id", "lang").distinct()
    # Some thousand ids of each language.
    sample = docs.filter("text is not null").join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", "text")
    return write_table(sample, run_folder(docs.sparkSession, "language_sample"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the languages given for three quarters of them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "lang", "text")
    found = identify(docs.select("doc_id", "text"), fit_languages(labelled_sample(docs)))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
