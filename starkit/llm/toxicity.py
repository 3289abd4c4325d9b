"""Toxicity scores from gradient-boosted trees over a few dense features.

A lexicon of words and word beginnings that toxic documents favour is learned from
labelled documents. Its hits, their nearness to second-person words, and rates of
capitals, exclamation marks and disguised words describe a text; trees score the
description and isotonic regression turns the score into a probability.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.llm.subwords import slices
from starkit.session import run_folder, write_table
from starkit.sources.tables import read_table

#: Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 20_000
#: Lexicon entries, at most.
LEXICON_ENTRIES = 5_000
#: Beginnings of words, in letters, that can be entries beside whole words.
BEGINNINGS = (4, 5, 6, 7)
#: Score from which a document counts as toxic.
TOXIC_FROM = 0.7
#: Words between a lexicon hit and a second-person word that still count as near.
NEAR_WORDS = 5

#: Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta vous votre vos ti tú tus usted ustedes vosotros".split()
)
#: What the parts of the labelled texts are for.
LEXICON, TREES, CALIBRATION = 0, 1, 2
FEATURES = [
    "log_words", "hit_density", "weight_density", "log_hits", "distinct_hits", "strongest", "near_second_person",
    "capitals", "exclamations", "disguised",
]
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»„“”‘’…"
_DISGUISED = re.compile(r"[^\W\d_][\d*@$!#]+[^\W\d_]|^(?:[^\W\d_][.\-_*]){2,}[^\W\d_]$")
REMEMBERED_WORDS = 300_000


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Log odds of the words and word beginnings that documents with ``toxic`` = 1 favour most."""
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}]+"), "")
    words = F.array_distinct(words)
    entries = F.flatten(
        F.array(
            F.transform(words, lambda w: F.concat(w, F.lit("$"))),
            *[F.transform(F.filter(words, lambda w: F.length(w) >= n), lambda w: F.left(w, F.lit(n))) for n in BEGINNINGS],
        )
    )
    totals = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    rate = lambda n, total: (F.col(n) + 0.5) / (total + 1)
    found = (
        labelled.select("toxic", F.explode(F.array_distinct(entries)).alias("entry"))
        .groupBy("entry")
        .agg(F.sum("toxic").alias("with"), F.sum(1 - F.col("toxic")).alias("without"))
        .filter("with >= 3")
        .withColumn("weight", F.log(rate("with", totals[0]) / rate("without", totals[1])))
        .filter("weight > 1.5")
        .orderBy(F.desc(F.col("weight") * F.sqrt("with")), "entry")
        .limit(LEXICON_ENTRIES)
    )
    return {r["entry"]: r["weight"] for r in found.collect()}


class _Describer:
    """Features of whole texts; what is known of a word is remembered for the texts to come."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        self.known: dict[str, tuple[float, ...]] = {}

    def _word(self, word: str) -> tuple[float, ...]:
        core = word.strip(_PUNCTUATION).lower()
        entries = [core + "$", *[core[:n] for n in BEGINNINGS if len(core) >= n]]
        weight = max(self.lexicon.get(e, 0.0) for e in entries)
        capitals = sum(c.isupper() for c in word) if not word.islower() else 0
        return weight, core in SECOND_PERSON, capitals, len(word), word.count("!"), _DISGUISED.search(word) is not None

    def describe(self, texts: pa.Array) -> np.ndarray:
        words = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
        counts = np.diff(words.offsets.to_numpy())
        coded = words.flatten().dictionary_encode()
        vocabulary = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        for word in vocabulary:
            if word not in self.known:
                self.known[word] = self._word(word)
        of = np.array([self.known[w] for w in vocabulary], dtype=np.float64).reshape(-1, 6)
        codes = coded.indices.to_numpy() if len(vocabulary) else np.empty(0, dtype=np.int64)
        ends = np.cumsum(counts)
        owner = np.repeat(np.arange(len(counts)), counts)

        def total(values: np.ndarray) -> np.ndarray:
            sums = np.concatenate(([0.0], np.cumsum(values)))
            return sums[ends] - sums[ends - counts]

        n = np.maximum(counts, 1)
        weight = of[codes, 0]
        hits = np.flatnonzero(weight > 0)
        second = np.flatnonzero(of[codes, 1])
        near = np.zeros(len(codes))
        if len(hits) and len(second):
            after = np.searchsorted(second, hits)
            for at in (np.maximum(after - 1, 0), np.minimum(after, len(second) - 1)):
                close = (np.abs(second[at] - hits) <= NEAR_WORDS) & (owner[second[at]] == owner[hits])
                near[hits[close]] = 1
        strongest = np.zeros(len(counts))
        np.maximum.at(strongest, owner[hits], weight[hits])
        distinct = np.unique(owner[hits] * max(1, len(vocabulary)) + codes[hits]) // max(1, len(vocabulary))
        n_hits = total(weight > 0)
        letters = np.maximum(total(of[codes, 3]), 1)
        return np.stack(
            [
                np.log1p(counts), n_hits / n, total(weight) / n, np.log1p(n_hits),
                np.bincount(distinct.astype(np.int64), minlength=len(counts)), strongest, total(near) / n,
                total(of[codes, 2]) / letters, total(of[codes, 4]) / n, total(of[codes, 5]) / n,
            ],
            axis=1,
        )


def describe(texts: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """Replace the last column, ``text``, by FEATURES."""
    lexicon = texts.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches):
        describer = _Describer(lexicon.value)
        for batch in batches:
            for start, stop in slices(batch["text"]):
                part = batch.slice(start, stop - start)
                features = describer.describe(part["text"])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], *[pa.array(features[:, i]) for i in range(len(FEATURES))]],
                    [*part.schema.names[:-1], *FEATURES],
                )

    kept = [f"{name} {kind}" for name, kind in texts.dtypes[:-1]]
    return texts.mapInArrow(run, ", ".join([*kept, *[f"{f} double" for f in FEATURES]]))


class ToxicityModel:
    """Scores texts; fitted on documents with ``text`` and ``toxic`` (0 or 1)."""

    def __init__(self, labelled: DataFrame, seed: int = 7):
        """Fit on at most TRAINING_ROWS labelled rows, given as a stored table.

        Half of the texts fit the lexicon, a quarter the trees, and the
        last quarter the calibration: on texts that it was fitted on, each looks better than it is.
        Copies of a text go together. Where one of these parts lacks a kind of documents,
        as with very few different texts, every text gets the share of toxic ones as its score.
        """
        quarter = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(4))
        labelled = labelled.withColumn("part", F.when(quarter < 2, LEXICON).when(quarter < 3, TREES).otherwise(CALIBRATION))
        known = {(r["part"], r["toxic"]): r["count"] for r in labelled.groupBy("part", "toxic").count().collect()}
        self.share = sum(n for (_, toxic), n in known.items() if toxic == 1) / max(1, sum(known.values()))
        self.model = None
        if len(known) < 6:
            return
        self.lexicon = learn_lexicon(labelled.filter(F.col("part") == LEXICON))
        described = describe(labelled.select("toxic", "part", "text"), self.lexicon)
        described = write_table(described.repartition(4), run_folder(labelled.sparkSession, "toxicity_training"))
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        weighted = vectors.transform(described)
        trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.2, minInstancesPerNode=3, seed=seed)
        trees = trees.fit(weighted.filter(F.col("part") == TREES))
        self.trees = PipelineModel([vectors, trees])
        raw = self._raw(described.filter(F.col("part") == CALIBRATION))
        self.model = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="score").fit(raw)

    def _raw(self, described: DataFrame) -> DataFrame:
        scored = self.trees.transform(described)
        return scored.withColumn("raw", vector_to_array("rawPrediction")[1])

    def score(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, score) for each row of ``docs`` (doc_id, text); null and empty texts are scored too."""
        if self.model is None:
            return docs.select("doc_id", F.lit(self.share).alias("score"))
        scored = self.model.transform(self._raw(describe(docs.select("doc_id", "text"), self.lexicon)))
        return scored.select("doc_id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training, for an honest test."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(3)) == 1


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Stored (text, toxic) of at most ``rows`` labelled documents that aren't held out, chosen by a hash of their ids."""
    usable = labels.filter(F.col("toxic").isin(0, 1) & ~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = docs.join(F.broadcast(chosen), "doc_id").filter("text is not null").select("text", "toxic")
    return write_table(sample, run_folder(docs.sparkSession, "toxicity_sample"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = ToxicityModel(labelled_sample(docs, read_table(spark, sf_dir, "labels")))
    return model.score(docs).select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
