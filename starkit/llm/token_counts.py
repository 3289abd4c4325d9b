"""Token counts of whole documents without materialising their ids.

Pieces are counted once per distinct pre-token; each document's count is the sum
over its pre-tokens of frequency times pieces. Pre-tokens and frequencies are
matched inside the task that reads the documents, so nothing is shuffled and
the work grows with the distinct words a task meets, not with its words.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.llm.arrow_tasks import read_file, texts_of
from starkit.llm.subwords import piece_counter, slices
from starkit.sources.tables import read_table

#: Tokens that a model's context holds.
CONTEXT_TOKENS = 4096


def count_tokens(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) per row of ``docs``.

    ``model_path`` is a sentencepiece model trained with ``split_by_whitespace``.
    Null and empty texts have no bytes and no tokens; repeated rows are counted
    each; no begin or end token is added; an empty table gives an empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_file(docs.sparkSession, model_path))

    def count(batches):
        counter = piece_counter(model.value)
        for batch in batches:
            for start, stop in slices(batch["text"]):
                part = batch.slice(start, stop - start)
                n_bytes = pc.fill_null(pc.binary_length(part["text"]), 0).cast(pa.int64())
                tokens = pa.array(np.asarray(counter.count(part["text"]), dtype=np.int64))
                yield pa.RecordBatch.from_arrays([part["doc_id"], n_bytes, tokens], ["doc_id", "n_bytes", "n_tokens"])

    return texts_of(docs, id_column, text_column).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document and whether it exceeds a model's context.

    The vocabulary is ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names.
    """
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = count_tokens(read_table(spark, sf_dir, "documents"), model_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
