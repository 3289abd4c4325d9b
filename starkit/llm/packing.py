"""Best-fit packing of tokenized documents into training sequences.

Documents are cut into pieces of at most one sequence and written with their
ids. Only the histogram of piece lengths, whose size is the sequence length,
goes to the search for few sequences; each piece then finds its place from its
rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starkit.llm.arrow_tasks import give_back_memory, read_file, texts_of
from starkit.llm.bin_completion import Filling, pack_lengths
from starkit.llm.subwords import gather, slices, word_tokenizer
from starkit.session import run_folder, write_table
from starkit.sources.tables import read_table

PIECE_SCHEMA = (
    "shard int, doc_id long, piece int, start long, length int, rank_in_shard long, ids_crc32 long, ids array<int>"
)


@dataclass
class PackedCorpus:
    """Pieces with their token ids, and the place of each piece.

    ``pieces`` has (shard, doc_id, piece, start, length, rank_in_shard, ids_crc32, ids);
    ``places`` has the same rows without ids, plus ``sequence_id`` and ``offset``.
    (shard, length, rank_in_shard) identifies a piece in both.
    """

    pieces: DataFrame
    places: DataFrame


def cut_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, id_column: str, text_column: str
) -> DataFrame:
    """Encode each document, append ``end_id`` and cut it into pieces of ``capacity`` ids; the last may be shorter."""
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_file(spark, tokenizer_path).decode())

    def cut(batches):
        tokenizer = word_tokenizer(definition.value)
        shard, ranks = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            for first, stop in slices(batch["text"]):
                ids, counts = tokenizer.encode(batch["text"].slice(first, stop - first))
                ids = np.insert(ids, np.cumsum(counts), end_id).astype(np.int32)
                counts = (counts + 1).astype(np.int64)
                pieces = -(-counts // capacity)
                row = np.repeat(np.arange(len(counts)), pieces)
                number = gather(np.zeros(len(counts), dtype=np.int64), pieces)
                lengths = np.minimum(counts[row] - number * capacity, capacity)
                order = np.argsort(lengths, kind="stable")
                _, begins, sizes = np.unique(lengths[order], return_index=True, return_counts=True)
                rank = np.empty(len(lengths), dtype=np.int64)
                rank[order] = gather(np.zeros(len(sizes), dtype=np.int64), sizes)
                rank += ranks[lengths]
                ranks[lengths[order[begins]]] += sizes
                offsets = np.concatenate(([0], np.cumsum(lengths)))
                data = memoryview(ids.astype("<u4")).cast("B")
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(row), shard, dtype=np.int32)),
                        batch["doc_id"].slice(first, stop - first).take(pa.array(row)),
                        pa.array(number.astype(np.int32)),
                        pa.array(number * capacity),
                        pa.array(lengths.astype(np.int32)),
                        pa.array(rank),
                        pa.array(sums, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids)),
                    ],
                    ["shard", "doc_id", "piece", "start", "length", "rank_in_shard", "ids_crc32", "ids"],
                )
        give_back_memory()

    return texts_of(docs, id_column, text_column).mapInArrow(cut, PIECE_SCHEMA)


def filling_rows(fillings: list[Filling]) -> list[tuple[int, int, int, int, int, int]]:
    """Rows (length, first_rank, last_rank, per_sequence, first_sequence, first_offset) that lay out ``fillings``."""
    rows, ranks, sequence = [], {}, 0
    for filling, times in fillings:
        offset = 0
        for length, n in filling:
            rank = ranks.get(length, 0)
            rows.append((length, rank, rank + n * times - 1, n, sequence, offset))
            ranks[length] = rank + n * times
            offset += n * length
        sequence += times
    return rows


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> PackedCorpus:
    """Pack every document into few sequences of at most ``capacity`` ids.

    Only documents longer than a sequence are cut. Null and empty texts hold the end
    token alone; repeated rows are packed each; an empty table gives no pieces.
    """
    spark = docs.sparkSession
    pieces = write_table(
        cut_documents(docs, tokenizer_path, end_id, capacity, id_column, text_column), run_folder(spark, "pieces")
    )
    by_shard = pieces.groupBy("shard", "length").count()
    histogram = {r["length"]: r["n"] for r in by_shard.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    layout = spark.createDataFrame(
        filling_rows(pack_lengths(histogram, capacity)),
        "length int, first_rank long, last_rank long, per_sequence long, first_sequence long, first_offset long",
    )
    earlier = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = by_shard.select("shard", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = (
        pieces.drop("ids").join(before, ["shard", "length"]).withColumn("rank", F.col("before") + F.col("rank_in_shard"))
    )
    # The layout has a few rows for each length up to the capacity, whatever the size of the corpus.
    place = ranked.join(
        F.broadcast(layout.withColumnRenamed("length", "of")),
        (F.col("length") == F.col("of")) & F.col("rank").between(F.col("first_rank"), F.col("last_rank")),
    )
    nth = F.col("rank") - F.col("first_rank")
    places = place.select(
        *[c for c in pieces.columns if c != "ids"],
        (F.col("first_sequence") + F.floor(nth / F.col("per_sequence")).cast("long")).alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("per_sequence") * F.col("length")).alias("offset"),
    )
    return PackedCorpus(pieces, places)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and list where each piece lies.

    The vocabulary is ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names; id 0
    ends each document.
    """
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_path, end_id=0)
    return packed.places.select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", "offset"
    )
