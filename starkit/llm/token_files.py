"""Token ids as Parquet list columns for training readers.

Files hold documents in ascending id order. Row groups and pages are small, so
the page index leads a reader to the pages of the documents it wants, and the
narrow metadata columns can be read without the ids.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.llm.arrow_tasks import give_back_memory, read_file, texts_of
from starkit.llm.subwords import slices, word_tokenizer
from starkit.session import run_folder
from starkit.sources.tables import read_table

FILE_SCHEMA = "shard int, start_in_shard long, doc_id long, n_tokens long, ids array<int>"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    encoding: str = "dictionary",
    row_group_bytes: int = 32 << 20,
    page_bytes: int = 256 << 10,
) -> None:
    """Encode every document, append ``end_id`` and write the ids to new files at ``path``.

    Files are sorted by document id over all files: part N holds only smaller ids
    than part N+1. Rows without an id come first. ``encoding`` is ``dictionary``
    (small vocabularies) or ``delta`` (DELTA_BINARY_PACKED). Null and empty texts
    hold the end token alone. Rows that repeat an id stand side by side, in the
    order of their texts' hashes.
    """
    if encoding not in ("dictionary", "delta"):
        raise ValueError(f"encoding must be 'dictionary' or 'delta', not {encoding!r}")
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_file(spark, tokenizer_path).decode())

    def encode(batches):
        tokenizer = word_tokenizer(definition.value)
        shard, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for start, stop in slices(batch["text"]):
                part = batch.slice(start, stop - start)
                ids, counts = tokenizer.encode(part["text"])
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, end_id).astype(np.int32)
                counts = counts + 1
                ends = np.cumsum(counts)
                offsets = np.concatenate(([0], ends)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(part), shard, dtype=np.int32)),
                        pa.array(before + ends - counts),
                        part["doc_id"],
                        pa.array(counts.astype(np.int64)),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)),
                    ],
                    ["shard", "start_in_shard", "doc_id", "n_tokens", "ids"],
                )
                before += int(ends[-1])
        give_back_memory()

    key = ["doc_id", F.xxhash64("text")]
    ordered = texts_of(docs, id_column, text_column).repartitionByRange(*key).sortWithinPartitions(*key)
    (
        ordered.mapInArrow(encode, FILE_SCHEMA)
        .write.mode("errorifexists")
        .option("parquet.block.size", str(row_group_bytes))
        .option("parquet.page.size", str(page_bytes))
        .option("parquet.enable.dictionary", str(encoding == "dictionary").lower())
        .option("parquet.writer.version", "PARQUET_2_0" if encoding == "delta" else "PARQUET_1_0")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Read (doc_id, start, n_tokens, ids), of documents ``first`` to ``last`` only where given.

    ``start`` is the number of ids in all documents before this one. The id range is
    pushed down to row groups and pages; columns not selected later aren't read.
    """
    rows = spark.read.schema(FILE_SCHEMA).parquet(path)
    totals = rows.groupBy("shard").agg(F.sum("n_tokens").alias("n")).orderBy("shard").collect()  # one row per file
    before, starts = 0, [0] * (totals[-1]["shard"] + 1 if totals else 1)
    for row in totals:
        starts[row["shard"]] = before
        before += row["n"]
    if first is not None:
        rows = rows.filter(F.col("doc_id") >= first)
    if last is not None:
        rows = rows.filter(F.col("doc_id") <= last)
    offset = F.element_at(F.lit(starts).cast("array<bigint>"), F.col("shard") + 1)
    return rows.select("doc_id", (offset + F.col("start_in_shard")).alias("start"), "n_tokens", "ids")


def with_ids_checksum(rows: DataFrame) -> DataFrame:
    """Replace the last column, ``ids``, by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers."""

    def digest(batches):
        for batch in batches:
            ids = batch["ids"]
            data = memoryview(np.ascontiguousarray(ids.values.to_numpy(), dtype="<u4")).cast("B")
            at = ids.offsets.to_numpy() * 4
            sums = pa.array([zlib.crc32(data[a:b]) for a, b in zip(at[:-1], at[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], sums], [*batch.schema.names[:-1], "ids_crc32"])

    kept = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes[:-1])
    return rows.mapInArrow(digest, f"{kept}, ids_crc32 long")


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the ids of every document to token files and list what the files hold.

    The vocabulary is ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names; id 2
    ends each document.
    """
    path = run_folder(spark, "token_files")
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, sf_dir, "documents"), path, tokenizer_path, end_id=2)
    return with_ids_checksum(read_token_files(spark, path))
