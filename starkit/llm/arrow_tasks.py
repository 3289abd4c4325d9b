"""Small helpers for operators that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_file(spark: SparkSession, path: str) -> bytes:
    """Content of one file at ``path``, a local path or an address that Spark can read."""
    if "://" not in path:
        with open(path, "rb") as f:
            return f.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def give_back_memory() -> None:
    """Return freed memory to the system at the end of a task: workers live on and would keep it."""
    pa.default_memory_pool().release_unused()
    libc = ctypes.CDLL(None)
    if hasattr(libc, "malloc_trim"):
        libc.malloc_trim(0)


def texts_of(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The id and text of each document alone, as (doc_id long, text), so that no other column is read."""
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
