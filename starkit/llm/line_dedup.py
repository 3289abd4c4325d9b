"""Removal of passages that documents share, found as runs of three equal lines.

Every three consecutive lines of text form a window; a text of fewer lines is one
window as a whole. Of windows that occur more
than once anywhere in the corpus, the first occurrence stays and the lines of
all later ones go; overlapping windows merge into longer removals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.session import run_folder, write_table
from starkit.sources.tables import read_table

#: Lines of a window.
WINDOW_LINES = 3


def _windows(text: Column, size: int) -> Column:
    """(hash, first, last) of each window over lines that aren't blank; first and last are line numbers.

    A text with fewer than ``size`` such lines is one window; the hash passes over the missing ones.
    """
    lines = F.filter(
        F.transform(F.split(text, "\n"), lambda line, i: F.struct(F.btrim(line).alias("line"), i.alias("i"))),
        lambda x: x["line"] != "",
    )

    def over(x: Column) -> Column:
        starts = F.when(F.size(x) > 0, F.sequence(F.lit(0), F.greatest(F.size(x) - size, F.lit(0))))
        return F.transform(
            starts,
            lambda p: F.struct(
                F.xxhash64(*[F.get(x, p + k)["line"] for k in range(size)]).alias("hash"),
                F.get(x, p)["i"].alias("first"),
                F.get(x, F.least(p + size, F.size(x)) - 1)["i"].alias("last"),
            ),
        )

    return F.get(F.transform(F.array(lines), over), F.lit(0))


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (doc_id, text_hash, spans): the line ranges to remove from each document that has any.

    Occurrences are ordered by document id (null first), text hash and line. Rows that
    repeat both id and text count as one document and share its spans.
    """
    text = F.col(text_column)
    windows = docs.select(
        F.col(id_column).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.explode(_windows(text, WINDOW_LINES)).alias("w")
    ).select("doc_id", "text_hash", "w.*")
    windows = write_table(windows, run_folder(docs.sparkSession, "line_windows"))
    place = F.struct("doc_id", "text_hash", "first")
    repeated = (
        windows.groupBy("hash").agg(F.count("*").alias("n"), F.min(place).alias("original")).filter("n > 1").drop("n")
    )
    later = windows.join(repeated, "hash").filter(~place.eqNullSafe(F.col("original")))
    return later.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("first", "last")).alias("spans"))


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (row, text, n_lines, n_removed): each row of ``docs`` and its text without repeated passages.

    Null texts stay null. A text that consists of repeated passages becomes empty; its
    row stays. Blank lines inside a removed passage go with it.
    """
    spans = repeated_lines(docs, id_column, text_column).toDF("span_id", "span_hash", "spans")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    text = F.col("row")[text_column]
    joined = docs.select(row.alias("row")).join(
        spans,
        F.col("row")[id_column].eqNullSafe(F.col("span_id")) & (F.xxhash64(text) == F.col("span_hash")),
        "left",
    )
    lines = F.split(text, "\n")
    removed = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"]))))

    def without(x: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(x) - 1), removed)
        return F.array_join(F.transform(kept, lambda i: F.get(x, i)), "\n")

    return joined.select(
        "row",
        F.when(F.col("spans").isNull(), text)
        .otherwise(F.get(F.transform(F.array(lines), without), F.lit(0)))
        .alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.when(F.col("spans").isNull(), 0).otherwise(F.size(removed)).cast("long").alias("n_removed"),
    )


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its text after passages that an earlier place already has are removed."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("row.doc_id", "n_lines", "n_removed", "text")
