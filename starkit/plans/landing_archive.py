"""Landed files kept in one CSV archive, each as a record whose last field is the whole file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.session import run_folder, write_table
from starkit.sources.csv import load_csv
from starkit.sources.delimited import CsvFormat, Field, RecordSpec

ARCHIVE_FORMAT = CsvFormat(multiline=True, null_if=())
ARCHIVE = RecordSpec((Field("source"), Field("file_name"), Field("landed_at", "timestamp_ntz"), Field("content")))


def restore_archive(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write the archived files at ``path`` as a table (source, file_name, landed_at, content); return it.

    Contents come back byte for byte. A bad record refuses the archive.
    """
    # The archive's own name takes the place of the field until the records are parsed.
    spec = RecordSpec(tuple(Field("landed_file" if f.name == "file_name" else f.name, f.type) for f in ARCHIVE.columns))
    rows = load_csv(spark, path, spec, ARCHIVE_FORMAT, on_error="abort").rows
    restored = rows.select("source", F.col("landed_file").alias("file_name"), "landed_at", "content")
    return write_table(restored, out or run_folder(spark, "restored_files"))


def file_checksums(files: DataFrame) -> DataFrame:
    """Size, MD5 digest and line feeds of each file, to compare a restored table with its origin."""
    content = F.col("content")
    return files.select(
        "source",
        "file_name",
        "landed_at",
        F.octet_length(content).cast("long").alias("size_bytes"),
        F.md5(F.encode(content, "UTF-8")).alias("md5"),
        (F.length(content) - F.length(F.replace(content, F.lit("\n"), F.lit("")))).cast("long").alias("line_feeds"),
    )
