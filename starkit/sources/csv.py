"""Loading delimited files from a folder into declared types.

Files are read whole (one row per file) and parsed by
:mod:`starkit.sources.delimited`, which knows whether a field was quoted:
unquoted null tokens become NULL while quoted text, even empty text, is kept.
A load either keeps good records and sets bad ones aside (``on_error=
"continue"``) or fails before anything is written (``on_error="abort"``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starkit.operators.keys import assign_keys
from starkit.session import run_folder, write_table
from starkit.sources.delimited import CsvFormat, Field, RecordSpec, file_lines, parse_records


class LoadRefused(ValueError):
    """Raised by a strict load that met a bad record; nothing was written."""


@dataclass
class CsvLoad:
    rows: DataFrame
    rejects: DataFrame


def split_lines(spark: SparkSession, path: str, fmt: CsvFormat) -> DataFrame:
    """Data lines of every file under ``path``, read with the splittable text reader.

    A large file is read by many tasks. ``line_no`` is a position that orders
    a file's lines (split start offset, then row within the split's
    partition) rather than a line count, which a split cannot know. Each file's header is the
    lowest position in its first split, found with a one-row-per-file
    aggregate. Byte-order marks at line start are dropped; LF, CRLF and CR
    line ends are all recognised; blank lines are ignored.
    """
    raw = spark.read.text(path).select(
        F.input_file_name().alias("file_name"),
        F.input_file_block_start().alias("_block"),
        # the low 33 bits of the generated id count rows within the partition
        F.expr("monotonically_increasing_id() & 8589934591").alias("_row"),
        F.regexp_replace("value", "^\ufeff", "").alias("line"),
    )
    # Rows of one split keep file order, so (split start, row) orders a file's lines.
    lines = raw.select("file_name", F.struct("_block", "_row").alias("_pos"), "_block", "line")
    if fmt.header:
        heads = lines.where(F.col("_block") == 0).groupBy("file_name").agg(F.min("_pos").alias("_pos"))
        # By position too: the file's name alone would bring a large file's lines to one task.
        lines = lines.join(heads, ["file_name", "_pos"], "left_anti")
    return lines.where(F.col("line") != "").select("file_name", F.col("_pos").alias("line_no"), "line")


def split_records(spark: SparkSession, path: str, fmt: CsvFormat) -> DataFrame:
    """Data records of every file under ``path`` whose quoted fields may hold line breaks, read by many tasks.

    A line begins a record if an even number of quotes lies before it. Within a split, a
    running count tells; what earlier splits of the file add is their sum, of one row for
    each split. Lines of one record are then joined, even if it spans several splits.
    ``line_no`` is the position of a record's first line, as in :func:`split_lines`.
    Everything inside quotes stays as it is, carriage returns included.
    """
    raw = spark.read.text(path, lineSep="\n").select(
        F.input_file_name().alias("file_name"),
        F.input_file_block_start().alias("_block"),
        F.expr("monotonically_increasing_id() & 8589934591").alias("_row"),
        F.col("value").alias("line"),
    )
    quotes = F.length("line") - F.length(F.replace(F.col("line"), F.lit(fmt.quote), F.lit("")))
    raw = write_table(raw.withColumn("_quotes", quotes), run_folder(spark, "csv_lines"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = raw.groupBy("file_name", "_block").agg(F.sum("_quotes").alias("_sum"))
    splits = splits.select("file_name", "_block", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("file_name", "_block").orderBy("_row")
    before = F.coalesce(F.sum("_quotes").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    position = F.struct("_block", "_row")
    lines = raw.withColumn("_inner", before).join(splits, ["file_name", "_block"])
    lines = lines.withColumn("_start", F.when((F.col("_before") + F.col("_inner")) % 2 == 0, position))
    # A record that an earlier split began is named by that split's last start.
    starts = lines.groupBy("file_name", "_block").agg(F.min("_start").alias("_first"), F.max("_start").alias("_last"))
    head = F.min("_first").over(Window.partitionBy("file_name"))
    starts = starts.select("file_name", "_block", F.max("_last").over(earlier).alias("_open"), head.alias("_head"))
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    own = F.coalesce(F.max("_start").over(upto), "_open")
    lines = lines.join(starts, ["file_name", "_block"])
    lines = lines.select("file_name", own.alias("line_no"), position.alias("_pos"), "line", "_head")
    if fmt.header:
        lines = lines.where(F.col("line_no") != F.col("_head"))
    pieces = F.transform(F.array_sort(F.collect_list(F.struct("_pos", "line"))), lambda x: x["line"])
    records = lines.groupBy("file_name", "line_no").agg(F.array_join(pieces, "\n").alias("line"))
    records = records.select("file_name", "line_no", F.regexp_replace("line", r"\r\z", "").alias("line"))
    return records.where(F.col("line") != "")


def landed_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path``: ``file_name`` and whole-text ``content``."""
    return spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("file_name"), F.col("value").alias("content")
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Files awaiting load: name, size in bytes, MD5 checksum and modification time."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        F.col("path").alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.md5("content").alias("md5"),
        F.col("modificationTime").alias("landed_at"),
    )


def load_csv(
    spark: SparkSession,
    path: str,
    spec: RecordSpec,
    fmt: CsvFormat = CsvFormat(),
    on_error: str = "continue",
    whole_files: bool = False,
) -> CsvLoad:
    """Parse every file under ``path`` into ``spec``'s columns, by position.

    The parsed records are written to a run folder first (the staged load),
    so good and bad records are split from stored rows rather than parsed
    twice. ``rows`` holds the good records with ``file_name`` and
    ``line_no``; ``rejects`` the bad ones with the line and the reason. With
    ``on_error="abort"`` a single bad record raises :class:`LoadRefused`.
    Files are read by splittable line reads (:func:`split_lines`, or with
    ``fmt.multiline`` :func:`split_records`); ``whole_files=True`` reads each file
    as one text instead, which gives true line numbers but puts a whole file in one task.
    """
    if whole_files:
        lines = file_lines(landed_files(spark, path), "content", fmt)
    elif fmt.multiline:
        lines = split_records(spark, path, fmt)
    else:
        lines = split_lines(spark, path, fmt)
    parsed = write_table(parse_records(lines, spec, fmt), run_folder(spark, "csv_load"))
    good = parsed.where(F.col("reject_reason").isNull()).drop("reject_reason", "line")
    bad = parsed.where(F.col("reject_reason").isNotNull()).select("file_name", "line_no", "line", "reject_reason")
    if on_error == "abort":
        if not bad.limit(1).isEmpty():
            first = bad.orderBy("file_name", "line_no").first()
            raise LoadRefused(f"{first.file_name}:{first.line_no}: {first.reject_reason}")
    elif on_error != "continue":
        raise ValueError(f"on_error must be 'continue' or 'abort', not {on_error!r}")
    return CsvLoad(good, bad)


def load_csv_columns(
    spark: SparkSession,
    path: str,
    target: Sequence[Field],
    fields: Sequence[str],
    generated_key: str | None = None,
    fmt: CsvFormat = CsvFormat(),
    on_error: str = "continue",
) -> CsvLoad:
    """Load files into a column subset of ``target``; the other columns take defaults.

    The files' fields bind by position to ``fields``. ``generated_key`` (if
    given) is filled with dense numbers in file and line order, like an
    auto-increment column; every other omitted column is NULL.
    """
    by_name = {f.name: f for f in target}
    spec = RecordSpec(tuple(by_name[n] for n in fields))
    loaded = load_csv(spark, path, spec, fmt, on_error)
    rows = loaded.rows
    if generated_key:
        rows = assign_keys(rows, ["file_name", "line_no"], generated_key)
    filled = [
        (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.type).alias(f.name) for f in target
    ]
    return CsvLoad(rows.select(*filled), loaded.rejects)
