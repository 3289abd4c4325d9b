"""Scheduled merge as a Structured Streaming job with an exactly-once effect.

The source (Parquet files of load batches) is read as a stream with a
checkpoint; each run processes what arrived since the last committed offset
(``trigger(availableNow=True)``), so a scheduler can start it daily and a
run with nothing new writes nothing.

The target is an upsert table kept as a log of micro-batches: micro-batch
``n`` writes its rows, deduplicated to one row per key (greatest version),
into a new folder under ``<table>/log/batch=<n>``. Reading the table
resolves each key to its row of greatest version across the log (merge on
read), so a source row replaces the stored one only if its version is not
smaller.

Exactly once: ``foreachBatch`` is at-least-once, but Spark replays a failed
micro-batch with the same id and the same offsets, so a replay writes the
same rows again into a new ``attempt=`` folder beside the first (nothing is
ever deleted). Resolving each key to its row of greatest version makes the
copies collapse, so a stop at any moment, even between the write and the
offset commit, leaves the same final table: no row lost, none doubled. Each micro-batch writes only its
own rows, never the whole table, so the cost of a run grows with what
arrived, not with the table.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starkit.operators.latest import latest_by
from starkit.session import path_exists, storage_root


def _writer(table: str, key: str, version: str, columns: Sequence[str], prepare: Callable[[DataFrame], DataFrame] | None):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        rows = latest_by(rows.select(*columns).distinct(), key, version)
        rows.write.mode("errorifexists").parquet(f"{table}/log/batch={batch_id}/attempt={uuid.uuid4().hex}")

    return write_batch


def run_merge_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    table: str,
    checkpoint: str,
    key: str,
    version: str,
    columns: Sequence[str] | None = None,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Process every file that arrived in the ``source`` folder since the last run, then stop.

    ``prepare`` turns the rows that arrive into those that the table keeps, which
    ``columns`` then names.
    ``file_glob`` picks the table's files when the landing folder holds other
    files too (for example ``"sales_batches*.parquet"``).
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    cols = list(columns or schema.fieldNames())
    query = (
        stream.writeStream.foreachBatch(_writer(table, key, version, cols, prepare))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_of_table(spark: SparkSession, root: str, name: str, job: str, out: str | None = None) -> tuple[str, str]:
    """Where the table ``name`` under ``root`` is streamed from, and the folder in which ``job`` keeps its state.

    The folder is ``out``, by default one for each ``root`` in the shared folder. A
    stream never reads a path twice. So where the table is a single file, each state of
    the file has a folder of its own below: a rewritten file is read anew.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    # As a pattern, the path may be one file or a folder of part files; Spark streams a plain path from folders only.
    source = f"{path[:-1]}[{path[-1]}]"
    out = out or f"{storage_root(spark)}/starkit/{job}/{hashlib.sha1(source.encode()).hexdigest()}"
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    status = file.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(file)
    return source, f"{out}/file={status.getLen()}-{status.getModificationTime()}" if status.isFile() else out


def _logged(spark: SparkSession, table: str) -> DataFrame:
    """Rows to resolve: the newest snapshot, if any, and the micro-batches after it."""
    log = spark.read.option("basePath", f"{table}/log").parquet(f"{table}/log/batch=*/attempt=*").drop("attempt")
    if not path_exists(spark, f"{table}/snapshots"):
        return log
    snapshots = spark.read.parquet(f"{table}/snapshots")
    upto = snapshots.agg(F.max("upto")).first()[0]
    snapshot = snapshots.where(F.col("upto") == upto).withColumnRenamed("upto", "batch")
    return log.where(F.col("batch") > upto).unionByName(snapshot)


def read_upsert_table(spark: SparkSession, table: str, key: str, version: str) -> DataFrame:
    """The table's current state: per key, the row of greatest version in the newest snapshot and the log after it."""
    return latest_by(_logged(spark, table).drop("batch"), key, version)


def compact(spark: SparkSession, table: str, key: str, version: str) -> None:
    """Write the table's state as a snapshot, so that reads no longer go through the log before it.

    Call it between runs of the stream. The log itself stays.
    """
    upto = _logged(spark, table).agg(F.max("batch")).first()[0]
    read_upsert_table(spark, table, key, version).write.mode("errorifexists").parquet(f"{table}/snapshots/upto={upto}")


def compact_when_grown(spark: SparkSession, table: str, key: str, version: str, micro_batches: int = 7) -> None:
    """Write a snapshot once the log has grown by ``micro_batches`` since the last one: weekly, with daily runs."""
    logged = spark.read.option("basePath", f"{table}/log").parquet(f"{table}/log/batch=*/attempt=*").select("batch").distinct()
    snapshots = f"{table}/snapshots"
    if path_exists(spark, snapshots):
        logged = logged.where(F.col("batch") > spark.read.parquet(snapshots).agg(F.max("upto")).first()[0])
    if logged.count() >= micro_batches:
        compact(spark, table, key, version)
