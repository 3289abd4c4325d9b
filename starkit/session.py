"""Where jobs keep the tables they write.

Jobs that must persist state (staging tables, dimensions, facts, summaries,
stream checkpoints) write under the shared folder that the cluster names in
``spark.checkpoint.dir``. On a cluster this is a distributed file system
reachable from every executor, so a written table survives the loss of any
executor and cuts the lineage of the plan that produced it.
"""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def storage_root(spark: SparkSession) -> str:
    """Return the shared folder configured for this session.

    Reads ``spark.checkpoint.dir`` from the session, then the checkpoint
    directory of the Spark context. When neither is set and Spark runs in
    local mode (one machine is the whole cluster), a fresh scratch folder is
    made and set as the checkpoint directory. On a cluster an unset folder is
    an error: a job must never write to a machine-local folder there.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # a session without a classic Spark context (e.g. Spark Connect)
    root = spark.conf.get("spark.checkpoint.dir", None) or (sc.getCheckpointDir() if sc else None)
    if not root:
        master = sc.master if sc else spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(
                "No shared folder: set spark.checkpoint.dir to a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="starkit-")
        if sc:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{storage_root(spark)}/starkit/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder lies at ``path``, in any file system Spark can reach."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(place)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return it read back.

    Reading back cuts the lineage: later stages start from the written files,
    so a lost executor only recomputes from there.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


class VersionedTable:
    """A table kept as numbered, immutable versions under one folder.

    Each write adds ``<path>/v=<n>``; earlier versions stay readable, which is
    what recovery of deleted rows and what-if copies read from.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def version_path(self, n: int) -> str:
        return f"{self.path}/v={n}"

    def write(self, df: DataFrame, n: int) -> DataFrame:
        return write_table(df, self.version_path(n))

    def read(self, n: int) -> DataFrame:
        return self.spark.read.parquet(self.version_path(n))


def write_tables(tables: dict[str, tuple[DataFrame, str]], parallel: int = 4) -> dict[str, DataFrame]:
    """Write independent tables side by side and return each read back.

    Each table is its own Spark job; submitting them from a few threads lets
    the scheduler run small jobs together instead of leaving the cluster idle
    between them. The tables must not depend on one another.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {name: pool.submit(write_table, df, path) for name, (df, path) in tables.items()}
        return {name: f.result() for name, f in futures.items()}
