"""Tables that grow by load batches, and jobs that each read such a table once.

A :class:`BatchLog` is appended to. Each append publishes its rows together with the
last batch they come from: one small record names the folder that holds them. Rows
whose record is missing, since their job stopped, are never read.

A job that makes one log from another needs no other memory than the log it writes:
its mark tells how far the source has been read, and moves in the same record that
publishes what was made of it. So a stopped or repeated run loses and doubles nothing,
and looking at what is pending leaves it pending.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starkit.session import path_exists

_RECORD = "upto long, folder string"


class BatchLog:
    """Rows of numbered load batches under ``path``; ``schema`` includes the long column ``batch``.

    Batches are appended in ascending order by one job at a time.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, batch: str = "batch_id"):
        self.spark, self.path, self.schema, self.batch = spark, path.rstrip("/"), schema, batch

    def _appends(self) -> list[tuple[int, str]]:
        """(last batch, folder) of each append in order: one small record for each run of the job."""
        if not path_exists(self.spark, f"{self.path}/appends"):
            return []
        records = self.spark.read.schema(_RECORD).parquet(f"{self.path}/appends").collect()
        return sorted((r.upto, r.folder) for r in records)

    def mark(self) -> int | None:
        """The last batch that the log has taken in, None before the first."""
        return max((upto for upto, _ in self._appends()), default=None)

    def append(self, rows: DataFrame, upto: int) -> None:
        """Publish ``rows``, made of all batches after the mark up to ``upto``; there may be none."""
        mark = self.mark()
        if mark is not None and upto <= mark:
            raise ValueError(f"batch {upto} has been taken in already; the log stands at {mark}")
        folder = f"rows/{uuid.uuid4().hex}"
        rows.select(*StructType.fromDDL(self.schema).names).write.parquet(f"{self.path}/{folder}")
        record = self.spark.range(1).select(F.lit(upto).cast("long").alias("upto"), F.lit(folder).alias("folder"))
        record.coalesce(1).write.mode("append").parquet(f"{self.path}/appends")

    def read(self, after: int | None = None, upto: int | None = None) -> DataFrame:
        """Rows of the batches after ``after`` up to ``upto``; appends that hold none of them aren't opened."""
        folders, before = [], None
        for last, folder in self._appends():
            if (after is None or last > after) and (upto is None or before is None or before < upto):
                folders.append(f"{self.path}/{folder}")
            before = last
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*folders)
        if after is not None:
            rows = rows.where(F.col(self.batch) > after)
        return rows if upto is None else rows.where(F.col(self.batch) <= upto)

    def last_append(self, upto: int | None = None) -> tuple[int | None, DataFrame]:
        """The newest append not beyond ``upto``: its mark (None if there is none) and its rows."""
        found = [a for a in self._appends() if upto is None or a[0] <= upto]
        if not found:
            return None, self.spark.createDataFrame([], self.schema)
        return found[-1][0], self.spark.read.schema(self.schema).parquet(f"{self.path}/{found[-1][1]}")
