"""A copy of a stored table that stores only its changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starkit.operators.latest import latest_rows
from starkit.session import path_exists


class TableCopy:
    """A table that starts as ``base`` and takes changes of its own; ``base`` is never written to.

    Making a copy writes nothing. Each change adds a layer under ``path`` with only the
    rows it changes, so storage grows with the edits, not with the table. Another job
    opens the same copy by the same arguments. ``keys`` identify a row; rows with a
    null key match no other row. One job at a time may change a copy.
    """

    def __init__(self, base: DataFrame, path: str, keys: Sequence[str]):
        self.base, self.path, self.keys = base, path.rstrip("/"), list(keys)

    def upsert(self, rows: DataFrame) -> None:
        """Replace the rows that have these keys, and add the others. Repeating a key is an error."""
        self._add(rows, deleted=False)

    def delete(self, rows: DataFrame) -> None:
        """Remove the rows that have the keys of ``rows``, which has all columns of the table."""
        self._add(rows, deleted=True)

    def read(self) -> DataFrame:
        """The copy as it is now."""
        layers = self._layers()
        if layers is None:
            return self.base
        last = latest_rows(layers.where(self._has_key()), [f"row.`{k}`" for k in self.keys], [F.col("layer").desc()])
        kept = self.base.join(last.select(*[F.col("row")[k].alias(k) for k in self.keys]), self.keys, "left_anti")
        changed = last.unionByName(layers.where(~self._has_key()))
        return kept.select(*self._columns()).unionByName(changed.where(~F.col("deleted")).select("row.*"))

    def _columns(self) -> list[Column]:
        return [F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in self.base.schema]

    def _has_key(self) -> Column:
        found = F.lit(True)
        for key in self.keys:
            found = found & F.col("row")[key].isNotNull()
        return found

    def _layers(self) -> DataFrame | None:
        """All changes as (row, deleted, layer). A change that failed may leave an empty folder."""
        spark = self.base.sparkSession
        if not path_exists(spark, self.path):
            return None
        kinds = StructType().add("row", self.base.schema).add("deleted", "boolean").add("layer", "long")
        return spark.read.schema(kinds).parquet(self.path)

    def _add(self, rows: DataFrame, deleted: bool) -> None:
        layers = self._layers()
        number = 1 if layers is None else layers.agg(F.coalesce(F.max("layer"), F.lit(0))).first()[0] + 1
        changes = rows.select(F.struct(*self._columns()).alias("row"))
        times = F.count(F.lit(1)).over(Window.partitionBy(*[F.col("row")[k] for k in self.keys]))
        repeated = F.raise_error(F.lit("a change to a table copy repeats a key")).cast("boolean")
        marked = changes.withColumn("times", times).select(
            "row", F.when(self._has_key() & (F.col("times") > 1), repeated).otherwise(F.lit(deleted)).alias("deleted")
        )
        marked.write.mode("append").parquet(f"{self.path}/layer={number}")
