"""Typed tables: conforming rows to a declared schema and appending to a table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.sources.delimited import Field


def conform(df: DataFrame, target: Sequence[Field], defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """Cast ``df`` to the declared columns in order; omitted columns take their default or NULL.

    A value that doesn't convert fails the job with the column and the value,
    so no row loses data unnoticed.
    """
    defaults = dict(defaults or {})
    out = []
    for f in target:
        if f.name in df.columns:
            value, typed = F.col(f.name), F.col(f.name).try_cast(f.type)
            problem = F.concat(F.lit(f"{f.name} can't hold the value "), value.cast("string"))
            lost = value.isNotNull() & typed.isNull()
            out.append(F.when(lost, F.raise_error(problem)).otherwise(typed).cast(f.type).alias(f.name))
        else:
            out.append(defaults.get(f.name, F.lit(None)).cast(f.type).alias(f.name))
    return df.select(*out)


def append_values(spark: SparkSession, target: DataFrame, rows: Iterable[tuple], columns: Sequence[str]) -> DataFrame:
    """INSERT ... VALUES: literal rows (under a column list) appended to ``target``."""
    fields = {n: t for n, t in target.dtypes}
    literal = spark.createDataFrame(list(rows), ", ".join(f"{c} string" for c in columns))
    typed = conform(literal, [Field(n, fields[n]) for n in target.columns])
    return target.unionByName(typed)


def append(target: DataFrame, rows: DataFrame) -> DataFrame:
    """INSERT ... SELECT: rows conformed to the target's columns and appended."""
    typed = conform(rows, [Field(n, t) for n, t in target.dtypes])
    return target.unionByName(typed)


def empty_like(df: DataFrame) -> DataFrame:
    """A table of the same shape with no rows (a constant-false filter Catalyst folds away)."""
    return df.where(F.lit(False))


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate (a total, a mean, a maximum) to every row.

    Each column becomes a scalar subquery: Spark computes the aggregate once
    (merging subqueries over the same input) and reads the value in every
    task, with no join and no shuffle of ``df``.
    """
    return df.select("*", *[one_row.select(c).scalar().alias(c) for c in one_row.columns])
