"""Latest row per key: the current state of a table delivered as a load history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the row that sorts first under ``order``.

    ``order`` lists descending columns for "greatest wins". Rows that tie
    completely must be verbatim copies, so any of them may be kept.

    Spark plans ``row_number() = 1`` as a group limit: each map task keeps only
    its best row per key before the shuffle on ``keys``, so repeated
    deliveries of a key cost little network. Unused columns are pruned below
    the window, so callers pay only for the columns they read.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_latest_rn", F.row_number().over(w)).where(F.col("_latest_rn") == 1).drop("_latest_rn")


def latest_by(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key`` with the greatest ``version``."""
    return latest_rows(df, [key], [F.col(version).desc()])
