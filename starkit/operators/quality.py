"""Data-quality audits: row counts, duplicate keys, orphans and declared constraints.

Each audit is an aggregate. Where a check needs a join to a parent table,
the child is first reduced to one row per foreign-key value with its row
count, so a value held by a large share of all rows (a walk-in customer, a
busy hospital) travels the shuffle once rather than once per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per table, repeats included."""
    out = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values held by more than one row: occurrences and the number of different whole rows.

    Rows are counted per whole row first (which removes verbatim repeats in
    the map-side partial aggregate), then per key.
    """
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = whole.groupBy(key).agg(F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.where(F.col("occurrences") > 1).select(
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("string").alias("key_value"),
        F.col("occurrences").cast("bigint").alias("occurrences"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
    )


def foreign_key_violations(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """One row: child rows (repeats included) whose non-NULL ``fk`` is absent from ``parent``."""
    per_value = child.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("_n"))
    missing = per_value.join(parent.select(F.col(pk).alias(fk)).distinct(), fk, "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations"))


@dataclass(frozen=True)
class Rule:
    """A declared rule: ``primary_key``, ``not_null``, ``length`` (with ``max_length``) or ``foreign_key``."""

    table: str
    rule: str
    column: str
    parent: str | None = None
    parent_column: str | None = None
    max_length: int | None = None


def check_constraints(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """(table_name, rule_name, column_name, parent, violations), one row per rule.

    Key, not-null and length rules of one table are counted in a single
    aggregate pass over it; foreign keys pre-aggregate the child per value.
    """
    parts = []
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        if r.rule == "foreign_key":
            v = foreign_key_violations(tables[r.table], r.column, tables[r.parent], r.parent_column or r.column)
            parts.append(
                v.select(
                    F.lit(r.table).alias("table_name"), F.lit(r.rule).alias("rule_name"),
                    F.lit(r.column).alias("column_name"), F.lit(r.parent).alias("parent"), "violations",
                )
            )
        else:
            by_table.setdefault(r.table, []).append(r)
    for table, trs in by_table.items():
        exprs = []
        for i, r in enumerate(trs):
            c = F.col(r.column)
            if r.rule == "primary_key":
                e = F.count(F.lit(1)) - F.count_distinct(c)
            elif r.rule == "not_null":
                e = F.count_if(c.isNull())
            elif r.rule == "length":
                e = F.count_if(F.length(c) > r.max_length)
            else:
                raise ValueError(f"unknown rule {r.rule}")
            exprs.append(e.cast("bigint").alias(f"_r{i}"))
        counts = tables[table].agg(*exprs)
        stack = F.array(
            *[
                F.struct(
                    F.lit(r.rule).alias("rule_name"), F.lit(r.column).alias("column_name"),
                    F.col(f"_r{i}").alias("violations"),
                )
                for i, r in enumerate(trs)
            ]
        )
        parts.append(
            counts.select(F.inline(stack)).select(
                F.lit(table).alias("table_name"), "rule_name", "column_name",
                F.lit(None).cast("string").alias("parent"), "violations",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
