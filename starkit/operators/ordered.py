"""Windows over one global order, without a single-partition window.

A window with no ``PARTITION BY`` makes Spark move every row into one task.
These operators instead range-partition the rows on the order (Spark samples
the keys to pick boundaries), compute each window inside its range, and add
per-range offsets taken from a table with one row per range. That table is
bounded by the number of shuffle partitions, so broadcasting it is safe at any
data size.

Ranges are cut on the full order, so even a value shared by a large share of
all rows spans several ranges; ranks of a value that straddles a boundary are
repaired from the per-range table. The ranged rows are written once to the
shared folder (``spark.checkpoint.dir``) and read back, which also cuts the
lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkit.session import run_folder, write_table

_PART = "_range_part"


def _partitions(df: DataFrame, parts: int | None) -> int:
    if parts:
        return parts
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _ranged(df: DataFrame, range_order: Sequence[Column], parts: int | None) -> DataFrame:
    """Range-partition ``df`` and record each row's range id in a column.

    The ranged rows are written to the shared folder and read back: range
    boundaries come from sampling, and the windows and the per-range counts
    must see one and the same assignment even when the two branches are
    planned with different columns or an executor is lost and recomputed.
    Writing also cuts the lineage. Each range is read back as one partition,
    so windows and aggregates per range need no further shuffle.
    """
    n = _partitions(df, parts)
    spark = df.sparkSession
    ranged = df.repartitionByRange(n, *range_order).withColumn(_PART, F.spark_partition_id())
    return write_table(ranged, run_folder(spark, "ranges")).repartitionById(n, F.col(_PART))


def _offsets(stats: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exclusive prefix sums of ``cols`` over ranges in order (one row per range)."""
    w = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return stats.select(
        _PART,
        *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"{c}_before") for c in cols],
        *cols,
    )


def with_row_number(df: DataFrame, order: Sequence[Column], name: str, parts: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, 3 ... over ``order`` across all rows.

    ``order`` must be total (no ties) for the numbering to be repeatable.
    """
    # A generated id holds the partition above its 33 low bits, and below them the row's place there.
    ranged = df.repartitionByRange(_partitions(df, parts), *order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("_place", F.monotonically_increasing_id())
    ranged = write_table(ranged, run_folder(df.sparkSession, "ranges"))
    ranged = ranged.withColumn(_PART, F.shiftright("_place", 33)).withColumn("_place", F.col("_place").bitwiseAND((1 << 33) - 1))
    stats = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_rows"))
    offs = _offsets(stats, ["_rows"]).select(_PART, "_rows_before")
    return (
        ranged.join(F.broadcast(offs), _PART)
        .withColumn(name, (F.col("_rows_before") + F.col("_place") + 1).cast("bigint"))
        .drop(_PART, "_place", "_rows_before")
    )


def with_ranks(
    df: DataFrame,
    value: str,
    ties: Sequence[str],
    descending: bool = True,
    row_number: str = "row_num",
    rank: str = "rnk",
    dense_rank: str = "dense_rnk",
    parts: int | None = None,
) -> DataFrame:
    """Add row number, rank and dense rank by ``value`` (NULL last).

    Row numbers break ties on ``ties`` (which must make the order total);
    rank leaves gaps after ties and dense rank does not. Ranges are cut on the
    full order, so a value shared by a large share of all rows spans several
    ranges. A value that continues from earlier ranges takes its rank from
    the range where it starts, and is counted once for dense ranks; both
    repairs read the one-row-per-range table.
    """
    v = F.col(value)
    key = v.desc_nulls_last() if descending else v.asc_nulls_last()
    order = [key, *[F.col(t).asc() for t in ties]]
    ranged = _ranged(df, order, parts)
    w = Window.partitionBy(_PART).orderBy(*order)
    wv = Window.partitionBy(_PART).orderBy(key)
    local = (
        ranged.withColumn("_l_rn", F.row_number().over(w))
        .withColumn("_l_rank", F.rank().over(wv))
        .withColumn("_l_dense", F.dense_rank().over(wv))
    )
    # Per range: rows, distinct values (NULL counts as one), first and last
    # value, and the local rank at which the last value starts.
    stats = local.groupBy(_PART).agg(
        F.count(F.lit(1)).alias("_rows"),
        (F.count_distinct(v) + F.max(F.when(v.isNull(), 1).otherwise(0))).alias("_values"),
        F.min_by(F.struct(v.alias("fv")), F.col("_l_rn")).alias("_f"),
        F.max_by(F.struct(v.alias("lv"), F.col("_l_rank").alias("lr")), F.col("_l_rn")).alias("_l"),
    )
    r = Window.orderBy(_PART)
    before = r.rowsBetween(Window.unboundedPreceding, -1)
    info = stats.select(
        _PART,
        "_rows",
        "_values",
        F.col("_f.fv").alias("_fv"),
        F.col("_l.lv").alias("_lv"),
        F.col("_l.lr").alias("_lr"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
    )
    has_earlier = F.lag(F.lit(True)).over(r).isNotNull()  # tells "no earlier range" from a NULL last value
    info = info.withColumn("_cont", has_earlier & F.col("_fv").eqNullSafe(F.lag("_lv").over(r)))
    info = info.withColumn(
        "_dense_before",
        F.coalesce(F.sum("_values").over(before), F.lit(0))
        - F.coalesce(F.sum(F.col("_cont").cast("bigint")).over(before), F.lit(0)),
    )
    # Where a continuing value starts: in the last earlier range that isn't itself one continuing value.
    starts_here = F.when(~(F.col("_cont") & (F.col("_values") == 1)), F.col("_rows_before") + F.col("_lr"))
    info = info.withColumn("_starts_here", starts_here)
    info = info.withColumn("_carry_rank", F.last("_starts_here", ignorenulls=True).over(before)).drop("_starts_here")
    joined = local.join(F.broadcast(info), _PART)
    continuing = F.col("_cont") & v.eqNullSafe(F.col("_fv"))
    return (
        joined.withColumn(row_number, (F.col("_rows_before") + F.col("_l_rn")).cast("bigint"))
        .withColumn(
            rank,
            F.when(continuing, F.col("_carry_rank")).otherwise(F.col("_rows_before") + F.col("_l_rank")).cast("bigint"),
        )
        .withColumn(
            dense_rank,
            (F.col("_dense_before") + F.col("_l_dense") - F.col("_cont").cast("bigint")).cast("bigint"),
        )
        .drop(
            _PART, "_l_rn", "_l_rank", "_l_dense", "_rows", "_values", "_fv", "_lv", "_lr", "_rows_before",
            "_cont", "_dense_before", "_carry_rank",
        )
    )


def with_running_stats(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    running_sum: str,
    moving_mean: str,
    width: int = 3,
    parts: int | None = None,
) -> DataFrame:
    """Add a running sum of ``value`` and the mean of it over the last ``width`` rows.

    Both skip NULLs: the running sum is NULL while every value so far is NULL,
    and the moving mean is NULL when the ``width`` rows hold no value. ``order``
    must be total.

    Inside a range both come from row frames. The first rows of a range also
    need the rows just before it, which lie at the end of earlier ranges: the
    moving window there is the difference of two global prefix sums, and the
    prefix at the row ``width`` places back is looked up in a small table of
    the last ``width`` rows of every range.
    """
    val = F.col(value)
    v0 = F.coalesce(val, F.lit(0)).cast("decimal(38,2)")
    present = val.isNotNull().cast("bigint")
    ranged = _ranged(df, order, parts).withColumn("_v0", v0).withColumn("_c", present)

    w = Window.partitionBy(_PART).orderBy(*order)
    cum = w.rowsBetween(Window.unboundedPreceding, 0)
    frame = w.rowsBetween(-(width - 1), 0)
    local = (
        ranged.withColumn("_l_rn", F.row_number().over(w))
        .withColumn("_l_sum", F.sum("_v0").over(cum))
        .withColumn("_l_cnt", F.sum("_c").over(cum))
        .withColumn("_m_sum", F.sum("_v0").over(frame))
        .withColumn("_m_cnt", F.sum("_c").over(frame))
    )
    stats = ranged.groupBy(_PART).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("_v0").alias("_sum"), F.sum("_c").alias("_cnt")
    )
    offs = _offsets(stats, ["_rows", "_sum", "_cnt"])
    placed = (
        local.join(F.broadcast(offs), _PART)
        .withColumn("_g", F.col("_rows_before") + F.col("_l_rn"))
        .withColumn("_S", F.col("_sum_before") + F.col("_l_sum"))
        .withColumn("_C", F.col("_cnt_before") + F.col("_l_cnt"))
    )
    # Prefix sums at the last `width` rows of every range: at most width * ranges rows.
    tails = placed.where(F.col("_l_rn") > F.col("_rows") - width).select(
        F.col("_g").alias("_g_back"), F.col("_S").alias("_S_back"), F.col("_C").alias("_C_back")
    )
    joined = placed.join(F.broadcast(tails), F.col("_g") - width == F.col("_g_back"), "left")
    head = F.col("_l_rn") < width
    s_back = F.when(F.col("_g") <= width, F.lit(0)).otherwise(F.col("_S_back"))
    c_back = F.when(F.col("_g") <= width, F.lit(0)).otherwise(F.col("_C_back"))
    m_sum = F.when(head, F.col("_S") - s_back).otherwise(F.col("_m_sum"))
    m_cnt = F.when(head, F.col("_C") - c_back).otherwise(F.col("_m_cnt"))
    out_type = dict(df.dtypes)[value]
    sum_type = "decimal(22,2)" if out_type.startswith("decimal") else out_type
    return (
        joined.withColumn(running_sum, F.when(F.col("_C") > 0, F.col("_S")).cast(sum_type))
        .withColumn(moving_mean, F.when(m_cnt > 0, m_sum.cast("double") / m_cnt.cast("double")))
        .drop(
            _PART, "_v0", "_c", "_l_rn", "_l_sum", "_l_cnt", "_m_sum", "_m_cnt", "_rows", "_sum", "_cnt",
            "_rows_before", "_sum_before", "_cnt_before", "_g", "_S", "_C", "_g_back", "_S_back", "_C_back",
        )
    )


def in_key_ranges(df: DataFrame, key: str, seq: str, parts: int | None = None) -> DataFrame:
    """``df`` laid out for several calls of :func:`segmented_window`, which then don't shuffle it again."""
    return _ranged(df, [F.col(key).asc(), F.col(seq).asc()], parts)


def segmented_window(
    df: DataFrame,
    key: str,
    seq: str,
    prior_max: dict[str, str] | None = None,
    lag: dict[str, str] | None = None,
    lead: dict[str, str] | None = None,
    parts: int | None = None,
) -> DataFrame:
    """Windows within each ``key`` in ``seq`` order that split a hot key across tasks.

    Adds, for every ``out: src`` pair:

    - ``prior_max``: the greatest ``src`` over the key's earlier rows (NULL for the first);
    - ``lag``: ``src`` of the key's previous row; ``lead``: ``src`` of its next row.

    ``(key, seq)`` must be unique and ``key`` not NULL. Rows from :func:`in_key_ranges`,
    or some of them, stay where they are; ``seq`` may then be any column that orders a
    key's rows the same way. A plain window
    partitioned by ``key`` puts all of a key's rows in one task; here the rows
    are range-partitioned on ``(key, seq)``, so a key holding a third of all
    rows spans several ranges. Each range computes the windows locally, and
    only its first and last key can continue across a boundary: those are
    repaired from a table with one row per range (the range's first row, last
    row and the running maximum of its last key), which is bounded by the
    number of ranges and broadcast.
    """
    prior_max, lag, lead = dict(prior_max or {}), dict(lag or {}), dict(lead or {})
    laid_out = _PART in df.columns
    w = Window.partitionBy(_PART, key).orderBy(seq)
    local = df if laid_out else in_key_ranges(df, key, seq, parts)
    for out, src in prior_max.items():
        local = local.withColumn(f"_pm_{out}", F.max(src).over(w.rowsBetween(Window.unboundedPreceding, -1)))
        local = local.withColumn(f"_pmi_{out}", F.max(src).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    for out, src in lag.items():
        local = local.withColumn(f"_lag_{out}", F.lag(src).over(w))
    for out, src in lead.items():
        local = local.withColumn(f"_lead_{out}", F.lead(src).over(w))

    # One row per range: its first and last rows (with the values a neighbour needs).
    pos = F.struct(F.col(key).alias("k"), F.col(seq).alias("s"))
    first_vals = F.struct(pos.alias("p"), *[F.col(src).alias(f"lead_{out}") for out, src in lead.items()])
    last_vals = F.struct(
        pos.alias("p"),
        *[F.col(src).alias(f"lag_{out}") for out, src in lag.items()],
        *[F.col(f"_pmi_{out}").alias(f"tail_{out}") for out in prior_max],
    )
    stats = local.groupBy(_PART).agg(F.min_by(first_vals, pos).alias("_first"), F.max_by(last_vals, pos).alias("_last"))
    order_r = Window.orderBy(_PART)
    info = stats.select(
        _PART,
        "_first",
        "_last",
        F.lag("_last").over(order_r).alias("_prev_last"),
        F.lead("_first").over(order_r).alias("_next_first"),
    )
    if prior_max:
        # Carry-in for a range's first key: its maximum over the earlier ranges, which all end with that key.
        same_key = Window.partitionBy("_last.p.k").orderBy(_PART).rowsBetween(Window.unboundedPreceding, 0)
        for out in prior_max:
            info = info.withColumn(f"_upto_{out}", F.max(f"_last.tail_{out}").over(same_key))
        continues = F.col("_first.p.k") == F.col("_prev_last.p.k")
        for out in prior_max:
            info = info.withColumn(f"_carry_{out}", F.when(continues, F.lag(f"_upto_{out}").over(order_r)))
        info = info.drop(*[f"_upto_{out}" for out in prior_max])
    joined = local.join(F.broadcast(info), _PART)
    k, s = F.col(key), F.col(seq)
    is_head = (k == F.col("_first.p.k")) & (s == F.col("_first.p.s"))
    is_tail = (k == F.col("_last.p.k")) & (s == F.col("_last.p.s"))
    for out in prior_max:
        first_key_rows = k == F.col("_first.p.k")
        joined = joined.withColumn(
            out,
            F.when(first_key_rows, F.greatest(F.col(f"_pm_{out}"), F.col(f"_carry_{out}"))).otherwise(F.col(f"_pm_{out}")),
        )
    for out in lag:
        cont = is_head & (F.col("_prev_last.p.k") == k)
        joined = joined.withColumn(out, F.when(cont, F.col(f"_prev_last.lag_{out}")).otherwise(F.col(f"_lag_{out}")))
    for out in lead:
        cont = is_tail & (F.col("_next_first.p.k") == k)
        joined = joined.withColumn(out, F.when(cont, F.col(f"_next_first.lead_{out}")).otherwise(F.col(f"_lead_{out}")))
    helper = [c for c in joined.columns if c.startswith(("_pm_", "_pmi_", "_lag_", "_lead_", "_carry_"))]
    return joined.drop("_first", "_last", "_prev_last", "_next_first", *helper, *([] if laid_out else [_PART]))
