"""A uniform shuffle of a corpus into shards whose sizes are exact.

A communication matrix says how many rows each partition sends to each shard. It is
drawn first, from the law that a perfect shuffle of all rows would give it, with
fixed totals for partitions and shards. Then each partition permutes its rows and
deals them by its line of the matrix, and each shard permutes what it got.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starkit.llm.hypergeometric import hypergeometric, uniform
from starkit.session import run_folder, write_table
from starkit.sources.tables import read_table

#: Rows of a shard that are permuted together; a shard consists of many such blocks.
BLOCK_ROWS = 50_000


def _split(capacities: Column, rows: Column, *seed: Column) -> Column:
    """Of the places ``capacities`` leaves in each shard, how many go to ``rows`` rows chosen at random."""
    total = F.aggregate(capacities, F.lit(0).cast("long"), lambda a, c: a + c)
    start = F.struct(rows.alias("rows"), total.alias("total"), F.array().cast("array<long>").alias("drawn"))

    def draw(state: Column, capacity: Column) -> Column:
        n = hypergeometric(capacity, state["total"], state["rows"], uniform(*seed, F.size(state["drawn"])))
        return F.get(
            F.transform(
                F.array(n),
                lambda k: F.struct(
                    (state["rows"] - k).alias("rows"),
                    (state["total"] - capacity).alias("total"),
                    F.concat(state["drawn"], F.array(k)).alias("drawn"),
                ),
            ),
            F.lit(0),
        )

    return F.aggregate(capacities, start, draw, lambda state: state["drawn"])


def communication_matrix(sizes: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Return (part, counts): how many rows each partition sends to each shard.

    ``sizes`` has (part, n_rows), each part once. The partitions are halved again and
    again; each time, the places in the shards are split between the halves by
    hypergeometric draws. All sums are exact: a line of the matrix is the partition's
    size, and columns differ by one row at most.
    """
    n_parts, n_rows = sizes.agg(F.count("*"), F.coalesce(F.sum("n_rows"), F.lit(0))).first()
    capacities = F.array(*[F.lit(n_rows // shards + (s < n_rows % shards)).cast("long") for s in range(shards)])
    parts = F.sort_array(F.collect_list(F.struct("part", F.col("n_rows").cast("long").alias("n_rows"))))
    nodes = sizes.agg(parts.alias("parts")).select("parts", capacities.alias("counts"))
    levels = math.ceil(math.log2(max(1, n_parts)))
    for level in range(levels):
        half = F.ceil(F.size("parts") / 2).cast("int")
        rows = F.aggregate(F.slice("parts", 1, half), F.lit(0).cast("long"), lambda a, p: a + p["n_rows"])
        first = F.get("parts", F.lit(0))["part"]
        split = nodes.withColumn("first", _split(F.col("counts"), rows, F.lit(seed), F.lit(level), first))
        rest = F.transform(F.arrays_zip("counts", "first"), lambda x: x["counts"] - x["first"])
        halves = F.array(
            F.struct(F.slice("parts", 1, half).alias("parts"), F.col("first").alias("counts")),
            F.struct(F.slice("parts", half + 1, F.size("parts")).alias("parts"), rest.alias("counts")),
        )
        nodes = split.select(F.inline(halves)).filter(F.size("parts") > 0)
        if level == levels // 2:
            nodes = nodes.repartition(F.get("parts", F.lit(0))["part"])  # the rest of the halving runs side by side
    return nodes.filter(F.size("parts") > 0).select(F.get("parts", F.lit(0))["part"].alias("part"), "counts")


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return (row, shard, slot): each row of ``docs`` and its place in one of ``shards`` shards.

    Every order of all rows is equally likely. Shards are numbered from 0 and differ by
    one row at most; slots count from 0 in each, without gaps. Rows count for themselves,
    also if they are null, empty or repeated. To write the shards as files in order, sort
    the partitions of the result by shard and slot.

    ``docs`` is stored once, with each partition in random order; so places stay the same
    if a task runs again. Then each row moves once.
    """
    spark = docs.sparkSession
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    mixed = docs.select(row, F.xxhash64(F.lit(seed), F.monotonically_increasing_id()).alias("key"))
    place = F.monotonically_increasing_id()
    permuted = mixed.sortWithinPartitions("key").select(
        "row", F.spark_partition_id().alias("part"), place.bitwiseAND((1 << 33) - 1).alias("place")
    )
    stored = write_table(permuted, run_folder(spark, "permuted"))
    sizes = stored.groupBy("part").agg(F.count("*").alias("n_rows"))
    matrix = write_table(communication_matrix(sizes, shards, seed), run_folder(spark, "communication_matrix"))
    ends = F.transform(
        F.sequence(F.lit(1), F.lit(shards)),
        lambda s: F.aggregate(F.slice("counts", 1, s), F.lit(0).cast("long"), lambda a, c: a + c),
    )
    n_blocks = F.greatest(F.lit(1), F.ceil(F.lit(stored.count()) / (shards * block_rows)))
    key = F.xxhash64(F.lit(seed), F.lit("shard"), "part", "place")
    dealt = stored.join(matrix.select("part", ends.alias("ends")), "part").select(
        "row",
        "part",
        "place",
        F.size(F.filter("ends", lambda end: end <= F.col("place"))).alias("shard"),
        key.alias("key"),
        F.pmod(F.xxhash64(F.lit(seed), F.lit("block"), "part", "place"), n_blocks).cast("long").alias("block"),
    )
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = dealt.groupBy("shard", "block").agg(F.count("*").alias("n_rows"))
    blocks = blocks.select("shard", "block", F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("before"))
    order = Window.partitionBy("shard", "block").orderBy("key", "part", "place")
    placed = dealt.withColumn("n", F.row_number().over(order)).join(blocks, ["shard", "block"])
    return placed.select("row", "shard", (F.col("before") + F.col("n") - 1).alias("slot"))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of each document, of 24 that differ by one document at most, and its place there."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    text = F.col("row")["text"]
    return shuffle_into_shards(docs, shards=24).select(
        "row.doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
