"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkit.session import run_folder, write_table


def connected_components(links: DataFrame) -> DataFrame:
    """Return (id, component) for every id in ``links`` (a long, b long); a component is named by its smallest id.

    Each step ties the larger neighbours of every id, then the smaller ones, to the
    smallest id next to it, until all hang on the smallest of their component. Steps
    grow with the logarithm of the longest chain. Rows stay as many as the links, and
    the smallest neighbour is an aggregate, so an id with many links is no bottleneck.
    """
    folder = run_folder(links.sparkSession, "components")
    links = write_table(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        f"{folder}/0",
    )
    step, before = 0, None
    while True:
        step += 1
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
        larger = both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("to").alias("b"))
        larger = write_table(larger.distinct(), f"{folder}/{step}-larger")
        smallest = larger.groupBy("a").agg(F.min("b").alias("to"))
        smaller = larger.join(smallest, "a").select(F.when(F.col("b") == F.col("to"), F.col("a")).otherwise(F.col("b")), "to")
        links = write_table(smaller.toDF("a", "b").filter("a <> b").distinct(), f"{folder}/{step}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
