"""Near duplicates by a chosen-path similarity join on word shingles.

Texts with equal shingle sets are one set from the start. In each run, sets are
split by a sampled shingle they share, and large buckets again by further ones,
until a bucket is small enough to compare all of it. Runs repeat until similar
sets have met with the wanted probability. Buckets that stay large, as those of
thousands of near copies do, are compared block by block in many tasks.

Most sets that meet share little else. The sets of a bucket are therefore compared by
size and sampled shingles first, and only those with a likely partner in full.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.llm.arrow_tasks import give_back_memory
from starkit.llm.components import connected_components
from starkit.llm.decontamination import words_of
from starkit.llm.shingles import sampled_shingles, shingle_sets
from starkit.llm.subwords import slices
from starkit.session import run_folder, write_table
from starkit.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
#: Chance that two similar sets share so few samples that they aren't compared in full.
MISSED = 1e-4
#: Times a bucket is split before its sets are compared whatever their number.
DEPTH = 3
#: Sets, and shingles, compared at once; larger buckets are cut into blocks.
BLOCK_SETS, BLOCK_SHINGLES = 500, 2_000_000

SET_SCHEMA = "doc_id long, text_hash long, set_hash binary, size int, samples array<int>, shingles array<int>"


def runs_needed(similarity: float, recall: float, depth: int = DEPTH) -> int:
    """Runs after which two sets of this similarity have shared a bucket with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**depth))


def samples_to_share(similarity: float, samples: int, missed: float = MISSED) -> int:
    """Samples that two sets of this similarity share at least, but for a chance of ``missed``."""
    below = 0.0
    for shared in range(samples + 1):
        below += math.comb(samples, shared) * similarity**shared * (1 - similarity) ** (samples - shared)
        if below > missed:
            return shared
    return samples


def shingle_table(docs: DataFrame, id_column: str, text_column: str, width: int, samples: int) -> DataFrame:
    """One row per document with its shingles and samples, numbered by ``row_id`` and stored."""

    def sets(batches):
        known: dict[bytes, int] = {}
        for batch in batches:
            for start, stop in slices(batch["text"]):
                part = batch.slice(start, stop - start)
                shingles, sizes = shingle_sets([words_of(t) for t in part["text"].to_pylist()], width, known)
                chosen = sampled_shingles(shingles, sizes, samples)
                ends = np.concatenate(([0], np.cumsum(sizes)))
                data = memoryview(shingles).cast("B") if len(shingles) else b""
                digests = [xxhash.xxh128_digest(data[4 * a : 4 * b]) for a, b in zip(ends[:-1], ends[1:])]
                offsets = np.arange(len(part) + 1, dtype=np.int32) * samples
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"],
                        part["text_hash"],
                        pa.array(digests, pa.binary()),
                        pa.array(sizes.astype(np.int32)),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(chosen.ravel().view(np.int32))),
                        pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(shingles.view(np.int32))),
                    ],
                    ["doc_id", "text_hash", "set_hash", "size", "samples", "shingles"],
                )
        known.clear()
        give_back_memory()

    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.xxhash64(text_column).alias("text_hash"),
        F.col(text_column).alias("text"),
    )
    table = texts.mapInArrow(sets, SET_SCHEMA).withColumn("row_id", F.monotonically_increasing_id())
    return write_table(table, run_folder(docs.sparkSession, "shingles"))


def candidate_groups(sets: DataFrame, runs: int, depth: int) -> DataFrame:
    """Return (bucket, id, blocks): groups of two or more sets that met in a run, each group once."""
    folder = run_folder(sets.sparkSession, "buckets")
    run = F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run")
    own = F.slice("samples", F.col("run") * depth + 1, F.lit(depth))  # this run's shingles, one for each split
    open_ = sets.select("id", "size", "samples", run).select("id", "size", F.col("run"), own.alias("own"))
    open_ = open_.select("id", "size", F.slice("own", 2, depth).alias("rest"), F.xxhash64("run", F.get("own", F.lit(0))).alias("bucket"))
    done = None
    for level in range(1, depth + 1):
        paths = write_table(open_, f"{folder}/{level}")
        buckets = paths.groupBy("bucket").agg(
            F.count("*").alias("n"),
            F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("members"),
            _blocks().alias("blocks"),
        )
        buckets = write_table(buckets.filter("n > 1"), f"{folder}/{level}-buckets")
        ready = buckets if level == depth else buckets.filter("blocks = 1")
        # Near copies share most buckets: of those with the same members, one is compared.
        once = ready.groupBy("n", "members").agg(F.min(F.struct("bucket", "blocks")).alias("first")).select("first.*")
        found = paths.join(once, "bucket").select("bucket", "id", "blocks")
        done = found if done is None else done.union(found)
        split = F.xxhash64("bucket", F.get("rest", F.lit(level - 1)))
        open_ = paths.join(buckets.filter("blocks > 1").select("bucket"), "bucket", "left_semi").withColumn("bucket", split)
    return done


def _in_blocks(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of ``sets`` (id, ...) for each two blocks of each group, side by side.

    ``groups`` has (bucket, id, blocks). A group of b blocks sends each set to b tasks,
    so rows grow with the sets times the blocks.
    """
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    cut = groups.select("bucket", "id", block.alias("block"), other.alias("other")).select(
        "bucket",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        "block",
        "id",
    )
    key = ["bucket", "low", "high"]
    ordered = cut.join(sets, "id").repartition(*key).sortWithinPartitions(*key)
    return ordered.select(*cut.columns, *[c for c in sets.columns if c != "id"])


def likely_groups(groups: DataFrame, sets: DataFrame, similarity: float, samples: int) -> DataFrame:
    """Return ``groups`` (bucket, id, blocks) without the sets that have no likely partner in them.

    ``sets`` has (id, size, samples). Similar sets differ little in size and share most samples.
    A group whose members all lie in one other group is left out too.
    """
    least = samples_to_share(similarity, samples)

    def partners(batches):
        for group in _groups(batches):
            sizes = group["size"].to_numpy()
            chosen = group["samples"].combine_chunks().flatten().to_numpy().reshape(len(sizes), samples)
            shared = np.zeros((len(sizes), len(sizes)), dtype=np.int16)
            for sample in chosen.T:
                shared += sample[:, None] == sample[None, :]
            likely = (shared >= least) & (sizes[:, None] >= similarity * sizes[None, :] - 1e-6)
            likely &= likely.T
            np.fill_diagonal(likely, False)
            yield pa.RecordBatch.from_arrays(
                [group[c].combine_chunks().filter(pa.array(likely.any(axis=1))) for c in ("bucket", "id", "size")],
                ["bucket", "id", "size"],
            )
        give_back_memory()

    folder = run_folder(groups.sparkSession, "likely_groups")
    likely = _in_blocks(groups, sets).mapInArrow(partners, "bucket long, id long, size int").distinct()
    likely = write_table(likely, f"{folder}/members")
    numbers = likely.groupBy("bucket").agg(F.count("*").alias("n"), _blocks().alias("blocks"))
    members = write_table(likely.join(numbers, "bucket"), f"{folder}/numbered")
    # Near copies share many buckets. Where all members of one have the same largest bucket, that one has all its pairs.
    largest = members.groupBy("id").agg(F.max(F.struct("n", "bucket"))["bucket"].alias("largest"))
    ends = members.join(largest, "id").groupBy("bucket").agg(F.min("largest").alias("low"), F.max("largest").alias("high"))
    own = ends.filter("low <> high or low = bucket").select("bucket")
    return members.join(own, "bucket", "left_semi").select("bucket", "id", "blocks")


def _blocks() -> Column:
    """Blocks for a group of rows with a ``size``."""
    return F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES))


def compare_groups(groups: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """Compare the sets of each group; return (id, root, links) per set and pair of blocks.

    ``groups`` has (bucket, id, blocks), ``shingles`` (id, weight, shingles). ``root`` is the
    smallest id that links lead to within the blocks, ``links`` the weight of the similar
    sets in the other block. Pairs stay inside the task.
    """

    def compare(batches):
        for group in _groups(batches):
            ids, weights = group["id"].to_numpy(), group["weight"].to_numpy()
            side = group["block"].to_numpy() == group["low"].to_numpy()
            sets = group["shingles"].combine_chunks()
            similar = _similar(sets.flatten().to_numpy(), np.diff(sets.offsets.to_numpy()), similarity)
            if not side.all():
                similar &= side[:, None] != side[None, :]  # each block alone is another task's
            linked = np.flatnonzero(similar.any(axis=1))
            if len(linked):
                roots = _roots(similar[np.ix_(linked, linked)], ids[linked])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[linked]), pa.array(roots), pa.array((similar[linked] @ weights).astype(np.int64))],
                    ["id", "root", "links"],
                )
        give_back_memory()

    return _in_blocks(groups, shingles).mapInArrow(compare, "id long, root long, links long")


def _groups(batches):
    """Tables of the rows with equal first three columns, which stand side by side."""
    kept: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
        starts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1)))) if len(keys) else []
        for start, stop in zip(starts, [*starts[1:], len(keys)]):
            key = tuple(keys[start])
            if kept and key != last:
                yield pa.Table.from_batches(kept)
                kept = []
            kept.append(batch.slice(start, stop - start))
            last = key
    if kept:
        yield pa.Table.from_batches(kept)


def _similar(shingles: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Which pairs of different sets have at least this Jaccard similarity."""
    n = len(sizes)
    _, codes, times = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(times > 1)
    column = np.full(len(times), -1, dtype=np.int64)
    column[shared] = np.arange(len(shared))
    row, column = np.repeat(np.arange(n), sizes), column[codes]
    common = np.zeros((n, n), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = max(64, 8_000_000 // n)
    for first in range(0, len(shared), width):
        a, b = np.searchsorted(column, [first, first + width])
        part = np.zeros((n, min(width, len(shared) - first)), dtype=np.float32)
        part[row[a:b], column[a:b] - first] = 1
        common += part @ part.T
    # |A & B| / |A | B| >= s, without a division
    similar = common * (1 + similarity) >= similarity * (sizes[:, None] + sizes[None, :]) - 1e-3
    np.fill_diagonal(similar, False)
    return similar


def _roots(similar: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each set's links lead to."""
    roots = ids
    while True:
        nearest = np.minimum(roots, np.where(similar, roots[None, :], roots.max()).min(axis=1))
        if (nearest == roots).all():
            return roots
        roots = nearest


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: float = SIMILARITY,
    recall: float = RECALL,
    count_links: bool = True,
) -> DataFrame:
    """Return (doc_id, text_hash, row_id, class_row, n_links) for each row of ``docs``.

    Documents linked directly or through others share ``class_row``, the smallest
    ``row_id`` of their class. ``n_links`` counts the different texts similar to a
    document's own (null unless ``count_links``); it is exact within a class. Words are
    runs of letters and digits, whatever their case; a shorter text is one shingle, and
    texts without words are a class each.
    """
    runs = runs_needed(similarity, recall)
    table = shingle_table(docs, id_column, text_column, SHINGLE_WORDS, runs * DEPTH)
    folder = run_folder(docs.sparkSession, "near_duplicates")
    texts = table.filter("size > 0").groupBy("set_hash", "text_hash").agg(F.min("row_id").alias("id"))
    classes = texts.groupBy("set_hash").agg(F.min("id").alias("id"), F.count("*").alias("weight"))
    classes = write_table(classes, f"{folder}/sets")
    weights = classes.drop("set_hash")
    ids = table.withColumnRenamed("row_id", "id")
    sampled = write_table(weights.join(ids.select("id", "size", "samples"), "id").drop("weight"), f"{folder}/samples")
    groups = likely_groups(candidate_groups(sampled, runs, DEPTH), sampled, similarity, runs * DEPTH)
    groups = write_table(groups, f"{folder}/groups")
    # Few sets have a likely partner; their shingles are stored once for both comparisons.
    candidates = groups.select("id").distinct().join(weights, "id")
    sets = ids.select("id", "size", "shingles").join(candidates.hint("merge"), "id")  # one plan at every size
    sets = write_table(sets, f"{folder}/candidates")
    found = compare_groups(groups, sets.drop("size"), similarity)
    links = write_table(found.select(F.col("id").alias("a"), F.col("root").alias("b")), f"{folder}/links")
    components = write_table(connected_components(links), f"{folder}/components")
    named = classes.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    if count_links:
        members = components.join(sets.select("id", "size"), "id")
        groups = members.join(members.groupBy("component").agg(_blocks().alias("blocks")), "component")
        groups = groups.select(F.col("component").alias("bucket"), "id", "blocks")
        compared = compare_groups(groups, sets.drop("size"), similarity)
        named = named.join(compared.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        named = named.withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("weight") - 1)
    else:
        named = named.withColumn("n_links", F.lit(None).cast("long"))
    rows = table.select("doc_id", "text_hash", "row_id", "set_hash", "size")
    return rows.join(named.select("set_hash", "component", "n_links"), "set_hash", "left").select(
        "doc_id",
        "text_hash",
        "row_id",
        F.coalesce("component", "row_id").alias("class_row"),
        F.when(F.col("size") == 0, F.lit(0)).otherwise(F.col("n_links")).alias("n_links"),
    )


def keep_one_of_each_class(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without near duplicates: of each class, the row that was read first stays."""
    found = near_duplicates(docs, id_column, text_column, count_links=False)
    found = write_table(found, run_folder(docs.sparkSession, "kept_of_classes"))
    key = [F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash")]
    times = F.count("*").alias("times")
    kept = found.groupBy(*key).agg(times, F.max(F.col("row_id") == F.col("class_row")).alias("first")).filter("first")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    same = F.col("row")[id_column].eqNullSafe(F.col("kept_id")) & F.col("text_hash").eqNullSafe(F.col("kept_hash"))
    rows = docs.select(row.alias("row"), F.xxhash64(text_column).alias("text_hash")).join(kept, same)
    # Rows that repeat both id and text can only be told apart by dropping all but one.
    repeated = rows.filter("times > 1").dropDuplicates(["kept_id", "kept_hash"])
    return rows.filter("times = 1").select("row.*").union(repeated.select("row.*"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near duplicates of every document, and how many different texts it is similar to.

    ``class_id`` is the smallest document id in the class.
    """
    found = near_duplicates(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    found = write_table(found, run_folder(spark, "document_classes"))
    names = found.groupBy("class_row").agg(F.min("doc_id").alias("class_id"))
    return found.join(names, "class_row").select("doc_id", "class_id", "n_links")
