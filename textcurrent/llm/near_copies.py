"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard checks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from textcurrent.llm.arrow import pieces
from textcurrent.llm.components import connected_components
from textcurrent.llm.shingles import shingle_sets
from textcurrent.llm.staging import Stage
from textcurrent.sources.tables import read_table

SIMILARITY_PERCENT = 75
BANDS, ROWS = 40, 5          # a pair at the threshold shares a band with probability 0.99998
UNIVERSE = 1 << 20           # positions that the two permutations act on
BLOCK_SHINGLES = 1 << 17     # shingles of the bucket members that are compared at once, about

SIGNATURES = "doc_id long, n_shingles long, set_key binary, signature array<int>"
SETS = "doc_id long, shingles array<long>"


@lru_cache(maxsize=1)
def _circulant(coordinates: int) -> np.ndarray:
    """Row p holds the second permutation at p, p+1, ...: its value at p under every shift."""
    permutation = np.random.default_rng(20).permutation(UNIVERSE).astype(np.int32)
    around = np.concatenate([permutation, permutation[:coordinates]])
    return np.lib.stride_tricks.sliding_window_view(around, coordinates)


def signature(shingles: np.ndarray, coordinates: int = BANDS * ROWS) -> np.ndarray:
    """Circulant MinHash: the hash places a shingle (first permutation), and one further
    permutation, shifted circularly by 0, 1, 2, ..., gives the minimum of each coordinate."""
    table = _circulant(coordinates)
    places = (shingles % np.uint64(UNIVERSE)).astype(np.int64)
    least = table[places[:4096]].min(axis=0)
    for start in range(4096, len(places), 4096):
        least = np.minimum(least, table[places[start:start + 4096]].min(axis=0))
    return least


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        sizes, keys, rows = [], [], []
        for shingles in shingle_sets(piece.column("text")):
            sizes.append(len(shingles))
            keys.append(xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            rows.append(signature(shingles) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             pa.array(rows, pa.list_(pa.int32()))],
            ["doc_id", "n_shingles", "set_key", "signature"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        sets = [s.view(np.int64) for s in shingle_sets(piece.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])


def _cell_links(cell: pa.Table) -> pa.Table:
    """Links that join the groups of a cell's members, from exact comparisons.

    Every member is compared with all later ones, or, in a cell of two blocks, every member of
    the first with all of the second; only those that links already join are passed over.
    """
    cell = cell.sort_by([("block", "ascending"), ("id", "ascending")])
    node, label, block = (cell.column(c).to_numpy().copy() for c in ("id", "label", "block"))
    sets = cell.column("shingles").combine_chunks()
    size = pc.list_value_length(sets).to_numpy().astype(np.int64)
    ends = np.cumsum(size)
    begins = ends - size
    distinct, code = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    marked = np.zeros(len(distinct), np.int32)
    two_blocks = cell.column("left")[0] != cell.column("right")[0]
    second = int((block == block[0]).sum())
    links = []
    for i in range(second if two_blocks else len(node) - 1):
        start = second if two_blocks else i + 1
        low, high = np.minimum(size[start:], size[i]), np.maximum(size[start:], size[i])
        open_ = (label[start:] != label[i]) & (100 * low >= SIMILARITY_PERCENT * high)
        if not open_.any():
            continue
        own = code[begins[i]:ends[i]]
        marked[own] = 1
        both = np.add.reduceat(marked[code[begins[start]:]], begins[start:] - begins[start])
        marked[own] = 0
        near = start + np.flatnonzero(
            open_ & (100 * both >= SIMILARITY_PERCENT * (size[start:] + size[i] - both)))
        groups, at = np.unique(label[near], return_index=True)
        links += [(node[i], node[j]) for j in near[at]]
        label[np.isin(label, groups)] = label[i]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                     "b": pa.array([b for _, b in links], pa.int64())})


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    either = F.size("set_a") + F.size("set_b") - both
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(100 * both >= SIMILARITY_PERCENT * either).select("a", "b"))


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """Group documents that are linked by near-identical texts.

    Takes ``doc_id`` and ``text`` and returns one row per document: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest doc_id reachable over links) and ``kept`` (true for that
    document). Two documents are linked when their sets of five-word shingles have a Jaccard
    similarity of 0.75 or more; equal sets are linked without a comparison. Null and empty
    texts have no shingles and stand alone. An empty table gives an empty result.

    Within a bucket of similar signatures, members are compared with the bucket's first
    document. Where that leaves several groups, all members of different groups are compared,
    so no two documents that share a bucket are missed. A large bucket is dealt into blocks,
    and each pair of blocks is a task's work of its own.
    """
    stage = Stage(docs.sparkSession, "near-copies")
    texts = docs.select("doc_id", "text")
    signed = stage.keep(texts.mapInArrow(_signatures, SIGNATURES))
    # Sums are written before they are joined back, so that the joins deal both sides anew and
    # can split a very common set or bucket.
    twins = stage.keep(signed.where("n_shingles > 0").groupBy("set_key")
                       .agg(F.min("doc_id").alias("twin"), F.count("*").alias("n")).where("n > 1").drop("n"))
    signed = stage.keep(signed.join(twins, "set_key", "left")
                        .select("doc_id", "n_shingles", F.coalesce("twin", "doc_id").alias("twin"),
                                F.when(F.col("doc_id") == F.coalesce("twin", "doc_id"), F.col("signature"))
                                .alias("signature")))

    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(
        k, F.slice("signature", k * ROWS + 1, F.lit(ROWS))))
    placed = (signed.where("signature is not null")
              .select(F.col("doc_id").alias("id"), "n_shingles", F.explode(bands).alias("bucket")))
    hubs = stage.keep(placed.groupBy("bucket").agg(
        F.min(F.struct("id", "n_shingles")).alias("hub"), F.count("*").alias("n"))
                      .where("n > 1").select("bucket", F.col("hub.id").alias("a"), F.col("hub.n_shingles").alias("n_a")))
    shared = stage.keep(placed.join(hubs, "bucket").select("bucket", "id", "n_shingles", "a", "n_a"))
    wanted = shared.select(F.col("id").alias("doc_id")).distinct()
    sets = stage.keep(texts.join(wanted, "doc_id").mapInArrow(_sets, SETS))

    # Sets of sizes too different can't be near; leaving them out early saves moving them.
    comparable = (100 * F.least("n_shingles", "n_a") >= SIMILARITY_PERCENT * F.greatest("n_shingles", "n_a"))
    near_hub = stage.keep(_confirmed(
        shared.where(comparable & (F.col("a") != F.col("id"))).select("a", F.col("id").alias("b")).distinct(), sets))
    groups = connected_components(near_hub, stage)
    rest = stage.keep(shared.where("a != id").join(groups, "id", "left")
                      .select("bucket", "id", "n_shingles", F.coalesce("root", "id").alias("label")))
    mixed = stage.keep(rest.groupBy("bucket").agg(
        F.min("label").alias("low"), F.max("label").alias("high"),
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks")).where("low != high"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    cells = stage.keep(
        rest.join(mixed, "bucket")
        .select("bucket", "id", "label", F.pmod(F.xxhash64("id"), "blocks").alias("block"), other.alias("other"))
        .select("bucket", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
                "block", "id", "label"))
    within = (cells.join(sets.withColumnRenamed("doc_id", "id"), "id")
              .groupBy("bucket", "left", "right").applyInArrow(_cell_links, "a long, b long"))
    links = near_hub.union(within)

    roots = connected_components(links, stage)
    return (signed.join(roots, signed.twin == roots.id, "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "twin").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of all documents."""
    return near_copy_groups(read_table(spark, data_dir, "documents"))
