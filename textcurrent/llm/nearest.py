"""Exact search for the largest inner products with a pivot-distance index."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textcurrent.llm.staging import Stage
from textcurrent.sources.tables import read_table

SCALE = 1024                 # components are floor(SCALE * x)
PIVOTS = 64                  # sampled vectors that the index measures distances to
ANNULI = 16                  # rings of equal count, about, around each pivot
BLOCK = 2_048                # vectors that one task compares at once, about
FIRST_ANNULI = 2             # annuli searched for a first bound
PIVOT_SAMPLE = 4_096         # vectors that the pivots are chosen from


def whole_components(vector: Column) -> Column:
    """floor(1024 * x) of each component, with x as double."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))


def usable(vector: Column) -> Column:
    """True for vectors that are not null and hold finite numbers only."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                               & (F.abs(x) < float("inf"))), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = ((vectors ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * vectors @ pivots.T)
    return np.sqrt(np.maximum(squares, 0))


def spread_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Sample members far from each other: each next one is farthest from those chosen."""
    chosen = [0]
    gap = _distances(sample, sample[:1])[:, 0]
    while len(chosen) < min(count, len(sample)) and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, _distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


def _keyed(pivots: np.ndarray) -> Callable:
    """Add the nearest pivot, the distance to it and the vector's length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), pivots.shape[1])
            gaps = _distances(vectors, pivots)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(gaps.argmin(1), pa.int32()), pa.array(gaps.min(1)),
                 pa.array(np.sqrt((vectors ** 2).sum(1)))],
                ["vec_id", "vector", "pivot", "distance", "length"])
    return run


def _reachable(pivots: np.ndarray, rings: dict[str, np.ndarray], first: bool) -> Callable:
    """Pair each query with the annuli that may hold a better score than its bound.

    A member x of an annulus is at least ``gap`` away from query q by the triangle inequality,
    so q.x = (|q|^2 + |x|^2 - |q-x|^2) / 2 is at most (|q|^2 + longest^2 - gap^2) / 2.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), pivots.shape[1])
            away = _distances(vectors, pivots)[:, rings["pivot"]]
            gap = np.maximum(np.maximum(rings["near"] - away, away - rings["far"]), 0)
            most = ((vectors ** 2).sum(1)[:, None] + rings["longest"] ** 2 - gap ** 2) / 2
            rank = np.argsort(np.argsort(-most, axis=1, kind="stable"), axis=1)
            if first:
                row, ring = np.nonzero(rank < FIRST_ANNULI)
            else:
                bound = batch.column("bound").to_numpy(zero_copy_only=False)
                row, ring = np.nonzero((rank >= FIRST_ANNULI) & ~(most + 1e-3 < bound[:, None]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(row)), batch.column("vector").take(pa.array(row)),
                 pa.array(ring, pa.int32())], ["query_id", "query", "ring"])
    return run


def _best(k: int) -> Callable:
    """The k best members of one block for each query that reaches it."""
    def run(queries: pa.Table, members: pa.Table) -> pa.Table:
        if not queries.num_rows or not members.num_rows:
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})
        members = members.sort_by("vec_id")
        width = len(members.column("vector")[0])
        ids, block = members.column("vec_id").to_numpy(), _matrix(members.column("vector"), width)
        asked, out = queries.column("query_id").to_numpy(), []
        vectors = _matrix(queries.column("query"), width)
        for start in range(0, len(asked), 1024):
            own = asked[start:start + 1024]
            scores = vectors[start:start + 1024] @ block.T
            scores[own[:, None] == ids] = -np.inf
            top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            best = np.take_along_axis(scores, top, 1)
            row, at = np.nonzero(np.isfinite(best))
            out.append((own[row], ids[top[row, at]], best[row, at].astype(np.int64)))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))
    return run


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k largest inner products of each query with all other vectors, exactly.

    Both take ``vec_id`` and ``embedding``; components become floor(1024 * x). Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller vec_id, and
    a query with fewer than k others gets them all. Scores are exact up to 2^53. Null vectors, and such as hold null or
    non-finite values or differ from the usual width, take no part.

    The index keys every vector by its nearest pivot and the distance to it, cut into annuli.
    A query first searches its most promising annuli; its k-th best score there bounds the
    rest, and only annuli that could beat it by the triangle inequality are searched as well.
    Annuli are compared in blocks, so many equal vectors take many tasks. Only pivots and the
    annuli's extents (at most PIVOTS * ANNULI rows) are known to the driver.
    """
    stage = Stage(vectors.sparkSession, "top-products")
    ready = lambda rows: rows.where(usable(F.col("embedding"))).select(
        "vec_id", whole_components(F.col("embedding")).alias("vector"))
    sample = [r.vector for r in ready(vectors).orderBy(F.xxhash64("vec_id"), "vec_id")
              .limit(PIVOT_SAMPLE).collect()]
    schema = "query_id long, rank int, vec_id long, score long"
    if not sample:
        return vectors.sparkSession.createDataFrame([], schema)
    width = Counter(map(len, sample)).most_common(1)[0][0]
    pivots = spread_pivots(np.array([v for v in sample if len(v) == width], float))
    fits = F.size("vector") == width

    keyed = stage.keep(ready(vectors).where(fits).mapInArrow(
        _keyed(pivots), "vec_id long, vector array<long>, pivot int, distance double, length double"))
    cuts = keyed.groupBy("pivot").agg(F.percentile_approx(
        "distance", [i / ANNULI for i in range(1, ANNULI)], 1000).alias("cuts"))
    index = keyed.join(F.broadcast(cuts), "pivot").withColumn(
        "annulus", F.size(F.filter("cuts", lambda c: c < F.col("distance")))).drop("cuts")
    extents = (index.groupBy("pivot", "annulus").agg(
        F.min("distance").alias("near"), F.max("distance").alias("far"),
        F.max("length").alias("longest"), F.count("*").alias("n")).orderBy("pivot", "annulus").toPandas())
    rings = {name: extents[name].to_numpy() for name in ("pivot", "near", "far", "longest")}
    numbered = vectors.sparkSession.createDataFrame(
        [(int(p), int(a), i, int(n) // BLOCK + 1) for i, (p, a, n) in
         enumerate(zip(extents["pivot"], extents["annulus"], extents["n"]))],
        "pivot int, annulus int, ring int, blocks int")
    blocks = stage.keep(index.join(F.broadcast(numbered), ["pivot", "annulus"]).select(
        "ring", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int").alias("block"), "vec_id", "vector"))
    sizes = F.broadcast(numbered.select("ring", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
                                        .alias("block")))

    def search(reached: DataFrame) -> DataFrame:
        return (reached.join(sizes, "ring").groupBy("ring", "block")
                .cogroup(blocks.groupBy("ring", "block"))
                .applyInArrow(_best(k), "query_id long, vec_id long, score long"))

    reach = "query_id long, query array<long>, ring int"
    asked = stage.keep(ready(queries).where(fits))
    found = stage.keep(search(asked.mapInArrow(_reachable(pivots, rings, True), reach)))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    bound = (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k)
             .select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("bound")))
    further = search(asked.join(bound, "vec_id", "left").select(
        "vec_id", "vector", F.coalesce("bound", F.lit(float("-inf"))).alias("bound"))
        .mapInArrow(_reachable(pivots, rings, False), reach))
    return (found.union(further).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return top_products(vectors, vectors.where(F.col("vec_id") % 100 == 0))
