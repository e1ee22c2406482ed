"""Whitening of embeddings: coordinates along the main components, each of unit variance."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textcurrent.llm.nearest import usable
from textcurrent.llm.spectral import EPSILON, leading_eigenvectors
from textcurrent.llm.staging import Stage
from textcurrent.sources.tables import read_table

SCALE = 256                  # components are floor(SCALE * x)
WHOLE = pa.decimal128(38, 0)


def whole_components(vector: Column) -> Column:
    """floor(256 * x) of each component, with x as double; beyond a long, the nearest long."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact sums of each dimension over a task's vectors, in halves of 32 bits."""
    total, rows = 0, 0
    for batch in batches:
        if batch.num_rows:
            x = _matrix(batch.column("vector"))
            total += (x >> 32).sum(0).astype(object) * 2 ** 32 + (x & 0xFFFFFFFF).sum(0)
            rows += len(x)
    if rows:
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(total)), pa.int32()), pa.array(map(Decimal, total), WHOLE),
             pa.array([rows] * len(total), pa.int64())], ["dimension", "total", "n"])


def _products(mean: np.ndarray) -> Callable:
    """Sums of products of centred dimensions over a task's vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            if batch.num_rows:
                centred = _matrix(batch.column("vector")) - mean
                total += centred.T @ centred
        if total.any():
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays(
                [pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), pa.array(total.ravel())],
                ["i", "j", "product"])
    return run


def _dot(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Row sums of x * y as exact whole numbers, also where they don't fit in 64 bits."""
    most = lambda a: max(int(a.max()), -int(a.min()))
    if most(x) * most(y) * x.shape[1] >= 2 ** 63:
        x = x.astype(object)
    else:
        y = y.astype(np.int64)
    return (x * y).sum(1).astype(object)


def _whitened(sums: list[int], n: int, axes: np.ndarray) -> Callable:
    """Project centred vectors on ``axes`` and measure how far they deviate from the mean."""
    own, mean = np.array(sums, object), np.array([s / n for s in sums])
    square = sum(s * s for s in sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("vector"))
            away = n * n * _dot(x, x) - 2 * n * _dot(x, own) + square
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"),
                 pa.array([Decimal(a) if a < 10 ** 38 else None for a in away], WHOLE),
                 pa.array(list((x - mean) @ axes), pa.list_(pa.float64()))],
                ["vec_id", "deviation", "whitened"])
    return run


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Whitened coordinates of every vector along the main components of all.

    Takes ``vec_id`` and ``embedding``; entries become x = floor(256 * entry). Mean and
    covariance are those of the distinct vectors, so repeated rows don't weigh more. Returns per
    row and component (from 1, by falling variance): ``vec_id``, ``component``, ``n`` (number of
    distinct vectors), ``deviation`` (decimal: sum over dimensions of (n * x - sum)^2, null beyond
    38 digits), ``whitened``, ``explained`` (share of all variance) and ``identity_error``
    (largest departure of the whitened vectors' measured covariance from the identity).

    Vectors that are null or hold null or non-finite values take no part, nor do those of another
    width than most distinct vectors (the smaller width, if equally many). An empty table gives
    no rows. A component without variance has null ``whitened``; if no vector differs from
    another, ``explained`` and ``identity_error`` are null too. Narrow vectors have fewer
    components.

    Tasks sum their vectors; the driver and the tasks know sums, covariance and axes only, whose
    size depends on the width and not on the number of vectors.
    """
    stage = Stage(vectors.sparkSession, "whitening")
    ready = vectors.where(usable(F.col("embedding")) & (F.size("embedding") > 0)).select(
        "vec_id", whole_components(F.col("embedding")).alias("vector"))
    distinct = stage.keep(ready.select("vector").distinct())
    widths = distinct.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    schema = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
              "explained double, identity_error double")
    if widths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    fits = F.size("vector") == widths["width"]
    fitted = distinct.where(fits)

    sums = (fitted.mapInArrow(_sums, "dimension int, total decimal(38,0), n long").groupBy("dimension")
            .agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("dimension").collect())
    n, totals = sums[0]["n"], [int(r["total"]) for r in sums]
    products = (fitted.mapInArrow(_products(np.array([t / n for t in totals])), "i int, j int, product double")
                .groupBy("i", "j").agg(F.sum("product").alias("product")).toPandas())
    covariance = np.zeros((len(totals), len(totals)))
    covariance[products["i"], products["j"]] = products["product"] / n
    trace = float(np.trace(covariance))
    values, axes = leading_eigenvectors(covariance, components)
    varied = values > len(totals) * EPSILON * trace
    scaled = axes[:, varied] / np.sqrt(values[varied])

    project = lambda rows: rows.mapInArrow(
        _whitened(totals, n, scaled), "vec_id long, deviation decimal(38,0), whitened array<double>")
    error = F.lit(None).cast("double")
    if varied.any():
        axis = [F.col("whitened")[k] for k in range(int(varied.sum()))]
        error = F.lit(project(fitted.select(F.lit(0).cast("long").alias("vec_id"), "vector")).agg(F.greatest(
            F.lit(0.0), *(F.abs(F.covar_pop(a, b) - float(i == j))
                          for i, a in enumerate(axis) for j, b in enumerate(axis[:i + 1])))).first()[0])
    shares = F.array(*(F.lit(float(v) / trace if trace else None).cast("double") for v in values))
    return (project(ready.where(fits))
            .select("vec_id", "deviation", "whitened", F.posexplode(shares).alias("at", "explained"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    F.get("whitened", F.col("at")).alias("whitened"), "explained",
                    error.alias("identity_error")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four main whitened coordinates of all embeddings; a deviation beyond a long is null."""
    rows = whiten(read_table(spark, data_dir, "embeddings"))
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))
