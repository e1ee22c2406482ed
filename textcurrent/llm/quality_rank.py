"""Document quality by Bradley-Terry ranking of texts on simple features."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textcurrent.llm.arrow import pieces
from textcurrent.llm.folds import held_out
from textcurrent.sources.tables import read_table

GROUP, MOST = 10_000, 200_000    # labelled texts in a group that is paired in one task: usual, at most
SCARCE = 100                 # texts of the scarcer label in a group, about, where there are enough
PARTNERS = 3                 # texts of the other label that each text is compared with, at least
RANKS = 1_000_000            # precision of the threshold's rank
PENALTY = 1e-4
ITERATIONS = 25


def _byte_classes() -> np.ndarray:
    """Other bytes 0, lower case 1, capitals 2, digits 3, line ends 4, spaces 5, then marks."""
    classes = np.zeros(256, np.int64)
    marks = iter(range(6, 256))
    for code in range(128):
        char = chr(code)
        classes[code] = (1 if char.islower() else 2 if char.isupper() else 3 if char.isdigit()
                         else 4 if char == "\n" else 5 if char.isspace()
                         else next(marks) if char.isprintable() else 0)
    return classes


CLASSES = _byte_classes()
N_CLASSES = int(CLASSES.max()) + 1


def features(text: str | None) -> np.ndarray:
    """Shares of letters, digits and each mark; length; variety of words and of lines."""
    text = text or ""
    raw = np.frombuffer(text.encode(), np.uint8)
    counts = np.bincount(CLASSES[raw], minlength=N_CLASSES)
    words, lines = text.split(), [line for line in text.split("\n") if line]
    share = lambda items: len(set(items)) / max(len(items), 1)
    return np.concatenate([np.sqrt(counts / max(len(raw), 1)),
                           [np.log1p(len(raw)) / 10, share(words), share(lines),
                            counts[:3].sum() / max(len(words), 1) / 10]])


@dataclass
class Ranking:
    """Weights of standardised features, and the score that parts good texts from bad ones."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1: the chance to win against a text just at the threshold."""
        strength = (rows - self.centre) / self.scale @ self.weights
        return 1 / (1 + np.exp(-np.clip(strength - self.threshold, -30, 30)))


def _matrix(held: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all rows, and which rows are good."""
    rows = [b.column("features").flatten().to_numpy(zero_copy_only=False).reshape(b.num_rows, -1) for b in held]
    return np.concatenate(rows), np.concatenate([b.column("quality").to_numpy() for b in held]) == 1


def _by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """One matrix for each group, whose rows follow each other."""
    held, last = [], None
    for batch in batches:
        group = batch.column("group").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows] if batch.num_rows else []
        for start, end in zip(cuts, cuts[1:]):
            if held and group[start] != last:
                yield _matrix(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = group[start]
    if held:
        yield _matrix(held)


def _total(rows: DataFrame, compute: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of what ``compute`` gives for each group, added up on executors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(compute(found, good).astype(float) for found, good in _by_group(batches))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])
    return rows.mapInArrow(run, "total binary").rdd.map(lambda r: np.frombuffer(r.total)).treeReduce(np.add)


def _gaps(standard: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Feature differences of pairs of a good and a bad text; every text of a group is in some."""
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(better) or not len(worse):
        return standard[:0]
    at = np.arange(max(len(better), len(worse)))
    return np.concatenate([standard[better[at % len(better)]] - standard[worse[(at + k) % len(worse)]]
                           for k in range(PARTNERS)])


def rank(rows: DataFrame) -> Ranking:
    """Fit document strengths to pairs of a good and a bad text.

    The chance that one text is preferred to another is the logistic function of the
    difference of their strengths, which Newton's method fits to the pairs' feature
    differences. The threshold is the quantile of strength that leaves as many texts below it
    as are labelled bad. Each step goes over all ``rows (group, quality, features)`` in Spark.
    """
    n, liked, *sums = _total(rows, lambda x, good: np.concatenate([[len(x), good.sum()], x.sum(axis=0)]))
    centre = np.array(sums) / n
    scale = np.sqrt(_total(rows, lambda x, _: ((x - centre) ** 2).sum(axis=0)) / n) + 1e-6
    weights, size = np.zeros(len(centre)), len(centre)
    if not 0 < liked < n:
        return Ranking(centre, scale, weights, 0.5 if liked == 0 else -0.5)
    for _ in range(ITERATIONS):
        def slopes(x: np.ndarray, good: np.ndarray, weights: np.ndarray = weights) -> np.ndarray:
            gap = _gaps((x - centre) / scale, good)
            miss = 1 / (1 + np.exp(np.clip(gap @ weights, -30, 30)))
            bend = (gap * (miss * (1 - miss))[:, None]).T @ gap
            return np.concatenate([[len(gap)], gap.T @ miss, bend.ravel()])
        pairs, *found = _total(rows, slopes)
        slope, bend = np.array(found[:size]) / pairs, np.reshape(found[size:], (size, size)) / pairs
        step = np.linalg.solve(bend + PENALTY * np.eye(size), slope - PENALTY * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array((_matrix([batch])[0] - centre) / scale @ weights)] if batch.num_rows
                else [pa.array([], pa.float64())], ["strength"])
    edges = [float((n - liked + half) / n) for half in (-0.5, 0.5)]  # the last bad text's rank and the next
    threshold = rows.mapInArrow(strengths, "strength double").agg(
        F.percentile_approx("strength", edges, RANKS)).first()[0]
    return Ranking(centre, scale, weights, float(np.mean(threshold)))


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        rows = [features(text) for text in piece.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))],
                                         ["doc_id", "features"])


def learn(docs: DataFrame, labels: DataFrame) -> Ranking | None:
    """Fit the ranking on every document of ``labels (doc_id, quality)``; None without any.

    Texts are dealt to groups by a hash of their id, and paired within their group. Labels are
    joined to features, which take less room than texts. A step runs one task per core, however
    many groups there are, as starting tasks would take longer than their work.
    """
    chosen = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int"))
    count, liked = chosen.agg(F.count("*"), F.coalesce(F.sum("quality"), F.lit(0))).first()
    groups = max(1, -(-count // MOST), min(count // GROUP, min(liked, count - liked) // SCARCE))
    place = F.xxhash64("doc_id")
    rows = (docs.select("doc_id", "text").mapInArrow(_featured, "doc_id long, features array<double>")
            .join(chosen, "doc_id")
            .repartition(groups, place).sortWithinPartitions(place, "doc_id")
            .select(F.spark_partition_id().alias("group"), "quality", "features").persist())
    try:
        return rank(rows.coalesce(docs.sparkSession.sparkContext.defaultParallelism)) if rows.count() else None
    finally:
        rows.unpersist()


def _scorer(ranking: Ranking | None) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            rows = np.array([features(text) for text in piece.column("text").to_pylist()])
            score = ranking.score(rows) if ranking else np.full(len(rows), 0.5)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(score)],
                                             ["doc_id", "score"])
    return run


def quality(docs: DataFrame, ranking: Ranking | None) -> DataFrame:
    """Score whole texts: ``doc_id`` and ``score`` from 0 to 1, 0.5 and more for good ones.

    Null texts score as empty ones, repeated rows each, and 0.5 is every text's score without a
    ranking.
    """
    return docs.select("doc_id", "text").mapInArrow(_scorer(ranking), "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned without the held-out third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out(1, 3))
    return quality(docs, learn(docs, labels)).select(
        "doc_id", held_out(1, 3).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
