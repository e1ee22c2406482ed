"""A linear bag-of-words classifier over token arrays.

Class c of a text scores ``bias(c) + sum(weight(token, c) for each token)``; the class is the
smallest class id with the highest score. The model lives in two tables: per-token weights
``(token, class_id, weight)`` and the class catalogue ``(class_id, bias, ...)``.

Two physical strategies give identical scores:

* ``join`` (the general one): tokens are exploded, hash-joined to one dense weight vector
  per token, and summed back per row key. The join broadcasts the vectors only when they take
  at most ``BROADCAST_BYTES``; larger ones are shuffle-joined (AQE splits hot tokens). Because a row's tokens sit together in one task, the partial
  aggregation collapses them to one row per key before the shuffle, so only keys and
  class sums cross the network.
* ``inline`` (tiny models only): the vectors become a map literal that each row folds its
  tokens through. It is narrow and shuffle-free, but Spark looks up map literals by
  scanning them, so it is used only for vocabularies of at most ``INLINE_TOKENS``.

``score_frame`` can also sum the weights in the task that has the text, if they are small enough
to be broadcast, for rows that are costly to read or compute twice.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textcurrent.sources.tables import read_table

# Largest vocabulary folded into a map literal (looked up by scanning).
INLINE_TOKENS = 256
DEFAULT_INLINE_LIMIT = INLINE_TOKENS
# Most that the dense vectors may take to be broadcast to every task for the join, and what a
# token takes beside its weights, about.
BROADCAST_BYTES, TOKEN_BYTES = 64 << 20, 100
# Largest class catalogue accepted (it becomes array literals in every plan).
MAX_CLASSES = 4_096


@dataclass
class LinearModel:
    class_ids: list[int]
    biases: list[int]
    class_names: list[str | None] = field(default_factory=list)
    polarities: list[str | None] = field(default_factory=list)
    vectors: dict[str, list[int]] | None = None
    weights: DataFrame | None = None
    vocabulary_size: int = 0

    # ---------------------------------------------------------------- construction
    @classmethod
    def from_frames(cls, weights: DataFrame, classes: DataFrame,
                    inline_limit: int = DEFAULT_INLINE_LIMIT) -> "LinearModel":
        """Build from a weights frame ``(token, class_id, weight)`` and a class catalogue.

        The catalogue is bounded (checked) and collected. The weights are collected only if
        the number of distinct tokens is within ``inline_limit``; otherwise they stay a
        DataFrame for the join strategy.
        """
        n_classes = classes.count()
        if n_classes > MAX_CLASSES:
            raise ValueError(f"class catalogue has {n_classes} rows, more than {MAX_CLASSES}")
        cols = classes.columns
        rows = classes.select(
            "class_id", "bias",
            (F.col("class_name") if "class_name" in cols else F.lit(None).cast("string")).alias("n"),
            (F.col("polarity") if "polarity" in cols else F.lit(None).cast("string")).alias("p"),
        ).orderBy("class_id").collect()
        class_ids = [r["class_id"] for r in rows]
        model = cls(class_ids=class_ids, biases=[int(r["bias"]) for r in rows],
                    class_names=[r["n"] for r in rows], polarities=[r["p"] for r in rows])
        dense = model._dense_vectors(weights)
        model.weights = dense
        model.vocabulary_size = dense.count()
        if model.vocabulary_size <= inline_limit:
            model.vectors = {r["token"]: list(r["vec"]) for r in dense.collect()}
        return model

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str,
                    inline_limit: int = DEFAULT_INLINE_LIMIT) -> "LinearModel":
        return cls.from_frames(read_table(spark, data_dir, "class_weights"),
                               read_table(spark, data_dir, "emotion_classes"), inline_limit)

    @classmethod
    def from_constants(cls, spark: SparkSession, weights: list[tuple[str, int, int]],
                       biases: dict[int, int]) -> "LinearModel":
        """A small fixed model given in code, such as a word list for one class."""
        w = spark.createDataFrame(weights, "token string, class_id int, weight int")
        c = spark.createDataFrame(sorted(biases.items()), "class_id int, bias int")
        return cls.from_frames(w, c)

    def _dense_vectors(self, weights: DataFrame) -> DataFrame:
        """One row per token with its weight for every class, in class-id order."""
        pos = F.array_position(F.array(*[F.lit(c) for c in self.class_ids]), F.col("class_id"))
        entries = (weights.where(F.col("class_id").isin(self.class_ids))
                   .groupBy("token", "class_id").agg(F.sum("weight").cast("int").alias("w"))
                   .select("token", pos.cast("int").alias("pos"), "w"))
        k = len(self.class_ids)
        return (entries.groupBy("token")
                .agg(F.map_from_entries(F.collect_list(F.struct("pos", "w"))).alias("m"))
                .select("token", F.array(*[F.coalesce(F.col("m")[i + 1], F.lit(0))
                                           for i in range(k)]).alias("vec")))

    # ---------------------------------------------------------------- expressions
    @property
    def n_classes(self) -> int:
        return len(self.class_ids)

    @property
    def inline(self) -> bool:
        return self.vectors is not None

    def _zeros(self) -> Column:
        return F.array(*[F.lit(0) for _ in self.class_ids])

    def _bias_array(self) -> Column:
        return F.array(*[F.lit(b) for b in self.biases])

    def scores(self, tokens: Column) -> Column:
        """Per-class integer scores (array in class-id order) of a token array column."""
        if self.vectors is None:
            raise ValueError("vocabulary too large to inline; use score_frame()")
        if not self.vectors:
            return F.when(tokens.isNotNull(), self._bias_array()).otherwise(self._bias_array())
        keys = list(self.vectors.keys())
        table = F.map_from_arrays(F.lit(keys), F.lit([self.vectors[k] for k in keys]))
        zeros = self._zeros()
        return F.aggregate(
            F.coalesce(tokens, F.array().cast("array<string>")), self._bias_array(),
            lambda acc, t: F.zip_with(acc, F.coalesce(F.try_element_at(table, t), zeros),
                                      lambda a, b: a + b))

    def argmax(self, scores: Column) -> Column:
        """Smallest class id among those with the highest score."""
        ids = F.array(*[F.lit(c) for c in self.class_ids])
        return F.element_at(ids, F.array_position(scores, F.array_max(scores)).cast("int"))

    def top_gap(self, scores: Column) -> Column:
        """Highest score minus the highest score of the other classes (0 on a tie)."""
        ordered = F.sort_array(scores, asc=False)
        return F.element_at(ordered, 1) - F.element_at(ordered, 2)

    def class_name(self, class_id: Column) -> Column:
        names = F.map_from_arrays(F.array(*[F.lit(c) for c in self.class_ids]),
                                  F.array(*[F.lit(n) for n in self.class_names]))
        return F.try_element_at(names, class_id)

    def polarity(self, class_id: Column) -> Column:
        pol = F.map_from_arrays(F.array(*[F.lit(c) for c in self.class_ids]),
                                F.array(*[F.lit(p) for p in self.polarities]))
        return F.try_element_at(pol, class_id)

    # ---------------------------------------------------------------- frames
    @property
    def fits_in_tasks(self) -> bool:
        """Whether every task may hold the weights."""
        return self.vocabulary_size * (TOKEN_BYTES + 8 * self.n_classes) <= BROADCAST_BYTES

    def _scores_in_place(self, tokens: Column) -> Column:
        """What ``scores`` gives, for any vocabulary that fits in a task."""
        table, k, biases = self.weights.toArrow(), self.n_classes, self.biases
        words = table["token"].combine_chunks()
        # A row for each class; the last column is for words without weights.
        weights = np.zeros((k, len(words) + 1), np.int64)
        weights[:, :-1] = table["vec"].combine_chunks().flatten().to_numpy().reshape(len(words), k).T

        @F.arrow_udf("array<int>")
        def score(lists: pa.Array) -> pa.Array:
            at = pc.fill_null(pc.index_in(lists.values, words, skip_nulls=True), len(words)).to_numpy()
            ends = lists.offsets.to_numpy()
            scores = np.empty((len(lists), k), np.int32)
            for c in range(k):
                sums = np.append(0, np.cumsum(weights[c][at]))
                scores[:, c] = biases[c] + sums[ends[1:]] - sums[ends[:-1]]
            return pa.ListArray.from_arrays(np.arange(len(lists) + 1, dtype=np.int32) * k, scores.ravel())

        return score(F.coalesce(tokens, F.array().cast("array<string>")))

    def score_frame(self, df: DataFrame, keys: list[str], tokens: Column,
                    keep: list[str] | None = None, out: str = "scores",
                    read_once: bool = False) -> DataFrame:
        """Scores of ``tokens`` for each distinct ``keys`` of ``df``, with ``keep`` columns.

        Rows equal in ``keys`` must be exact copies (as export records are). They are
        collapsed in the same shuffle that sums the token weights: a key seen in ``c``
        copies of an ``n``-token row gathers ``c * max(n, 1)`` exploded rows, so dividing
        the sums by ``c`` is exact. ``keep`` columns, which may hold long texts, join the
        sums afterwards and are never repeated per token. Both sides of that join are dealt by
        key already, so it merges them; broadcasting texts would fill the driver's memory.

        That join reads ``df`` twice. With ``read_once``, texts are scored in place and only then
        dealt by key with their ``keep`` columns, unless the weights are too large for a task.
        """
        keep = list(keep or [])
        if keep and read_once and self.fits_in_tasks:
            named = df.dropna(subset=keys)  # as the join leaves out rows without a key
            return (named.select(*keys, *keep, self._scores_in_place(tokens).alias(out))
                    .repartition(*keys).dropDuplicates(keys))
        k = self.n_classes
        # Tokens are materialised once; exploding and sizing then reuse the column.
        tokenized = df.select(*keys, tokens.alias("_tokens"))
        exploded = tokenized.select(*keys, F.size("_tokens").alias("_n"),
                                    F.explode_outer("_tokens").alias("token"))
        vecs = self.weights
        if vecs is None:
            raise ValueError("model has no weights frame")
        if self.fits_in_tasks:
            vecs = F.broadcast(vecs)
        weights = exploded.join(vecs, "token", "left").select(
            *keys, "_n", *[F.col("vec")[i].alias(f"_w{i}") for i in range(k)])
        summed = (weights.groupBy(*keys)
                  .agg(F.count(F.lit(1)).alias("_rows"), F.max("_n").alias("_n"),
                       *[F.sum(f"_w{i}").alias(f"_s{i}") for i in range(k)]))
        copies = F.expr("_rows div greatest(_n, 1)")
        scores = F.array(*[F.expr(f"cast({self.biases[i]} + coalesce(_s{i}, 0) div _copies as int)")
                           for i in range(k)])
        scored = summed.withColumn("_copies", copies).select(*keys, scores.alias(out))
        if not keep:
            return scored
        return (df.select(*keys, *keep).dropDuplicates(keys).hint("merge").join(scored, keys)
                .select(*keys, *keep, out))
