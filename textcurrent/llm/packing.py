"""Packing documents of similar length into training batches with little padding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textcurrent.llm.piece_codec import count_tokens
from textcurrent.llm.staging import Stage
from textcurrent.sources.tables import read_table

BUCKETS = 32                 # widths that batches may have
BATCH_TOKENS = 32_768        # tokens a batch may hold, padding included
BATCH_DOCS = 512             # rows a batch may have
SLICE_BATCHES = 8            # batches that one sorted group of a bucket yields


def word_count(text: Column) -> Column:
    """Words set off by white space, as a length that needs no tokenizer; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def bin_width(length: Column) -> Column:
    """The length itself below 1,024, else rounded up by less than one part in 512.

    So a histogram has at most 512 bins for each doubling of length, at any table size.
    """
    length = F.greatest(length, F.lit(1))
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(length)) - 9, F.lit(0)))
    return (F.ceil(length / step) * step).cast("long")


def best_boundaries(widths: np.ndarray, counts: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """The at most ``buckets`` widths that pad the histogram's documents least.

    ``widths`` is rising. Every document is padded to the next boundary; the table
    ``cost[j]`` holds the least padded total of the first j bins for the buckets so far.
    """
    if not len(widths):
        return []
    below = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    cost = np.concatenate([[0.0], np.full(len(widths), np.inf)])
    cuts = []
    for _ in range(min(buckets, len(widths))):
        nxt, cut = cost.copy(), np.arange(len(cost))
        for j in range(1, len(cost)):
            total = cost[:j] + widths[j - 1] * (below[j] - below[:j])
            best = int(total.argmin())
            if total[best] < nxt[j]:
                nxt[j], cut[j] = total[best], best
        cuts.append(cut)
        cost = nxt
    found, j = [], len(widths)
    for cut in reversed(cuts):
        if cut[j] != j:
            found.append(int(widths[j - 1]))
            j = int(cut[j])
    return found[::-1]


def pack_documents(docs: DataFrame, length: Column | None = None) -> DataFrame:
    """Assign every document to a batch of documents of similar length.

    Takes ``doc_id`` and ``text`` and returns them with ``n_tokens``, ``padded_length`` (the
    bucket's width, which all rows of a batch are padded to), ``batch_id`` and ``position`` in
    the batch, from 1. ``length`` counts tokens; by default words. No batch holds more than
    BATCH_TOKENS with padding, except that a longer document has a batch to itself; nothing is
    cut or dropped. Null and empty texts count as one token of padding. Repeated rows are
    packed as often as they come. An empty table gives an empty result.

    The boundaries come from the histogram of all documents, whose size does not depend on
    their number. A bucket is dealt into slices of a few batches each, so a length that a third
    of all documents have is packed by many tasks.
    """
    counted = docs.select("doc_id", "text", (word_count(F.col("text")) if length is None
                                             else length.cast("long")).alias("n_tokens"))
    counted = counted.withColumn("width", bin_width(F.coalesce("n_tokens", F.lit(0))))
    bins = sorted((r.width, r.n) for r in
                  counted.groupBy("width").agg(F.count("*").alias("n")).collect())
    widths, counts = (np.array([b[i] for b in bins], np.int64) for i in (0, 1))
    buckets, low = [], 0
    for high in best_boundaries(widths, counts):
        docs_in = int(counts[(widths > low) & (widths <= high)].sum())
        rows = max(1, min(BATCH_DOCS, BATCH_TOKENS // high))
        buckets.append((low + 1, high, rows, -(-docs_in // (rows * SLICE_BATCHES))))
        low = high
    place = F.array(*(F.struct(*(F.lit(v).cast("long").alias(n) for n, v in
                                 zip(("low", "high", "rows", "slices"), b))) for b in
                      buckets or [(1, 1, 1, 1)]))
    placed = (counted.withColumn("b", F.filter(place, lambda b: b.high >= F.col("width"))[0])
              .withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.col("b.slices"))))
    order = F.row_number().over(Window.partitionBy("b.high", "slice").orderBy("doc_id")) - 1
    return (placed.withColumn("order", order)
            .select("doc_id", "text", "n_tokens", F.col("b.high").alias("padded_length"),
                    F.concat_ws("-", "b.high", "slice", F.floor(F.col("order") / F.col("b.rows")))
                    .alias("batch_id"),
                    (F.col("order") % F.col("b.rows") + 1).cast("int").alias("position")))


def pack_by_tokens(docs: DataFrame) -> DataFrame:
    """``pack_documents`` by the number of ids that the piece codec gives each text.

    The counts are written once, as both the histogram and the batches need them.
    """
    counted = Stage(docs.sparkSession, "token-counts").keep(count_tokens(docs))
    return pack_documents(counted, F.col("n_tokens"))


def document_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch of every document."""
    return pack_by_tokens(read_table(spark, data_dir, "documents")).drop("text")
