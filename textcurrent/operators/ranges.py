"""Counting the messages that fall in offset ranges without pairing ranges with messages.

Messages and the ends of ranges are put in offset order. What lies before and after each end then
gives every range its figures, so the cost depends on the number of messages and of ranges, not on
how many offsets a range spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from textcurrent.operators.scan import DEFAULT_CHUNK


def _around(messages: DataFrame, points: DataFrame, keys: list[str], chunk_size: int) -> DataFrame:
    """``points`` (``keys``, ``offset``) with ``before``, the number of messages at smaller
    offsets, ``last``, the greatest of these, and ``next``, the least offset from the point on.

    Chunks of offsets are sorted apart, so that no task sorts a whole partition; each gets what
    the other chunks hold from a scan of one row per chunk.
    """
    rows = (messages.select(*keys, "offset", F.lit(1).alias("n")).unionByName(points.withColumn("n", F.lit(0)))
            .dropna(subset=[*keys, "offset"])
            .withColumn("chunk", F.floor(F.col("offset") / F.lit(chunk_size)).cast("long")))
    sent = F.when(F.col("n") == 1, F.col("offset"))
    up = Window.partitionBy(*keys, "chunk").orderBy("offset", "n").rowsBetween(Window.unboundedPreceding, 0)
    down = (Window.partitionBy(*keys, "chunk").orderBy(F.desc("offset"), F.desc("n"))
            .rowsBetween(Window.unboundedPreceding, 0))
    own = rows.select(*keys, "chunk", "offset", "n", F.sum("n").over(up).alias("own_before"),
                      F.max(sent).over(up).alias("own_last"), F.min(sent).over(down).alias("own_next"))
    chunks = rows.groupBy(*keys, "chunk").agg(F.sum("n").alias("n"), F.min(sent).alias("low"), F.max(sent).alias("high"))
    lower = Window.partitionBy(*keys).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    higher = Window.partitionBy(*keys).orderBy(F.desc("chunk")).rowsBetween(Window.unboundedPreceding, -1)
    others = chunks.select(*keys, "chunk", F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("n_lower"),
                           F.max("high").over(lower).alias("lower"), F.min("low").over(higher).alias("higher"))
    return own.where("n = 0").join(others, [*keys, "chunk"]).select(
        *keys, "offset", (F.col("own_before") + F.col("n_lower")).alias("before"),
        F.coalesce("own_last", "lower").alias("last"), F.coalesce("own_next", "higher").alias("next"))


def messages_in_ranges(messages: DataFrame, ranges: DataFrame, keys: list[str],
                       chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """``ranges`` with ``rows``, ``min_offset`` and ``max_offset`` of the messages with
    ``start <= offset < end`` in the same ``keys`` (e.g. topic, partition).

    ``ranges`` needs columns ``keys``, ``start`` and ``end``. Every range is returned, with 0 rows
    and NULL offsets when it holds no message.
    """
    spans = ranges.where(F.col("end") > F.col("start")).select(*keys, "start", "end").distinct()
    points = spans.select(*keys, F.explode(F.array("start", "end")).alias("offset")).distinct()
    around = _around(messages, points, keys, chunk_size)
    first = around.select(*keys, F.col("offset").alias("start"), F.col("before").alias("skipped"),
                          F.col("next").alias("min_offset"))
    last = around.select(*keys, F.col("offset").alias("end"), "before", F.col("last").alias("max_offset"))
    hits = (spans.join(first, [*keys, "start"]).join(last, [*keys, "end"]).where("before > skipped")
            .select(*keys, "start", "end", (F.col("before") - F.col("skipped")).alias("rows"), "min_offset",
                    "max_offset"))
    return (ranges.join(hits, [*keys, "start", "end"], "left")
            .withColumn("rows", F.coalesce(F.col("rows"), F.lit(0)).cast("long")))
