"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textcurrent.llm.staging import Stage


def connected_components(links: DataFrame, stage: Stage) -> DataFrame:
    """Map every id in ``links (a, b)`` to the smallest id reachable from it: ``(id, root)``.

    Alternates two steps until nothing changes: tie each node's larger neighbours to its
    smallest one, then each node and its smaller neighbours likewise. Every step is a minimum
    per node joined back to the links, so a node with very many links is summed before the
    shuffle and its join can be split; no node's links are gathered in one place.
    """
    edges = stage.keep(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                       .where("u != v").distinct())
    mark = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = (both.join(least, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        edges = stage.keep(small.select("u", F.col("m").alias("v"))
                           .union(small.where("v != m").select("v", "m")).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == mark:
            break
        mark = state
    return (edges.select(F.col("u").alias("id"), F.col("v").alias("root"))
            .union(edges.select("v", "v")).distinct())
