"""How influential accounts are in the network of mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textcurrent.functions import text
from textcurrent.operators.rows import user_key
from textcurrent.plans.posts import posts
from textcurrent.session import run_folder

DAMPING = 0.85
TOLERANCE = 1e-9             # change of all scores together at which the iteration ends


def mention_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's share of influence, where mentions by influential accounts weigh more."""
    links = (posts(spark, data_dir).select(user_key("user_name").alias("source"),
                                           F.explode(text.mentions("body")).alias("target"))
             .where("source != '' and source != target").distinct())
    return influence(links, run_folder(spark, "mention_influence_rank"))


def influence(links: DataFrame, folder: str) -> DataFrame:
    """Scores of accounts joined by distinct ``links (source, target)``; they add up to 1.

    An account passes on DAMPING of its score in equal parts to those it links to, or to all if
    it links to nobody; all accounts share the rest. Each round is summed per target before the
    shuffle and written to ``folder``, so that lineage doesn't grow.
    """
    spark, rounds = links.sparkSession, 0

    def keep(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    links = keep(links, "links")
    out = links.groupBy(F.col("source").alias("account")).agg(F.count("*").alias("links"))
    into = links.groupBy(F.col("target").alias("account")).agg(F.count("*").alias("mentioned_by"))
    accounts = keep(out.join(into, "account", "full").na.fill(0), "accounts")
    n = accounts.count()
    scores = accounts.withColumn("score", F.lit(1 / max(n, 1)))
    while n:
        idle = scores.agg(F.sum(F.when(F.col("links") == 0, F.col("score")))).first()[0] or 0.0
        given = (links.join(scores.select(F.col("account").alias("source"),
                                          F.try_divide("score", "links").alias("part")), "source")
                 .groupBy(F.col("target").alias("account")).agg(F.sum("part").alias("given")))
        rounds += 1
        scores = keep(scores.join(given, "account", "left").select(
            "account", "links", "mentioned_by", F.col("score").alias("before"),
            (F.lit((1 - DAMPING + DAMPING * idle) / n) + DAMPING * F.coalesce("given", F.lit(0.0)))
            .alias("score")), f"round-{rounds}")
        moved = scores.agg(F.sum(F.abs(F.col("score") - F.col("before")))).first()[0]
        scores = scores.drop("before")
        if moved < TOLERANCE:
            break
    return scores.select("account", "score", "mentioned_by")
