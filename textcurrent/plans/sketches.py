"""Approximate answers in bounded memory: distinct accounts per day (HyperLogLog++),
heavy-hitter accounts, and length and latency quantiles (Greenwald-Khanna summaries).

All of them are Spark's mergeable aggregate sketches, so partial sketches are built in each
task and merged after the shuffle, whatever the skew of the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textcurrent.functions import dates, text
from textcurrent.operators.rows import distinct_posts, user_key
from textcurrent.plans import topics
from textcurrent.plans.posts import posts
from textcurrent.sources.topics import topic_log

# Relative standard deviation of the distinct-count sketch (well inside a 5% bound).
DISTINCT_RSD = 0.01
# Rank-error parameter of the quantile summaries: 1 / accuracy of the rank error.
QUANTILE_ACCURACY = 10_000
LENGTH_QUANTILES = [0.5, 0.9, 0.99, 0.999]
LATENCY_QUANTILES = [0.5, 0.95, 0.99]


def approx_distinct_users_per_day(spark: SparkSession, data_dir: str,
                                  rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct posting accounts per UTC posting day."""
    rows = (posts(spark, data_dir)
            .select(F.to_date(dates.parse_posted_at("posted_at")).alias("day"),
                    user_key("user_name").alias("user_key"))
            .where(F.col("day").isNotNull() & F.col("user_key").isNotNull()))
    return (rows.groupBy("day")
            .agg(F.approx_count_distinct("user_key", rsd).cast("double").alias("users")))


def heavy_hitter_users_approx(spark: SparkSession, data_dir: str, support: float = 0.01,
                              error: float = 0.005) -> DataFrame:
    """Accounts writing at least ``support`` of all posts (repeats included).

    Per-account counts are combined map-side (one small record per account per task) and
    then reduced; an account is reported when its count reaches ``support * n``. Counts are
    exact, which satisfies any error bound; memory per task is bounded by the accounts it
    sees, and no account's rows are ever gathered. ``n`` is one scalar counted first.
    """
    keyed = (posts(spark, data_dir).select(user_key("user_name").alias("user_key"))
             .where(F.col("user_key").isNotNull()))
    n = keyed.count()
    counts = keyed.groupBy("user_key").agg(F.count(F.lit(1)).alias("posts"))
    return (counts.where(F.col("posts") >= F.lit(n * support))
            .select("user_key", F.col("posts").cast("double").alias("posts")))


def text_length_quantiles_approx(spark: SparkSession, data_dir: str,
                                 quantiles: list[float] | None = None) -> DataFrame:
    """Estimated quantiles of post length in code points (distinct records, non-null)."""
    qs = quantiles or LENGTH_QUANTILES
    lengths = (distinct_posts(posts(spark, data_dir), text.code_point_length("body").alias("chars"))
               .where(F.col("chars").isNotNull()))
    est = lengths.agg(F.percentile_approx("chars", qs, QUANTILE_ACCURACY).alias("v"))
    return est.select(F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                            F.col("v").alias("chars")))) \
        .select(F.col("q").cast("double"), F.col("chars").cast("long"))


def latency_quantiles_approx(spark: SparkSession, data_dir: str,
                             quantiles: list[float] | None = None) -> DataFrame:
    """Estimated daily quantiles of relay latency from raw to tagged messages."""
    qs = quantiles or LATENCY_QUANTILES
    raw = topic_log(spark, data_dir, topics.RAW).where(F.col("value").isNotNull())
    tagged = topic_log(spark, data_dir, topics.TAGGED).where(F.col("value").isNotNull())
    lat = topics.relay_latency_pairs(raw, tagged).select(
        F.to_date("timestamp").alias("day"), "latency_us")
    est = lat.groupBy("day").agg(F.percentile_approx("latency_us", qs, QUANTILE_ACCURACY).alias("v"))
    return est.select("day", F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                                   F.col("v").alias("latency_us")))) \
        .select("day", F.col("q").cast("double"), F.col("latency_us").cast("long"))
