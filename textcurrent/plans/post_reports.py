"""Reports over the export table ``posts``: who posts, what they tag and mention, how the
classes spread over days and accounts, which records conflict or repeat.

Copies of one export record (same ``source_file`` and ``line_no``) count once everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from textcurrent.functions import dates, text
from textcurrent.operators.linear_model import LinearModel
from textcurrent.operators.rows import POST_KEY, distinct_posts, spread, trimmed_id, user_key
from textcurrent.plans.posts import posts, scored_posts
from textcurrent.session import run_folder
from textcurrent.sinks.versions import VersionTable


def _classified_with(spark: SparkSession, data_dir: str, model: LinearModel | None,
                     **derived) -> DataFrame:
    """Distinct posts with their class and extra derived columns (computed before the shuffle)."""
    model = model or LinearModel.from_tables(spark, data_dir)
    df = spread(posts(spark, data_dir)).select(
        *POST_KEY, "body", *[v.alias(k) for k, v in derived.items()])
    scored = model.score_frame(df, POST_KEY, text.word_tokens("body"), list(derived))
    return scored.withColumn("sentiment", model.argmax(F.col("scores"))).drop("scores")


def top_posters(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts (case-folded) with the most distinct records; ties by name."""
    counts = (distinct_posts(posts(spark, data_dir), user_key("user_name").alias("user_key"))
              .where(F.col("user_key").isNotNull())
              .groupBy("user_key").agg(F.count(F.lit(1)).alias("posts")))
    # orderBy + limit plans as a per-task top-k merged once; only k rows are then ranked.
    top = counts.orderBy(F.desc("posts"), F.asc("user_key")).limit(k)
    w = Window.orderBy(F.desc("posts"), F.asc("user_key"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_key", "posts")


def hashtag_trends(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per UTC posting day, the ``k`` hashtags found in the most posts; ties by tag."""
    rows = distinct_posts(spread(posts(spark, data_dir)),
                          F.to_date(dates.parse_posted_at("posted_at")).alias("day"),
                          text.hashtags("body").alias("tags"))
    per_day = (rows.where(F.col("day").isNotNull())
               .select("day", F.explode("tags").alias("tag"))
               .groupBy("day", "tag").agg(F.count(F.lit(1)).alias("posts")))
    w = Window.partitionBy("day").orderBy(F.desc("posts"), F.asc("tag"))
    return (per_day.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("day", "rank", "tag", "posts"))


def hashtag_emotion_mix(spark: SparkSession, data_dir: str, min_posts: int = 5) -> DataFrame:
    """Hashtags in at least ``min_posts`` posts, with their most frequent class."""
    rows = _classified_with(spark, data_dir, None, tags=text.hashtags("body"))
    per_class = (rows.select(F.explode("tags").alias("tag"), "sentiment")
                 .groupBy("tag", "sentiment").agg(F.count(F.lit(1)).alias("n")))
    return (per_class.groupBy("tag")
            .agg(F.sum("n").alias("posts"),
                 F.min(F.struct(-F.col("n"), F.col("sentiment"))).alias("best"))
            .where(F.col("posts") >= min_posts)
            .select("tag", "posts", F.col("best.sentiment").alias("top_class"),
                    (-F.col("best.col1")).alias("top_class_posts")))


def mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each account is mentioned, by how many authors, and whether it posts."""
    rows = distinct_posts(spread(posts(spark, data_dir)),
                          user_key("user_name").alias("author"),
                          text.mentions("body").alias("names"))
    mentioned = (rows.select(F.explode("names").alias("mentioned"), "author")
                 .groupBy("mentioned")
                 .agg(F.count(F.lit(1)).alias("mentions"),
                      F.count_distinct("author").alias("mentioners")))
    authors = (posts(spark, data_dir).select(user_key("user_name").alias("mentioned"))
               .where(F.col("mentioned").isNotNull()).distinct()
               .withColumn("is_author", F.lit(True)))
    return (mentioned.join(authors, "mentioned", "left")
            .select("mentioned", "mentions", "mentioners",
                    F.coalesce(F.col("is_author"), F.lit(False)).alias("is_author")))


def classified_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts with a readable date: (day, sentiment)."""
    rows = _classified_with(spark, data_dir, None,
                            day=F.to_date(dates.parse_posted_at("posted_at")))
    return rows.where(F.col("day").isNotNull()).select(*POST_KEY, "day", "sentiment")


def class_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC posting day, how many posts fell in each class and their share of the day."""
    counts = (classified_days(spark, data_dir)
              .groupBy("day", "sentiment").agg(F.count(F.lit(1)).alias("posts")))
    day_total = F.sum("posts").over(Window.partitionBy("day"))
    return counts.select("day", "sentiment", "posts",
                         (F.col("posts") / day_total).alias("share"))


def emotion_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total-variation distance between each day's class mix and the whole period's mix.

    With p_day and p_all summing to 1, classes absent from a day contribute their p_all,
    so tvd = 0.5 * (sum over the day's classes of |p_day - p_all| + 1 - their p_all sum);
    no day-by-class grid is built.
    """
    counts = (classified_days(spark, data_dir)
              .groupBy("day", "sentiment").agg(F.count(F.lit(1)).alias("n")))
    overall = counts.groupBy("sentiment").agg(F.sum("n").alias("n_all"))
    p_all = overall.select("sentiment",
                           (F.col("n_all") / F.sum("n_all").over(Window.partitionBy()))
                           .alias("p_all"))
    day_total = F.sum("n").over(Window.partitionBy("day"))
    per = (counts.withColumn("posts", day_total)
           .join(F.broadcast(p_all), "sentiment")
           .withColumn("diff", F.abs(F.col("n") / F.col("posts") - F.col("p_all"))))
    return (per.groupBy("day")
            .agg(F.first("posts").alias("posts"),
                 (0.5 * (F.sum("diff") + 1.0 - F.sum("p_all"))).alias("tvd")))


def user_emotion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account (case-folded): posts, most frequent class, its share, positive share."""
    model = LinearModel.from_tables(spark, data_dir)
    rows = _classified_with(spark, data_dir, model, user_key=user_key("user_name"))
    per_class = (rows.where(F.col("user_key").isNotNull())
                 .groupBy("user_key", "sentiment").agg(F.count(F.lit(1)).alias("n"))
                 .withColumn("positive", model.polarity(F.col("sentiment")) == "positive"))
    return (per_class.groupBy("user_key")
            .agg(F.sum("n").alias("posts"),
                 F.min(F.struct(-F.col("n"), F.col("sentiment"))).alias("best"),
                 F.sum(F.when(F.col("positive"), F.col("n")).otherwise(0)).alias("pos"))
            .select("user_key", "posts", F.col("best.sentiment").alias("top_class"),
                    (-F.col("best.col1") / F.col("posts")).alias("top_share"),
                    (F.col("pos") / F.col("posts")).alias("positive_share")))


def polarity_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input polarity label against the polarity of the class the model gives each post."""
    model = LinearModel.from_tables(spark, data_dir)
    rows = _classified_with(spark, data_dir, model, label=F.col("label"))
    counts = (rows.withColumn("polarity", model.polarity(F.col("sentiment")))
              .groupBy("label", "polarity").agg(F.count(F.lit(1)).alias("posts")))
    label_total = F.sum("posts").over(Window.partitionBy("label"))
    return counts.select("label", "polarity", "posts",
                         (F.col("posts") / label_total).alias("share"))


def post_versions(spark: SparkSession, path: str) -> VersionTable:
    """The table of post versions at ``path``: a post id, file and line name one version."""
    return VersionTable(spark, path, ["post_id", "source_file", "line_no"])


def merge_posts(table: VersionTable, new_posts: DataFrame) -> None:
    """Merge export rows into a table of post versions; rows without an id are left out."""
    table.merge(new_posts.select(trimmed_id("post_id").alias("post_id"), "label", "posted_at",
                                 "user_name", "body", "source_file", "line_no")
                .where("post_id != ''"))


def current_posts(versions: DataFrame) -> DataFrame:
    """One row per post id: its version with the greatest source_file, then line_no."""
    latest = F.max(F.struct("source_file", "line_no", "label", "posted_at", "user_name", "body"))
    return (versions.groupBy("post_id").agg(latest.alias("v"), F.count("*").alias("versions"))
            .select("post_id", "v.label", "v.posted_at", "v.user_name", "v.body",
                    "v.source_file", "v.line_no", "versions"))


def posts_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every exported post, without keeping a table."""
    rows = posts(spark, data_dir).withColumn("post_id", trimmed_id("post_id")).where("post_id != ''")
    # One shuffle by id serves both dropping repeated records and choosing the version.
    return current_posts(rows.repartition("post_id").dropDuplicates(["post_id", *POST_KEY]))


def posts_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole export into a table of post versions and return the current ones."""
    table = post_versions(spark, f"{run_folder(spark, 'posts_current_upsert')}/versions")
    merge_posts(table, posts(spark, data_dir))
    return current_posts(table.read())


def post_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids whose distinct records differ in label or body (NULLs compare equal)."""
    rows = (distinct_posts(posts(spark, data_dir), trimmed_id("post_id").alias("post_id"),
                           "label", "body")
            .where(F.col("post_id").isNotNull() & (F.col("post_id") != "")))
    # count_distinct skips NULL, so NULL is counted as one extra value when present.
    def distinct_with_null(c: str):
        return (F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))).alias(c + "s")
    return (rows.groupBy("post_id")
            .agg(F.count(F.lit(1)).alias("rows"), distinct_with_null("label"),
                 distinct_with_null("body"))
            .where((F.col("labels") > 1) | (F.col("bodys") > 1))
            .select("post_id", "rows", "labels", F.col("bodys").alias("bodies")))


def exact_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised texts shared by at least two records, with record and author counts."""
    rows = (distinct_posts(spread(posts(spark, data_dir)),
                           text.normalized_text("body").alias("norm"),
                           user_key("user_name").alias("author"))
            .where(F.col("norm").isNotNull() & (F.col("norm") != "")))
    return (rows.groupBy(F.sha2(F.col("norm"), 256).alias("norm_sha256"))
            .agg(F.count(F.lit(1)).alias("posts"), F.count_distinct("author").alias("users"))
            .where(F.col("posts") >= 2))


# Checks applied to every export record, in report order.
REASONS = ["missing_id", "bad_id", "bad_label", "bad_date", "missing_user", "empty_body"]
VALID_LABELS = ["0", "2", "4"]


def validation_reasons(df: DataFrame) -> DataFrame:
    """Add ``reasons`` (failed checks, in REASONS order) and ``valid`` to export rows."""
    blank = rf"\A{text.WHITESPACE_CLASS}*\z"
    missing_id = F.col("post_id").isNull() | F.col("post_id").rlike(blank)
    checks = {
        "missing_id": missing_id,
        "bad_id": ~missing_id & ~F.col("post_id").rlike(r"\A[0-9]{1,19}\z"),
        "bad_label": ~F.coalesce(F.col("label").isin(VALID_LABELS), F.lit(False)),
        "bad_date": ~dates.is_strict_posted_at("posted_at"),
        "missing_user": F.col("user_name").isNull() | (F.col("user_name") == ""),
        "empty_body": F.col("body").isNull() | F.col("body").rlike(blank),
    }
    reasons = F.filter(F.array(*[F.when(checks[r], F.lit(r)) for r in REASONS]),
                       lambda r: r.isNotNull())
    return df.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def route_validated_posts(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write valid records to ``out_dir/table=clean`` and failing ones, with their reasons, to
    ``out_dir/table=quarantine`` in one pass; return both as read back."""
    rows = distinct_posts(spread(posts(spark, data_dir)), "post_id", "label", "posted_at",
                          "user_name", "body", "query_tag")
    checked = validation_reasons(rows).withColumn(
        "table", F.when(F.col("valid"), F.lit("clean")).otherwise(F.lit("quarantine")))
    checked.write.mode("overwrite").partitionBy("table").parquet(out_dir)
    return spark.read.parquet(out_dir)


def validate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every distinct record to a clean or a quarantine table; report the failed checks."""
    out_dir = f"{run_folder(spark, 'validate_posts')}/routed"
    return route_validated_posts(spark, data_dir, out_dir).select(*POST_KEY, "reasons", "valid")
