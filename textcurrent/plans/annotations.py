"""Human annotations: gold classes by majority vote, annotator agreement, and the linear
model measured against the gold classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from textcurrent.functions import text
from textcurrent.operators.linear_model import LinearModel
from textcurrent.plans.post_reports import posts_current
from textcurrent.sources.tables import read_table


def annotator_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vote per (post_id, annotator): the class of their latest row; skips cast none."""
    labels = read_table(spark, data_dir, "post_labels")
    latest = (labels.groupBy("post_id", "annotator")
              .agg(F.max(F.struct("labelled_at", "class_id")).alias("last")))
    return (latest.select("post_id", "annotator", F.col("last.class_id").alias("class_id"))
            .where(F.col("class_id").isNotNull()))


def _gold(votes: DataFrame) -> DataFrame:
    per_class = votes.groupBy("post_id", "class_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_class.groupBy("post_id")
            .agg(F.sum("n").alias("votes"),
                 F.min(F.struct(-F.col("n"), F.col("class_id"))).alias("best"))
            .select("post_id", F.col("best.class_id").alias("gold_class"), "votes",
                    (-F.col("best.col1") / F.col("votes")).alias("agreement")))


def annotation_majority_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold class per post: most votes among annotators' latest answers, ties to smaller id."""
    return _gold(annotator_votes(spark, data_dir))


def annotator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per annotator, how often their vote equals the gold class on posts with 2+ votes."""
    votes = annotator_votes(spark, data_dir)
    gold = _gold(votes).where(F.col("votes") >= 2).select("post_id", "gold_class")
    return (votes.join(gold, "post_id")
            .groupBy("annotator")
            .agg(F.count(F.lit(1)).alias("rated"),
                 F.sum((F.col("class_id") == F.col("gold_class")).cast("long")).alias("agreed"))
            .withColumn("rate", F.col("agreed") / F.col("rated")))


def current_predictions(spark: SparkSession, data_dir: str, model: LinearModel | None = None,
                        wanted: DataFrame | None = None) -> DataFrame:
    """The model's class for the current version of each post id.

    ``wanted``, with one row per ``post_id``, leaves other posts unscored; its columns are kept.
    """
    model = model or LinearModel.from_tables(spark, data_dir)
    current, keys = posts_current(spark, data_dir).select("post_id", "body"), ["post_id"]
    if wanted is not None:
        current, keys = wanted.join(current, "post_id"), wanted.columns
    scored = model.score_frame(current, keys, text.word_tokens("body"))
    return scored.select(*keys, model.argmax(F.col("scores")).alias("predicted_class"))


def gold_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both classes of each annotated post id that has a current post."""
    gold = annotation_majority_label(spark, data_dir).select("post_id", "gold_class")
    return current_predictions(spark, data_dir, wanted=gold)


def model_vs_gold_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of (gold class, predicted class) over ids with both a gold class and a post."""
    return (gold_vs_predicted(spark, data_dir)
            .groupBy("gold_class", "predicted_class").agg(F.count(F.lit(1)).alias("posts")))


def per_class_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the model per catalogue class against the gold classes."""
    pairs = model_vs_gold_confusion(spark, data_dir)
    # A wrong answer counts against the class it names and the class it misses.
    named = pairs.withColumn("class_id", F.explode(F.array_distinct(F.array("gold_class", "predicted_class"))))
    total = lambda when: F.sum(F.when(when, F.col("posts")))
    counts = named.groupBy("class_id").agg(
        total(F.col("gold_class") == F.col("predicted_class")).alias("tp"),
        total(F.col("class_id") != F.col("gold_class")).alias("fp"),
        total(F.col("class_id") != F.col("predicted_class")).alias("fn"))
    classes = read_table(spark, data_dir, "emotion_classes").select("class_id")
    out = classes.join(counts, "class_id", "left").fillna(0, ["tp", "fp", "fn"])
    p = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp")))
    r = F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn")))
    out = out.withColumn("precision", p).withColumn("recall", r)
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    return out.withColumn("f1", f1)


def labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post_id, gold_class, body) for ids with a gold class and a current post."""
    gold = annotation_majority_label(spark, data_dir).select("post_id", "gold_class")
    current = posts_current(spark, data_dir).select(
        "post_id", F.coalesce(F.col("body"), F.lit("")).alias("body"))
    return gold.join(current, "post_id")


def class_keywords(spark: SparkSession, data_dir: str, k: int = 10,
                   min_df: int = 3) -> DataFrame:
    """Per gold class, the ``k`` words whose document frequency most exceeds the overall one.

    score = df_c(t)/n_c - df(t)/n over token sets of the whole lower-cased texts.
    """
    ex = labelled_examples(spark, data_dir)
    tokens = ex.select("gold_class", F.explode(text.token_set("body")).alias("token"))
    df_c = tokens.groupBy("gold_class", "token").agg(F.count(F.lit(1)).alias("df_c"))
    df_all = df_c.groupBy("token").agg(F.sum("df_c").alias("df"))
    n_c = ex.groupBy("gold_class").agg(F.count(F.lit(1)).alias("n_c"))
    n_all = F.sum("n_c").over(Window.partitionBy())
    sizes = n_c.withColumn("n", n_all)
    scored = (df_c.where(F.col("df_c") >= min_df)
              .join(df_all, "token")
              .join(F.broadcast(sizes), "gold_class")
              .withColumn("score", F.col("df_c") / F.col("n_c") - F.col("df") / F.col("n")))
    w = Window.partitionBy("gold_class").orderBy(F.desc("score"), F.asc("token"))
    return (scored.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select(F.col("gold_class").alias("class_id"), "rank", "token", "score"))
