"""Posts tokenized and classified by the transformer, and both models set against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textcurrent.functions import text
from textcurrent.operators.linear_model import LinearModel
from textcurrent.operators.rows import distinct_posts
from textcurrent.operators.transformer import TransformerModel, with_class, with_token_ids
from textcurrent.plans.annotations import labelled_examples
from textcurrent.plans.posts import posts


def bpe_tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transformer's input ids for each distinct post record."""
    model = TransformerModel.from_table(spark, data_dir)
    return with_token_ids(distinct_posts(posts(spark, data_dir), "post_id", "body"), model, "body")


def neural_classify_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transformer's emotion class for each distinct post record."""
    model = TransformerModel.from_table(spark, data_dir)
    return with_class(distinct_posts(posts(spark, data_dir), "post_id", "body"), model, "body")


def compare_models_on_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and macro F1 of the linear model and the transformer on annotated posts."""
    examples = labelled_examples(spark, data_dir).select("post_id", "gold_class", "body")
    linear = LinearModel.from_tables(spark, data_dir)
    by_line = (linear.score_frame(examples, ["post_id"], text.word_tokens("body"))
               .select("post_id", linear.argmax(F.col("scores")).alias("linear")))
    both = (with_class(examples, TransformerModel.from_table(spark, data_dir), "body")
            .withColumnRenamed("sentiment", "transformer").join(by_line, "post_id"))
    counts = both.groupBy("gold_class", "linear", "transformer").agg(F.count("*").alias("n"))
    return model_figures(counts, ["linear", "transformer"])


def model_figures(counts: DataFrame, models: list[str]) -> DataFrame:
    """One row per model from ``counts (gold_class, <one column per model>, n)``."""
    right = lambda m: F.col(m) == F.col("gold_class")
    rows = F.array(*(F.struct(
        F.lit(m).alias("model"), F.col(m).alias("found"),
        (~F.greatest(*(right(o) for o in models if o != m), F.lit(False))).alias("alone"))
        for m in models))
    each = counts.select("gold_class", "n", F.inline(rows))
    hit = F.col("found") == F.col("gold_class")
    total = lambda when: F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0))
    overall = each.groupBy("model").agg(F.sum("n").alias("posts"), total(hit).alias("correct"),
                                        total(hit & F.col("alone")).alias("only_correct"))
    # A wrong answer counts against the class it names and the class it misses.
    named = each.select("model", "n", hit.alias("hit"), F.explode(F.array("gold_class", "found")).alias("c"))
    scores = (named.groupBy("model", "c").agg((total(F.col("hit")) / F.sum("n")).alias("f1"))
              .groupBy("model").agg(F.avg("f1").alias("macro_f1")))
    names = counts.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, models))).alias("model"))
    return (names.join(overall, "model", "left").join(scores, "model", "left")
            .select("model", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("posts", "correct", "only_correct")),
                    (F.col("correct") / F.col("posts")).alias("accuracy"), "macro_f1"))
