"""Learned classifiers and text groupings on Spark ML: emotion classes from the annotated
posts, polarity from the export labels, k-means clusters of wording, and a per-class
random sample for a labelling team.

Features are hashed term frequencies of the lower-cased letter-run tokens, weighted by
inverse document frequency; the models are Spark ML's distributed trainers (multinomial and
binary logistic regression, k-means).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, VarianceThresholdSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from textcurrent.functions import text
from textcurrent.operators.linear_model import LinearModel
from textcurrent.plans.annotations import labelled_examples
from textcurrent.plans.post_reports import posts_current
from textcurrent.plans.posts import posts, scored_posts
from textcurrent.session import run_folder

# Hashed feature dimensions; class-by-feature coefficient matrices stay small enough to
# aggregate in modest executor heaps.
FEATURES = 1 << 16
# Clustering uses fewer hashed dimensions: k-means centres are dense vectors.
CLUSTER_FEATURES = 1 << 12
# An example is held out for testing when its numeric id is divisible by this.
HOLDOUT_MODULUS = 5


def _is_test(post_id: F.Column) -> F.Column:
    return (post_id.try_cast("decimal(38,0)") % HOLDOUT_MODULUS) == 0


def _features(features: int = FEATURES) -> list:
    return [HashingTF(inputCol="tokens", outputCol="tf", numFeatures=features),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2)]


def train_emotion_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the gold emotion class from annotated texts; predict the held-out posts.

    Each step of the fit sends a value per class and feature to the driver. Features that are
    the same in all training texts would get no weight, so they are left out first.
    """
    ex = (labelled_examples(spark, data_dir)
          .select("post_id", F.col("gold_class").cast("double").alias("label"),
                  text.all_word_tokens("body").alias("tokens"),
                  _is_test(F.col("post_id")).alias("test")))
    train = ex.where(~F.coalesce(F.col("test"), F.lit(False)))
    test = ex.where(F.coalesce(F.col("test"), F.lit(False)))
    prepared = Pipeline(stages=[*_features(), VarianceThresholdSelector(
        featuresCol="features", outputCol="varying")]).fit(train)
    model = LogisticRegression(
        featuresCol="varying" if prepared.stages[-1].selectedFeatures else "features",
        maxIter=100, regParam=0.01, family="multinomial").fit(prepared.transform(train))
    return model.transform(prepared.transform(test)).select(
        "post_id", F.col("prediction").cast("int").alias("predicted_class"))


def train_polarity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the '0'/'4' polarity label from text; predict it for the held-out posts."""
    current = posts_current(spark, data_dir).where(F.col("label").isin("0", "4"))
    ex = current.select("post_id", (F.col("label") == "4").cast("double").alias("label"),
                        text.all_word_tokens("body").alias("tokens"),
                        _is_test(F.col("post_id")).alias("test"))
    train = ex.where(~F.coalesce(F.col("test"), F.lit(False)))
    test = ex.where(F.coalesce(F.col("test"), F.lit(False)))
    model = Pipeline(stages=[*_features(),
                             LogisticRegression(maxIter=50, regParam=0.01)]).fit(train)
    return model.transform(test).select(
        "post_id", F.when(F.col("prediction") == 1.0, "4").otherwise("0").alias("predicted_label"))


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def emotion_text_clusters(spark: SparkSession, data_dir: str, k: int = 8,
                          seed: int = 7) -> DataFrame:
    """Cluster post texts by wording (k-means on TF-IDF) and report each cluster's size,
    its most frequent model class and its most characteristic words.

    Fitting reads all posts several times. Scoring them costs far more than that, so their
    classes and words are written first, under the folder of the run.
    """
    model = LinearModel.from_tables(spark, data_dir)
    folder = run_folder(spark, "text-clusters")
    rows = _written(scored_posts(spark, data_dir, model, "body").select(
        "sentiment", text.token_set("body").alias("tokens")), f"{folder}/posts")
    fitted = Pipeline(stages=[*_features(CLUSTER_FEATURES), KMeans(k=k, seed=seed, featuresCol="features",
                                                   predictionCol="cluster")]).fit(rows)
    # Words and classes are counted together; a class id is a number, so no word equals it.
    counts = _written(
        fitted.transform(rows)
        .select("cluster", F.explode(F.array_append("tokens", F.col("sentiment").cast("string"))).alias("token"))
        .groupBy("cluster", "token").agg(F.count(F.lit(1)).alias("df")), f"{folder}/counts")
    is_word = F.coalesce(F.col("token").rlike(text.WORD_PATTERN), F.lit(False))
    per_class = counts.where(~is_word).groupBy("cluster").agg(
        F.sum("df").alias("posts"), F.min(F.struct(-F.col("df"), F.col("token").cast("int").alias("sentiment"))).alias("b"))
    words = counts.where(is_word)
    w = Window.partitionBy("cluster").orderBy(F.desc("df"), F.asc("token"))
    top = (words.withColumn("r", F.row_number().over(w)).where("r <= 5")
           .groupBy("cluster").agg(F.array_sort(F.collect_list(F.struct("r", "token"))).alias("t")))
    return (per_class.join(top, "cluster", "left")
            .select(F.col("cluster").cast("int"), "posts",
                    F.col("b.sentiment").alias("top_class"),
                    F.transform("t", lambda x: x["token"]).alias("top_words")))


def sample_posts_for_review(spark: SparkSession, data_dir: str, k: int = 20,
                            seed: int = 17) -> DataFrame:
    """Up to ``k`` records per predicted class, every k-subset equally likely.

    Each record gets a seeded hash of its identity as a random key; the ``k`` smallest keys
    per class form a uniform sample. The per-class top-k is cut in each task before the
    shuffle, so no class's rows are ever gathered.
    """
    model = LinearModel.from_tables(spark, data_dir)
    rows = scored_posts(spark, data_dir, model, "body")
    key = F.xxhash64(F.lit(seed), "source_file", "line_no")
    w = Window.partitionBy("sentiment").orderBy(key, "source_file", "line_no")
    return (rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
            .select("sentiment", "source_file", "line_no", "body"))
