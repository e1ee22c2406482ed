"""The flagship batch run over the shared document tables: labelled documents are shaped
as tagged messages, scored with a fixed two-class word model, published as scored records
and read back as landed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textcurrent import schemas
from textcurrent.functions import text
from textcurrent.operators.linear_model import LinearModel
from textcurrent.sources.tables import read_table

# Words that each add 2 to class 1 (abusive) in the fixed two-class model.
ABUSIVE_WORDS = ["trash", "clown", "scum", "idiot", "worthless", "moron", "pathetic",
                 "loser", "disgusting", "stupid"]
ABUSIVE_WEIGHT = 2
# Class biases of the two-class model: class 0 starts one point ahead.
TWO_CLASS_BIASES = {0: 1, 1: 0}


def two_class_model(spark: SparkSession) -> LinearModel:
    return LinearModel.from_constants(
        spark, [(w, 1, ABUSIVE_WEIGHT) for w in ABUSIVE_WORDS], TWO_CLASS_BIASES)


def tagged_message(label: F.Column, tweet: F.Column) -> F.Column:
    """'Processed: ' followed by the raw record {"sentiment": label, "tweet": tweet}."""
    raw = F.to_json(F.struct(label.alias("sentiment"), tweet.alias("tweet")),
                    {"ignoreNullFields": "false"})
    return F.concat(F.lit(schemas.TAG_PREFIX), raw)


def classify_labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of each labelled document's text, with the tagged message it travels as."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = two_class_model(spark)
    label, tweet = F.col("toxic").cast("string"), F.coalesce(F.col("text"), F.lit(""))
    return docs.join(labels, "doc_id").select(
        "doc_id", label.alias("source_label"), tagged_message(label, tweet).alias("message"),
        model.argmax(model.scores(text.word_tokens(tweet))).alias("sentiment"))
