"""From raw documents to training batches: filter, deduplicate, cut repeated passages, pack.

Every stage takes the session, the documents that its predecessor kept and the folder of
tables. All but the last return rows of ``documents`` with all of their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textcurrent.llm import exact_copies, near_copies, packing, repeated_spans, toxic_spans
from textcurrent.llm.folds import held_out
from textcurrent.llm.staging import Stage
from textcurrent.sources.tables import read_table

PASSAGE_WORDS = 50           # repeated passages of more words are cut


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject; null and empty texts stay."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(2, 4))
    scored = toxic_spans.toxicity(docs, toxic_spans.learn(docs, labels))
    toxic = scored.where(F.col("score") >= toxic_spans.THRESHOLD).select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts the one with the largest doc_id; of repeated rows one."""
    kept = exact_copies.copies_by_halves(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest doc_id."""
    kept = near_copies.near_copy_groups(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages of over 50 words that they repeat; ``n_chars`` follows the text."""
    found = repeated_spans.cut_repeated_passages(docs, PASSAGE_WORDS)
    cut = found.select("doc_id", F.col("kept").alias("text"))
    changed = docs.drop("text", "n_chars").join(cut, "doc_id")
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every remaining text with its place in a training batch."""
    return packing.pack_by_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the written result of the one before."""
    stage, docs = Stage(spark, "corpus-pipeline"), read_table(spark, data_dir, "documents")
    for _, apply in STAGES:
        docs = stage.keep(apply(spark, docs, data_dir))
    return docs
