"""Per-post jobs over the CSV export table ``posts``: tokens, model inputs, scores, classes,
dates, validation and first records.

Every job reads whole tables and keeps one row per distinct export record
(``source_file``, ``line_no``).
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from textcurrent.functions import dates, text
from textcurrent.operators.linear_model import LinearModel
from textcurrent.operators.rows import POST_KEY, distinct_posts, spread, trimmed_id
from textcurrent.sources.tables import read_table

# Model input layout: start id, token ids, end id, then padding to a fixed length.
START_ID, PAD_ID, END_ID, UNKNOWN_ID = 0, 1, 2, 3
FIRST_WORD_ID = 4
MODEL_LENGTH = 512
# Largest vocabulary that each task keeps to look words up; a larger one is joined to the words.
LOOKUP_WORDS = 500_000


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case letter-run tokens of each post, cut to the model limit, with the full count."""
    all_tokens = text.all_word_tokens("body")
    return distinct_posts(
        posts(spark, data_dir),
        F.slice(all_tokens, 1, text.MAX_TOKENS).alias("tokens"),
        F.size(all_tokens).cast("int").alias("n_tokens"))


def scored_posts(spark: SparkSession, data_dir: str, model: LinearModel | None = None,
                 *extra: str) -> DataFrame:
    """Distinct posts with their class scores and class, plus any extra post columns.

    Tokenising, the weight join and the partial sums run in the scan stage; the one shuffle
    both de-duplicates export copies and finishes the sums.
    """
    model = model or LinearModel.from_tables(spark, data_dir)
    df = spread(posts(spark, data_dir))
    scored = model.score_frame(df, POST_KEY, text.word_tokens("body"), list(extra))
    return scored.withColumn("sentiment", model.argmax(F.col("scores")))


def class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The linear model's integer score for every class, for every distinct post."""
    return scored_posts(spark, data_dir).select(*POST_KEY, "scores")


def classify_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One emotion class (and its name) per distinct post, as a batch job."""
    model = LinearModel.from_tables(spark, data_dir)
    return (scored_posts(spark, data_dir, model, "post_id")
            .select(*POST_KEY, trimmed_id("post_id").alias("post_id"), "sentiment",
                    model.class_name(F.col("sentiment")).alias("class_name")))


def low_confidence_posts(spark: SparkSession, data_dir: str, margin: int = 1) -> DataFrame:
    """Posts whose best and second-best class scores are within ``margin``: a review queue."""
    model = LinearModel.from_tables(spark, data_dir)
    return (scored_posts(spark, data_dir, model)
            .select(*POST_KEY, F.col("sentiment").alias("top_class"),
                    model.top_gap(F.col("scores")).cast("int").alias("gap"))
            .where(F.col("gap") <= margin))


def vocabulary_ids(tokens: DataFrame) -> DataFrame:
    """Distinct ``token`` values in code-point order, numbered from FIRST_WORD_ID as ``id``.

    Tokens are ranked within those of the same first letters, and a sum over these groups gives
    each its start, so no task sorts the whole vocabulary.
    """
    words = tokens.where("token IS NOT NULL").select("token").distinct().withColumn("head", F.substring("token", 1, 3))
    before = Window.orderBy("head").rowsBetween(Window.unboundedPreceding, -1)
    heads = words.groupBy("head").agg(F.count("*").alias("n")).select(
        "head", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    rank = F.row_number().over(Window.partitionBy("head").orderBy("token"))
    return (words.withColumn("rank", rank).join(heads, "head")
            .select("token", (F.col("start") + F.col("rank") + FIRST_WORD_ID - 1).cast("int").alias("id")))


def looked_up_ids(tokens: Column, vocabulary: pa.Table) -> Column:
    """The id of each token of an array in ``vocabulary (token, id)``, or UNKNOWN_ID."""
    known, ids = vocabulary["token"].combine_chunks(), vocabulary["id"].combine_chunks()

    @F.arrow_udf("array<int>")
    def look_up(lists: pa.Array) -> pa.Array:
        found = ids.take(pc.index_in(lists.values, known))
        return pa.ListArray.from_arrays(lists.offsets, pc.fill_null(found, UNKNOWN_ID))

    return look_up(F.coalesce(tokens, F.array().cast("array<string>")))


def joined_ids(tokenized: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``words`` of each record: the ids of its tokens, which keep their positions through the join."""
    word = F.struct("at", F.coalesce("id", F.lit(UNKNOWN_ID)).alias("id"))
    found = (tokenized.select(*POST_KEY, F.posexplode_outer("tokens").alias("at", "token"))
             .join(vocabulary, "token", "left").groupBy(*POST_KEY)
             .agg(F.array_sort(F.collect_list(F.when(F.col("at").isNotNull(), word))).alias("words")))
    return found.select(*POST_KEY, F.col("words.id").alias("words"))


def padded_ids(tokenized: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace ``tokens`` of each distinct record by ``ids`` and ``mask`` of MODEL_LENGTH entries.

    Tokens are looked up where they are: a join needs a row for every token, and sorts all of
    them to put the records together again.
    """
    known = vocabulary.select("token", "id").limit(LOOKUP_WORDS + 1).toArrow()
    if known.num_rows > LOOKUP_WORDS:
        found = joined_ids(tokenized, vocabulary)
    else:
        found = tokenized.select(*POST_KEY, looked_up_ids(F.col("tokens"), known).alias("words"))
    n = F.size("words")
    pad = MODEL_LENGTH - 2 - n
    return found.select(
        *POST_KEY, F.concat(F.array(F.lit(START_ID)), F.col("words"), F.array(F.lit(END_ID)),
                            F.array_repeat(F.lit(PAD_ID), pad)).alias("ids"),
        F.concat(F.array_repeat(F.lit(1), n + 2), F.array_repeat(F.lit(0), pad)).alias("mask"))


def pad_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-length model input ids and attention mask for every distinct post.

    Layout: start, one id per token (unknown words get UNKNOWN_ID), end, then padding up to
    MODEL_LENGTH. The result depends only on the row, never on how rows are batched. Copies are
    dropped after the shuffle and before texts are split, so tasks sort short texts only once.
    """
    distinct = distinct_posts(posts(spark, data_dir).repartition(*POST_KEY), "body")
    tokenized = distinct.select(*POST_KEY, text.word_tokens("body").alias("tokens"))
    return padded_ids(tokenized, vocabulary_ids(read_table(spark, data_dir, "class_weights")))


def parse_post_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export's Pacific date text as a UTC timestamp (NULL when unreadable)."""
    return distinct_posts(posts(spark, data_dir), "posted_at",
                          dates.parse_posted_at("posted_at").alias("posted_utc"))


def first_feed_records(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` first records of each export file in record order (fewer if it is short).

    Copies of a record share a rank and are dropped last, so Spark can limit each file to its
    first ranks in every task before rows are moved.
    """
    rank = F.dense_rank().over(Window.partitionBy("source_file").orderBy("line_no"))
    first = posts(spark, data_dir).select(*POST_KEY, "label", "body").withColumn("rank", rank)
    return first.where(F.col("rank") <= n).drop("rank").dropDuplicates(POST_KEY)
