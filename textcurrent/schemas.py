"""Declared schemas of the tables, topic messages and payload records."""

from __future__ import annotations

from pyspark.sql import types as T

POSTS = T.StructType([
    T.StructField("post_id", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("posted_at", T.StringType()),
    T.StructField("query_tag", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

FEED_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# A message as a topic reader returns it (the column set of Spark's Kafka source).
TOPIC_MESSAGE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

BATCH_LOG = T.StructType([
    T.StructField("run_name", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("start_offset", T.LongType()),
    T.StructField("end_offset", T.LongType()),
    T.StructField("committed", T.BooleanType()),
    T.StructField("logged_at", T.TimestampType()),
])

POST_LABELS = T.StructType([
    T.StructField("post_id", T.StringType()),
    T.StructField("annotator", T.StringType()),
    T.StructField("class_id", T.IntegerType()),
    T.StructField("labelled_at", T.TimestampType()),
])

CLASS_WEIGHTS = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("class_id", T.IntegerType()),
    T.StructField("weight", T.IntegerType()),
])

EMOTION_CLASSES = T.StructType([
    T.StructField("class_id", T.IntegerType()),
    T.StructField("class_name", T.StringType()),
    T.StructField("polarity", T.StringType()),
    T.StructField("bias", T.IntegerType()),
])

TABLES = {
    "posts": POSTS,
    "feed_lines": FEED_LINES,
    "topic_log": TOPIC_MESSAGE,
    "batch_log": BATCH_LOG,
    "post_labels": POST_LABELS,
    "class_weights": CLASS_WEIGHTS,
    "emotion_classes": EMOTION_CLASSES,
}

# Record schemas carried by the topics, as (field, kind) with kind "string" or "int32".
RAW_RECORD = (("sentiment", "string"), ("tweet", "string"))
SCORED_RECORD = (("message", "string"), ("sentiment", "int32"))
PERSON_RECORD = (("name", "string"), ("age", "int32"))
PAIR_RECORD = (("field1", "string"), ("field2", "string"))
EVENT_PROPS = (("k", "int32"),)
DOCUMENT_RECORD = (("doc_id", "int64"), ("text", "string"))

TAG_PREFIX = "Processed: "
