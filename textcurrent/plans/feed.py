"""Parsing headerless CSV exports from their physical lines (table ``feed_lines``).

Rules: fields are comma-separated and may be quoted with ". Inside quotes, "" is one quote
and a quote not followed by a comma or the line end is literal. A quoted field may go on
over the next line; the break is kept as \\n. A byte-order mark starting a file and a final
carriage return on a line are dropped; empty lines are skipped. A record with six fields is
good; any other record is kept visible with its raw text.

Whether a line continues the previous record depends on the quote state at its start. Each
line is matched from both states (outside or inside a quoted field); lines that end in the
same state either way reset the state, the others keep or flip it. A chunked scan of these
resets and flips gives every line its starting state without ordering a whole file in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textcurrent.operators import scan
from textcurrent.plans.landing import RAW
from textcurrent.session import run_folder
from textcurrent.sources import folders
from textcurrent.sources.tables import read_table
from textcurrent.sources.topics import TopicSource

FIELDS = ["label", "post_id", "posted_at", "query_tag", "user_name", "body"]
BOM = "\ufeff"

# Quoted content: any non-quote, a quote not followed by comma, quote or end, or a pair "".
_CONTENT = r'[^"]*+(?:(?:"(?![,"]|\z)|"")[^"]*+)*+'
_FIELD = r'(?:"' + _CONTENT + r'"|(?!")[^,]*+)'
# A line (or record) that, read from a field start, ends outside quotes.
_COMPLETE_FROM_OUT = r"(?s)\A" + _FIELD + r"(?:," + _FIELD + r")*+\z"
# A line that, read from inside a quoted field, closes it and ends outside quotes.
_COMPLETE_FROM_IN = r"(?s)\A" + _CONTENT + r'"(?:,' + _FIELD + r")*+\z"
# One field at a time, each after a comma, in a record that a comma was put before.
_FIELD_AT = r'(?s)\G,("' + _CONTENT + r'"|(?!")[^,]*+)'


def clean_lines(lines: DataFrame) -> DataFrame:
    """Lines with the file's byte-order mark and a final carriage return removed."""
    text = F.col("line")
    text = F.when((F.col("line_no") == 1) & text.startswith(BOM),
                  F.substring(text, 2, 2_147_483_647)).otherwise(text)
    text = F.regexp_replace(text, r"\r\z", "")
    return lines.withColumn("text", text).withColumn("empty", F.col("text") == "")


def records(lines: DataFrame, chunk_size: int = scan.DEFAULT_CHUNK) -> DataFrame:
    """Assemble physical lines into records: (source_file, line_no of first line, record)."""
    body = clean_lines(lines).where(~F.col("empty"))
    open_from_out = ~F.col("text").rlike(_COMPLETE_FROM_OUT)
    open_from_in = ~F.col("text").rlike(_COMPLETE_FROM_IN)
    steps = body.select("source_file", "line_no", "text",
                        (open_from_out == open_from_in).alias("_reset"),
                        open_from_out.alias("_const"),
                        (open_from_out & ~open_from_in).alias("_flip"))
    state = scan.state_before(steps, ["source_file"], "line_no", "_reset", "_const", "_flip",
                              "_in_quote", initial=False, chunk_size=chunk_size)
    starts = state.withColumn("_start", F.when(~F.col("_in_quote"), F.col("line_no")))
    owner = scan.running_max_before(starts, ["source_file"], "line_no", "_start", "_prev_start",
                                    chunk_size)
    owner = owner.withColumn("record_line",
                             F.coalesce(F.col("_start"), F.col("_prev_start"), F.col("line_no")))
    return (owner.groupBy("source_file", "record_line")
            .agg(F.array_join(F.transform(
                F.array_sort(F.collect_list(F.struct("line_no", "text"))),
                lambda x: x["text"]), "\n").alias("record"))
            .withColumnRenamed("record_line", "line_no"))


def split_fields(record: F.Column) -> F.Column:
    """The fields of a record, unquoted ("" inside quotes becomes ")."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD_AT), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"'),
        F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')).otherwise(f))


def parse_records(lines: DataFrame) -> DataFrame:
    """Records with six named fields when good, else NULL fields and the raw record."""
    recs = records(lines)
    fields = split_fields(F.col("record"))
    good = F.col("record").rlike(_COMPLETE_FROM_OUT) & (F.size(fields) == len(FIELDS))
    out = recs.withColumn("_fields", fields).withColumn("_good", good)
    return out.select(
        "source_file", "line_no",
        *[F.when(F.col("_good"), F.element_at("_fields", i + 1)).alias(name)
          for i, name in enumerate(FIELDS)],
        F.when(~F.col("_good"), F.col("record")).alias("corrupt"))


def parse_feed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the CSV exports, good ones as six text fields, bad ones kept raw."""
    return parse_records(read_table(spark, data_dir, "feed_lines"))


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines, empty lines, records, good and rejected records, and BOM."""
    lines = clean_lines(read_table(spark, data_dir, "feed_lines"))
    per_file = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("empty").cast("long")).alias("empty_lines"),
        F.max(F.when(F.col("line_no") == 1, F.col("line").startswith(BOM))).alias("has_bom"))
    recs = (parse_feed_csv(spark, data_dir)
            .groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("corrupt").isNull(), 1)).alias("good"),
                 F.count(F.when(F.col("corrupt").isNotNull(), 1)).alias("rejected")))
    return (per_file.join(recs, "source_file", "left")
            .select("source_file", "lines", "empty_lines",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("records", "good", "rejected")],
                    F.coalesce(F.col("has_bom"), F.lit(False)).alias("has_bom")))


def raw_messages(parsed: DataFrame) -> DataFrame:
    """Good records as raw-topic payloads {"sentiment": label, "tweet": body}."""
    good = parsed.where(F.col("corrupt").isNull())
    value = F.to_json(F.struct(F.col("label").alias("sentiment"), F.col("body").alias("tweet")),
                      {"ignoreNullFields": "false"})
    return good.select("source_file", "line_no", F.col("label").alias("sentiment"),
                       F.col("body").alias("tweet"), value.alias("value"))


def publish_feed(parsed: DataFrame, target: TopicSource, quarantine_dir: str, publisher: str,
                 batch_id: int = 0, partitions: int = 4) -> None:
    """Publish good records to the raw topic and write the rejected ones, with file, line and
    reason, to a quarantine table. The same batch of a publisher is taken once only.

    The message key names a record's file and line, so that later stages can trace it. A file's
    messages share a partition, in record order.
    """
    key = F.to_json(F.struct("source_file", "line_no"))
    messages = raw_messages(parsed).select(
        F.lit(RAW).alias("topic"),
        F.pmod(F.xxhash64("source_file"), F.lit(partitions)).cast("int").alias("partition"),
        key.cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestamp_type"), "source_file", "line_no")
    target.publish(messages, publisher, batch_id, ("source_file", "line_no"))
    rejected = parsed.where(F.col("corrupt").isNotNull()).select(
        "source_file", "line_no", F.lit("bad_record").alias("reason"), F.col("corrupt").alias("record"))
    folders.write_once(rejected, quarantine_dir, folders.batch_name(publisher, batch_id))


def publish_feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each good record's label and text to the raw topic, quarantine the others, and
    report what was published."""
    folder = run_folder(spark, "publish_feed_to_topic")
    parse_feed_csv(spark, data_dir).write.parquet(f"{folder}/parsed")
    parsed = spark.read.parquet(f"{folder}/parsed")
    publish_feed(parsed, TopicSource(f"{folder}/raw_topic"), f"{folder}/quarantine", "feed")
    return raw_messages(parsed)
