"""The pipeline's streaming stages and stream reports, each run to completion.

Every job takes ``(spark, data_dir)``, reads the retained log ``topic_log`` of ``data_dir``
as a stream, writes its sink under a fresh run folder (with its own checkpoint) and returns
the sink read back as a table. ``run_*`` variants take explicit paths, so that a deployment can
keep one checkpoint per query and restart it, and ``every``: an interval such as "10 seconds" at
which the query looks for new input until it is stopped, instead of ending with the input.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from textcurrent import schemas
from textcurrent.functions import payloads as P
from textcurrent.functions import text
from textcurrent.operators.linear_model import LinearModel
from textcurrent.plans import landing, topics
from textcurrent.sinks.batches import write_batch
from textcurrent.sinks.spans import SpanTable
from textcurrent.sources import folders
from textcurrent.sources.topics import TopicSource
from textcurrent.streaming.progress import logged
from textcurrent.streaming.runner import RunPaths, read_batches, require_checkpoint, run_stream

TOPIC_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp", "timestamp_type"]
LANDED_ROWS = "partition int, offset long, message string, sentiment int"


def _log(data_dir: str) -> TopicSource:
    return TopicSource.log_table(data_dir)


def _as_messages(df: DataFrame, topic: str) -> DataFrame:
    """Shape rows as messages of ``topic`` (partition, offset and value come from ``df``)."""
    cols = df.columns
    return df.select(
        F.lit(topic).alias("topic"), F.col("partition").cast("int"), F.col("offset").cast("long"),
        (F.col("key") if "key" in cols else F.lit(None).cast("binary")).alias("key"),
        F.col("value").cast("binary").alias("value"),
        (F.col("timestamp") if "timestamp" in cols else F.current_timestamp()).alias("timestamp"),
        F.lit(0).alias("timestamp_type"))


# ----------------------------------------------------------------------------- relay
def tag_payload(value) -> F.Column:
    """'Processed: ' followed by the payload bytes (a NULL payload counts as empty)."""
    prefix = bytearray(schemas.TAG_PREFIX.encode("utf-8"))
    return F.concat(F.lit(prefix), F.coalesce(value, F.lit(bytearray())))


def run_relay(source: DataFrame, target: TopicSource, checkpoint: str, topic: str = topics.TAGGED,
              every: str | None = None, log: str | None = None):
    """Relay a raw stream to the tagged topic at ``target``: one message per message. With
    ``log``, note there what each batch reads (see ``progress``)."""
    def relay(batch: DataFrame, batch_id: int) -> None:
        target.publish(_as_messages(batch.withColumn("value", tag_payload(F.col("value"))), topic),
                       checkpoint, batch_id)

    step = logged(relay, log) if log else relay
    return run_stream(source.writeStream.foreachBatch(step), checkpoint, every=every)


def relay_tagged_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay every raw message to the tagged topic with the 'Processed: ' prefix."""
    paths = RunPaths.fresh(spark, "relay_tagged_topic")
    target = TopicSource(paths.sink)
    run_relay(_log(data_dir).stream(spark, topics.RAW), target, paths.checkpoint)
    return target.read(spark, topics.TAGGED).select("partition", "offset", "value")


# ----------------------------------------------------------------------------- classify
def run_classify(source: DataFrame, model: LinearModel, target: TopicSource, quarantine: str,
                 checkpoint: str, every: str | None = None):
    """Score each tagged message's whole text and publish {"message", "sentiment"} records to
    the scored topic at ``target``.

    Scoring needs a join and a per-message sum, so it runs on each micro-batch inside
    foreachBatch.
    """
    def score(batch: DataFrame, batch_id: int) -> None:
        decoded = batch.select("partition", "offset", "timestamp", "value",
                               P.utf8_text(F.col("value")).alias("message"))
        good = decoded.where(F.col("message").isNotNull())
        scored = landing.classify_messages(good.select("partition", "offset", "message"), model)
        scored = scored.withColumn("value", F.to_json(F.struct("message", "sentiment")))
        target.publish(_as_messages(scored, topics.SCORED), checkpoint, batch_id)
        bad = decoded.where(F.col("message").isNull()).select(
            "partition", "offset", "value",
            F.when(F.col("value").isNull(), P.NULL_PAYLOAD).otherwise(P.INVALID_UTF8).alias("reason"))
        write_batch(bad, quarantine, batch_id)

    return run_stream(source.writeStream.foreachBatch(score), checkpoint, every=every)


def classify_tagged_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously classify every decodable tagged message with the linear model."""
    paths = RunPaths.fresh(spark, "classify_tagged_stream")
    model = LinearModel.from_tables(spark, data_dir)
    scored = TopicSource(paths.sink)
    run_classify(_log(data_dir).stream(spark, topics.TAGGED), model, scored,
                 paths.quarantine, paths.checkpoint)
    value = F.col("value").cast("string")
    return (scored.read(spark, topics.SCORED)
            .select("partition", "offset", value.alias("value"),
                    F.from_json(value, "message STRING, sentiment INT").alias("record"))
            .select("partition", "offset", "record.message", "record.sentiment", "value"))


# ----------------------------------------------------------------------------- landing
def run_land_scored(source: DataFrame, out: str, checkpoint: str, every: str | None = None):
    """Land scored messages through Spark's Parquet file sink (exactly once via its log).

    Landed rows and rejects go to one sink partitioned by ``table``: ``landed`` rows carry
    message and sentiment, ``quarantine`` rows keep the payload and the reason.
    """
    decoded = landing.decode_scored(source).withColumn(
        "table", F.when(F.col("reason") == P.OK, landing.LANDED).otherwise(landing.QUARANTINE))
    rows = decoded.select(
        "partition", "offset", "timestamp",
        F.when(F.col("table") == landing.LANDED, F.col("message")).alias("message"),
        F.when(F.col("table") == landing.LANDED, F.col("sentiment")).alias("sentiment"),
        F.when(F.col("table") == landing.QUARANTINE, F.col("value")).alias("payload"),
        "reason", "table")
    return run_stream(rows.writeStream.format("parquet").outputMode("append")
                      .partitionBy("table"), checkpoint, out, every)


def read_landed(spark: SparkSession, out: str, table: str = landing.LANDED) -> DataFrame:
    """Rows of one table of a landing sink; reading the sink root honours its commit log."""
    return spark.read.parquet(out).where(F.col("table") == table)


def land_scored_run(spark: SparkSession, data_dir: str) -> RunPaths:
    paths = RunPaths.fresh(spark, "land_scored_topic")
    run_land_scored(_log(data_dir).stream(spark, topics.SCORED), paths.sink, paths.checkpoint)
    return paths


def land_scored_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the scored topic as typed (message, sentiment) rows; rejects are quarantined."""
    paths = land_scored_run(spark, data_dir)
    return read_landed(spark, paths.sink).select("partition", "offset", "message", "sentiment")


def run_land_people(source: DataFrame, out: str, quarantine: str, checkpoint: str, every: str | None = None):
    def land(batch: DataFrame, batch_id: int) -> None:
        rows = landing.decode_people(batch).persist()
        write_batch(rows.select("partition", "offset", "name", "age", "flagged"), out, batch_id)
        write_batch(rows.where("flagged").select("partition", "offset", "value", "reason"),
                    quarantine, batch_id)
        rows.unpersist()

    return run_stream(source.writeStream.foreachBatch(land), checkpoint, every=every)


def land_people_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the person topic as typed (name, age) rows, flagging payloads that do not fit."""
    paths = RunPaths.fresh(spark, "land_people_topic")
    run_land_people(_log(data_dir).stream(spark, topics.PEOPLE), paths.sink, paths.quarantine,
                    paths.checkpoint)
    return read_batches(spark, paths.sink).select("partition", "offset", "name", "age", "flagged")


def console_preview_people(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Print each micro-batch's parsed person rows to the console; return what was parsed."""
    paths = RunPaths.fresh(spark, "console_preview_people")
    parsed = landing.decode_people(_log(data_dir).stream(spark, topics.PEOPLE)).select(
        "partition", "offset", "name", "age")
    run_stream(parsed.writeStream.format("console").option("numRows", rows)
                  .option("truncate", "false").outputMode("append"), paths.checkpoint)
    return landing.decode_people(_log(data_dir).read(spark, topics.PEOPLE)).select(
        "partition", "offset", "name", "age")


# CSV options that keep every space and tell an empty string ("") from a NULL (nothing). The
# reader takes unquoted nothing for its null value, which therefore must be a text that no value
# has; here, code points that are no characters. A given line separator keeps others as they are.
CSV_READ_OPTIONS = {"header": "false", "quote": '"', "escape": '"', "emptyValue": "",
                    "nullValue": "\uffff\ufffe\uffff", "lineSep": "\n",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                    "mode": "PERMISSIVE", "multiLine": "true"}
PAIR_CSV_SCHEMA = "partition INT, offset BIGINT, field1 STRING, field2 STRING"


def run_land_pairs_csv(source: DataFrame, out: str, checkpoint: str | None, every: str | None = None):
    """Land the two-field topic as headerless, fully quoted CSV; refuses to start without a
    checkpoint."""
    require_checkpoint(checkpoint)
    rows = landing.decode_pairs(source)
    lines = rows.select(csv_line(*rows.columns).alias("value"))
    return run_stream(lines.writeStream.format("text").outputMode("append"), checkpoint, out, every)


def csv_line(*columns: str) -> F.Column:
    """One CSV record: every value quoted, and nothing at all for a NULL.

    Spark's CSV writer quotes either both or neither of NULL and the empty string.
    """
    quoted = [F.concat(F.lit('"'), F.replace(F.col(c).cast("string"), F.lit('"'), F.lit('""')),
                       F.lit('"')) for c in columns]
    return F.concat_ws(",", *[F.coalesce(q, F.lit("")) for q in quoted])


def read_pairs_csv(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read.schema(PAIR_CSV_SCHEMA)
    for k, v in CSV_READ_OPTIONS.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def land_pair_topic_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the pair topic as CSV and read it back with the same quoting rules."""
    paths = RunPaths.fresh(spark, "land_pair_topic_csv")
    run_land_pairs_csv(_log(data_dir).stream(spark, topics.PAIRS), paths.sink, paths.checkpoint)
    return read_pairs_csv(spark, paths.sink)


# ----------------------------------------------------------------------------- topics
def archive_topic_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every message of every topic, undecoded, partitioned by topic and UTC day."""
    paths = RunPaths.fresh(spark, "archive_topic_to_parquet")
    msgs = _log(data_dir).stream(spark).withColumn("day", F.to_date("timestamp"))
    run_stream(msgs.writeStream.format("parquet").outputMode("append")
                  .partitionBy("topic", "day"), paths.checkpoint, paths.sink)
    return spark.read.parquet(paths.sink).select(*TOPIC_COLUMNS, "day")


def subscribe_topic_stream(spark: SparkSession, data_dir: str, topic: str = topics.RAW,
                           starting: str = "earliest") -> DataFrame:
    """Stream every partition of a topic from the earliest or the latest position."""
    paths = RunPaths.fresh(spark, "subscribe_topic_stream")
    stream = _log(data_dir).stream(spark, topic, starting=starting, checkpoint=paths.checkpoint)
    run_stream(stream.select(*TOPIC_COLUMNS).writeStream.format("parquet")
                  .outputMode("append"), paths.checkpoint, paths.sink)
    return spark.read.schema(schemas.TOPIC_MESSAGE).parquet(paths.sink).select(*TOPIC_COLUMNS)


def read_single_partition(spark: SparkSession, data_dir: str, topic: str = topics.RAW,
                          partition: int = 0) -> DataFrame:
    """Stream one partition of a topic from its oldest retained offset."""
    paths = RunPaths.fresh(spark, "read_single_partition")
    stream = _log(data_dir).stream(spark, topic, partitions=[partition])
    run_stream(stream.select(*TOPIC_COLUMNS).writeStream.format("parquet")
                  .outputMode("append"), paths.checkpoint, paths.sink)
    return (spark.read.schema(schemas.TOPIC_MESSAGE).parquet(paths.sink)
            .select("partition", "offset", "key", "value", "timestamp"))


def target_partition(key, source_partition, partitions: int):
    """Keyed messages go to pmod(hash(key)); unkeyed ones keep their source partition."""
    return F.when(key.isNotNull(), F.pmod(F.xxhash64(key), F.lit(partitions))).otherwise(
        F.pmod(source_partition, F.lit(partitions))).cast("int")


def run_copy(source: DataFrame, target: TopicSource, topic: str, checkpoint: str, partitions: int = 4,
             every: str | None = None):
    """Publish every message of a stream to ``topic``, unchanged. In a directory, each message
    also names its source's partition and offset."""
    def copy(batch: DataFrame, batch_id: int) -> None:
        renamed = batch.withColumnsRenamed({"partition": "source_partition", "offset": "source_offset"})
        target.publish(renamed.select(
            F.lit(topic).alias("topic"),
            target_partition(F.col("key"), F.col("source_partition"), partitions).alias("partition"),
            "key", "value", "timestamp", "timestamp_type", "source_partition", "source_offset"),
            checkpoint, batch_id, ("source_partition", "source_offset"))

    return run_stream(source.writeStream.foreachBatch(copy), checkpoint, every=every)


def copy_topic(spark: SparkSession, data_dir: str, source: str = topics.SCORED,
               target: str = "scored_posts_copy", partitions: int = 4) -> DataFrame:
    """Publish every message of one topic to another, unchanged, exactly once."""
    paths = RunPaths.fresh(spark, "copy_topic")
    run_copy(_log(data_dir).stream(spark, source), TopicSource(paths.sink), target, paths.checkpoint, partitions)
    return folders.read_all(spark, paths.sink).select(
        "source_partition", "source_offset", "key", "value", F.col("partition").alias("target_partition"))


# ----------------------------------------------------------------------------- windows
def run_counts(stream: DataFrame, group_cols: list, aggs: list, out: str, checkpoint: str,
               every: str | None = None):
    """Run a streaming aggregate whose state the checkpoint keeps; each batch writes the groups
    that it changed to a folder of its own."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    return run_stream(stream.groupBy(*group_cols).agg(*aggs).writeStream.outputMode("update")
                      .foreachBatch(upsert), checkpoint, every=every)


def latest_counts(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The groups of ``run_counts`` as they are now: of each, what the latest batch wrote."""
    found = read_batches(spark, out)
    values = [c for c in found.columns if c not in (*keys, "batch_id")]
    return (found.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("last"))
            .select(*keys, "last.*"))


def _windowed_counts(spark: SparkSession, stream: DataFrame, job: str, group_cols,
                     keys: list[str], aggs) -> DataFrame:
    paths = RunPaths.fresh(spark, job)
    run_counts(stream, group_cols, aggs, paths.sink, paths.checkpoint)
    return latest_counts(spark, paths.sink, keys)


def _landed_scored_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.landed_scored(_log(data_dir).stream(spark, topics.SCORED))


def run_class_counts(messages: DataFrame, out: str, checkpoint: str, every: str | None = None):
    """Count the scored messages that land per class and hour, late ones in their own hour."""
    return run_counts(landing.landed_scored(messages), [F.window("timestamp", "1 hour").alias("w"), "sentiment"],
                      [F.count("*").alias("messages")], out, checkpoint, every)


def read_class_counts(spark: SparkSession, out: str) -> DataFrame:
    return latest_counts(spark, out, ["w", "sentiment"]).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sentiment", "messages")


def class_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed scored messages per class in hourly event-time windows (late ones count)."""
    paths = RunPaths.fresh(spark, "class_counts_hourly")
    run_class_counts(_log(data_dir).stream(spark, topics.SCORED), paths.sink, paths.checkpoint)
    return read_class_counts(spark, paths.sink)


def emotion_surge_alerts(spark: SparkSession, data_dir: str, factor: float = 3,
                         min_messages: int = 3) -> DataFrame:
    """Hours in which a class gets over ``factor`` times its hourly mean of the day before.

    ``run_class_counts`` keeps the count of each class and hour as checkpointed state, also while
    it keeps running; alerts follow from the counts at any time, so late messages and restarts
    don't change them. The first 24 hours give none, for want of a day to compare with.
    """
    return surges(class_counts_hourly(spark, data_dir), factor, min_messages)


def surges(hourly: DataFrame, factor: float, min_messages: int) -> DataFrame:
    """Alerts from counts per class and hour (``window_start``, ``sentiment``, ``messages``)."""
    hour = F.unix_timestamp("window_start")
    day = Window.partitionBy("sentiment").orderBy(hour).rangeBetween(-24 * 3600, -1)
    first = hourly.agg(F.min("window_start").alias("first"))
    return (hourly.withColumn("previous_day", F.coalesce(F.sum("messages").over(day), F.lit(0)))
            .join(F.broadcast(first), F.col("window_start") >= F.col("first") + F.expr("INTERVAL 24 HOURS"))
            .where((F.col("messages") >= min_messages)
                   & (24 * F.col("messages") > factor * F.col("previous_day")))
            .select(F.col("window_start").alias("hour"), "sentiment", "messages", "previous_day"))


def class_trend_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each class's share of landed scored messages in 6-hour windows sliding by 1 hour."""
    out = _windowed_counts(spark, _landed_scored_stream(spark, data_dir), "class_trend_sliding",
                           [F.window("timestamp", "6 hours", "1 hour").alias("w"), "sentiment"],
                           ["w", "sentiment"], [F.count(F.lit(1)).alias("messages")])
    total = F.sum("messages").over(Window.partitionBy("w"))
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "sentiment", "messages", (F.col("messages") / total).alias("share"))


def messages_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and payload bytes per topic per UTC minute of message time."""
    out = _windowed_counts(
        spark, _log(data_dir).stream(spark), "messages_per_minute",
        ["topic", F.window("timestamp", "1 minute").alias("w")], ["topic", "w"],
        [F.count(F.lit(1)).alias("messages"),
         F.sum(F.coalesce(F.length("value"), F.lit(0))).cast("long").alias("payload_bytes")])
    return out.select("topic", F.col("w.start").alias("minute"), "messages", "payload_bytes")


# ----------------------------------------------------------------------------- quarantine
def run_quarantine(source: DataFrame, out: str, checkpoint: str, every: str | None = None):
    """Land good messages as typed rows and keep rejects with payload and reason.

    Both come from the same batch and are committed together by the sink's log, so a batch that
    is tried again repeats neither.
    """
    routed = landing.quarantine_split(source)
    rows = routed.select(*TOPIC_COLUMNS[:3], "timestamp", "reason", "record",
                         F.when(F.col("route") == landing.QUARANTINE, F.col("value")).alias("payload"), "route")
    return run_stream(rows.writeStream.format("parquet").outputMode("append").partitionBy("route"),
                      checkpoint, out, every)


def read_records(spark: SparkSession, out: str, topic: str) -> DataFrame:
    """The typed rows of one topic that ``run_quarantine`` has landed."""
    rows = spark.read.parquet(out).where((F.col("route") == landing.LANDED) & (F.col("topic") == topic))
    return rows.select("partition", "offset", "timestamp",
                       *(F.col("record")[landing.typed_name(n, k)].alias(n) for n, k in landing.TOPIC_RULES[topic][0]))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every good message, quarantine the others, and name the reason of each."""
    paths = RunPaths.fresh(spark, "quarantine_bad_messages")
    run_quarantine(_log(data_dir).stream(spark), paths.sink, paths.checkpoint)
    return spark.read.parquet(paths.sink).select("topic", "partition", "offset", "reason")


# ----------------------------------------------------------------------------- maintenance
def audit_landed_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the scored topic, then count the landed table's files, rows and NULLs."""
    return audit_table(spark, land_scored_run(spark, data_dir).sink, F.col("table") == landing.LANDED,
                       ["partition", "offset", "message", "sentiment"])


def audit_table(spark: SparkSession, path: str, part: F.Column, columns: list[str]) -> DataFrame:
    """One row per column of the folders that ``part`` selects: rows, NULLs in that column, and
    the number of data files.

    Tasks take the counts from the files' footers and read no data. Reading a sink's root goes
    through its commit log, so files of aborted or uncommitted batches are never counted.
    """
    session = spark.newSession()  # only Spark's newer Parquet reader can answer from footers
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    table = session.read.parquet(path).where(part)
    stats = table.agg(F.count("*").alias("row_count"), *(F.count(c).alias(f"_{c}") for c in columns))
    pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), (F.col("row_count") - F.col(f"_{c}")).alias("null_count"))
                      for c in columns))
    files = len(spark.read.parquet(path).where(part).inputFiles())
    return stats.select(F.inline(pairs), "row_count", F.lit(files).cast("long").alias("file_count")).select(
        "column_name", "row_count", "null_count", "file_count")


def run_land_spans(source: DataFrame, table: SpanTable, checkpoint: str, every: str | None = None):
    """Land scored messages in a table that can be compacted while the stream goes on."""
    def land(batch: DataFrame, batch_id: int) -> None:
        table.append(landing.landed_scored(batch).select("partition", "offset", "message", "sentiment"), batch_id)

    return run_stream(source.writeStream.foreachBatch(land), checkpoint, every=every)


def landed_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the scored topic in small files, then merge them in place.

    Readers see the old files or the new ones, and the stream can go on with its next batch.
    """
    paths = RunPaths.fresh(spark, "landed_table_compaction")
    table = SpanTable(spark, paths.sink, LANDED_ROWS)
    run_land_spans(_log(data_dir).stream(spark, topics.SCORED).repartition(8), table, paths.checkpoint)
    table.compact()
    return table.read()


# ----------------------------------------------------------------------------- end to end
def publish_posts(spark: SparkSession, data_dir: str, target: TopicSource, partitions: int = 4):
    """Publish each distinct export record to the raw topic.

    The message key carries the record's identity (file, record number and trimmed id), so
    every later stage keeps it; the value is {"sentiment": label, "tweet": body}.
    """
    from textcurrent.operators.rows import distinct_posts, trimmed_id
    from textcurrent.plans.posts import posts
    rows = distinct_posts(posts(spark, data_dir), trimmed_id("post_id").alias("post_id"),
                          "label", "body")
    key = F.to_json(F.struct("source_file", "line_no", "post_id"),
                    {"ignoreNullFields": "false"}).cast("binary")
    value = F.to_json(F.struct(F.col("label").alias("sentiment"),
                               F.coalesce(F.col("body"), F.lit("")).alias("tweet")),
                      {"ignoreNullFields": "false"}).cast("binary")
    target.publish(rows.select(
        F.lit(topics.RAW).alias("topic"), F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int").alias("partition"),
        key.alias("key"), value.alias("value"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestamp_type"), "source_file", "line_no"), "posts", order=("source_file", "line_no"))


def run_classify_tweets(source: DataFrame, model: LinearModel, out: str, checkpoint: str):
    """Classify the tweet inside each tagged message and land it with its identity."""
    key_schema = "source_file STRING, line_no BIGINT, post_id STRING"

    def land(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            F.from_json(P.utf8_text(F.col("key")), key_schema).alias("k"),
            P.utf8_text(F.col("value")).alias("message"))
        rows = P.computed_once(rows, _obj=P.parse_object(
            F.substring("message", len(schemas.TAG_PREFIX) + 1, 2_147_483_647)))
        rows = rows.select("k.*", "message",
                           P.field_value(F.col("_obj"), "sentiment", "string").alias("source_label"),
                           F.coalesce(P.field_value(F.col("_obj"), "tweet", "string"),
                                      F.lit("")).alias("tweet"))
        scored = model.score_frame(rows, ["source_file", "line_no"], text.word_tokens("tweet"),
                                   ["post_id", "source_label", "message"], read_once=True)
        write_batch(scored.withColumn("sentiment", model.argmax(F.col("scores"))).drop("scores"), out, batch_id)

    return run_stream(source.writeStream.foreachBatch(land), checkpoint)


def classify_posts_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry export records through the raw and tagged topics and classification into a
    landed table, each stage a checkpointed stream, keeping record identity and label."""
    paths = RunPaths.fresh(spark, "classify_posts_end_to_end")
    model = LinearModel.from_tables(spark, data_dir)
    raw, tagged = TopicSource(paths.at("raw_topic")), TopicSource(paths.at("tagged_topic"))
    publish_posts(spark, data_dir, raw)
    run_relay(raw.stream(spark, topics.RAW), tagged, paths.at("relay_checkpoint"))
    run_classify_tweets(tagged.stream(spark, topics.TAGGED), model, paths.sink, paths.checkpoint)
    return read_batches(spark, paths.sink).select(
        "source_file", "line_no", "post_id", "source_label", "message", "sentiment")
