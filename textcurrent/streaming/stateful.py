"""Streams that remember earlier messages: first deliveries, relay delays and windows that close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textcurrent.operators import scan
from textcurrent.plans import landing, topics
from textcurrent.sinks.batches import write_batch
from textcurrent.sources import folders
from textcurrent.sources.topics import TopicSource
from textcurrent.streaming.runner import RunPaths, read_batches, run_stream

LATE_BY = "12 hours"         # how much later than newer messages one may arrive and still be joined


# ----------------------------------------------------------------------------- first deliveries
def run_first_deliveries(source: DataFrame, out: str, checkpoint: str, every: str | None = None):
    """Write each payload's first delivery as it comes in, and no copies, however much later.

    The state holds the earliest position of every payload and when it was read. If an earlier
    delivery arrives after a later one, it is written too; ``read_first_deliveries`` prefers it.
    NULL payloads are no copies of each other.
    """
    null = F.col("value").isNull()
    rows = source.select("value", F.when(null, F.struct("partition", "offset")).alias("own"),
                         F.struct("timestamp", "partition", "offset").alias("at"), F.current_timestamp().alias("read"))
    firsts = rows.groupBy("value", "own").agg(F.min("at").alias("at"), F.min_by("read", "at").alias("first_read"),
                                              F.max("read").alias("last_read"))

    def keep(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where("first_read = last_read").select("value", "own", "at"), out, batch_id)

    return run_stream(firsts.writeStream.outputMode("update").foreachBatch(keep), checkpoint, every=every)


def read_first_deliveries(spark: SparkSession, out: str) -> DataFrame:
    return (read_batches(spark, out).groupBy("value", "own").agg(F.min("at").alias("at"))
            .select("at.partition", "at.offset", "value", "at.timestamp"))


def dedupe_redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first delivery (earliest time, then partition, then offset) of each tagged payload;
    NULL payloads all pass."""
    paths = RunPaths.fresh(spark, "dedupe_redelivered_messages")
    run_first_deliveries(TopicSource.log_table(data_dir).stream(spark, topics.TAGGED), paths.sink, paths.checkpoint)
    return read_first_deliveries(spark, paths.sink)


# ----------------------------------------------------------------------------- relay delay
def _latest_raw(pairs: DataFrame) -> DataFrame:
    """Of the raw messages that a tagged one may come from, the latest; then that with the
    smallest partition and offset."""
    order = F.struct("raw_time", -F.col("raw_partition"), -F.col("raw_offset"))
    return (pairs.groupBy("partition", "offset", "timestamp")
            .agg(F.max_by(F.struct("raw_time", "raw_partition", "raw_offset"), order).alias("raw"))
            .select("partition", "offset", "timestamp", "raw.*"))


def run_relay_latency(raw: DataFrame, tagged: DataFrame, out: str, checkpoint: str,
                      limit_days: int = topics.LATENCY_LIMIT_DAYS, every: str | None = None):
    """Join two streams: each tagged message with raw ones of its payload from the days before.

    Watermarks on both sides let Spark forget a message once nothing within the limit, or up to
    LATE_BY late, can match it any more.
    """
    source = (raw.where(F.col("value").isNotNull())
              .select(F.col("value").alias("payload"), F.col("timestamp").alias("raw_time"),
                      F.col("partition").alias("raw_partition"), F.col("offset").alias("raw_offset"))
              .withWatermark("raw_time", LATE_BY))
    relayed = (tagged.select(topics.relayed_payload(F.col("value")).alias("relayed"), "timestamp", "partition", "offset")
               .where(F.col("relayed").isNotNull()).withWatermark("timestamp", LATE_BY))
    pairs = relayed.join(source, F.expr(
        f"relayed = payload AND raw_time <= timestamp AND raw_time >= timestamp - INTERVAL {limit_days} DAYS"))

    def keep(batch: DataFrame, batch_id: int) -> None:
        write_batch(_latest_raw(batch), out, batch_id)

    return run_stream(pairs.drop("relayed", "payload").writeStream.foreachBatch(keep), checkpoint, every=every)


def read_relay_latency(spark: SparkSession, out: str) -> DataFrame:
    delay = F.unix_micros("timestamp") - F.unix_micros("raw_time")
    return _latest_raw(read_batches(spark, out)).select(
        "partition", "offset", "raw_partition", "raw_offset", delay.alias("latency_us"))


def relay_latency_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay delay of each tagged message that has a raw source within two days."""
    paths, log = RunPaths.fresh(spark, "relay_latency_join"), TopicSource.log_table(data_dir)
    run_relay_latency(log.stream(spark, topics.RAW), log.stream(spark, topics.TAGGED), paths.sink, paths.checkpoint)
    return read_relay_latency(spark, paths.sink)


# ----------------------------------------------------------------------------- closed windows
def run_watermarked_counts(messages: DataFrame, out: str, checkpoint: str, delay: str, every: str | None = None):
    """Count messages per hour; an hour that ended ``delay`` before the newest message is closed
    and forgotten, and messages that still arrive for it are dropped."""
    counts = (messages.withWatermark("timestamp", delay).groupBy(F.window("timestamp", "1 hour").alias("w"))
              .agg(F.count("*").alias("counted")))

    def keep(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    return run_stream(counts.writeStream.outputMode("update").foreachBatch(keep), checkpoint, every=every)


def watermark_late_drops(spark: SparkSession, data_dir: str, delay: str = "60 minutes",
                         deliveries: int = 8) -> DataFrame:
    """Per hour of landed scored messages: how many there are, and how many a watermarked stream
    drops if the log reaches it in ``deliveries`` equal parts, each partition in offset order."""
    paths = RunPaths.fresh(spark, "watermark_late_drops")
    landed = landing.landed_scored(topics.topic_log(spark, data_dir, topics.SCORED)).select(
        "partition", "offset", "timestamp")
    placed = scan.position_in_group(landed, ["partition"], "offset", "position", "n")
    placed.withColumn("delivery", F.expr(f"position * {deliveries} div n")).write.parquet(paths.at("log"))
    log, arrived = spark.read.parquet(paths.at("log")), paths.at("arrived")
    for delivery in range(deliveries):
        folders.write_once(log.where(F.col("delivery") == delivery).select("timestamp"), arrived, str(delivery))
        stream = spark.readStream.schema("timestamp timestamp").option("recursiveFileLookup", "true").parquet(arrived)
        run_watermarked_counts(stream, paths.sink, paths.checkpoint, delay)
    counted = read_batches(spark, paths.sink).groupBy("w").agg(F.max("counted").alias("counted"))
    total = log.groupBy(F.window("timestamp", "1 hour").alias("w")).agg(F.count("*").alias("messages"))
    return total.join(counted, "w", "left").select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages",
        (F.col("messages") - F.coalesce("counted", F.lit(0))).alias("dropped"))
