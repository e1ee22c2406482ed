"""Reports over the retained message log: partition profiles, offset gaps, late data,
throughput, redeliveries, relay completeness and relay latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from textcurrent import schemas
from textcurrent.functions import payloads
from textcurrent.operators import scan
from textcurrent.sources.topics import TopicSource, topic_log

RAW, TAGGED, SCORED, PEOPLE, PAIRS = ("raw_posts", "tagged_posts", "scored_posts",
                                      "people_feed", "pair_feed")
MICROS = 1_000_000


def _micros(ts) -> F.Column:
    return F.unix_micros(ts)


def topic_partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: count, offset and time range, and its share of the topic."""
    per = (topic_log(spark, data_dir)
           .groupBy("topic", "partition")
           .agg(F.count(F.lit(1)).alias("messages"), F.min("offset").alias("min_offset"),
                F.max("offset").alias("max_offset"), F.min("timestamp").alias("first_ts"),
                F.max("timestamp").alias("last_ts")))
    return per.withColumn("share", F.col("messages")
                          / F.sum("messages").over(Window.partitionBy("topic")))


def offset_gap_report(spark: SparkSession, data_dir: str,
                      chunk_size: int = scan.DEFAULT_CHUNK) -> DataFrame:
    """Offset ranges inside each partition that hold no retained message."""
    msgs = topic_log(spark, data_dir).select("topic", "partition", "offset").distinct()
    prev = scan.previous_value(msgs, ["topic", "partition"], "offset", "offset", "_prev",
                               chunk_size)
    return (prev.where(F.col("offset") - F.col("_prev") > 1)
            .select("topic", "partition", (F.col("_prev") + 1).alias("gap_start"),
                    (F.col("offset") - 1).alias("gap_end"),
                    (F.col("offset") - F.col("_prev") - 1).alias("missing")))


def late_message_report(spark: SparkSession, data_dir: str, allowed_minutes: float = 10.0,
                        chunk_size: int = scan.DEFAULT_CHUNK) -> DataFrame:
    """Messages more than the allowed lateness behind the newest time their partition had
    already shown at a smaller offset."""
    msgs = topic_log(spark, data_dir).select("topic", "partition", "offset", "timestamp")
    seen = scan.running_max_before(msgs, ["topic", "partition"], "offset", "timestamp",
                                   "seen", chunk_size)
    lateness = _micros(F.col("seen")) - _micros(F.col("timestamp"))
    return (seen.withColumn("lateness_us", lateness)
            .where(F.col("lateness_us") > int(allowed_minutes * 60 * MICROS))
            .select("topic", "partition", "offset", "timestamp", "seen", "lateness_us"))


def per_minute_counts(messages: DataFrame) -> DataFrame:
    """Messages and payload bytes per topic and UTC minute of message time."""
    return (messages.groupBy("topic", F.window("timestamp", "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("long").alias("payload_bytes"))
            .select("topic", F.col("w.start").alias("minute"), "messages", "payload_bytes"))


def messages_per_minute_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_minute_counts(topic_log(spark, data_dir))


def redelivery_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads delivered at least twice on a topic, compared as bytes."""
    msgs = topic_log(spark, data_dir).where(F.col("value").isNotNull())
    return (msgs.groupBy("topic", "value")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("partition").alias("partitions"),
                 F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
            .where(F.col("copies") >= 2)
            .select("topic", F.sha2("value", 256).alias("payload_sha256"), "copies",
                    "partitions", "first_ts", "last_ts"))


def relayed_payload(value: F.Column) -> F.Column:
    """The raw payload a tagged payload relays, or NULL if it lacks the prefix."""
    prefix = schemas.TAG_PREFIX.encode("utf-8")
    n = len(prefix)
    starts = F.substring(value, 1, n) == F.lit(bytearray(prefix))
    return F.when(starts, F.substring(value, n + 1, 2_147_483_647))


def relay_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages relayed 0, 1 or more times, and tagged messages with no raw source."""
    log = topic_log(spark, data_dir, [RAW, TAGGED]).where(F.col("value").isNotNull())
    raw = log.where(F.col("topic") == RAW).select("topic", "partition", "offset", "value")
    tagged = (log.where(F.col("topic") == TAGGED)
              .select("topic", "partition", "offset", relayed_payload(F.col("value")).alias("inner")))
    copies = (tagged.where(F.col("inner").isNotNull())
              .groupBy(F.col("inner").alias("value")).agg(F.count(F.lit(1)).alias("copies")))
    raw_rows = (raw.join(copies, "value", "left")
                .select("topic", "partition", "offset",
                        F.coalesce(F.col("copies"), F.lit(0)).cast("long").alias("copies")))
    raw_rows = raw_rows.withColumn(
        "status", F.when(F.col("copies") == 0, "missing")
        .when(F.col("copies") == 1, "once").otherwise("repeated"))
    raw_values = raw.select(F.col("value").alias("inner")).distinct()
    orphans = (tagged.join(raw_values, "inner", "left_anti")
               .select("topic", "partition", "offset", F.lit(0).cast("long").alias("copies"),
                       F.lit("orphan").alias("status")))
    return raw_rows.unionByName(orphans)


# Raw messages are replicated into the next buckets so that every tagged message finds all
# raw candidates within the time limit inside its own (payload, bucket) group.
LATENCY_LIMIT_DAYS = 2


def relay_latency_pairs(raw: DataFrame, tagged: DataFrame,
                        limit_days: int = LATENCY_LIMIT_DAYS) -> DataFrame:
    """As-of join: each tagged message to the latest raw message with the relayed payload
    at or before it and at most ``limit_days`` earlier.

    No pairs are materialised. Raw and tagged rows are unioned and ordered per (payload,
    day bucket); each tagged row takes the last raw row before it. Raw rows are copied into
    the ``limit_days`` following buckets so a bucket sees every candidate it needs, which
    also splits a payload repeated over many days into bounded groups.
    """
    day = F.floor(_micros(F.col("timestamp")) / F.lit(86_400 * MICROS)).cast("long")
    r = (raw.select(F.col("value").alias("payload"), "timestamp",
                    F.col("partition").alias("r_partition"), F.col("offset").alias("r_offset"))
         .withColumn("_bucket", F.explode(F.sequence(day, day + limit_days)))
         .select("payload", "_bucket", "timestamp", F.lit(0).alias("_side"),
                 "r_partition", "r_offset", F.lit(None).cast("int").alias("partition"),
                 F.lit(None).cast("long").alias("offset")))
    t = (tagged.select(relayed_payload(F.col("value")).alias("payload"), "timestamp",
                       "partition", "offset")
         .where(F.col("payload").isNotNull())
         .select("payload", day.alias("_bucket"), "timestamp", F.lit(1).alias("_side"),
                 F.lit(None).cast("int").alias("r_partition"),
                 F.lit(None).cast("long").alias("r_offset"), "partition", "offset"))
    both = r.unionByName(t)
    # Within equal times raw rows come first, the preferred one (smallest partition, then
    # offset) last, so "last raw row so far" is the latest, lowest-positioned candidate.
    w = (Window.partitionBy("payload", "_bucket")
         .orderBy("timestamp", "_side", F.desc("r_partition"), F.desc("r_offset"))
         .rowsBetween(Window.unboundedPreceding, 0))
    last_raw = F.last(F.when(F.col("_side") == 0, F.struct(
        F.col("timestamp").alias("ts"), F.col("r_partition").alias("p"),
        F.col("r_offset").alias("o"))), ignorenulls=True).over(w)
    matched = (both.withColumn("_raw", last_raw).where(F.col("_side") == 1)
               .where(F.col("_raw").isNotNull()))
    latency = _micros(F.col("timestamp")) - _micros(F.col("_raw.ts"))
    return (matched.where(latency <= limit_days * 86_400 * MICROS)
            .select("partition", "offset", F.col("_raw.p").alias("raw_partition"),
                    F.col("_raw.o").alias("raw_offset"), latency.alias("latency_us"),
                    "timestamp"))


def replay_topic_history(spark: SparkSession, data_dir: str, topic: str = SCORED,
                         start: dict[int, int] | None = None,
                         end: dict[int, int] | None = None) -> DataFrame:
    """A topic's retained history (optionally an offset range) as decoded text."""
    msgs = TopicSource.log_table(data_dir).read(spark, topic, start=start, end=end)
    return msgs.select("partition", "offset", "timestamp",
                       payloads.utf8_text(F.col("value")).alias("value_text"),
                       payloads.is_utf8(F.col("value")).alias("valid_utf8"))


def micro_batch_assignment(spark: SparkSession, data_dir: str, size: int = 32,
                           chunk_size: int = scan.DEFAULT_CHUNK) -> DataFrame:
    """Inference batches of at most ``size`` messages per partition, in offset order."""
    msgs = topic_log(spark, data_dir, TAGGED).select("partition", "offset")
    pos = scan.position_in_group(msgs, ["partition"], "offset", "_k", "_n", chunk_size)
    batch_no = F.floor(F.col("_k") / size).cast("long")
    last_no = F.floor((F.col("_n") - 1) / size).cast("long")
    batch_size = F.when(batch_no < last_no, F.lit(size)).otherwise(
        F.col("_n") - last_no * size).cast("int")
    return pos.select("partition", "offset", batch_no.alias("batch_no"),
                      batch_size.alias("batch_size"))
