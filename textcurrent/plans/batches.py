"""Reports over the stream runs' offset and commit log ``batch_log`` together with the
retained messages: progress, lag, resume points, uncommitted batches and coverage gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from textcurrent.operators.ranges import messages_in_ranges
from textcurrent.sources.tables import read_table
from textcurrent.sources.topics import topic_log

PART = ["topic", "partition"]


def batch_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct log entries (repeated identical entries count once)."""
    return (read_table(spark, data_dir, "batch_log")
            .dropDuplicates(["run_name", "batch_id", "partition", "logged_at"]))


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_log(spark, data_dir).select("topic", "partition", "offset")


def committed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, topic and partition in the log: the largest committed end offset (or NULL)."""
    return (batch_entries(spark, data_dir).groupBy("run_name", *PART)
            .agg(F.max(F.when(F.col("committed"), F.col("end_offset"))).alias("committed_offset")))


def resume_from_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages each run must still process when restarted from its committed offsets."""
    points = committed_points(spark, data_dir)
    return (_messages(spark, data_dir).join(points, PART)
            .where(F.col("committed_offset").isNull()
                   | (F.col("offset") >= F.col("committed_offset")))
            .select("run_name", "topic", "partition", "offset"))


def consumer_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each run's committed position is behind the end of each partition it reads."""
    points = committed_points(spark, data_dir)
    msgs = _messages(spark, data_dir)
    ends = msgs.groupBy(*PART).agg((F.max("offset") + 1).alias("log_end"))
    behind = (msgs.join(points, PART)
              .where(F.col("committed_offset").isNull()
                     | (F.col("offset") >= F.col("committed_offset")))
              .groupBy("run_name", *PART).agg(F.count(F.lit(1)).alias("lag")))
    return (points.join(ends, PART, "left").join(behind, ["run_name", *PART], "left")
            .select("run_name", "topic", "partition", "committed_offset", "log_end",
                    F.coalesce(F.col("lag"), F.lit(0)).cast("long").alias("lag_messages")))


def _latest_entry(entries: DataFrame) -> DataFrame:
    latest = F.max(F.struct("logged_at", "topic", "start_offset", "end_offset"))
    return (entries.groupBy("run_name", "batch_id", "partition").agg(latest.alias("e"))
            .select("run_name", "batch_id", "partition", "e.topic",
                    F.col("e.start_offset").alias("start_offset"),
                    F.col("e.end_offset").alias("end_offset")))


def batch_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per committed (run, batch, partition): messages read and the offsets reached."""
    committed = batch_entries(spark, data_dir).where(F.col("committed"))
    batches = (_latest_entry(committed).withColumnRenamed("start_offset", "start")
               .withColumnRenamed("end_offset", "end"))
    counts = messages_in_ranges(_messages(spark, data_dir), batches, PART)
    return (counts.select("run_name", "batch_id", "partition", "rows", "min_offset", "max_offset"))


def uncommitted_batch_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned batches that never committed and the messages a restart replays for them."""
    entries = batch_entries(spark, data_dir)
    flags = (entries.groupBy("run_name", "batch_id", "partition")
             .agg(F.max(F.col("committed").cast("int")).alias("any_committed")))
    pending = (entries.join(flags.where(F.col("any_committed") == 0),
                            ["run_name", "batch_id", "partition"], "left_semi"))
    batches = (_latest_entry(pending).withColumn("start", F.col("start_offset"))
               .withColumn("end", F.col("end_offset")))
    msgs = _messages(spark, data_dir)
    counts = messages_in_ranges(msgs, batches, PART)
    ends = msgs.groupBy(*PART).agg((F.max("offset") + 1).alias("log_end"))
    return (counts.join(ends, PART, "left")
            .select("run_name", "batch_id", "partition", "start_offset", "end_offset",
                    F.col("rows").alias("replay_messages"),
                    F.coalesce(F.col("end_offset") > F.col("log_end"), F.lit(True))
                    .alias("past_log_end")))


def committed_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps and overlaps between neighbouring committed ranges of each run and partition."""
    ranges = (batch_entries(spark, data_dir).where(F.col("committed"))
              .select("run_name", *PART, "start_offset", "end_offset").distinct())
    w = Window.partitionBy("run_name", *PART).orderBy("start_offset", "end_offset")
    pairs = (ranges.withColumn("a_end", F.lag("end_offset").over(w))
             .where(F.col("a_end").isNotNull()))
    gap = (pairs.where(F.col("start_offset") > F.col("a_end"))
           .select("run_name", *PART, F.lit("gap").alias("kind"),
                   F.col("a_end").alias("start"), F.col("start_offset").alias("end")))
    overlap = (pairs.where(F.col("start_offset") < F.col("a_end"))
               .select("run_name", *PART, F.lit("overlap").alias("kind"),
                       F.col("start_offset").alias("start"),
                       F.least(F.col("a_end"), F.col("end_offset")).alias("end")))
    found = gap.unionByName(overlap)
    counts = messages_in_ranges(_messages(spark, data_dir), found, PART)
    return (counts.select("run_name", "topic", "partition", "kind",
                    F.col("start").alias("range_start"), F.col("end").alias("range_end"),
                    F.col("rows").alias("messages")))
