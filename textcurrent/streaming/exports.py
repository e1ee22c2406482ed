"""The whole pipeline as a service: CSV exports are taken as they arrive, published, relayed,
classified by the transformer and landed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.streaming import StreamingQuery

from textcurrent import schemas
from textcurrent.functions import payloads as P
from textcurrent.operators.transformer import TransformerModel, with_class
from textcurrent.plans import feed, landing, topics
from textcurrent.sources import folders
from textcurrent.sources.topics import TopicSource
from textcurrent.streaming.jobs import run_relay
from textcurrent.streaming.runner import run_stream

LANDED = "source_file string, line_no long, source_label string, tweet string, message string, sentiment int"


def export_lines(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """The lines of the CSV files in a folder, new files included, as a stream.

    A file must be complete when it appears. A batch takes whole files, at most ``max_files``.
    """
    folders.make(spark, folder)
    reader = spark.readStream.option("lineSep", "\n")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.text(folder).select(
        F.col("_metadata.file_name").alias("source_file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"))


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, from 1 in each file.

    Spark reads a large file in blocks, each by one task from its start to its end. Lines are
    counted per block, so no task needs to see a whole file, and only the counts are broadcast.
    """
    placed = lines.withColumn("place", F.monotonically_increasing_id())
    before = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (placed.groupBy("source_file", "block").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
              .select("source_file", "block", (F.coalesce(F.sum("lines").over(before), F.lit(0)) + 1 - F.col("first"))
                      .alias("shift")))
    return placed.join(F.broadcast(blocks), ["source_file", "block"]).select(
        "source_file", (F.col("place") + F.col("shift")).alias("line_no"), "line")


@dataclass
class ExportService:
    """Four streams, from a folder of CSV exports to a table of classified posts.

    ``root`` holds everything the service keeps: one checkpoint per stream, the ``quarantine`` of
    rejected records, the ``landed`` table and, unless ``broker`` names Kafka servers, the topics.
    A service that is stopped or fails goes on where it was when it is started again with the same
    root. In topic folders every record is then found once; Kafka may get a batch twice.
    """

    spark: SparkSession
    exports: str
    root: str
    model: TransformerModel
    broker: str | None = None

    def topic(self, name: str) -> TopicSource:
        return TopicSource(self.broker, "kafka") if self.broker else TopicSource(f"{self.root}/{name}")

    def publish(self, every: str | None = None, max_files: int | None = None) -> StreamingQuery:
        """Exports to the raw topic; records that are no good go to the quarantine."""
        checkpoint = f"{self.root}/publish-checkpoint"

        def publish(batch: DataFrame, batch_id: int) -> None:
            lines = numbered_lines(batch).persist()
            parsed = feed.parse_records(lines).persist()
            feed.publish_feed(parsed, self.topic(topics.RAW), f"{self.root}/quarantine", checkpoint, batch_id)
            parsed.unpersist()
            lines.unpersist()

        return run_stream(export_lines(self.spark, self.exports, max_files).writeStream.foreachBatch(publish),
                          checkpoint, every=every)

    def relay(self, every: str | None = None) -> StreamingQuery:
        """The raw topic to the tagged one."""
        return run_relay(self.topic(topics.RAW).stream(self.spark, topics.RAW), self.topic(topics.TAGGED),
                         f"{self.root}/relay-checkpoint", every=every)

    def classify(self, every: str | None = None) -> StreamingQuery:
        """The tagged topic to the scored one: the class that the transformer gives each tweet."""
        checkpoint = f"{self.root}/classify-checkpoint"

        def classify(batch: DataFrame, batch_id: int) -> None:
            rows = batch.drop("topic").withColumn("message", P.utf8_text(F.col("value")))
            body = P.parse_object(F.substring("message", len(schemas.TAG_PREFIX) + 1, 2_147_483_647))
            rows = P.computed_once(rows.where("message IS NOT NULL"), _obj=body)
            rows = rows.withColumn("tweet", P.field_value(F.col("_obj"), "tweet", "string")).drop("_obj", "value")
            scored = with_class(rows, self.model, "tweet")
            self.topic(topics.SCORED).publish(scored.select(
                F.lit(topics.SCORED).alias("topic"), "partition", "offset", "key",
                F.to_json(F.struct("message", "sentiment")).cast("binary").alias("value"), "timestamp",
                "timestamp_type"), checkpoint, batch_id)

        return run_stream(self.topic(topics.TAGGED).stream(self.spark, topics.TAGGED)
                          .writeStream.foreachBatch(classify), checkpoint, every=every)

    def land(self, every: str | None = None) -> StreamingQuery:
        """The scored topic to the landed table, each row with the file and line it comes from."""
        scored = landing.decode_scored(self.topic(topics.SCORED).stream(self.spark, topics.SCORED))
        rows = P.computed_once(scored.where(F.col("reason") == P.OK), _obj=P.parse_object(
            F.substring("message", len(schemas.TAG_PREFIX) + 1, 2_147_483_647)))
        rows = rows.select(
            F.from_json(F.col("key").cast("string"), "source_file string, line_no long").alias("origin"),
            P.field_value(F.col("_obj"), "sentiment", "string").alias("source_label"),
            P.field_value(F.col("_obj"), "tweet", "string").alias("tweet"), "message", "sentiment")
        return run_stream(rows.select("origin.*", "source_label", "tweet", "message", "sentiment")
                          .writeStream.format("parquet").outputMode("append"),
                          f"{self.root}/land-checkpoint", f"{self.root}/landed", every)

    def run(self, every: str | None = None, max_files: int | None = None) -> list[StreamingQuery]:
        """Process what is there and stop or, with an interval, start all streams and return them."""
        return [self.publish(every, max_files), self.relay(every), self.classify(every), self.land(every)]

    def landed(self) -> DataFrame:
        return self.spark.read.schema(LANDED).parquet(f"{self.root}/landed")

    def rejected(self) -> DataFrame:
        return folders.read_all(self.spark, f"{self.root}/quarantine")
