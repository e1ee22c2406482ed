"""Message topics. A topic is read either from Spark's Kafka source or from a topic
directory: Parquet files whose rows carry the Kafka message columns (topic, partition,
offset, key, value, timestamp, timestamp_type), as a retained log or an archive holds them.

Both transports give frames with the same columns, so every job downstream is the same.
For a directory, partition assignment and offset bounds become filters that Spark pushes
into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textcurrent import schemas
from textcurrent.sources import folders
from textcurrent.sources.tables import table_path


@dataclass
class TopicSource:
    """Where topics live: ``kind`` is "directory" (a Parquet path) or "kafka" (servers)."""
    location: str
    kind: str = "directory"
    options: dict[str, str] = field(default_factory=dict)

    @classmethod
    def log_table(cls, data_dir: str, table: str = "topic_log") -> "TopicSource":
        """The retained log kept as one table in a folder of tables."""
        return cls(location=table_path(data_dir, table))

    # ------------------------------------------------------------------ batch
    def read(self, spark: SparkSession, topic: str | list[str] | None = None,
             partitions: list[int] | None = None,
             start: dict[int, int] | None = None, end: dict[int, int] | None = None) -> DataFrame:
        """The retained messages of ``topic`` (all topics if None) as a table.

        ``start`` (inclusive) and ``end`` (exclusive) bound the offsets per partition.
        """
        if self.kind == "kafka":
            reader = spark.read.format("kafka").options(**self.kafka_options(topic, partitions))
            if start:
                reader = reader.option("startingOffsets", _offset_json(topic, start))
            if end:
                reader = reader.option("endingOffsets", _offset_json(topic, end))
            return reader.load().withColumnRenamed("timestampType", "timestamp_type")
        reader = spark.read.schema(schemas.TOPIC_MESSAGE).option("recursiveFileLookup", "true")
        df = reader.parquet(self.location)
        return _bounded(df, topic, partitions, start, end)

    # ------------------------------------------------------------------ stream
    def stream(self, spark: SparkSession, topic: str | list[str] | None = None,
               partitions: list[int] | None = None, starting: str = "earliest",
               max_files_per_trigger: int | None = None, checkpoint: str | None = None) -> DataFrame:
        """The messages of ``topic`` as a stream.

        ``starting`` is "earliest" (the retained history, then new messages) or "latest" (only
        messages written from now on). Kafka remembers where a query started; for a directory,
        the time is kept next to the query's ``checkpoint``, so a restart goes on from there and
        misses nothing that was written in between.
        """
        if self.kind == "kafka":
            opts = self.kafka_options(topic, partitions)
            opts["startingOffsets"] = starting
            return (spark.readStream.format("kafka").options(**opts).load()
                    .withColumnRenamed("timestampType", "timestamp_type"))
        reader = spark.readStream.schema(schemas.TOPIC_MESSAGE).option("recursiveFileLookup", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        if set(self.location) & set("*?[{"):
            df = reader.parquet(self.location)
        elif folders.is_file(spark, self.location):  # streams take a single file only as a pattern
            folder, _, name = self.location.rpartition("/")
            df = reader.parquet(f"{folder}/{{{name}}}")
        else:
            folders.make(spark, self.location)
            df = reader.parquet(self.location)
        if starting == "latest":
            df = df.where(F.col("_metadata.file_modification_time") > F.lit(_first_start(spark, checkpoint)))
        return _bounded(df, topic, partitions, None, None)

    # ------------------------------------------------------------------ publish
    def publish(self, messages: DataFrame, publisher: str, batch_id: int = 0,
                order: tuple[str, ...] = ()) -> None:
        """Append messages to their topics, once for each ``publisher`` and ``batch_id``.

        A stream names its checkpoint as the publisher, so a batch that is tried again after a
        failure is published once. Messages without an ``offset`` get positions after the topic's
        last one, in the given order within each partition; only one publisher at a time may
        leave positions to the topic. Further columns are kept. Kafka assigns positions itself
        and may get a batch twice.
        """
        if self.kind == "kafka":
            (messages.select("topic", "key", "value").write.format("kafka")
             .option("kafka.bootstrap.servers", self.location).options(**self.options).save())
            return
        spark = messages.sparkSession
        name = folders.batch_name(publisher, batch_id)
        known = dict(n.split(".") for n in folders.names(spark, self.location)
                     if n[0] not in "._" and n.count(".") == 1)
        if name in known:
            return
        end = max((int(n) for n in known.values() if n.isdigit()), default=0)
        if "offset" not in messages.columns:
            messages = (messages.repartitionByRange("partition", *order).sortWithinPartitions("partition", *order)
                        .withColumn("offset", F.monotonically_increasing_id() + end))
        staged = folders.stage(messages, self.location)
        last = spark.read.schema(schemas.TOPIC_MESSAGE).parquet(staged).agg(F.max("offset")).first()[0]
        folders.move(spark, staged, f"{self.location}/{name}.{end if last is None else max(end, last + 1)}")

    def kafka_options(self, topic: str | list[str] | None,
                      partitions: list[int] | None = None) -> dict[str, str]:
        """Options for Spark's Kafka connector: subscribe to topics or assign partitions.

        Expired offsets fail a query; pass ``failOnDataLoss`` as "false" to read on after them.
        """
        opts = {"kafka.bootstrap.servers": self.location,
                "kafkaConsumer.pollTimeoutMs": "120000", **self.options}
        topics = [topic] if isinstance(topic, str) else list(topic or [])
        if partitions is not None:
            import json
            opts["assign"] = json.dumps({t: partitions for t in topics})
        else:
            opts["subscribe"] = ",".join(topics)
        return opts


def _first_start(spark: SparkSession, checkpoint: str | None):
    """When the query of a checkpoint was first started; now, if this is the first time."""
    now = spark.range(1).select(F.current_timestamp().alias("started"))
    if checkpoint is None:
        return now.first()[0]
    folders.write_once(now, f"{checkpoint.rstrip('/')}-start", "first")
    return folders.read_all(spark, f"{checkpoint.rstrip('/')}-start").first()[0]


def _offset_json(topic, offsets: dict[int, int]) -> str:
    import json
    return json.dumps({topic: {str(p): o for p, o in offsets.items()}})


def _bounded(df: DataFrame, topic, partitions, start, end) -> DataFrame:
    if topic is not None:
        topics = [topic] if isinstance(topic, str) else list(topic)
        df = df.where(F.col("topic").isin(topics))
    if partitions is not None:
        df = df.where(F.col("partition").isin(partitions))
    for bounds, cmp in ((start, "ge"), (end, "lt")):
        if bounds:
            cond = None
            for p, o in bounds.items():
                c = (F.col("partition") == p) & (
                    F.col("offset") >= o if cmp == "ge" else F.col("offset") < o)
                cond = c if cond is None else cond | c
            other = ~F.col("partition").isin(list(bounds))
            df = df.where(cond | other)
    return df


def topic_log(spark: SparkSession, data_dir: str, topic: str | list[str] | None = None) -> DataFrame:
    """Batch read of the retained log table in ``data_dir``."""
    return TopicSource.log_table(data_dir).read(spark, topic)
