"""Starting, finishing and reading back streaming queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from textcurrent.session import run_folder


@dataclass
class RunPaths:
    """The folders of one run of a streaming job: its sink(s) and its checkpoint."""
    root: str

    @property
    def sink(self) -> str:
        return f"{self.root}/sink"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def at(self, name: str) -> str:
        return f"{self.root}/{name}"

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "RunPaths":
        return cls(run_folder(spark, job))


def require_checkpoint(checkpoint: str | None) -> str:
    """Streaming sinks here never start without a checkpoint."""
    if not checkpoint:
        raise ValueError("a checkpoint location is required to start this stream")
    return checkpoint


def run_stream(writer: DataStreamWriter, checkpoint: str, path: str | None = None,
               every: str | None = None) -> StreamingQuery:
    """Start ``writer`` with a checkpoint; a restart resumes after the last committed batch.

    Without ``every``, process everything available, then stop and return. With an interval such
    as "10 seconds", return the running query, which looks for new input that often until it is
    stopped. How much one batch takes is limited by the source.
    """
    w = writer.option("checkpointLocation", require_checkpoint(checkpoint))
    w = w.trigger(processingTime=every) if every else w.trigger(availableNow=True)
    q = w.start(path) if path else w.start()
    if not every:
        q.awaitTermination()
    return q


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a table written one folder per batch id (``batch_id=N``)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
