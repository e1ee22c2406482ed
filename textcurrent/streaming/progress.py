"""A running stream's own log of what each batch reads and whether it was committed.

The log has the form of table ``batch_log``, so the reports on progress, lag and replays work on
live streams too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textcurrent.sinks.batches import write_batch
from textcurrent.sources import folders


def logged(step: Callable[[DataFrame, int], None], log: str) -> Callable[[DataFrame, int], None]:
    """``step`` for ``foreachBatch``, with the offsets of each batch logged before it runs.

    A batch that is tried again replaces its entry.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("topic", "partition").agg(
            F.min("offset").alias("start_offset"), (F.max("offset") + 1).alias("end_offset"),
            F.current_timestamp().alias("logged_at")), log, batch_id)
        step(batch, batch_id)
    return run


def read_log(spark: SparkSession, log: str, checkpoint: str, run_name: str) -> DataFrame:
    """The log of one stream as rows of ``batch_log``; its checkpoint tells what was committed."""
    done = [int(name) for name in folders.names(spark, f"{checkpoint}/commits") if name.isdigit()]
    # Spark keeps the records of the latest batches only; all before them were committed.
    committed = F.col("batch_id").isin(done) | (F.col("batch_id") < min(done)) if done else F.lit(False)
    return spark.read.parquet(log).select(
        F.lit(run_name).alias("run_name"), F.col("batch_id").cast("long"), "topic", "partition", "start_offset",
        "end_offset", committed.alias("committed"), "logged_at")
