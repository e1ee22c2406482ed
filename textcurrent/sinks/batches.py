"""Idempotent per-batch writes for foreachBatch sinks.

foreachBatch is at-least-once: after a failure Spark replays the same batch id with the
same rows. Writing each batch into its own ``batch_id=N`` folder with dynamic partition
overwrite makes a replay replace its earlier attempt, so readers see each row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> None:
    out = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    (out.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", *(partition_by or []))
     .format(fmt).save(path))
