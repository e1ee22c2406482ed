"""Intermediate results as Parquet tables in the folder that all executors share.

Reading a written table back cuts the lineage, so a lost executor costs its running tasks
only, and a step that several later ones use is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textcurrent.session import run_folder


class Stage:
    """One run's own folder of intermediate tables."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder, self.count = spark, run_folder(spark, job), 0

    def keep(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the next table and return it as read back."""
        self.count += 1
        path = f"{self.folder}/{self.count}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)
