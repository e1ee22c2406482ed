"""A keyed table of row versions that any number of merges leave the same."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class VersionTable:
    """Distinct versions of records in a Parquet folder, told apart by ``identity`` columns.

    A merge appends only versions that the table lacks, so merging rows again, or in any order
    or split, gives the same table. What is current follows from the versions when it is read.
    One job may merge at a time.
    """

    def __init__(self, spark: SparkSession, path: str, identity: list[str]):
        self.spark, self.path, self.identity = spark, path, identity

    def merge(self, rows: DataFrame) -> None:
        """Add the versions in ``rows`` that are new; Spark commits them together."""
        new = rows.dropDuplicates(self.identity)
        known = self.read()
        if known is not None:
            new = new.join(known.select(self.identity), self.identity, "left_anti").select(rows.columns)
        new.write.mode("append").parquet(self.path)

    def read(self) -> DataFrame | None:
        """All versions, or None before the first merge."""
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
