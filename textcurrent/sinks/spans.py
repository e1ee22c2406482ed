"""A table that a stream goes on appending to while its small files are merged.

Each batch of the stream is a folder of its own. Compaction writes neighbouring batches into one
new folder, whose name says which batches it holds; from the moment it appears, it stands for
them. Readers choose folders by name from a single listing, so they see each row once, in its old
file or in its new one. Merged folders are left in place for readers that still use them.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textcurrent.sources import folders

TARGET_BYTES = 256 << 20     # size of a merged file, at most about


class Span(NamedTuple):
    """Batches ``first`` to ``last``, merged ``merges`` times."""

    first: int
    last: int
    merges: int

    def __str__(self) -> str:
        return "_".join(map(str, self))


class SpanTable:
    """Rows of one stream in folders of consecutive batches.

    One stream appends and one compaction runs at a time; both may run together.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def _folder(self, span: Span) -> str:
        return f"{self.path}/span={span}"

    def _spans(self) -> tuple[list[Span], list[Span]]:
        """Spans in use, in order of batches, and those that a merged one has replaced."""
        found = [Span(*map(int, name.removeprefix("span=").split("_")))
                 for name in folders.names(self.spark, self.path) if name.startswith("span=")]
        live, replaced = [], []
        for span in sorted(found, key=lambda s: (s.first, -s.last, -s.merges)):
            (replaced if live and span.last <= live[-1].last else live).append(span)
        return live, replaced

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add a batch; one that is tried again after a failure is added once."""
        if not any(span.first <= batch_id <= span.last for span in self._spans()[0]):
            folders.write_once(rows, self.path, f"span={Span(batch_id, batch_id, 0)}")

    def read(self) -> DataFrame:
        """All rows, as of now."""
        paths = [self._folder(span) for span in self._spans()[0]]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else (
            self.spark.createDataFrame([], self.schema))

    def replaced(self) -> list[str]:
        """Folders that no new reader uses; to be deleted once earlier readers have ended."""
        return [self._folder(span) for span in self._spans()[1]]

    def _due(self, target_bytes: int) -> list[tuple[list[Span], int]]:
        """Neighbouring spans to merge, and into how many files.

        Spans are put together up to the target size. What has hardly more files than it needs
        is left alone, so that a row is not written again with each compaction.
        """
        groups: list[tuple[list[Span], int, int]] = []
        for span in self._spans()[0]:
            sizes = folders.file_sizes(self.spark, self._folder(span), ".parquet")
            if groups and groups[-1][1] + sum(sizes) <= target_bytes:
                members, size, files = groups.pop()
                groups.append(([*members, span], size + sum(sizes), files + len(sizes)))
            else:
                groups.append(([span], sum(sizes), len(sizes)))
        needed = [(members, files, max(1, -(-size // target_bytes))) for members, size, files in groups]
        return [(members, parts) for members, files, parts in needed if files > 2 * parts - 1]

    def compact(self, target_bytes: int = TARGET_BYTES) -> int:
        """Merge small files into files of about ``target_bytes``; return how many folders that gave.

        One Spark job writes all of them, each file in a task of its own. If it fails, the table
        is as before; if it is stopped while the folders are put in place, some are merged.
        """
        due = self._due(target_bytes)
        if not due:
            return 0
        merged = [Span(m[0].first, m[-1].last, 1 + max(s.merges for s in m)) for m, _ in due]
        plan = self.spark.createDataFrame(
            [(str(span), str(new), parts) for new, (members, parts) in zip(merged, due) for span in members],
            "span string, merged string, parts int")
        rows = (self.spark.read.schema(f"{self.schema}, span string").option("basePath", self.path)
                .parquet(*(self._folder(span) for members, _ in due for span in members)))
        columns = [c for c in rows.columns if c != "span"]
        staged = f"{self.path}/_staged-{uuid.uuid4().hex}"
        (rows.select("*", F.col("_metadata.row_index").alias("_row")).join(F.broadcast(plan), "span")
         .repartition("merged", F.col("_row") % F.col("parts"))
         .select(*columns, F.col("merged").alias("span")).write.partitionBy("span").parquet(staged))
        written = set(folders.names(self.spark, staged))
        for span in merged:
            if f"span={span}" in written:  # batches without rows give no folder
                folders.move(self.spark, f"{staged}/span={span}", self._folder(span))
        return len(written & {f"span={span}" for span in merged})
