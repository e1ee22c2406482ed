"""Exact deduplication of new batches against immutable snapshots of earlier ones."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textcurrent.llm import fuse_filter
from textcurrent.llm.staging import Stage
from textcurrent.sources.tables import read_table

BUCKET_KEYS = 16_384         # distinct texts that one filter covers, about
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """The text lower-cased from A to Z only; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def fingerprints(docs: DataFrame) -> DataFrame:
    """``(doc_id, digest)``: the SHA-256 of each whole normalised text."""
    return docs.select("doc_id", F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest"))


def copy_groups(prints: DataFrame) -> DataFrame:
    """One row per distinct text: its last document and how many have it."""
    return prints.groupBy("digest").agg(F.max("doc_id").alias("keep_id"),
                                        F.count("*").alias("group_size"))


def _keys(digests: pa.ChunkedArray) -> np.ndarray:
    """The first 64 bits of each digest."""
    raw = b"".join(digests.to_pylist())
    return np.frombuffer(raw, "<u8").reshape(len(digests), -1)[:, 0]


def _filter_of(bucket: pa.Table) -> pa.Table:
    blob = fuse_filter.build(_keys(bucket.column("digest")))
    return pa.table({"bucket": bucket.column("bucket")[:1], "filter": pa.array([blob], pa.binary())})


def _screened(incoming: pa.Table, filters: pa.Table) -> pa.Table:
    if not incoming.num_rows or not filters.num_rows:
        return incoming.slice(0, 0).select(["digest"])
    blob = filters.column("filter")[0].as_py()
    passed = fuse_filter.contains(blob, _keys(incoming.column("digest")))
    return incoming.filter(pa.array(passed)).select(["digest"])


@dataclass
class Snapshot:
    """An immutable batch: its distinct texts in buckets, and a filter for each bucket."""

    groups: DataFrame
    filters: DataFrame
    buckets: int

    @classmethod
    def of(cls, groups: DataFrame, stage: Stage) -> Snapshot:
        buckets = max(1, groups.count() // BUCKET_KEYS)
        placed = groups.select(cls.bucket(buckets), "digest")
        filters = placed.groupBy("bucket").applyInArrow(_filter_of, "bucket long, filter binary")
        return cls(groups, stage.keep(filters), buckets)

    @staticmethod
    def bucket(buckets: int) -> Column:
        return F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket")

    def screen(self, groups: DataFrame) -> DataFrame:
        """Digests of ``groups`` that the filters do not rule out."""
        incoming = groups.select(self.bucket(self.buckets), "digest")
        return (incoming.groupBy("bucket").cogroup(self.filters.groupBy("bucket"))
                .applyInArrow(_screened, "digest binary"))


def known_texts(groups: DataFrame, snapshot: Snapshot, docs: DataFrame) -> DataFrame:
    """Groups whose text is in the snapshot, byte for byte: ``(digest, old_id, old_size)``.

    The filters leave few strangers; what passes meets the exact buckets by its whole digest,
    and then one text of either side is compared.
    """
    pairs = (snapshot.screen(groups).join(groups.select("digest", "keep_id"), "digest")
             .join(snapshot.groups.select("digest", F.col("keep_id").alias("old_id"),
                                          F.col("group_size").alias("old_size")), "digest"))
    stage = Stage(docs.sparkSession, "known-texts")
    pairs = stage.keep(pairs)
    sides = pairs.select("digest", F.explode(F.array("keep_id", "old_id")).alias("doc_id"))
    # Both sides are dealt by document at every size, so the cost keeps in step with the texts.
    same = (docs.select("doc_id", normalised(F.col("text")).alias("whole"))
            .join(sides.hint("shuffle_hash"), "doc_id")
            .groupBy("digest").agg((F.min("whole") == F.max("whole")).alias("same")))
    return pairs.join(same.where("same"), "digest").select("digest", "old_id", "old_size")


def exact_copy_groups(snapshot_docs: DataFrame, new_docs: DataFrame) -> DataFrame:
    """Group equal texts of an earlier batch and a new one; the largest doc_id of each stays.

    Both take ``doc_id`` and ``text``. Returns one row for each of their rows: ``doc_id``,
    ``keep_id`` (the document that stays), ``group_size``, ``kept`` and ``text_sha256``. Texts
    are equal when identical after lower-casing A to Z; null counts as empty. Either batch may
    be empty.

    The snapshot's distinct digests get static filters. The new batch's own copies are grouped
    first, then only one digest of each group is screened. So a text that a third of all rows
    hold is one key, and only texts present in both batches are compared in full.
    """
    stage = Stage(new_docs.sparkSession, "exact-copies")
    old = stage.keep(fingerprints(snapshot_docs))
    new = stage.keep(fingerprints(new_docs))
    old_groups, new_groups = stage.keep(copy_groups(old)), stage.keep(copy_groups(new))
    snapshot = Snapshot.of(old_groups, stage)
    known = stage.keep(known_texts(new_groups, snapshot, snapshot_docs.select("doc_id", "text")
                                   .union(new_docs.select("doc_id", "text"))))

    joined = new_groups.join(known, "digest", "left").select(
        "digest", F.greatest("keep_id", "old_id").alias("keep_id"),
        (F.col("group_size") + F.coalesce("old_size", F.lit(0))).alias("group_size"),
        F.col("old_id").isNotNull().alias("known"))
    older = (old_groups.join(joined.where("known").drop("known"), "digest", "left_anti")
             .union(joined.where("known").drop("known")))
    return (old.join(older, "digest").union(new.join(joined.drop("known"), "digest"))
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents, the later half taken as the new batch."""
    return copies_by_halves(read_table(spark, data_dir, "documents"))


def copies_by_halves(docs: DataFrame) -> DataFrame:
    """Deduplicate one table as a snapshot, up to about the median doc_id, and a new batch."""
    middle = docs.approxQuantile("doc_id", [0.5], 0.05) or [0]
    later = F.coalesce(F.col("doc_id") > F.lit(int(middle[0])), F.lit(False))
    return exact_copy_groups(docs.where(~later), docs.where(later))
