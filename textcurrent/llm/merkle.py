"""A manifest of a dataset as a tree of hashes, and checks of single records against it.

Every record is a leaf; every node is the SHA-256 of its children's digests. A parent keeps a copy
of its hash state before each child slot. To check another version of a record, folding resumes
the state before the record's slot, adds the other digest and the right siblings, and goes on
with the parent in the same way; left siblings are never hashed again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textcurrent.llm.staging import Stage
from textcurrent.sources.tables import read_table

NODES = "tree string, index long, n long, digest string"
PATHS = "tree string, index long, subroot string, path array<struct<before:string,after:string>>"
PROOFS = ("doc_id long, leaf string, subroot string, root string, proof_sha256 string, "
          "folded_root string, verified boolean")


def record_digest(*fields: Column) -> Column:
    """Digest of a record: each field as its length in bytes, a colon and its text, null as -."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _numbered(leaves: DataFrame, order: list[str], stage: Stage) -> DataFrame:
    """Add each row's ``index`` within its ``tree``, and ``n``, the tree's number of rows.

    Rows are sorted by range, so a tree that holds most of them spreads over many tasks.
    """
    placed = stage.keep(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                        .withColumn("place", F.monotonically_increasing_id()))
    placed = placed.withColumn("task", F.shiftright("place", 33))
    runs = placed.groupBy("tree", "task").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    before = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("tree", "task", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                       F.sum("rows").over(Window.partitionBy("tree")).alias("n"))
    return stage.keep(placed.join(runs, ["tree", "task"]).withColumn("index", F.col("place") + F.col("shift"))
                      .drop("place", "task", "shift"))


@dataclass(frozen=True)
class TreeShape:
    """How a tree is built: in pieces of ``levels`` levels, each a task's work of its own."""

    arity: int = 2
    levels: int = 12

    def pieces(self, nodes: DataFrame) -> DataFrame:
        return nodes.withColumn("piece", F.expr(f"index div {self.arity ** self.levels}"))

    def build(self, piece: pa.Table) -> tuple[list[list[bytes]], list[list]]:
        """Levels of digests over a piece's nodes, and the hash state before each slot of a level."""
        left, states = piece.column("n")[0].as_py(), []
        levels = [piece.column("digest").cast(pa.binary()).to_pylist()]
        while left > 1 and len(states) < self.levels:
            slots, parents = [], []
            for start in range(0, len(levels[-1]), self.arity):
                state = sha256()
                for digest in levels[-1][start:start + self.arity]:
                    slots.append(state.copy())
                    state.update(digest)
                parents.append(state.hexdigest().encode())
            states.append(slots)
            levels.append(parents)
            left = -(-left // self.arity)
        return levels, states

    def siblings(self, level: list[bytes], at: int) -> tuple[bytes, bytes]:
        """Digests to the left and right of a node under the same parent."""
        start = at - at % self.arity
        return b"".join(level[start:at]), b"".join(level[at + 1:start + self.arity])

    def top(self, key: tuple, piece: pa.Table) -> pa.Table:
        levels, _ = self.build(piece.sort_by("index"))
        return pa.table({"tree": [key[0].as_py()], "index": pa.array([key[1].as_py()], pa.int64()),
                         "n": pa.array([-(-piece.column("n")[0].as_py() // self.arity ** self.levels)], pa.int64()),
                         "digest": [levels[-1][0].decode()]})

    def node_paths(self, piece: pa.Table, above: pa.Table) -> pa.Table:
        """Siblings on the way from each node of a piece to the root."""
        piece, way = piece.sort_by("index"), above.column("path")[0].as_py()
        levels, states = self.build(piece)
        paths = []
        for at in range(piece.num_rows):
            own = [self.siblings(level, at // self.arity ** k) for k, level in enumerate(levels[:len(states)])]
            paths.append([{"before": b.decode(), "after": a.decode()} for b, a in own] + way)
        return pa.table([piece.column("tree"), piece.column("index"),
                         pa.array([above.column("subroot")[0].as_py()] * len(paths), pa.string()),
                         pa.array(paths, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))],
                        ["tree", "index", "subroot", "path"])

    def fold(self, piece: pa.Table, above: pa.Table) -> pa.Table:
        """Proof of each record of a piece, and the root that its claimed digest leads to."""
        piece = piece.sort_by("index")
        levels, states = self.build(piece)
        way = [(step["before"].encode(), step["after"].encode()) for step in above.column("path")[0].as_py()]
        outer = [(sha256(before), after) for before, after in way]
        outer_siblings = b"".join(before + after for before, after in way)

        def root_from(digest: bytes, at: int) -> str:
            for slots, level in zip(states, levels):
                state = slots[at].copy()
                state.update(digest)
                state.update(self.siblings(level, at)[1])
                digest, at = state.hexdigest().encode(), at // self.arity
            for before, after in outer:
                state = before.copy()
                state.update(digest)
                state.update(after)
                digest = state.hexdigest().encode()
            return digest.decode()

        proofs, folded = [], []
        for at, claimed in enumerate(piece.column("claimed").cast(pa.binary()).to_pylist()):
            proof = sha256()
            for k, level in enumerate(levels[:len(states)]):
                proof.update(b"".join(self.siblings(level, at // self.arity ** k)))
            proof.update(outer_siblings)
            proofs.append(proof.hexdigest())
            folded.append(root_from(claimed, at))
        root = root_from(levels[0][0], 0)
        same = lambda value: pa.array([value] * len(proofs), pa.string())
        return pa.table([piece.column("doc_id"), piece.column("digest"), same(above.column("subroot")[0].as_py()),
                         same(root), pa.array(proofs), pa.array(folded), pa.array([f == root for f in folded])],
                        ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    def climb(self, nodes: DataFrame, stage: Stage) -> list[DataFrame]:
        """The nodes, then the tops of their pieces, and so on up to one node per tree."""
        tables, columns = [nodes], ["tree", "index", "n", "digest"]
        while len(tables) == 1 or tables[-1].agg(F.max("n")).first()[0] not in (None, 1):
            tables.append(stage.keep(self.pieces(tables[-1].select(columns)).groupBy("tree", "piece")
                                     .applyInArrow(lambda key, piece: self.top(key, piece), NODES)))
        return tables

    def descend(self, nodes: DataFrame, paths: DataFrame, step: Callable, schema: str) -> DataFrame:
        """Bring the paths of pieces down to their nodes."""
        return (self.pieces(nodes).groupBy("tree", "piece")
                .cogroup(paths.withColumnRenamed("index", "piece").groupBy("tree", "piece"))
                .applyInArrow(lambda piece, above: step(piece, above), schema))


def check_records(records: DataFrame, shape: TreeShape = TreeShape()) -> DataFrame:
    """Build the hash tree of all records and check a claimed version of each against its root.

    Takes ``part`` (each part has a tree of its own, whose roots form the uppermost tree in
    bytewise order, null first), ``doc_id`` (orders a part's records; null first, ties by
    digest), ``leaf`` (the record's digest) and ``claimed`` (digest of the version to check).
    Returns one row per record: ``doc_id``, ``leaf``, ``subroot`` of its part, ``root`` of all,
    ``proof_sha256`` (digest of the siblings from leaf to root), ``folded_root`` (root that the
    claimed digest gives with these siblings) and ``verified`` (whether that is the root). A
    node without siblings is hashed alone; a part's only record is its subroot. Repeated rows
    are records of their own. An empty table gives an empty result.

    Trees grow by pieces of 4,096 nodes, each a task's work of its own, so neither a large part
    nor the number of parts limits them.
    """
    stage = Stage(records.sparkSession, "manifest")
    key = F.coalesce(F.concat(F.lit("="), F.col("part")), F.lit(""))  # null before all others
    leaves = stage.keep(records.select(key.alias("tree"), "doc_id", F.col("leaf").alias("digest"), "claimed"))
    tables = shape.climb(_numbered(leaves, ["doc_id", "digest"], stage), stage)

    parts = _numbered(tables[-1].select(F.lit("").alias("tree"), F.col("tree").alias("part"), "digest"),
                      ["part"], stage)
    upper = shape.climb(parts, stage)
    paths = upper[-1].select("tree", "index", F.col("digest").alias("subroot"), F.array().cast(
        "array<struct<before:string,after:string>>").alias("path"))
    for nodes in upper[-2::-1]:
        paths = stage.keep(shape.descend(nodes, paths, shape.node_paths, PATHS))
    paths = paths.join(parts, "index").select(
        F.col("part").alias("tree"), F.lit(0).cast("long").alias("index"), F.col("digest").alias("subroot"), "path")
    for nodes in tables[-2:0:-1]:
        paths = stage.keep(shape.descend(nodes, paths, shape.node_paths, PATHS))
    return shape.descend(tables[0], paths, shape.fold, PROOFS)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all documents against their manifest, some of them with a changed length.

    Where 7 divides the checksum of a document's id, its number of characters is claimed to be
    one more than it is, so these documents, unless that number is null, are not verified.
    """
    documents = read_table(spark, data_dir, "documents")
    digest = lambda n_chars: record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, F.lit(False))
    return check_records(documents.select(
        F.col("lang").alias("part"), "doc_id", digest(F.col("n_chars")).alias("leaf"),
        digest(F.when(changed, F.col("n_chars") + 1).otherwise(F.col("n_chars"))).alias("claimed")))
