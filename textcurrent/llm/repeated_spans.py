"""Removing long strings that documents repeat, with sampled suffixes in an index of levels."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textcurrent.llm.arrow import pieces
from textcurrent.llm.staging import Stage
from textcurrent.llm.suffix_samples import BYTES, WORDS, RollingHash, Unit, samples, word_bounds, word_hashes
from textcurrent.sources.tables import read_table

LENGTH = 400                 # bytes of a string that must not stand anywhere else
BATCHES = 4                  # batches that a whole table is indexed in
GROUP = 2_000                # stretches compared at once, about
BLOCK = 16                   # neighbouring strings of a crowded anchor that are compared as one first
UNITS = 1 << 19              # bytes or words of texts that are sampled at once, about

SAMPLES = "doc_id long, first int, last int, anchor long, stretch long"
SETTLED = ("doc_id long, first int, last int, open boolean, core long, whole long, "
           "hashes array<long>")
CUT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string"


class SuffixLevels:
    """Sorted suffix samples of all batches so far, in levels that double in size.

    A new batch is sorted by anchor, merged with each level to find what both hold, and then
    stored. Levels of equal rank merge into one of the next, so a sample is rewritten only as
    often as the number of batches doubles.
    """

    def __init__(self, stage: Stage):
        self.stage, self.levels = stage, []

    @staticmethod
    def merged(rows: DataFrame) -> DataFrame:
        """One row per anchor, with its least and greatest stretch."""
        return rows.groupBy("anchor").agg(F.min("low").alias("low"), F.max("high").alias("high"))

    def add(self, batch: DataFrame) -> DataFrame:
        """Store a batch of samples; return the anchors it has twice or shares with a level."""
        own = self.stage.keep(
            batch.groupBy("anchor").agg(F.min("stretch").alias("low"), F.max("stretch").alias("high"),
                                        F.count("*").alias("n")).sortWithinPartitions("anchor"))
        found = own.where("n > 1").drop("n")
        own = own.drop("n")
        for _, level in self.levels:
            found = found.union(own.join(level.toDF("anchor", "low_2", "high_2"), "anchor").select(
                "anchor", F.least("low", "low_2"), F.greatest("high", "high_2")))
        rank = 0
        while self.levels and self.levels[-1][0] == rank:
            own = self.merged(own.union(self.levels.pop()[1]))
            rank += 1
        self.levels.append((rank, own.sortWithinPartitions("anchor")))
        return found


def _end_to_end(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of some texts, and the bounds between the texts."""
    raw = texts.cast(pa.binary()).fill_null(b"")
    return (np.frombuffer(b"".join(raw.to_pylist()), np.uint8),
            np.concatenate([[0], np.cumsum(pc.binary_length(raw).to_numpy(), dtype=np.int64)]))


def _as_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as the hashes of its words."""
    for piece in pieces(batches, "text", UNITS):
        data, bounds = _end_to_end(piece.column("text"))
        begins, ends = word_bounds(data, bounds)
        places = np.searchsorted(begins, bounds) * WORDS.width
        raw = word_hashes(data, begins, ends).astype("<u8").tobytes()
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), pa.array([raw[a:b] for a, b in zip(places, places[1:])], pa.binary())],
            ["doc_id", "text"])


def _samples(batches: Iterator[pa.RecordBatch], length: int, unit: Unit) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text", unit.width * UNITS):
        data, bounds = _end_to_end(piece.column("text"))
        text, first, last, anchor, stretch = samples(unit.values(data), bounds // unit.width, length, unit.gram)
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id").take(pa.array(text)), pa.array(first, pa.int32()),
             pa.array(last, pa.int32()), pa.array(anchor), pa.array(stretch)],
            ["doc_id", "first", "last", "anchor", "stretch"])


def _settled(group: pa.Table, length: int, unit: Unit) -> pa.Table:
    """Compare all strings of a group's stretches.

    Gives the runs of strings that the open stretches share with others. Where the anchor's
    stretches are dealt over several groups, gives blocks of neighbouring strings instead: those
    that begin equally far before the anchor, to within ``BLOCK`` units. Each has the hashes of
    its ``core``, which all strings of such a block contain, of the ``whole`` that they cover, and
    of each string. So blocks can only share a string if their cores are equal.
    """
    size = pc.binary_length(group.column("bytes")).to_numpy().astype(np.int64) // unit.width
    rolling = RollingHash(unit.values(np.frombuffer(b"".join(group.column("bytes").to_pylist()), np.uint8)))
    hashes = rolling.all_of(length)
    begin = np.cumsum(size) - size
    owner = np.repeat(np.arange(len(size)), size)
    at = np.arange(len(hashes))
    at = at[at + length <= (begin + size)[owner[at]]]
    hashes, row = hashes[at], owner[at]
    _, code, count = np.unique(hashes, return_inverse=True, return_counts=True)
    dealt, open_ = (group.column(c).to_numpy()[row] for c in ("dealt", "open"))
    twice = np.flatnonzero((count[code] > 1) & open_ & ~dealt)
    head, tail = _runs(twice, row[twice])
    one, two = twice[head], twice[tail]
    settled = len(one)

    wide = np.flatnonzero(dealt)
    grams = rolling.all_of(unit.gram).view(np.int64)
    # The anchor is the first place in its stretch that has its hash.
    hits = np.flatnonzero(grams == group.column("anchor").to_numpy()[owner[:len(grams)]]) if len(wide) else wide
    anchor = np.zeros(len(size), np.int64)
    anchor[owner[hits[::-1]]] = hits[::-1]
    step = min(BLOCK, length)
    block = (anchor[row[wide]] - at[wide]) // step
    head, tail = _runs(wide, row[wide], block)
    one, two = np.concatenate([one, wide[head]]), np.concatenate([two, wide[tail]])
    core = anchor[row[wide[head]]] - block[head] * step
    none = np.arange(len(one)) < settled
    filled = lambda values: pa.array(np.concatenate([np.zeros(settled, np.int64), values.view(np.int64)]), mask=none)
    offset = group.column("first").to_numpy() - begin
    return pa.table({
        "doc_id": group.column("doc_id").take(pa.array(row[one])),
        "first": pa.array(offset[row[one]] + at[one], pa.int32()),
        "last": pa.array(offset[row[two]] + at[two], pa.int32()),
        "open": pa.array(open_[one]),
        "core": filled(rolling.of(core, core + length - step + 1)),
        "whole": filled(rolling.of(at[wide[head]], at[wide[tail]] + length)),
        "hashes": pa.ListArray.from_arrays(
            pa.array(np.concatenate([np.zeros(settled, np.int64), head, [len(wide)]]), pa.int32()),
            pa.array(hashes[wide].view(np.int64)))})


def _runs(places: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of neighbouring places with equal keys."""
    starts = np.ones(len(places), bool)
    starts[1:] = np.diff(places) > 1
    for key in keys:
        starts[1:] |= key[1:] != key[:-1]
    head = np.flatnonzero(starts)
    return head, np.append(head[1:], len(places))[:len(head)] - 1


def _shared_in_blocks(blocks: DataFrame, stage: Stage) -> DataFrame:
    """The strings that blocks share: all of blocks that cover the same, single ones of others."""
    kinds = stage.keep(blocks.groupBy("core", "whole").agg(
        F.count("*").alias("n"), F.first(F.struct("doc_id", "first", "open", "hashes")).alias("at")))
    same = blocks.where("open").join(kinds.where("n > 1").select("core", "whole"), ["core", "whole"])
    several = kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1")
    strings = stage.keep(kinds.join(several, "core").select(
        "at.doc_id", "at.first", (F.col("at.open") & (F.col("n") == 1)).alias("open"),
        F.posexplode("at.hashes").alias("place", "hash"))
        .select("doc_id", (F.col("first") + F.col("place")).alias("first"), "open", "hash"))
    again = strings.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    # A string of a block that others equal is shared already.
    return same.select("doc_id", "first", "last").union(
        strings.where("open").join(again, "hash").select("doc_id", "first", F.col("first").alias("last")))


def _cut(batches: Iterator[pa.RecordBatch], length: int, unit: Unit) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text", UNITS):
        rows = []
        for text, spans in zip(piece.column("text").to_pylist(), piece.column("spans")):
            raw = np.frombuffer((text or "").encode(), np.uint8)
            edge = np.zeros(len(raw) + 1, np.int64)
            if spans.is_valid:
                first, last = (f.to_numpy().astype(np.int64) for f in spans.values.flatten())
                end = last + length
                if unit == WORDS:  # up to the end of the last word, and back to the first one's begin
                    begins, ends = (np.append(b, len(raw)) for b in word_bounds(raw, np.array([0, len(raw)])))
                    first, end = (b[np.minimum(at, len(b) - 1)] for b, at in ((begins, first), (ends, end - 1)))
                np.add.at(edge, np.minimum(first, len(raw)), 1)
                np.add.at(edge, np.minimum(end, len(raw)), -1)
            gone = np.cumsum(edge)[:-1] > 0
            kept = raw[~gone].tobytes()
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((len(raw), int(gone.sum()), runs, sha256(kept).hexdigest(),
                         kept.decode(errors="ignore")))
        columns = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), *(pa.array(next(columns), pa.int64()) for _ in range(3)),
             *(pa.array(next(columns), pa.string()) for _ in range(2))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def repeated_strings(texts: DataFrame, stage: Stage, length: int = LENGTH, unit: Unit = BYTES) -> DataFrame:
    """Where strings of ``length`` units start that also start elsewhere: ``(doc_id, first, last)``."""
    # One function turns texts to words and samples them: two would each hold a Python process per task.
    read = _as_words if unit == WORDS else iter
    runs = stage.keep(texts.mapInArrow(lambda batches: _samples(read(batches), length, unit), SAMPLES))
    levels, cuts = SuffixLevels(stage), runs.approxQuantile(
        "doc_id", [i / BATCHES for i in range(1, BATCHES)], 0.01)
    batch = sum((F.coalesce((F.col("doc_id") > c).cast("int"), F.lit(0)) for c in cuts), F.lit(0))
    found = [levels.add(runs.where(batch == i)) for i in range(len(cuts) + 1)]
    anchors = found[0]
    for more in found[1:]:
        anchors = anchors.union(more)
    # Written first, so that the join deals both sides anew and can split a very common anchor.
    shared = stage.keep(runs.join(stage.keep(levels.merged(anchors)), "anchor"))

    # Where all stretches of an anchor are the same bytes, all of their strings are repeated.
    # Of the others, a stretch that occurs twice is; the rest stay open.
    mixed = shared.where("low != high")
    kinds = stage.keep(mixed.groupBy("anchor", "stretch").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "first", "last")).alias("at")))
    same = (shared.where("low = high").select("doc_id", "first", "last")
            .union(mixed.join(kinds.where("n > 1").select("anchor", "stretch"), ["anchor", "stretch"])
                   .select("doc_id", "first", "last")))

    groups = F.lit(kinds.count() // GROUP + 1)
    crowds = kinds.groupBy("anchor").agg((F.count("*") > GROUP).alias("dealt"))
    places = kinds.join(crowds, "anchor").select(
        "at.*", "anchor", "dealt", (F.col("n") == 1).alias("open"),
        F.pmod(F.when(F.col("dealt"), F.xxhash64("anchor", "stretch")).otherwise(F.xxhash64("anchor")),
               groups).alias("group"))
    searched = texts.mapInArrow(_as_words, "doc_id long, text binary") if unit == WORDS else texts
    stretches = searched.join(places, "doc_id").select(
        "group", "anchor", "dealt", "open", "doc_id", "first",
        F.substring(F.col("text").cast("binary"), F.col("first") * unit.width + 1,
                    (F.col("last") - F.col("first") + length) * unit.width).alias("bytes"))
    settled = stage.keep(stretches.groupBy("group").applyInArrow(
        lambda group: _settled(group, length, unit), SETTLED))
    return (same.union(settled.where("core is null").select("doc_id", "first", "last"))
            .union(_shared_in_blocks(settled.where("core is not null"), stage)))


def _cut_all(docs: DataFrame, length: int, unit: Unit) -> DataFrame:
    texts = docs.select("doc_id", "text")
    stage = Stage(docs.sparkSession, "repeated-spans")
    spans = (repeated_strings(texts, stage, length, unit).groupBy("doc_id")
             .agg(F.collect_list(F.struct("first", "last")).alias("spans")))
    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        lambda batches: _cut(batches, length, unit), CUT)


def cut_repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Takes ``doc_id`` and ``text`` and returns, for each row, ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256`` of the remaining bytes and
    ``kept``, their text without characters that were cut apart. Texts are UTF-8 bytes, a null
    one is empty; strings never cross documents, may overlap, and are judged on the input.
    Repeated rows repeat all their long strings. A row without doc_id is never cut.

    At 400 bytes, each text gives a sample for about every 130 bytes; shorter strings need more.
    Only samples whose anchor occurs again are looked at further, and only stretches that differ
    from all others at the anchor are compared string by string, in groups of bounded size.
    """
    return _cut_all(docs, length, BYTES)


def cut_repeated_passages(docs: DataFrame, words: int) -> DataFrame:
    """Remove every passage of more than ``words`` words that also stands anywhere else.

    Like ``cut_repeated_spans``, but compares whole words, whatever white space is between them,
    and removes from the first word's begin to the last one's end. Shorter repeated passages
    stay, also where several stand next to each other.
    """
    return _cut_all(docs, words + 1, WORDS)


def document_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once strings that documents repeat are removed."""
    return cut_repeated_spans(read_table(spark, data_dir, "documents"))
