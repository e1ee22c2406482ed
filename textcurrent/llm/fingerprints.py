"""Near-duplicate documents by SimHash fingerprints and a Gray-order index."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from textcurrent.llm.arrow import pieces
from textcurrent.llm.components import connected_components
from textcurrent.llm.gray_index import Forest, link_near, shared_bits
from textcurrent.llm.staging import Stage
from textcurrent.sources.tables import read_table

SHINGLE_WORDS = 3
SEED = 42
MOST_DIFFERENCES = 2
RUNS = 64                    # runs that the Gray order is cut into, at least
RUN = 1 << 20                # fingerprints that a run may hold before there are more runs
MOST_RUNS = 4_096            # beyond this many, runs grow instead
BLOCK_SHINGLES = 1 << 17     # shingles whose bits are counted at once


def fingerprints(texts: pa.Array) -> np.ndarray:
    """The 64-bit SimHash of each text: a bit is set if it is set in over half of the hashes of
    the text's word shingles, repeats included.

    Words are runs of characters other than ASCII white space, lower-cased from A to Z only. A
    text with fewer words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    tokens = split.flatten()
    real = pc.not_equal(tokens, "")
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
    ends = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])[ends]
    first, words = ends[:-1], np.diff(ends)

    spaced = pc.binary_join_element_wise(tokens.filter(real).cast(pa.large_binary()),
                                         *(pa.scalar(s, pa.large_binary()) for s in (b" ", b"")))
    raw = memoryview(spaced.buffers()[2] or b"")
    at = np.concatenate([[0], np.cumsum(pc.binary_length(spaced).to_numpy())])
    count = np.maximum(words - SHINGLE_WORDS + 1, np.minimum(words, 1))
    owner = np.repeat(np.arange(len(texts)), count)
    start = first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    end = np.minimum(start + SHINGLE_WORDS, ends[1:][owner])

    ones = np.zeros((len(texts), 64), np.int64)
    for low in range(0, len(owner), BLOCK_SHINGLES):
        part = slice(low, low + BLOCK_SHINGLES)
        spans = zip(at[start[part]].tolist(), (at[end[part]] - 1).tolist())
        hashes = np.array([xxh64_intdigest(raw[a:b], SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        own = owner[part]
        begins = np.flatnonzero(np.diff(own, prepend=-1))
        ones[own[begins]] += np.add.reduceat(bits, begins, axis=0, dtype=np.int32)
    return np.packbits(2 * ones > count[:, None], axis=1, bitorder="little").view("<u8").ravel()


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), pa.array(fingerprints(piece.column("text")).view(np.int64))],
            ["doc_id", "code"])


def gray_rank(code: Column) -> Column:
    """Position of a fingerprint in the Gray order, as a long that sorts like it: the position's
    Gray code is the fingerprint, and the flipped sign bit makes up for signed comparison."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.lit(-2 ** 63))


def _in_runs(cuts: list[int]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.searchsorted(np.array(cuts, np.int64), batch.column("rank").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place.astype(np.int32))],
                                             ["code", "node", "rank", "run"])
    return run


def _cells(runs: np.ndarray, lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
    """Pairs of runs that may hold near fingerprints: those whose shared bits differ little."""
    mask, cells = shared_bits(lowest, highest), [np.zeros((0, 2), np.int32)]
    for i in range(len(runs)):
        apart = np.bitwise_count((lowest[i] ^ lowest[i:]) & mask[i] & mask[i:])
        other = runs[i:][apart <= MOST_DIFFERENCES]
        cells.append(np.column_stack([np.full(len(other), runs[i]), other]))
    return np.concatenate(cells)


def _dealt(cells: np.ndarray) -> Callable:
    """Copy each fingerprint to all cells of its run."""
    left, right = cells.T
    run_of = np.concatenate([left, right[left != right]])
    cell = np.concatenate([np.arange(len(left)), np.flatnonzero(left != right)]).astype(np.int32)
    order = np.argsort(run_of, kind="stable")
    run_of, cell = run_of[order], cell[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("run").to_numpy()
            low, high = np.searchsorted(run_of, own), np.searchsorted(run_of, own, "right")
            for start in range(0, len(own), 1024):
                part = slice(start, start + 1024)
                copies = high[part] - low[part]
                row = np.repeat(np.arange(len(copies)), copies)
                place = low[part][row] + np.arange(len(row)) - (np.cumsum(copies) - copies)[row]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell[place]), *batch.slice(start, 1024).take(pa.array(row)).columns],
                    ["cell", "node", "rank", "run"])
    return run


def _cell_links(cell: pa.Table) -> pa.Table:
    """Links that join all near fingerprints of a cell: one run's, or those of one run to the
    other's. At most one link per fingerprint comes out, however dense the cell is."""
    cell = cell.sort_by([("run", "ascending"), ("rank", "ascending")])
    rank = cell.column("rank").to_numpy().view(np.uint64) ^ np.uint64(1 << 63)
    code = rank ^ rank >> np.uint64(1)
    run, item = cell.column("run").to_numpy(), np.arange(len(code))
    forest, second = Forest(len(code)), np.searchsorted(run, run[0], "right") % len(code)
    link_near(code[second:], code[:second or None], MOST_DIFFERENCES, forest, item[second:], item)
    linked = np.flatnonzero(forest.root != item)
    node = cell.column("node").to_numpy()
    return pa.table({"a": pa.array(node[forest.root[linked]]), "b": pa.array(node[linked])})


def similar_groups(docs: DataFrame) -> DataFrame:
    """Group documents whose fingerprints differ in two bits or fewer, directly or over others.

    Takes ``doc_id`` and ``text`` and returns one row per document: ``doc_id``, ``fingerprint``
    (16 lowercase hex digits) and ``component_id`` (the smallest doc_id reachable over links).
    Null texts count as empty; texts without words have fingerprint 0 and are linked like any
    other. Repeated rows come back as often as given. An empty table gives an empty result.

    Distinct fingerprints are sorted by Gray rank and cut into runs of about equal size, the
    index's uppermost nodes. A pair of runs is searched by one task, unless the bits that each of
    them shares already differ too much. The driver knows at most 4,096 runs by their limits and
    shared bits.
    """
    stage = Stage(docs.sparkSession, "fingerprints")
    signed = stage.keep(docs.select("doc_id", "text").mapInArrow(_signed, "doc_id long, code long"))
    codes = stage.keep(signed.groupBy("code").agg(F.min("doc_id").alias("node"))
                       .withColumn("rank", gray_rank(F.col("code"))))
    runs = min(max(codes.count() // RUN, RUNS), MOST_RUNS)
    cuts = codes.agg(F.percentile_approx("rank", [i / runs for i in range(1, runs)], 100 * runs)).first()[0] or []
    placed = stage.keep(codes.mapInArrow(_in_runs(cuts), "code long, node long, rank long, run int"))
    upper = placed.groupBy("run").agg(F.bit_and("code").alias("lowest"), F.bit_or("code").alias("highest")).toPandas()
    cells = _cells(upper["run"].to_numpy(), upper["lowest"].to_numpy(np.int64).view(np.uint64),
                   upper["highest"].to_numpy(np.int64).view(np.uint64))
    links = (placed.drop("code").mapInArrow(_dealt(cells), "cell int, node long, rank long, run int")
             .groupBy("cell").applyInArrow(_cell_links, "a long, b long"))
    roots = connected_components(links, stage)
    # Written before it is joined, so that a very common fingerprint's documents can be split.
    named = stage.keep(codes.join(roots, codes.node == roots.id, "left")
                       .select("code", F.coalesce("root", "node").alias("component_id")))
    return signed.join(named, "code").select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of similar fingerprints among all documents."""
    return similar_groups(read_table(spark, data_dir, "documents"))
