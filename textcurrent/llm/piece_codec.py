"""SentencePiece encoding and decoding through tables of distinct marked words."""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from textcurrent.llm.arrow import pieces
from textcurrent.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
TABLE_WORDS = 300_000        # distinct words a task remembers before it starts a new table
MARK = "▁"              # how the model writes a space
# A word starts at a space or mark that follows another character; further spaces belong to it.
WORD_START = re.compile(f"(?<=[^ {MARK}])[ {MARK}]")
CODES = "doc_id long, ids binary, decoded string"


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


class WordTable:
    """Ids and decoded text of each distinct marked word, found once and looked up after that.

    The model's pieces hold marks only at their start, so none can span the start of a word,
    and a text's ids are the ids of its words in order.
    """

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        for piece in map(self.processor.id_to_piece, range(self.processor.get_piece_size())):
            if MARK in piece.lstrip(MARK):
                raise ValueError(f"piece {piece!r} spans words; encode whole texts instead")
        self.begin, self.end = (packed([i]) for i in
                                (self.processor.bos_id(), self.processor.eos_id()))
        self.clear()

    def clear(self) -> None:
        # A space at the end of a text is a word without letters, which the library only
        # encodes behind another word.
        letter, spaced = self.processor.encode(["a", "a "])
        self.ids = {"": packed(spaced[len(letter):])}
        self.decoded = {"": " "}

    def add(self, words: set[str]) -> None:
        new = list(words.difference(self.ids))
        coded = self.processor.encode(new, num_threads=1)
        for word, ids, text in zip(new, coded, self.processor.decode(coded, num_threads=1)):
            self.ids[word] = packed(ids)
            self.decoded[word] = " " + text

    def words(self, text: str) -> list[str]:
        """The marked words of a text, all of which the table then has."""
        words = WORD_START.split(text)
        if len(self.ids) > TABLE_WORDS:
            self.clear()
        self.add(set(words))
        return words

    def code(self, text: str) -> tuple[bytes, str]:
        """Ids of the whole text between begin and end, and the text they decode to."""
        if not text:
            return self.begin + self.end, ""
        words = self.words(text)
        return (b"".join([self.begin, *map(self.ids.__getitem__, words), self.end]),
                "".join(map(self.decoded.__getitem__, words))[1:])


class WordSizes:
    """Number of ids of each distinct marked word. New words of many texts are encoded in one
    call, as each call of the library costs about as much as encoding hundreds of words."""

    def __init__(self, model: bytes):
        self.table, self.sizes = WordTable(model), {}

    def count(self, texts: list[str]) -> list[int]:
        """How many ids each text has, with begin and end."""
        words = [WORD_START.split(text) if text else [] for text in texts]
        if len(self.sizes) > TABLE_WORDS:
            self.sizes = {}
        new = list(set().union(*words).difference(self.sizes))
        self.sizes.update(zip(new, map(len, self.table.processor.encode(new, num_threads=1))))
        self.sizes[""] = len(self.table.ids[""]) // 4
        return [2 + sum(map(self.sizes.__getitem__, own)) for own in words]


def _coder(model: bytes, finish: Callable[[pa.Array, list], pa.RecordBatch]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(model)
        for piece in pieces(batches, "text"):
            yield finish(piece.column("doc_id"),
                         [table.code(text or "") for text in piece.column("text").to_pylist()])
    return run


def _codes(doc_ids: pa.Array, coded: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [doc_ids, pa.array([ids for ids, _ in coded], pa.binary()),
         pa.array([text for _, text in coded], pa.string())], ["doc_id", "ids", "decoded"])


def _digests(doc_ids: pa.Array, coded: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [doc_ids, pa.array([len(ids) // 4 for ids, _ in coded], pa.int64()),
         pa.array([sha256(ids).hexdigest() for ids, _ in coded]),
         pa.array([sha256(text.encode()).hexdigest() for _, text in coded])],
        ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def _model(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Encode whole texts and decode them again: ``doc_id``, ``ids``, ``decoded``.

    ``ids`` holds little-endian unsigned 32-bit ids with the begin and end ids, as the library
    itself gives for the whole text; ``decoded`` is the text that they stand for. A null text
    counts as empty. The model file (under 1 MB) is read once and travels with the tasks.
    """
    return docs.select("doc_id", "text").mapInArrow(_coder(_model(model_path), _codes), CODES)


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` with ``n_tokens``, the ids of the text with begin and end."""
    model = _model(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordSizes(model)
        for piece in pieces(batches, "text"):
            sizes = table.count(piece.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(sizes, pa.int64())],
                                             ["doc_id", "text", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, text string, n_tokens long")


def token_digests(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return docs.mapInArrow(_coder(_model(model_path), _digests),
                           "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
