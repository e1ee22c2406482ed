"""The transformer classifier: byte-level BPE tokens and batched inference on executors."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textcurrent.sources.tables import read_table

MAX_LENGTH = 512             # tokens the model takes, start and end included
BATCH_TOKENS = 512           # tokens of texts that the model takes at once, about; more leave the CPU's caches
CACHED_WORDS = 1 << 17       # words whose ids each task keeps, at most
# A word with the white space before it. The tokenizer never joins tokens across its bounds. It takes
# U+001C to U+001F for symbols, Python for white space.
WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
START, PAD, END, UNKNOWN = "<s>", "<pad>", "</s>", "<unk>"


@dataclass(frozen=True)
class TransformerModel:
    """An exported model with its tokenizer's vocabulary and merges, as file contents."""

    onnx: bytes
    vocabulary: bytes
    merges: bytes

    @classmethod
    def from_table(cls, spark: SparkSession, data_dir: str) -> TransformerModel:
        """The three files in table ``model_files``, which are read by the driver once."""
        files = {r.file_name: bytes(r.content) for r in
                 read_table(spark, data_dir, "model_files").select("file_name", "content").collect()}
        return cls(files["model.onnx"], files["vocab.json"], files["merges.txt"])

    def encoder(self) -> Callable[[list[str | None]], list[list[int]]]:
        """Turns texts into ids between start and end, cut to the model's length.

        Words repeat far more often than texts, so the tokenizer only gets those it has not had.
        """
        from tokenizers import Tokenizer, models, pre_tokenizers
        ids = json.loads(self.vocabulary)
        merges = [tuple(line.split(" ")) for line in self.merges.decode().split("\n")[1:] if line]
        tokenizer = Tokenizer(models.BPE(ids, merges, unk_token=UNKNOWN))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)

        known: dict[str, list[int]] = {}

        def encode(texts: list[str | None]) -> list[list[int]]:
            rows = [WORD.findall(t or "") for t in texts]
            if len(known) > CACHED_WORDS:
                known.clear()
            new = list({w for row in rows for w in row if w not in known})
            known.update(zip(new, (c.ids for c in tokenizer.encode_batch_fast(new, add_special_tokens=False))))
            return [[ids[START], *islice(chain.from_iterable(map(known.__getitem__, row)), MAX_LENGTH - 2), ids[END]]
                    for row in rows]
        return encode

    def classifier(self) -> Callable[[list[list[int]]], np.ndarray]:
        """Gives the class of each row of ids; the smallest one of equal logits."""
        import onnxruntime
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = options.inter_op_num_threads = 1
        # The fused form of adding and normalising is slower on CPUs than the two steps.
        session = onnxruntime.InferenceSession(self.onnx, options, providers=["CPUExecutionProvider"],
                                               disabled_optimizers=["SkipLayerNormFusion"])
        pad = json.loads(self.vocabulary)[PAD]

        def classify(rows: list[list[int]]) -> np.ndarray:
            found = np.zeros(len(rows), np.int32)
            # Rows of like length share a batch, which is padded to its longest.
            order = sorted(range(len(rows)), key=lambda i: len(rows[i]))
            at = 0
            while at < len(order):
                own = order[at:at + max(1, BATCH_TOKENS // len(rows[order[at]]))]
                at += len(own)
                ids = np.full((len(own), len(rows[own[-1]])), pad, np.int64)
                mask = np.zeros_like(ids)
                for k, i in enumerate(own):
                    ids[k, :len(rows[i])], mask[k, :len(rows[i])] = rows[i], 1
                logits = session.run(["logits"], {"input_ids": ids, "attention_mask": mask})[0]
                found[own] = logits.argmax(axis=1)
            return found
        return classify


def _mapped(df: DataFrame, text: str, name: str, kind: str, make: Callable) -> DataFrame:
    """``df`` without ``text`` and with column ``name``, which ``make()`` computes from it."""
    keys = [c for c in df.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in keys), compute(batch.column(text).to_pylist())], [*keys, name])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(keys).schema),
                        f"`{name}` {kind}"])
    return df.select(*keys, text).mapInArrow(run, schema)


def with_token_ids(df: DataFrame, model: TransformerModel, text: str) -> DataFrame:
    """Replace column ``text`` by ``ids``, the model's input; a NULL text counts as empty."""
    def make() -> Callable:
        encode = model.encoder()
        return lambda texts: pa.array(encode(texts), pa.list_(pa.int32()))
    return _mapped(df, text, "ids", "array<int>", make)


def with_class(df: DataFrame, model: TransformerModel, text: str) -> DataFrame:
    """Replace column ``text`` by ``sentiment``, the class that the transformer gives it.

    Each distinct text is classified once and its class joined back, as running the model costs
    far more than moving the text. The join merges both sides, as neither is small enough to
    broadcast for many texts. A NULL text counts as empty.
    """
    def make() -> Callable:
        encode, classify = model.encoder(), model.classifier()
        return lambda texts: pa.array(classify(encode(texts)), pa.int32())

    rows = df.withColumn("_text", F.coalesce(F.col(text), F.lit(""))).drop(text)
    distinct = rows.select("_text").distinct().withColumn("_input", F.col("_text"))
    classes = _mapped(distinct, "_input", "sentiment", "int", make)
    return rows.join(classes.hint("merge"), "_text").drop("_text")
