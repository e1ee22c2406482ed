"""Toxic spans and document scores from a linear-chain conditional random field."""

from __future__ import annotations

import pickle
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textcurrent.llm.arrow import pieces
from textcurrent.llm.chain_field import ChainField, fit, marginals
from textcurrent.llm.folds import held_out
from textcurrent.sources.tables import read_table

TOXIC_DOCS, CLEAN_DOCS = 2_000, 4_000   # labelled documents that the model is fitted on, at most
STEMS = range(4, 8)          # lengths of the word beginnings that are features
CONTEXTS = 6                 # different words that a toxic stem must have followed
LIFT = 30                    # how many times as many of them a word of toxic documents must have
FIELD_DOCS = 1_500           # of those, documents that the field's weights are fitted on
THRESHOLD = 0.3              # documents scoring this or more count as toxic
EDGES = " \t\r\n.,;:!?\"'()[]{}<>|*#%&$+-_=/\\~`^@"
WORD = re.compile(r"[^ \t\n\v\f\r]+")


def word_features(word: str) -> list[str]:
    """Beginnings of the word, lower-cased and without marks at its edges; short words whole."""
    word = word.lower().strip(EDGES)
    stems = [word[:n] for n in STEMS if len(word) >= n]
    return stems if len(word) > STEMS[-1] else [f"={word}", *stems]


def tokens(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words, each token's word, and where each text's tokens begin and end."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = split.flatten()
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
    coded = words.filter(pa.array(real)).dictionary_encode()
    return (coded.dictionary.to_pylist(), coded.indices.to_numpy(),
            np.concatenate([[0], np.cumsum(real)])[ends])


def toxic_stems(owner: np.ndarray, feature: np.ndarray, codes: np.ndarray,
                inside: np.ndarray) -> np.ndarray:
    """Features that follow many different words in toxic documents, and far fewer elsewhere.

    Word ``owner[i]`` has ``feature[i]``; ``inside`` marks the tokens of toxic documents.
    Counting the words before them, not documents, keeps copies of one text from vouching for
    each other. They are compared per word of text, so it does not matter how many of the
    documents are toxic.
    """
    before = np.concatenate([[0], codes[:-1]]).astype(np.int64)
    words = int(owner.max()) + 1
    contexts = []
    for part in (inside, ~inside):
        pairs = np.unique(codes[part] * np.int64(words) + before[part])
        contexts.append(np.bincount(feature, np.bincount(pairs // words, minlength=words)[owner],
                                    int(feature.max()) + 1))
    rate = inside.sum() / max((~inside).sum(), 1)
    return (contexts[0] >= CONTEXTS) & (contexts[0] >= LIFT * rate * contexts[1])


def evidence(chance: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """What a document's score is made of: a constant, its toxic tokens, and its length.

    Toxic tokens are summed as the logarithm of the chance that none of them is toxic.
    """
    none = np.concatenate([[0.0], np.cumsum(-np.log(np.clip(1 - chance, 1e-4, 1)))])
    return np.column_stack([np.ones(len(bounds) - 1), none[bounds[1:]] - none[bounds[:-1]],
                            np.log1p(np.diff(bounds))])


def document_weights(seen: np.ndarray, toxic: np.ndarray, steps: int = 25) -> np.ndarray:
    """Logistic weights of the evidence, by Newton steps with a slight pull towards zero."""
    weights, pull = np.zeros(seen.shape[1]), 0.1 * np.eye(seen.shape[1])
    for _ in range(steps):
        chance = document_scores(seen, weights)
        bend = (seen * (chance * (1 - chance))[:, None]).T @ seen + pull
        weights = weights + np.linalg.solve(bend, seen.T @ (toxic - chance) - pull @ weights)
    return weights


def document_scores(seen: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(seen @ weights, -30, 30)))


def train(texts: list[str | None], toxic: list[int]) -> ChainField:
    """Fit the field on documents with a label each.

    Tokens are labelled first: those of toxic documents that have a beginning which is far more
    common there than elsewhere. The field is then fitted on the first FIELD_DOCS documents, and
    its marginals there show how many toxic tokens make a document toxic: some beginnings also
    come up by chance in clean texts, though seldom.
    """
    words, codes, bounds = tokens(pa.array(texts, pa.string()))
    labels = np.repeat(np.array(toxic, bool), np.diff(bounds))
    if not labels.any():
        return ChainField()
    # Only what toxic documents hold can speak for toxicity; the rest needs no weights.
    features: dict[str, int] = {"": 0}
    for code in np.unique(codes[labels]).tolist():
        for feature in word_features(words[code]):
            features.setdefault(feature, len(features))
    flat, sizes = array("i"), array("i")
    for word in words:
        own = [features[f] for f in word_features(word) if f in features]
        flat.append(0)
        flat.extend(own)
        sizes.append(len(own) + 1)
    feature, owner = np.array(flat), np.repeat(np.arange(len(words), dtype=np.int32), sizes)
    toxic_words = np.zeros(len(words), bool)
    toxic_words[owner[toxic_stems(owner, feature, codes, labels)[feature]]] = True

    end = bounds[min(FIELD_DOCS, len(texts))]
    starts = np.unique(bounds[:-1][np.diff(bounds) > 0])
    model = fit(features, owner, feature, codes[:end], starts[starts < end],
                (toxic_words[codes] & labels)[:end].astype(np.int64))
    scores = np.bincount(owner, model.weights[feature], len(words))[codes[:end]]
    some = bounds[:min(FIELD_DOCS, len(texts)) + 1]
    document = document_weights(evidence(marginals(scores, starts[starts < end], model), some),
                                np.array(toxic[:len(some) - 1], float))
    kept = [(f, model.weights[i]) for f, i in features.items() if not f or abs(model.weights[i]) > 0.05]
    return ChainField({f: i for i, (f, _) in enumerate(kept)}, np.array([w for _, w in kept]),
                      model.pairs, model.first, document)


def _tagger(model: ChainField, spans: bool) -> Callable:
    weight = dict(zip(model.features, model.weights.tolist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(maxsize=1 << 18)(
            lambda word: sum([weight.get(f, 0.0) for f in word_features(word)]))
        for piece in pieces(batches, "text"):
            words, codes, bounds = tokens(piece.column("text"))
            starts = np.unique(bounds[:-1][np.diff(bounds) > 0])
            chance = marginals(
                np.fromiter(map(known, words), float, len(words))[codes] + weight.get("", -30.0),
                starts, model)
            score = np.where(np.diff(bounds) > 0, document_scores(evidence(chance, bounds), model.document), 0.0)
            columns = [piece.column("doc_id"), pa.array(score)]
            if spans:
                columns.append(pa.array([
                    _offsets(text, chance[a:b]) if s >= THRESHOLD else [] for text, a, b, s in
                    zip(piece.column("text").to_pylist(), bounds, bounds[1:], score)],
                    pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "spans"][:len(columns)])
    return run


def _offsets(text: str, chance: np.ndarray) -> list[dict[str, int]]:
    """Character offsets of runs of neighbouring toxic tokens."""
    found, last = [], -2
    for at, word in enumerate(WORD.finditer(text)):
        if chance[at] >= THRESHOLD:
            if at == last + 1:
                found[-1]["end"] = word.end()
            else:
                found.append({"start": word.start(), "end": word.end()})
            last = at
    return found


def _fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sample = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("toxic", pa.int32())]))
    model = train(sample.column("text").to_pylist(), sample.column("toxic").to_pylist())
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])


def learn(docs: DataFrame, labels: DataFrame) -> ChainField:
    """Fit the tagger on a bounded sample of ``docs (doc_id, text)`` with ``labels (doc_id, toxic)``.

    One task holds the sample, and the driver receives the weights only.
    """
    def some(label: int, most: int) -> DataFrame:
        return (labels.where(F.col("toxic") == label).select("doc_id", F.col("toxic").cast("int"))
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    chosen = some(1, TOXIC_DOCS).union(some(0, CLEAN_DOCS))
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").repartition(1)
              .sortWithinPartitions(F.xxhash64("doc_id", F.lit(1)), "doc_id").select("text", "toxic"))
    fitted = sample.mapInArrow(_fitted, "model binary").first()
    return pickle.loads(fitted.model) if fitted else ChainField()


def toxicity(docs: DataFrame, model: ChainField) -> DataFrame:
    """Score whole texts: ``doc_id``, ``score`` (0 to 1) and ``spans`` (start, end) in characters.

    The score weighs the probabilities of all tokens to be toxic against the text's length. Null
    and empty texts score 0. Repeated rows are scored each.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _tagger(model, True), "doc_id long, score double, spans array<struct<start: int, end: int>>")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the held-out quarter of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out(2, 4))
    scored = docs.select("doc_id", "text").mapInArrow(_tagger(learn(docs, labels), False),
                                                      "doc_id long, score double")
    return scored.select("doc_id", held_out(2, 4).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
