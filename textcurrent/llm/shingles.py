"""Word shingles of whole texts as 64-bit hashes, computed a batch of texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SHINGLE_WORDS = 5


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _rolled(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each position on."""
    out = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        out = mix(out + words[k:k + len(out)])
    return out


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles.

    Words are runs of bytes other than ASCII white space, lower-cased from A to Z only. A
    text with fewer words than a shingle gives its whole word sequence as one shingle; a null
    text or one without words gives none.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    tokens = split.flatten()
    real = pc.not_equal(tokens, "").to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
    ends = np.concatenate([[0], np.cumsum(real)])[ends]
    coded = tokens.filter(pa.array(real)).dictionary_encode()
    vocabulary = np.fromiter(map(xxh3_64_intdigest, coded.dictionary.cast(pa.binary()).to_pylist()),
                             np.uint64, len(coded.dictionary))
    words = vocabulary[coded.indices.to_numpy()]
    rolled = _rolled(words, width)
    for start, end in zip(ends, ends[1:]):
        if end - start >= width:
            yield np.unique(rolled[start:end - width + 1])
        else:
            yield _rolled(words[start:end], int(end - start))[:end - start]
