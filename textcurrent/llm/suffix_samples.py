"""Sampled suffixes of texts: enough of them to meet every long repeated string.

Texts are sequences of units, bytes or words. Every string of ``length`` units holds an anchor:
the position whose next few units (a gram) have the smallest hash in it, the first such if
several do. Equal strings have their anchor in the same place, so strings only need to be
compared with those of equal anchors. Neighbouring strings mostly share one; such a run of
strings is one sample.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

from textcurrent.llm.shingles import mix


class Unit(NamedTuple):
    """What texts consist of: the bytes that stand for one unit, and the units of a gram."""

    width: int
    gram: int

    def values(self, data: np.ndarray) -> np.ndarray:
        """A well-mixed 64-bit value for each unit of a byte sequence."""
        return _BYTE_VALUES[data] if self.width == 1 else data.view("<u8")


BYTES, WORDS = Unit(1, 64), Unit(8, 8)  # a word is its 64-bit hash
_PLACE_BITS = 28
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 to the 64."""
    pair = np.ones((2, size), np.uint64)
    for row, base in zip(pair, (_BASE, pow(_BASE, -1, 1 << 64))):
        row[1:] = np.uint64(base)
        np.multiply.accumulate(row, out=row)
    return pair[0], pair[1]


class RollingHash:
    """Hashes of any stretch of some unit values, from sums that are taken once."""

    def __init__(self, values: np.ndarray):
        size = 1 << max(20, int(len(values)).bit_length())
        power, self.inverse = _powers(size)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * power[:len(values)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start]
                   + (end - start).astype(np.uint64))

    def all_of(self, length: int) -> np.ndarray:
        """For every position at which a stretch of ``length`` units begins."""
        count = max(len(self.sums) - length, 0)
        return mix((self.sums[length:] - self.sums[:count]) * self.inverse[:count]
                   + np.uint64(length))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each word of UTF-8 texts that lie end to end.

    Words are set off by white space. Chinese, Japanese, Thai, Lao, Burmese and Khmer are written
    without it; there, every character with an even code starts a word, which gives words of
    about two characters.
    """
    letter = data > 32
    start = letter.copy()
    start[1:] &= ~letter[:-1]
    start[bounds[:-1][np.diff(bounds) > 0]] = letter[bounds[:-1][np.diff(bounds) > 0]]
    lead, second, third = data[:-2], data[1:-1], data[2:]
    unspaced = ((lead >= 0xE3) & (lead <= 0xE9) | (lead == 0xE0) & (second >= 0xB8) & (second <= 0xBB)
                | (lead == 0xE1) & ((second <= 0x82) | (second >= 0x9E) & (second <= 0x9F)))
    start[:-2] |= unspaced & (third % 2 == 0)
    begins, breaks = np.flatnonzero(start), np.append(np.flatnonzero(start | ~letter), len(data))
    return begins, breaks[np.searchsorted(breaks, begins, "right")]


def word_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return RollingHash(_BYTE_VALUES[data]).of(begins, ends)


def samples(values: np.ndarray, bounds: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of strings of ``length`` units with one anchor, over texts that lie end to end.

    Text i is ``values[bounds[i]:bounds[i + 1]]``. Returns, for each run, its text, the first and
    last position in that text at which its strings begin, the hash at their anchor, and the
    hash of all units they cover.
    """
    if len(values) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = RollingHash(values)
    grams = hashes.all_of(gram)
    mask = np.uint64((1 << _PLACE_BITS) - 1)
    packed = (grams & ~mask) | np.arange(len(grams), dtype=np.uint64)
    anchor = (_sliding_min(packed, length - gram + 1) & mask).astype(np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(anchor)]
    whole = np.arange(len(anchor)) + length <= bounds[text + 1]
    begins = whole.copy()
    begins[1:] &= (anchor[1:] != anchor[:-1]) | ~whole[:-1]
    ends = whole.copy()
    ends[:-1] &= (anchor[1:] != anchor[:-1]) | ~whole[1:]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    own = text[first]
    return (own, first - bounds[own], last - bounds[own], grams[anchor[first]].view(np.int64),
            hashes.of(first, last + length).view(np.int64))
