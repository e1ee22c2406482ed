"""Static binary-fuse filters: compact sets of 64-bit keys that never miss a member.

Three-way filters after Graf and Lemire, "Binary Fuse Filters: Fast and Smaller Than Xor
Filters" (2022), built and asked for whole arrays of keys at a time.
"""

from __future__ import annotations

import struct

import numpy as np

from textcurrent.llm.shingles import mix

_HEADER = struct.Struct("<QII")


def _slots(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots of each key, in neighbouring segments, and its 8-bit fingerprint."""
    hashed = mix(keys + np.uint64(seed))
    start = ((hashed >> np.uint64(32)) * np.uint64(segments * segment)) >> np.uint64(32)
    inner = np.uint64(segment - 1)
    again = mix(hashed)
    slots = np.stack([start, (start + np.uint64(segment)) ^ (again & inner),
                      (start + np.uint64(2 * segment)) ^ ((again >> np.uint64(20)) & inner)])
    return slots.astype(np.int64), (again >> np.uint64(56)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """The filter of distinct unsigned 64-bit keys, about nine bits for each."""
    keys = np.unique(keys)
    n = max(len(keys), 2)
    segment = 1 << min(18, max(2, int(np.log(n) / np.log(3.33) + 2.25)))
    room = int(n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n))) + 1
    for seed in range(1, 1000):
        segments = max(1, -(-room // segment) - 2)
        slots, prints = _slots(keys, seed, segment, segments)
        order = _peel(slots, (segments + 2) * segment)
        if order is not None:
            break
        room += room // 32 + 1
    table = np.zeros((segments + 2) * segment, np.uint8)
    for found, at in reversed(order):
        a, b, c = slots[:, found]
        table[at] = 0
        table[at] = prints[found] ^ table[a] ^ table[b] ^ table[c]
    return _HEADER.pack(seed, segment, segments) + table.tobytes()


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of keys that alone hold a slot, with that slot; None if some are never alone."""
    alive, order = np.arange(slots.shape[1]), []
    while len(alive):
        held = slots[:, alive]
        count = np.bincount(held.ravel(), minlength=size)
        alone = count[held] == 1
        free = alone.any(axis=0)
        if not free.any():
            return None
        order.append((alive[free], held[alone.argmax(axis=0), np.arange(len(alive))][free]))
        alive = alive[~free]
    return order


def contains(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter: true for members, and for one other in 256."""
    seed, segment, segments = _HEADER.unpack_from(filter_bytes)
    table = np.frombuffer(filter_bytes, np.uint8, offset=_HEADER.size)
    slots, prints = _slots(keys, seed, segment, segments)
    return (table[slots[0]] ^ table[slots[1]] ^ table[slots[2]]) == prints
