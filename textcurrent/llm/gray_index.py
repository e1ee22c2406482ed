"""A hierarchical index over 64-bit fingerprints in Gray order, and links found through it.

Neighbours in Gray order share many bits. Each node of the index covers a run of fingerprints
and holds the bits on which all of them agree, less those that the nodes above it hold already.
A search adds up a query's differences on the way down and leaves out a whole node as soon as
they exceed the limit.
"""

from __future__ import annotations

import numpy as np

FAN_OUT = 16
FRONTIER = 1 << 19           # query and node pairs that are compared at once, at most


def shared_bits(lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
    """Mask of the bits that are equal in all members, from their bitwise AND and OR."""
    return ~(lowest ^ highest)


def build(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels of nodes as (pattern, mask), the topmost first; the last one holds the codes,
    which must be in Gray order."""
    lowest = highest = codes
    levels = [(codes, shared_bits(codes, codes))]
    while len(lowest) > FAN_OUT:
        starts = np.arange(0, len(lowest), FAN_OUT)
        lowest, highest = np.bitwise_and.reduceat(lowest, starts), np.bitwise_or.reduceat(highest, starts)
        levels.append((lowest, shared_bits(lowest, highest)))
    factored = [levels[-1]]
    for (_, above), (pattern, mask) in zip(levels[:0:-1], levels[-2::-1]):
        factored.append((pattern, mask & ~np.repeat(above, FAN_OUT)[:len(mask)]))
    return factored


class Forest:
    """Groups of linked items; each item points to the smallest of its group."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        a, b = self.root[a], self.root[b]
        while (apart := a != b).any():
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (up := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = up
            a, b = self.root[a], self.root[b]


def link_near(queries: np.ndarray, codes: np.ndarray, limit: int, forest: Forest,
              query_items: np.ndarray, code_items: np.ndarray) -> None:
    """Link the items of all queries and codes that differ in at most ``limit`` bits.

    The search goes depth first in pieces of bounded size, and links are merged as they are
    found, so a dense cluster takes no more memory than a sparse one.
    """
    levels = build(codes)
    top = len(levels[0][0])
    open_ = [(0, np.repeat(np.arange(start, min(start + FRONTIER // top, len(queries))), top), None, None)
             for start in range(0, len(queries), FRONTIER // top)]
    while open_:
        depth, query, node, apart = open_.pop()
        if node is None:
            node, apart = np.tile(np.arange(top), len(query) // top), np.zeros(len(query), np.uint8)
        pattern, mask = levels[depth]
        apart = apart + np.bitwise_count((queries[query] ^ pattern[node]) & mask[node])
        near = apart <= limit
        query, node, apart = query[near], node[near], apart[near]
        if depth == len(levels) - 1:
            forest.link(query_items[query], code_items[node])
            continue
        below = len(levels[depth + 1][0])
        for start in range(0, len(query), FRONTIER // FAN_OUT):
            part = slice(start, start + FRONTIER // FAN_OUT)
            child = (node[part, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            real = child < below
            open_.append((depth + 1, np.repeat(query[part], FAN_OUT)[real], child[real],
                          np.repeat(apart[part], FAN_OUT)[real]))
