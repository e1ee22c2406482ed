"""Fingerprint groups against a comparison of all pairs."""

import random
import re

import numpy as np
from xxhash import xxh64_intdigest

from textcurrent.llm import fingerprints, gray_index

DOCS = "doc_id long, text string, code string, run string"


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    width = min(3, len(words))
    hashes = [xxh64_intdigest(" ".join(words[i:i + width]).encode(), 42)
              for i in range(len(words) - width + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(codes):
    root = list(range(len(codes)))
    for a in range(len(codes)):
        for b in range(a):
            if (codes[a] ^ codes[b]).bit_count() <= 2 and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return root


def test_groups_match_all_pairs(spark):
    draw, words = random.Random(9), [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\v\r\n", "One", "one two", "ONE\ttwo  three", "É one \x1c   two", "a " * 9000]
    for _ in range(30):
        base = draw.choices(words, k=draw.randint(60, 400))
        texts.append(" ".join(base))
        for _ in range(6):
            base[draw.randrange(len(base))] = draw.choice(words)
            texts.append("  ".join(base))
    rows = fingerprints.similar_groups(
        spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], DOCS)).collect()
    codes = [fingerprint(t) for t in texts]
    root = components(codes)
    assert len(set(root)) < len(set(codes)) - 20
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        i: (f"{c:016x}", root[i]) for i, c in enumerate(codes)}


def test_repeated_rows_and_empty_table(spark):
    given = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    rows = fingerprints.similar_groups(given([(7, "a b"), (7, "a b"), (3, "c")])).collect()
    assert sorted((r.doc_id, r.component_id) for r in rows) == [(3, 3), (7, 7), (7, 7)]
    assert fingerprints.similar_groups(given([])).collect() == []


def test_index_finds_every_near_code(monkeypatch):
    """A dense cluster, random codes and pieces smaller than a level of the index."""
    monkeypatch.setattr(gray_index, "FRONTIER", 256)
    draw = random.Random(2)
    codes = {draw.getrandbits(64) for _ in range(300)}
    centre = draw.getrandbits(64)
    codes |= {centre ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) for _ in range(500)}

    def rank(code):
        for shift in (1, 2, 4, 8, 16, 32):
            code ^= code >> shift
        return code

    ordered = sorted(codes, key=rank)
    assert all((rank(c) ^ rank(c) >> 1) == c for c in ordered)
    array, item = np.array(ordered, np.uint64), np.arange(len(ordered))
    forest = gray_index.Forest(len(ordered))
    gray_index.link_near(array, array, 2, forest, item, item)
    assert forest.root.tolist() == components(ordered)
