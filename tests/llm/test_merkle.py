"""The manifest's digests, proofs and checks against a tree built in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from textcurrent.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes, arity):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + arity]) for i in range(0, len(levels[-1]), arity)])
    return levels


def climb(levels, at, value, siblings, arity):
    for level in levels[:-1]:
        start = at - at % arity
        run = level[start:start + arity]
        siblings += run[:at - start] + run[at - start + 1:]
        value = digest(*run[:at - start], value, *run[at - start + 1:])
        at //= arity
    return value


def expected(rows, arity=2):
    parts = {}
    for part, doc_id, leaf, claimed in sorted(
            rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        parts.setdefault(part, []).append((doc_id, leaf, claimed))
    trees = [tree([leaf for _, leaf, _ in own], arity) for own in parts.values()]
    top, out = tree([t[-1][0] for t in trees], arity), []
    for place, (own, levels) in enumerate(zip(parts.values(), trees)):
        for at, (doc_id, leaf, claimed) in enumerate(own):
            siblings = []
            folded = climb(levels, at, claimed, siblings, arity)
            folded = climb(top, place, folded, siblings, arity)
            out.append((doc_id, leaf, levels[-1][0], top[-1][0], digest(*siblings), folded, folded == top[-1][0]))
    return sorted(out, key=str)


@pytest.mark.parametrize("arity,levels", [(2, 12), (2, 2), (3, 1)])
def test_records_match_a_plain_tree(spark, arity, levels):
    sizes = {None: 3, "": 1, "é": 5, "z": 8, "en": 45}
    rows = [(part, i * 7 % 50, digest(f"{part} {i}"), digest(f"{part} {i}" if i % 3 else "changed"))
            for part, size in sizes.items() for i in range(size)]
    rows += [rows[-1], ("en", None, digest("no id"), digest("no id"))]
    given = spark.createDataFrame([(*r, "x") for r in rows],
                                  "part string, doc_id long, leaf string, claimed string, digest string")
    found = merkle.check_records(given, merkle.TreeShape(arity, levels)).collect()
    assert sorted(map(tuple, found), key=str) == expected(rows, arity)


def test_one_record_and_none(spark):
    given = lambda rows: spark.createDataFrame(rows, "part string, doc_id long, leaf string, claimed string")
    leaf = digest("only")
    assert [tuple(r) for r in merkle.check_records(given([("en", 1, leaf, leaf)])).collect()] == [
        (1, leaf, leaf, leaf, digest(), leaf, True)]
    assert merkle.check_records(given([])).collect() == []


def test_record_digest(spark):
    row = spark.createDataFrame([(12, None, "é", "")], "a long, b string, c string, d string")
    assert row.select(merkle.record_digest(*map(F.col, "abcd"))).first()[0] == digest("2:12", "-", "2:é", "0:")
