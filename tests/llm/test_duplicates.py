"""Near copies, exact copies and repeated strings against brute force on made-up texts."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from textcurrent.llm import exact_copies, fuse_filter, near_copies, repeated_spans
from textcurrent.llm.components import connected_components
from textcurrent.llm.staging import Stage

DOCS = "doc_id long, text string, kept string, score double"


def table(spark, texts, ids=None):
    """Documents with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in zip(ids or range(len(texts)), texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    found = [None, "", " \t\n", "Two words", "two  WORDS", "É two words", "a " * 3000, "a " * 2999]
    for _ in range(12):
        base = draw.choices(words, k=draw.randint(20, 260))
        found.append(" ".join(base))
        for _ in range(6):  # edited copies on both sides of the similarity
            copy = list(base)
            for _ in range(draw.randint(0, 5)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            found.append(" ".join(copy))
    return found


def components(texts):
    sets = []
    for text in texts:
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        width = min(5, len(words))
        sets.append({tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set())
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return sets, root


def test_near_copies_match_brute_force(spark, texts):
    sets, root = components(texts)
    rows = near_copies.near_copy_groups(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def test_near_copies_in_a_crowd_of_one_template(spark, monkeypatch):
    """Pairs of close variants find each other among many that are just too different."""
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 3000, raising=False)  # several blocks a bucket
    draw, template, texts = random.Random(21), [f"w{i}" for i in range(304)], []
    for variant in range(100):
        places = draw.sample(range(2, 304, 5), 8)
        for half, own in (("a", places[:6]), ("b", places[2:])):
            texts.append(" ".join(f"v{variant}{half}" if i in own else w for i, w in enumerate(template)))
    draw.shuffle(texts)
    rows = near_copies.near_copy_groups(table(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(components(texts)[1]))


def test_near_copies_of_repeated_rows_and_empty_table(spark):
    rows = near_copies.near_copy_groups(table(spark, ["a b", "a b", "c"], [7, 7, 3])).collect()
    assert sorted((r.doc_id, r.component_id) for r in rows) == [(3, 3), (7, 7), (7, 7)]
    assert near_copies.near_copy_groups(table(spark, [])).collect() == []


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(10, 40)]
    star = [(100, i) for i in range(101, 150)]
    links = spark.createDataFrame(chain + star + [(5, 5)], "a long, b long")
    rows = connected_components(links, Stage(spark, "test")).collect()
    assert {r.id: r.root for r in rows} == {**{i: 10 for i in range(10, 41)},
                                            **{i: 100 for i in range(100, 150)}}


def test_exact_copies(spark):
    given = ["Same", "sAME", None, "", "É", "é", "same", "other"]
    rows = exact_copies.copies_by_halves(table(spark, given)).collect()
    plain = [(t or "").translate({c: c + 32 for c in range(65, 91)}) for t in given]
    size, last = Counter(plain), {t: i for i, t in enumerate(plain)}
    assert {tuple(r) for r in rows} == {
        (i, last[t], size[t], last[t] == i, sha256(t.encode()).hexdigest()) for i, t in enumerate(plain)}
    assert exact_copies.copies_by_halves(table(spark, [])).collect() == []


def test_filter_never_misses_a_member():
    draw = np.random.default_rng(1)
    for size in (0, 1, 3, 50, 20_000):
        keys = draw.integers(0, 2**63, size).astype(np.uint64)
        built = fuse_filter.build(np.concatenate([keys, keys[:1]]))
        assert fuse_filter.contains(built, keys).all()
        strangers = draw.integers(0, 2**63, 20_000).astype(np.uint64)
        assert fuse_filter.contains(built, strangers).mean() < 0.02


def cut_by_brute_force(given):
    seen = Counter(raw[i:i + 400] for raw in ((t or "").encode() for t in given)
                   for i in range(len(raw) - 399))
    expected = {}
    for i, text in enumerate(given):
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for at in range(len(raw) - 399):
            if seen[raw[at:at + 400]] > 1:
                gone[at:at + 400] = True
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = int((gone[1:] < gone[:-1]).sum())
        expected[i] = (len(raw), int(gone.sum()), spans, sha256(kept).hexdigest())
    return expected


def test_repeated_strings_match_brute_force(spark):
    draw = random.Random(8)
    noise = lambda n: "".join(draw.choices("abcdefgh é", k=n))
    passage, edge = noise(900), noise(390)
    given = [None, "", "short", noise(700) + passage, passage[:500] + noise(30), noise(50) + passage[300:] + "z",
             edge + noise(500), edge + noise(500), "ab" * 600, noise(399), noise(2000), passage + passage]
    rows = repeated_spans.cut_repeated_spans(table(spark, given)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == cut_by_brute_force(given)
    assert repeated_spans.cut_repeated_spans(table(spark, [])).collect() == []


def test_strings_around_a_very_common_line_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "GROUP", 5)  # so that 60 texts are a crowd
    kept, keep = [], repeated_spans.Stage.keep
    monkeypatch.setattr(repeated_spans.Stage, "keep", lambda self, rows: kept.append(keep(self, rows)) or kept[-1])
    draw = random.Random(5)
    noise = lambda n: "".join(draw.choices("abcdefgh ", k=n))
    line, before, after = noise(250), noise(400), noise(400)
    given = [noise(400) + line + noise(400) for _ in range(60)]
    for _ in range(20):  # these also share some of what stands around the line
        left, right = draw.randrange(300), draw.randrange(300)
        given.append(noise(400) + before[400 - left:] + line + after[:right] + noise(400))
    given += [before + line + after, "x" + before + line + after[:100], noise(90) + line + noise(90)]
    rows = repeated_spans.cut_repeated_spans(table(spark, given)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == cut_by_brute_force(given)
    compared = next(t for t in kept if "open" in t.columns)
    assert 0 < compared.count() < 5_000  # the texts have over 15,000 strings around the line


def test_passages_are_sampled_in_one_python_process_per_task(spark, monkeypatch, capsys):
    kept, keep = [], repeated_spans.Stage.keep
    monkeypatch.setattr(repeated_spans.Stage, "keep", lambda self, rows: kept.append(rows) or keep(self, rows))
    repeated_spans.cut_repeated_passages(table(spark, ["a day"]), 50)
    kept[0].explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
