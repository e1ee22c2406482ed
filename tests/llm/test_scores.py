"""Toxicity, quality and top products: exact inference, held-out accuracy, brute force."""

import itertools
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from textcurrent.llm import chain_field, nearest, quality_rank, toxic_spans


def test_marginals_match_enumeration():
    draw = np.random.default_rng(2)
    model = chain_field.ChainField(pairs=draw.normal(size=(2, 2)), first=draw.normal(size=2))
    scores, starts = draw.normal(size=9) * 2, np.array([0, 4])
    total, one = 0.0, np.zeros(9)
    for labels in itertools.product((0, 1), repeat=9):
        weight = sum(s * l for s, l in zip(scores, labels))
        weight += sum(model.first[labels[i]] if i in starts else model.pairs[labels[i - 1], labels[i]]
                      for i in range(9))
        total += np.exp(weight)
        one += np.exp(weight) * np.array(labels)
    assert np.allclose(chain_field.marginals(scores, starts, model), one / total)


def test_toxic_spans(spark):
    # Invented words; "grubbish" and its forms stand for insults.
    draw = random.Random(3)
    words = ["".join(draw.choices("aeioustrnl", k=draw.randint(2, 9))) for _ in range(300)]
    docs, labels = [], []
    for i in range(300):
        text = draw.choices(words, k=60)
        if i % 3 == 0:
            text[draw.randrange(60)] = "grubbish" + draw.choice(["", "er", "es", "!"])
        docs.append((i, " ".join(text)))
        labels.append((i, int(i % 3 == 0)))
    docs += [(1000, None), (1001, ""), (1002, "a calm\tday, Grubbishing grubbishly away"), (1002, "a")]
    given = spark.createDataFrame(docs, "doc_id long, text string")
    model = toxic_spans.learn(given, spark.createDataFrame(labels[:200], "doc_id long, toxic int"))
    rows = toxic_spans.toxicity(given, model).collect()
    assert len(rows) == len(docs)
    for row in rows:
        if 200 <= row.doc_id < 300:
            assert (row.score >= toxic_spans.THRESHOLD) == (row.doc_id % 3 == 0)
    spans = [row.spans for row in rows if row.doc_id == 1002]
    assert [[tuple(s) for s in found] for found in spans] == [[(12, 34)], []]
    assert [row.score for row in rows if row.doc_id in (1000, 1001)] == [0.0, 0.0]


def test_one_suspicious_word_is_not_enough():
    # Invented words; "vromlich" begins words of toxic texts often, and of clean ones by chance.
    draw = random.Random(8)
    words = ["".join(draw.choices("aeioustrnl", k=draw.randint(2, 9))) for _ in range(300)]
    texts, toxic = [], []
    for i in range(600):
        text, bad = draw.choices(words, k=80), i % 6 == 0
        for _ in range(draw.randint(4, 8) if bad else i % 12 == 1):
            text[draw.randrange(80)] = "vromlich" + draw.choice(words)
        texts.append(" ".join(text))
        toxic.append(int(bad))
    model = toxic_spans.train(texts[:400], toxic[:400])
    held = pa.RecordBatch.from_pydict({"doc_id": list(range(400, 600)), "text": texts[400:]})
    scores = [s for out in toxic_spans._tagger(model, False)(iter([held])) for s in out.column("score").to_pylist()]
    assert [int(s >= toxic_spans.THRESHOLD) for s in scores] == toxic[400:]


def test_toxicity_without_labels(spark):
    given = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxic_spans.toxicity(given, toxic_spans.learn(given, none)).first().score < 0.01


def test_quality_ranks_held_out_texts(spark):
    draw = random.Random(5)
    docs, labels = [], []
    for i in range(240):  # invented texts; every fourth one shouts
        words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(40)]
        docs.append((i, "!! ".join(words).upper() if i % 4 == 0 else " ".join(words) + "."))
        labels.append((i, int(i % 4 != 0)))
    given = spark.createDataFrame([*docs, (900, None), (901, "")], "doc_id long, text string")
    ranking = quality_rank.learn(given, spark.createDataFrame(labels[:120], "doc_id long, quality int"))
    score = {r.doc_id: r.score for r in quality_rank.quality(given, ranking).collect()}
    assert all((score[i] >= 0.5) == bool(good) for i, good in labels[120:])
    assert score[900] == score[901] and 0 <= score[900] <= 1
    none = quality_rank.learn(given, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in quality_rank.quality(given, none).collect()} == {0.5}


def test_quality_learns_from_every_label(spark):
    """Of 20,100 invented texts, the last 100 by hash alone show that a question mark is bad."""
    texts = spark.range(20_100).withColumnRenamed("id", "doc_id")
    last = {r.doc_id for r in texts.orderBy(F.xxhash64("doc_id").desc(), F.desc("doc_id")).limit(100).collect()}
    docs = [(i, "a calm day?" if i in last else "a calm day.") for i in range(20_100)]
    ranking = quality_rank.learn(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(
        [(i, int(i not in last)) for i in range(20_100)], "doc_id long, quality int"))
    good, bad = ranking.score(np.array([quality_rank.features("a calm day."), quality_rank.features("a calm day?")]))
    assert good > 0.5 > bad


def test_quality_steps_take_no_more_tasks_than_cores(spark, monkeypatch):
    seen, rank, cores = [], quality_rank.rank, spark.sparkContext.defaultParallelism
    monkeypatch.setattr(quality_rank, "GROUP", 10)
    monkeypatch.setattr(quality_rank, "SCARCE", 1)
    monkeypatch.setattr(quality_rank, "rank", lambda rows: seen.append(
        (rows.rdd.getNumPartitions(), rows.select("group").distinct().count())) or rank(rows))
    n = 30 * cores  # invented texts, about ten to a group; every third one is bad
    docs = spark.createDataFrame([(i, "a day?" if i % 3 == 0 else "a day.") for i in range(n)],
                                 "doc_id long, text string")
    ranking = quality_rank.learn(docs, docs.selectExpr("doc_id", "int(doc_id % 3 != 0) as quality"))
    tasks, groups = seen[0]
    assert tasks <= cores < groups
    good, bad = ranking.score(np.array([quality_rank.features("a day."), quality_rank.features("a day?")]))
    assert good > 0.5 > bad


def test_top_products_match_brute_force(spark):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(700, 8)).round(2)
    vectors[100:400] = vectors[100]  # one vector that many rows hold
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None] * 4), (902, [float("nan")] * 8), (903, [float("inf")] * 8)]
    given = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest.top_products(given, given.where("vec_id % 50 = 0")).collect()
    whole = np.floor(vectors.astype(np.float32).astype(float) * 1024)
    expected = set()
    for query in range(0, 700, 50):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != query][:10]
        expected |= {(query, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected
    few = given.where("vec_id < 3")
    assert nearest.top_products(few, few).count() == 6
    assert nearest.top_products(given.where("vec_id = 900"), given).collect() == []


def test_top_products_of_large_components(spark):
    given = spark.createDataFrame([(1, [3e6, 0.0]), (2, [1.0, 2.0]), (3, [-1.0, 0.0])],
                                  "vec_id long, embedding array<double>")
    found = nearest.top_products(given, given.where("vec_id = 1"), 1).collect()
    assert [tuple(r) for r in found] == [(1, 1, 2, 3_000_000 * 1024 * 1024)]
