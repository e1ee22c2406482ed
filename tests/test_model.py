"""The linear model: scoring strategies agree with each other and with a brute force."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from textcurrent.functions import text
from textcurrent.operators import linear_model
from textcurrent.operators.linear_model import LinearModel

WEIGHTS = [("good", 0, 2), ("good", 1, 1), ("bad", 1, 3), ("ugly", 2, 1), ("ugly", 1, -1)]
BIASES = {0: 0, 1: 0, 2: 1}
# Made-up texts, including odd rows: empty, NULL, mixed case and repeated words.
TEXTS = ["Good good BAD", "", None, "ugly", "bad ugly ugly good", "nothing here", "GOOD"]


def brute_force(s):
    w = {}
    for tok, c, v in WEIGHTS:
        w.setdefault(tok, {})[c] = v
    toks = re.findall(r"[^\W\d_]+", (s or "").lower())[:510]
    scores = [BIASES[c] for c in sorted(BIASES)]
    for t, n in Counter(toks).items():
        for c, v in w.get(t, {}).items():
            scores[c] += v * n
    best = max(scores)
    return scores, scores.index(best)


def test_strategies_match_brute_force(spark):
    model = LinearModel.from_constants(spark, WEIGHTS, BIASES)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, body string")
    inline = {r.id: (list(r.s), r.c) for r in df.select(
        "id", model.scores(text.word_tokens("body")).alias("s")).withColumn(
        "c", model.argmax(F.col("s"))).collect()}
    joined = model.score_frame(df, ["id"], text.word_tokens("body"))
    joined = {r.id: (list(r.scores), r.c) for r in joined.withColumn(
        "c", model.argmax(F.col("scores"))).collect()}
    for i, t in enumerate(TEXTS):
        assert inline[i] == joined[i] == brute_force(t)


def test_copies_collapse_exactly(spark):
    model = LinearModel.from_constants(spark, WEIGHTS, BIASES)
    rows = [(1, "good bad"), (1, "good bad"), (1, "good bad"), (2, ""), (2, "")]
    df = spark.createDataFrame(rows, "id int, body string")
    got = {r.id: list(r.scores) for r in model.score_frame(df, ["id"], text.word_tokens("body")).collect()}
    assert got[1] == brute_force("good bad")[0]
    assert got[2] == brute_force("")[0]


def test_kept_texts_are_merged_not_broadcast(spark, capsys):
    model = LinearModel.from_constants(spark, WEIGHTS, BIASES)
    df = spark.createDataFrame([(1, "good bad")], "id int, body string")
    model.score_frame(df, ["id"], text.word_tokens("body"), ["body"]).explain()
    assert "SortMergeJoin" in capsys.readouterr().out


def test_texts_scored_in_one_pass(spark, capsys, monkeypatch):
    """Same scores as the join gives; copies are one row, and rows without a key are left out."""
    model = LinearModel.from_constants(spark, WEIGHTS, BIASES)
    rows = [*enumerate(TEXTS), *enumerate(TEXTS), (None, "good")]
    df = spark.createDataFrame(rows, "id int, body string")
    score = lambda: model.score_frame(df, ["id"], text.word_tokens("body"), ["body"], read_once=True)
    expected = [(i, t, brute_force(t)[0]) for i, t in enumerate(TEXTS)]
    score().explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and plan.count("Scan") == 1
    assert sorted((r.id, r.body, r.scores) for r in score().collect()) == expected
    monkeypatch.setattr(linear_model, "BROADCAST_BYTES", 0)  # weights too large for a task
    score().explain()
    assert "Join" in capsys.readouterr().out
    assert sorted((r.id, r.body, r.scores) for r in score().collect()) == expected


def test_top_gap(spark):
    model = LinearModel.from_constants(spark, WEIGHTS, BIASES)
    df = spark.createDataFrame([([3, 3, 1],), ([5, 1, 2],)], "s array<int>")
    assert [r.g for r in df.select(model.top_gap(F.col("s")).alias("g")).collect()] == [0, 3]
