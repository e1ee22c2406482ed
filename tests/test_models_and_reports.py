"""The transformer, model figures, influence and surges on small made-up rows."""

import json
from datetime import datetime, timedelta

import numpy as np
import tokenizers
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from textcurrent.operators.transformer import TransformerModel, with_class, with_token_ids
from textcurrent.plans import influence, learning, neural, posts
from textcurrent.streaming import jobs


def test_transformer_classes_do_not_depend_on_batches(spark, sf001):
    model = TransformerModel.from_table(spark, sf001)
    texts = [None, "", "Hello there", "hello there", "ünï 😀 code", "word " * 900, *(f"text number {i}" for i in range(60))]
    given = spark.createDataFrame(list(enumerate(texts)), "id long, body string")
    ids = {r.id: r.ids for r in with_token_ids(given, model, "body").collect()}
    assert ids[0] == ids[1] == [0, 2] and len(ids[5]) == 512 and ids[2] != ids[3]
    assert all(row[0] == 0 and row[-1] == 2 for row in ids.values())
    classify = model.classifier()
    found = {r.id: r.sentiment for r in with_class(given.repartition(5), model, "body").collect()}
    assert found == {i: int(classify([ids[i]])[0]) for i in ids}


def test_words_are_tokenized_once_as_in_whole_texts(spark, sf001, monkeypatch):
    model, given = TransformerModel.from_table(spark, sf001), []

    class Recorded:
        def __init__(self, *args):
            self.__dict__["own"] = Tokenizer(*args)

        def __setattr__(self, name, value):
            setattr(self.own, name, value)

        def __getattr__(self, name):
            return lambda texts, **more: given.extend(texts) or getattr(self.own, name)(texts, **more)

    monkeypatch.setattr(tokenizers, "Tokenizer", Recorded)
    odd = ["it's  two\n \u00a0lines ", " \t", "a\x1c b\u3000\u3000c!", "\u200b x\u2028 y", "x" * 30 + " 12's"]
    encode = model.encoder()
    found = encode(odd) + encode(["the same words"] * 50 + ["words the same"])
    assert len(given) == len(set(given)) and given.count(" same") == 1
    vocabulary, merges = json.loads(model.vocabulary), model.merges.decode().split("\n")[1:]
    whole = Tokenizer(models.BPE(vocabulary, [tuple(m.split(" ")) for m in merges if m], unk_token="<unk>"))
    whole.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    assert [row[1:-1] for row in found[:len(odd)]] == [whole.encode(t).ids for t in odd]


def test_posts_are_scored_once_for_clusters(spark, sf001, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    def scored(*args):
        @F.udf("string")
        def read(body):
            seen.add(1)
            return body
        return posts.scored_posts(*args).withColumn("body", read("body"))

    monkeypatch.setattr(learning, "scored_posts", scored)
    rows = learning.emotion_text_clusters(spark, sf001).collect()
    assert sum(r.posts for r in rows) == seen.value == posts.scored_posts(spark, sf001).count()
    assert all(r.top_class is not None and len(r.top_words) == 5 for r in rows if r.posts > 5)


def test_classified_texts_are_merged_not_broadcast(spark, sf001, capsys):
    given = spark.createDataFrame([(1, "Hello there")], "id long, body string")
    with_class(given, TransformerModel.from_table(spark, sf001), "body").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_model_figures(spark):
    rows = [(1, 1, 1, 4), (1, 1, 2, 3), (2, 1, 2, 2), (2, 3, 1, 1)]
    given = spark.createDataFrame(rows, "gold_class int, a int, b int, n long")
    found = {r.model: r for r in neural.model_figures(given, ["a", "b"]).collect()}
    assert tuple(found["a"])[1:4] == (10, 7, 3) and tuple(found["b"])[1:4] == (10, 6, 2)
    # Model a: class 1 has 7 hits, 2 false; class 2 misses 3; class 3 is named once in vain.
    assert abs(found["a"].macro_f1 - (14 / 16 + 0 + 0) / 3) < 1e-12 and found["a"].accuracy == 0.7
    none = neural.model_figures(given.limit(0), ["a", "b"]).collect()
    assert [tuple(r)[1:] for r in none] == [(0, 0, 0, None, None)] * 2


def test_influence_solves_its_equation(spark, scratch_dir):
    links = [("a", "b"), ("a", "c"), ("b", "c"), ("d", "c"), ("c", "e"), ("e", "a")] + [("f", "g")]
    found = {r.account: r for r in influence.influence(
        spark.createDataFrame(links, "source string, target string"), scratch_dir).collect()}
    names = sorted(found)
    score = np.array([found[n].score for n in names])
    step = np.zeros((7, 7))
    for source in names:
        targets = [t for s, t in links if s == source] or names
        for target in targets:
            step[names.index(target), names.index(source)] = 1 / len(targets)
    assert abs(score.sum() - 1) < 1e-6 and np.allclose(score, 0.15 / 7 + 0.85 * step @ score, atol=1e-7)
    assert found["c"].mentioned_by == 3 and found["d"].mentioned_by == 0


def test_surges(spark):
    start = datetime(2025, 10, 20)
    counts = {0: 10, 5: 40, 24: 5, 25: 9, 26: 2, 60: 3}
    rows = [(start + timedelta(hours=h), 7, n) for h, n in counts.items()]
    hourly = spark.createDataFrame(rows, "window_start timestamp, sentiment int, messages long")
    found = {((r.hour - start).total_seconds() / 3600, r.previous_day) for r in jobs.surges(hourly, 3, 3).collect()}
    assert found == {(25, 45), (60, 0)}


def test_classifier_weighs_only_features_that_vary(spark, monkeypatch):
    rows = [(str(i), i % 2, "good day" if i % 2 else "bad day") for i in range(20)]  # made-up posts
    examples = spark.createDataFrame(rows, "post_id string, gold_class int, body string")
    models, fit = [], learning.LogisticRegression.fit
    monkeypatch.setattr(learning, "labelled_examples", lambda *_: examples)
    monkeypatch.setattr(learning.LogisticRegression, "fit",
                        lambda self, rows: models.append(fit(self, rows)) or models[-1])
    found = {r.post_id: r.predicted_class for r in learning.train_emotion_classifier(spark, "").collect()}
    assert found == {"0": 0, "5": 1, "10": 0, "15": 1}
    assert models[0].numFeatures == 2
