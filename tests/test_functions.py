"""Column functions checked against plain-Python versions on rows built here."""

from __future__ import annotations

import ast
import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from textcurrent.functions import payloads, text


def test_word_tokens_letters_only(spark):
    df = spark.createDataFrame([("Ab Ünïcode @ab_c1 日本語 x2y",), (None,), ("",)], "s string")
    rows = df.select(text.word_tokens("s").alias("t")).collect()
    assert rows[0].t == ["ab", "ünïcode", "ab", "c", "日本語", "x", "y"]
    assert rows[1].t == [] and rows[2].t == []


def test_word_tokens_cut_at_limit(spark):
    body = " ".join(f"w{'a' * (i % 3)}" for i in range(600))
    df = spark.createDataFrame([(body,)], "s string")
    r = df.select(text.word_tokens("s").alias("t"), F.size(text.all_word_tokens("s")).alias("n")).first()
    assert len(r.t) == 510 and r.n == 600


def test_hashtags_and_mentions(spark):
    df = spark.createDataFrame([("#Tag #tag ##Two_2 @Ann.. @bob_1 @ @.x #é",)], "s string")
    r = df.select(text.hashtags("s").alias("h"), text.mentions("s").alias("m")).first()
    assert sorted(r.h) == ["tag", "two_2", "é"]
    assert sorted(r.m) == [".x", "ann", "bob_1"]


def test_normalized_text(spark):
    df = spark.createDataFrame([("  Cafe\u0301   IS\u00a0open \t",), ("   ",)], "s string")
    rows = df.select(text.normalized_text("s").alias("n")).collect()
    assert rows[0].n == "caf\u00e9 is open"
    assert rows[1].n == ""


# Made-up scored records for the test, written the way Python's str(dict) writes them.
_text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)


@settings(max_examples=60, deadline=None)
@given(messages=st.lists(_text, min_size=1, max_size=8))
def test_dict_literal_matches_python(spark, messages):
    rows = [(str({"message": m, "sentiment": i % 28}),) for i, m in enumerate(messages)]
    df = spark.createDataFrame(rows, "t string")
    obj = payloads.parse_object(F.col("t"), allow_literal=True)
    got = df.select(payloads.field_value(obj, "message", "string").alias("m"),
                    payloads.field_value(obj, "sentiment", "int32").alias("s")).collect()
    for (src,), r in zip(rows, got):
        expected = ast.literal_eval(src)
        assert r.m == expected["message"]
        assert r.s == expected["sentiment"]


def test_payload_reasons(spark):
    fields = (("name", "string"), ("age", "int32"))
    cases = [
        (b'{"name":"a","age":41}', "ok"), (b'{"name":"a"}', "ok"), (b'{"Name":"a"}', "no_known_keys"),
        (b'{"name":"a","age":"30"}', "wrong_type"), (b'{"name":"a","age":3000000000}', "wrong_type"),
        (b'{"name":5}', "wrong_type"), (b"nope", "not_object"), (b"[1]", "not_object"),
        (b'{"name":"a"', "not_object"), (b"", "empty_payload"), (b"a\xff", "invalid_utf8"),
        (None, "null_payload"), (b'{"name":null,"age":1,"x":[1]}', "ok"),
    ]
    df = spark.createDataFrame([(bytearray(c[0]) if c[0] is not None else None,) for c in cases],
                               "v binary")
    got = [r.r for r in df.select(payloads.reason(F.col("v"), fields).alias("r")).collect()]
    assert got == [c[1] for c in cases]


def test_prefix_reason(spark):
    fields = (("sentiment", "string"), ("tweet", "string"))
    df = spark.createDataFrame([(bytearray(b'Processed: {"sentiment":"4","tweet":"x"}'),),
                                (bytearray(b'{"sentiment":"4","tweet":"x"}'),)], "v binary")
    got = [r.r for r in df.select(payloads.reason(F.col("v"), fields, prefix="Processed: ")
                                  .alias("r")).collect()]
    assert got == ["ok", "missing_prefix"]


def test_utf8_helpers(spark):
    df = spark.createDataFrame([(bytearray(b"ok"),), (bytearray(b"a\xff"),), (bytearray(b""),),
                                (None,)], "v binary")
    rows = df.select(payloads.utf8_text(F.col("v")).alias("t"),
                     payloads.is_utf8(F.col("v")).alias("ok")).collect()
    assert [(r.t, r.ok) for r in rows] == [("ok", True), (None, False), ("", True), (None, None)]


