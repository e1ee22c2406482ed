"""Per-post jobs on made-up posts, with results worked out by hand."""

import pytest

from textcurrent import schemas
from textcurrent.plans import posts
from textcurrent.streaming import jobs
from pyspark.sql import functions as F

POSTS = [("a.csv", 3, "Zebra ant, éclair"), ("a.csv", 1, None), ("a.csv", 2, "ant ant unknown"),
         ("a.csv", 2, "ant ant unknown"), ("b.csv", 7, "word " * 600)]


def tables(spark, folder):
    spark.createDataFrame([(None, "4", None, None, None, body, file, line) for file, line, body in POSTS],
                          schemas.POSTS).write.parquet(f"{folder}/posts.parquet")
    tokens = ["zebra", "ant", "antler", "an", "éclair", "ant"]
    spark.createDataFrame([(t, i, 1) for i, t in enumerate(tokens)], schemas.CLASS_WEIGHTS).write.parquet(
        f"{folder}/class_weights.parquet")


@pytest.mark.parametrize("limit", [posts.LOOKUP_WORDS, 4], ids=["looked up", "joined"])
def test_padded_ids(spark, scratch_dir, monkeypatch, limit):
    monkeypatch.setattr(posts, "LOOKUP_WORDS", limit)
    tables(spark, scratch_dir)
    rows = {(r.source_file, r.line_no): r for r in posts.pad_token_ids(spark, scratch_dir).collect()}
    ids = {("a.csv", 1): [0, 2], ("a.csv", 2): [0, 5, 5, 3, 2], ("a.csv", 3): [0, 7, 5, 8, 2],
           ("b.csv", 7): [0, *[3] * 510, 2]}
    assert {k: r.ids for k, r in rows.items()} == {k: v + [1] * (512 - len(v)) for k, v in ids.items()}
    assert {k: r.mask for k, r in rows.items()} == {k: [1] * len(v) + [0] * (512 - len(v)) for k, v in ids.items()}


def test_padding_keeps_posts_whole(spark, scratch_dir):
    """No row for each token, which would have to be sorted to put posts together again."""
    tables(spark, scratch_dir)
    plan = posts.pad_token_ids(spark, scratch_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and plan.count("Sort [") == 1


def test_padded_ids_of_odd_records(spark):
    """Records without a name, tokens or known words."""
    tokenized = spark.createDataFrame([(None, None, ["b"]), ("a", None, None), ("a", 1, []), ("a", 2, ["x", "a"])],
                                      "source_file string, line_no long, tokens array<string>")
    for words, b, a in (([("a", 4), ("b", 5)], 5, 4), ([], 3, 3)):
        rows = posts.padded_ids(tokenized, spark.createDataFrame(words, "token string, id int")).collect()
        assert {(r.source_file, r.line_no): r.ids[:sum(r.mask)] for r in rows} == {
            (None, None): [0, b, 2], ("a", None): [0, 2], ("a", 1): [0, 2], ("a", 2): [0, 3, a, 2]}


def test_first_records(spark, scratch_dir):
    tables(spark, scratch_dir)
    found = posts.first_feed_records(spark, scratch_dir, 2)
    assert sorted((r.source_file, r.line_no) for r in found.collect()) == [("a.csv", 1), ("a.csv", 2), ("b.csv", 7)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("WindowGroupLimit") > plan.rindex("Exchange hashpartitioning")  # limited before the shuffle


def test_audit_reads_footers_only(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "x", "in"), (2, None, "in"), (None, None, "in"), (4, "y", "out")],
                                 "a int, b string, part string")
    rows.repartition(3).write.partitionBy("part").parquet(f"{scratch_dir}/t")
    audit = jobs.audit_table(spark, f"{scratch_dir}/t", F.col("part") == "in", ["a", "b"])
    found = {r.column_name: (r.row_count, r.null_count) for r in audit.collect()}
    assert found == {"a": (3, 1), "b": (3, 2)} and audit.first().file_count >= 1
    assert "PushedAggregation: [COUNT(*)" in audit._jdf.queryExecution().executedPlan().toString()
