"""Merges, reruns and stages joined by topics on small made-up rows."""

import itertools
from datetime import datetime

from pyspark.sql import functions as F

from textcurrent.operators.linear_model import LinearModel
from textcurrent.plans import feed, landing, post_reports, topics
from textcurrent.sources import folders
from textcurrent.sources.topics import TopicSource
from textcurrent.streaming import jobs

POSTS = "post_id string, label string, posted_at string, user_name string, body string, source_file string, line_no long"
SCORED = "partition int, offset long, message string, sentiment int, timestamp timestamp"


def test_merging_posts_in_any_order_and_split(spark, scratch_dir):
    rows = [(" 7", "0", "d", "u", "first", "a.csv", 1), ("7", "4", "d", "u", "fixed", "b_fix.csv", 1),
            ("7", "4", "d", "u", None, "a.csv", 9), ("8", "0", "d", "u", "x", "a.csv", 2),
            (None, "0", "d", "u", "x", "a.csv", 3), ("  ", "0", "d", "u", "x", "a.csv", 4)]
    expected = {("7", "fixed", 3), ("8", "x", 1)}
    for i, split in enumerate([[rows], [rows, rows], [rows[:1], rows[1:]], [rows[1:], rows[:2], rows]]):
        table = post_reports.post_versions(spark, f"{scratch_dir}/{i}")
        for part in split:
            post_reports.merge_posts(table, spark.createDataFrame(part + part[:1], POSTS))
        found = post_reports.current_posts(table.read()).collect()
        assert {(r.post_id, r.body, r.versions) for r in found} == expected and len(found) == 2


def test_landing_reads_what_the_classifier_published(spark, sf001, scratch_dir):
    target = TopicSource(f"{scratch_dir}/scored")
    log = TopicSource.log_table(sf001)
    jobs.run_classify(log.stream(spark, topics.TAGGED), LinearModel.from_tables(spark, sf001), target,
                      f"{scratch_dir}/quarantine", f"{scratch_dir}/checkpoint")
    landed = landing.landed_scored(target.read(spark, topics.SCORED))
    readable = log.read(spark, topics.TAGGED).where(F.expr("is_valid_utf8(cast(value as string))"))
    assert landed.count() == readable.count() > 0


def test_feed_messages_have_positions_of_their_own(spark, scratch_dir):
    lines = [(i, f"f{i % 3}.csv", i // 3 + 1, f'"4","{i}","d","q","u","text {i}"' if i % 5 else "bad")
             for i in range(60)]
    parsed = feed.parse_records(spark.createDataFrame(
        lines, "line_id long, source_file string, line_no long, line string"))
    target = TopicSource(f"{scratch_dir}/raw")
    feed.publish_feed(parsed, target, f"{scratch_dir}/quarantine", "first export")
    sent = target.read(spark, topics.RAW)
    assert sent.select("partition", "offset").distinct().count() == sent.count() == 48
    assert folders.read_all(spark, f"{scratch_dir}/quarantine").count() == 12
