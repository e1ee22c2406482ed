"""Streams over several runs: what arrives later, restarts and repeated attempts.

All messages and exports here are made up for the tests.
"""

from __future__ import annotations

import os
import time
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from textcurrent import schemas
from textcurrent.operators.transformer import TransformerModel, with_class
from textcurrent.plans import batches, landing, topics
from textcurrent.sources.topics import TopicSource
from textcurrent.streaming import jobs, stateful
from textcurrent.streaming.exports import ExportService
from textcurrent.streaming.progress import read_log

START = datetime(2025, 10, 20)


def messages(spark, rows, topic=topics.RAW):
    """Messages from (partition, offset, value, minutes after the start)."""
    return spark.createDataFrame(
        [(topic, p, o, None, None if v is None else bytearray(v.encode()), START + timedelta(minutes=m), 0)
         for p, o, v, m in rows], schemas.TOPIC_MESSAGE)


def values(df):
    return sorted(bytes(r.value).decode() for r in df.collect())


# ----------------------------------------------------------------------------- topic folders
def test_each_batch_of_a_publisher_is_published_once(spark, scratch_dir):
    topic = TopicSource(f"{scratch_dir}/topic")
    own = lambda text: messages(spark, [(0, 0, text, 0), (1, 0, text + "!", 0)]).drop("offset")
    topic.publish(own("a"), "one", 0)
    topic.publish(own("again"), "one", 0)   # the attempt after a failure
    topic.publish(own("b"), "two", 0)       # another publisher's batch of the same number
    topic.publish(own("c"), "one", 1)
    found = topic.read(spark)
    assert values(found) == ["a", "a!", "b", "b!", "c", "c!"]
    assert found.select("partition", "offset").distinct().count() == 6
    order = [bytes(r.value).decode() for r in found.where("partition = 0").orderBy("offset").collect()]
    assert order == ["a", "b", "c"]


def test_positions_go_on_after_a_batch_without_messages(spark, scratch_dir):
    topic = TopicSource(f"{scratch_dir}/topic")
    for i, batch in enumerate([messages(spark, [(0, 0, "a", 0), (0, 6, "b", 0)]), messages(spark, []),
                               messages(spark, [(0, 0, "c", 0)]).drop("offset")]):
        topic.publish(batch, "one", i)
    found = {bytes(r.value).decode(): r.offset for r in topic.read(spark).collect()}
    assert found["a"] == 0 and found["b"] == 6 and found["c"] >= 7


def test_unfinished_batches_are_not_read(spark, scratch_dir):
    topic, later = TopicSource(f"{scratch_dir}/topic"), TopicSource(f"{scratch_dir}/later")
    topic.publish(messages(spark, [(0, 0, "done", 0)]), "one")
    messages(spark, [(0, 1, "unfinished", 0)]).write.parquet(f"{topic.location}/_staged-x")
    assert values(topic.read(spark)) == ["done"]
    jobs.run_relay(topic.stream(spark, topics.RAW), later, f"{scratch_dir}/checkpoint")
    assert values(later.read(spark)) == ["Processed: done"]


def test_a_sink_of_spark_is_read_by_its_commit_log(spark, scratch_dir):
    """A file that a failed batch left in the folder of a file sink is no message."""
    one, sink = TopicSource(f"{scratch_dir}/one"), f"{scratch_dir}/sink"
    one.publish(messages(spark, [(0, 0, "done", 0)]), "one")
    jobs.run_stream(one.stream(spark).writeStream.format("parquet"), f"{scratch_dir}/c1", sink)
    messages(spark, [(0, 1, "left over", 0)]).write.mode("append").parquet(sink)
    jobs.run_relay(TopicSource(sink).stream(spark), TopicSource(f"{scratch_dir}/out"), f"{scratch_dir}/c2")
    assert values(TopicSource(f"{scratch_dir}/out").read(spark)) == ["Processed: done"]


def test_latest_misses_nothing_between_two_runs(spark, scratch_dir):
    topic, out, checkpoint = (TopicSource(f"{scratch_dir}/topic"), TopicSource(f"{scratch_dir}/out"),
                              f"{scratch_dir}/checkpoint")
    run = lambda: jobs.run_relay(topic.stream(spark, starting="latest", checkpoint=checkpoint), out, checkpoint)
    topic.publish(messages(spark, [(0, 0, "history", 0)]), "one", 0)
    time.sleep(1.1)
    run()
    topic.publish(messages(spark, [(0, 1, "while stopped", 0)]), "one", 1)
    time.sleep(1.1)
    run()
    run()
    assert values(out.read(spark)) == ["Processed: while stopped"]


def test_copied_messages_keep_their_keys_together(spark, scratch_dir):
    source, target = TopicSource(f"{scratch_dir}/a"), TopicSource(f"{scratch_dir}/b")
    rows = messages(spark, [(p, o, f"{p} {o}", 0) for p in range(1500) for o in (0, 1)])
    source.publish(rows.withColumn("key", F.when(F.col("partition") % 2 == 0, F.lit(b"k"))), "one")
    for _ in "ab":
        jobs.run_copy(source.stream(spark), target, "copy", f"{scratch_dir}/checkpoint", 3)
    found = target.read(spark, "copy")
    assert found.count() == found.select("partition", "offset").distinct().count() == 3000
    assert found.where("key IS NOT NULL").select("partition").distinct().count() == 1


# ----------------------------------------------------------------------------- state
def test_first_deliveries_over_restarts(spark, scratch_dir):
    topic, out, checkpoint = TopicSource(f"{scratch_dir}/topic"), f"{scratch_dir}/out", f"{scratch_dir}/checkpoint"
    batches = [[(0, 0, "a", 5), (0, 1, "a", 6), (1, 0, None, 0), (1, 1, None, 0)],
               [(0, 2, "a", 9000), (0, 3, "b", 9)], [(1, 2, "b", 8), (1, 3, "a", 7)]]
    for i, rows in enumerate(batches):
        topic.publish(messages(spark, rows), "one", i)
        stateful.run_first_deliveries(topic.stream(spark), out, checkpoint)
    found = stateful.read_first_deliveries(spark, out)
    assert sorted((r.partition, r.offset) for r in found.collect()) == [(0, 0), (1, 0), (1, 1), (1, 2)]
    written = spark.read.parquet(out).where("value IS NOT NULL").select("at.partition", "at.offset").collect()
    assert sorted(map(tuple, written)) == [(0, 0), (0, 3), (1, 2)]  # no copy, and a correction for b


def test_relay_delay_of_joined_streams(spark, scratch_dir):
    raw, tagged, out = TopicSource(f"{scratch_dir}/raw"), TopicSource(f"{scratch_dir}/tagged"), f"{scratch_dir}/out"
    day = 24 * 60
    source = [[(0, 0, "x", 0), (0, 1, "x", 10), (1, 1, "x", 10), (0, 2, "old", 0)], [(2, 0, "late", 3 * day)]]
    relayed = [[(0, 0, "Processed: x", 11), (0, 1, "Processed: x", 9), (0, 2, "Processed: old", 2 * day + 1),
                (0, 3, "x", 11), (0, 4, "Processed: late", 3 * day + 1)], [(0, 5, "Processed: late", 3 * day)]]
    for i in (0, 1):  # the raw message of one tagged message arrives after it
        raw.publish(messages(spark, source[i]), "one", i)
        tagged.publish(messages(spark, relayed[i], topics.TAGGED), "one", i)
        query = stateful.run_relay_latency(raw.stream(spark), tagged.stream(spark), out, f"{scratch_dir}/checkpoint")
    found = {r.offset: (r.raw_partition, r.raw_offset, r.latency_us) for r in
             stateful.read_relay_latency(spark, out).collect()}
    minute = 60_000_000
    assert found == {0: (0, 1, minute), 1: (0, 0, 9 * minute), 4: (2, 0, minute), 5: (2, 0, 0)}
    state = query.lastProgress["stateOperators"][0]
    assert state["numRowsTotal"] < 10  # messages of the first day are forgotten


def test_joined_streams_agree_with_the_batch_join(spark, sf001):
    log = lambda topic: topics.topic_log(spark, sf001, topic).where("value IS NOT NULL")
    batch = topics.relay_latency_pairs(log(topics.RAW), log(topics.TAGGED)).drop("timestamp")
    assert sorted(stateful.relay_latency_join(spark, sf001).collect()) == sorted(batch.collect())


def test_watermark_drops_only_what_comes_too_late(spark, scratch_dir):
    """The last message of eight is seven hours older than the one before."""
    times = [0, 60, 120, 180, 240, 300, 480, 50]
    rows = [(0, i, '{"message": "m", "sentiment": 1}', m) for i, m in enumerate(times)]
    messages(spark, rows, topics.SCORED).write.parquet(f"{scratch_dir}/topic_log.parquet")
    found = {r.window_start.hour: (r.messages, r.dropped) for r in
             stateful.watermark_late_drops(spark, scratch_dir).collect()}
    assert found == {0: (2, 1)} | {h: (1, 0) for h in (1, 2, 3, 4, 5, 8)}


def test_class_counts_go_on_after_a_restart(spark, scratch_dir):
    topic, out = TopicSource(f"{scratch_dir}/topic"), f"{scratch_dir}/out"
    for i, times in enumerate(([0, 1500, 1501], [1502, 2])):
        rows = [(i, o, '{"message": "m", "sentiment": 4}', m) for o, m in enumerate(times)]
        topic.publish(messages(spark, rows, topics.SCORED), "one", i)
        jobs.run_class_counts(topic.stream(spark), out, f"{scratch_dir}/checkpoint")
    counts = jobs.read_class_counts(spark, out)
    assert sorted(r.messages for r in counts.collect()) == [2, 3]
    assert [(r.sentiment, r.messages, r.previous_day) for r in jobs.surges(counts, 3, 3).collect()] == [(4, 3, 0)]


def test_one_stream_lands_and_quarantines(spark, scratch_dir):
    topic, out = TopicSource(f"{scratch_dir}/topic"), f"{scratch_dir}/out"
    people = [(0, 0, '{"name": "Ann", "age": 4}', 0), (0, 1, '{"name": "Bo", "age": "x"}', 0), (0, 2, "nope", 0)]
    topic.publish(messages(spark, people, topics.PEOPLE), "people")
    topic.publish(messages(spark, [(0, 0, '{"message": "m", "sentiment": 3}', 0)], topics.SCORED), "scored")
    for _ in "ab":
        jobs.run_quarantine(topic.stream(spark), out, f"{scratch_dir}/checkpoint")
    assert [(r.name, r.age) for r in jobs.read_records(spark, out, topics.PEOPLE).collect()] == [("Ann", 4)]
    assert [(r.message, r.sentiment) for r in jobs.read_records(spark, out, topics.SCORED).collect()] == [("m", 3)]
    bad = spark.read.parquet(out).where(F.col("route") == landing.QUARANTINE).collect()
    assert sorted((bytes(r.payload).decode(), r.reason) for r in bad) == [
        ("nope", "not_object"), (people[1][2], "wrong_type")]


def test_a_running_stream_reports_its_progress(spark, scratch_dir):
    topic, checkpoint, log = (TopicSource(f"{scratch_dir}/topic_log.parquet"), f"{scratch_dir}/checkpoint",
                              f"{scratch_dir}/log")
    for i in (0, 1):
        topic.publish(messages(spark, [(0, 10 * i + o, "x", 0) for o in (0, 2)] + [(1, i, "y", 0)]), "one", i)
        jobs.run_relay(topic.stream(spark), TopicSource(f"{scratch_dir}/out"), checkpoint, log=log)
    read_log(spark, log, checkpoint, "relay_raw").write.parquet(f"{scratch_dir}/batch_log.parquet")
    found = sorted(map(tuple, batches.batch_progress_report(spark, scratch_dir).collect()))
    assert found == [("relay_raw", 0, 0, 2, 0, 2), ("relay_raw", 0, 1, 1, 0, 0),
                     ("relay_raw", 1, 0, 2, 10, 12), ("relay_raw", 1, 1, 1, 1, 1)]
    os.remove(f"{checkpoint}/commits/1")  # as if the stream had failed before its last commit
    last = read_log(spark, log, checkpoint, "relay_raw").where("NOT committed").collect()
    assert [(r.batch_id, r.start_offset, r.end_offset) for r in sorted(last, key=lambda r: r.partition)] == [
        (1, 10, 13), (1, 1, 2)]


# ----------------------------------------------------------------------------- the whole service
def export(folder, name, *lines):
    """Write a file elsewhere and rename it, as a delivery does."""
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/.{name}", "w", newline="") as file:
        file.writelines(line + "\n" for line in lines)
    os.replace(f"{folder}/.{name}", f"{folder}/{name}")


def record(label, body):
    return f'"{label}","1","d","q","u","{body}"'


EXPORTS = {"a.csv": [record(4, "good day"), "", '"0","1","d","q","u","first', 'and second"'],
           "b.csv": [record(0, "over"), "bad,record", record(0, 'a ""quote"" ')],
           "c.csv": ["\ufeff" + record(4, "good day") + "\r", record(0, "")]}
TWEETS = {("a.csv", 1): "good day", ("a.csv", 3): "first\nand second", ("b.csv", 1): "over",
          ("b.csv", 3): 'a "quote" ', ("c.csv", 1): "good day", ("c.csv", 2): ""}


@pytest.fixture(scope="module")
def model(spark, sf001):
    return TransformerModel.from_table(spark, sf001)


def check_landed(spark, service, model):
    rows = service.landed().collect()
    assert sorted((r.source_file, r.line_no) for r in rows) == sorted(TWEETS)
    classes = dict(map(tuple, with_class(spark.createDataFrame(
        [(t, t) for t in set(TWEETS.values())], "tweet string, body string"), model, "body").collect()))
    for r in rows:
        assert r.tweet == TWEETS[r.source_file, r.line_no] and r.sentiment == classes[r.tweet]
        assert r.message.startswith('Processed: {"sentiment":"')
    assert [(r.source_file, r.line_no, r.record) for r in service.rejected().collect()] == [("b.csv", 2, "bad,record")]


def test_exports_are_classified_over_restarts(spark, scratch_dir, model):
    for name in ("b.csv", "a.csv", "c.csv"):
        export(f"{scratch_dir}/exports", name, *EXPORTS[name])
        ExportService(spark, f"{scratch_dir}/exports", f"{scratch_dir}/service", model).run()
    service = ExportService(spark, f"{scratch_dir}/exports", f"{scratch_dir}/service", model)
    service.run()
    check_landed(spark, service, model)


def test_running_service_takes_up_files_that_arrive(spark, scratch_dir, model):
    service = ExportService(spark, f"{scratch_dir}/exports", f"{scratch_dir}/service", model)
    export(service.exports, "a.csv", *EXPORTS["a.csv"])
    export(service.exports, "b.csv", *EXPORTS["b.csv"])
    queries = service.run(every="1 second", max_files=1)
    try:
        export(service.exports, "c.csv", *EXPORTS["c.csv"])
        end = time.time() + 120
        while time.time() < end and service.landed().count() < len(TWEETS):
            assert all(q.exception() is None for q in queries)
            time.sleep(1)
        taken = [p["numInputRows"] for p in queries[0].recentProgress if p["numInputRows"]]
    finally:
        for query in queries:
            query.stop()
    # A batch's lines are read more than once, but are never those of two files.
    assert len(taken) == 3
    check_landed(spark, service, model)


def test_lines_are_numbered_across_blocks(spark, scratch_dir):
    from textcurrent.streaming.exports import numbered_lines
    lines = [f"line {i}" for i in range(1, 3001)]
    export(f"{scratch_dir}/exports", "long.csv", *lines)
    export(f"{scratch_dir}/exports", "short.csv", "line 1", "line 2")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        read = spark.read.option("lineSep", "\n").text(f"{scratch_dir}/exports").select(
            F.col("_metadata.file_name").alias("source_file"),
            F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))
        assert read.select("source_file", "block").distinct().count() > 5
        found = numbered_lines(read)
        assert found.count() == 3002
        assert found.where(F.col("line") != F.concat(F.lit("line "), F.col("line_no").cast("string"))).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
