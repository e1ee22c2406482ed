"""Jobs over the test tables: flagship counts, invariants and a stream restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from textcurrent.plans import documents, posts, topics
from textcurrent.sources.topics import TopicSource
from textcurrent.streaming import jobs


def test_flagship_counts(spark, sf001, sf01):
    for folder, rows, ones in ((sf001, 87, 7), (sf01, 399, 33)):
        df = documents.classify_labelled_documents(spark, folder)
        assert df.count() == rows
        assert df.where("sentiment = 1").count() == ones
        assert df.where(~F.col("message").startswith("Processed: {")).count() == 0


def test_pad_ids_shape(spark, sf001):
    df = posts.pad_token_ids(spark, sf001)
    bad = df.where((F.size("ids") != 512) | (F.size("mask") != 512) | (F.col("ids")[0] != 0))
    assert bad.count() == 0


def test_micro_batches(spark, sf001):
    df = topics.micro_batch_assignment(spark, sf001)
    sizes = df.groupBy("partition", "batch_no").agg(F.count(F.lit(1)).alias("n"),
                                                    F.first("batch_size").alias("s"))
    assert sizes.where("n != s").count() == 0
    assert sizes.where("s > 32").count() == 0


def test_relay_restart_is_exactly_once(spark, sf001, scratch_dir):
    """Stage the raw topic as two files, relay the first, restart, relay the second."""
    log = TopicSource.log_table(sf001).read(spark, topics.RAW)
    staged = os.path.join(scratch_dir, "raw")
    first = log.where(F.col("offset") % 2 == 0)
    second = log.where(F.col("offset") % 2 == 1)
    first.coalesce(1).write.parquet(os.path.join(staged, "part1"))
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    src, target = TopicSource(staged + "/*"), TopicSource(out)
    jobs.run_relay(src.stream(spark, topics.RAW), target, ckpt)
    second.coalesce(1).write.parquet(os.path.join(staged, "part2"))
    jobs.run_relay(src.stream(spark, topics.RAW), target, ckpt)
    jobs.run_relay(src.stream(spark, topics.RAW), target, ckpt)
    landed = target.read(spark)
    assert landed.count() == log.count()
    assert landed.select("partition", "offset").distinct().count() == log.count()
    prefix = bytearray(b"Processed: ")
    assert landed.where(F.substring("value", 1, len(prefix)) != F.lit(prefix)).count() == 0


def test_pair_csv_round_trip(spark, sf001):
    landed = jobs.land_pair_topic_csv(spark, sf001)
    from textcurrent.plans import landing
    expected = landing.decode_pairs(TopicSource.log_table(sf001).read(spark, topics.PAIRS))
    assert sorted(landed.collect()) == sorted(expected.collect())


def test_csv_sink_needs_checkpoint(spark, sf001):
    import pytest
    with pytest.raises(ValueError):
        jobs.run_land_pairs_csv(TopicSource.log_table(sf001).stream(spark, topics.PAIRS),
                                tempfile.mkdtemp(), None)


def test_learned_classifiers_beat_baselines(spark, sf01):
    from textcurrent.plans import annotations, learning, post_reports
    pred = learning.train_emotion_classifier(spark, sf01)
    gold = annotations.annotation_majority_label(spark, sf01)
    acc = pred.join(gold, "post_id").select(
        F.avg((F.col("predicted_class") == F.col("gold_class")).cast("double"))).first()[0]
    assert acc >= 0.35
    pol = learning.train_polarity_classifier(spark, sf01)
    cur = post_reports.posts_current(spark, sf01)
    acc = pol.join(cur, "post_id").select(
        F.avg((F.col("predicted_label") == F.col("label")).cast("double"))).first()[0]
    assert acc >= 0.65


def test_subscribe_positions(spark, sf001):
    log = TopicSource.log_table(sf001).read(spark, topics.RAW)
    earliest = jobs.subscribe_topic_stream(spark, sf001)
    assert sorted(earliest.collect()) == sorted(log.select(*jobs.TOPIC_COLUMNS).collect())
    assert jobs.subscribe_topic_stream(spark, sf001, starting="latest").count() == 0
