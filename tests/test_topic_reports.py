"""Landing and windowed counts over a small made-up log, with results worked out by hand."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tests.test_streams import START, messages
from textcurrent.plans import topics
from textcurrent.streaming import jobs

LOG = [  # partition, offset, payload, minutes after the start
    (0, 0, '{"message":"a","sentiment":3}', 0),
    (0, 1, '{"message":"b","sentiment":3}', 10),
    (0, 2, "{'message': 'c', 'sentiment': 4}", 20),
    (0, 3, '{"message":"late","sentiment":3}', 5),
    (0, 4, '{"message":"no such class","sentiment":99}', 5),
    (0, 5, None, 70),
    (1, 0, '{"message":"d","sentiment":4}', 70),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    messages(spark, LOG, topics.SCORED).coalesce(1).write.parquet(f"{folder}/topic_log.parquet")
    return folder


def hours(moment):
    return (moment - START) / timedelta(hours=1)


def test_good_messages_land(spark, tables):
    assert {tuple(r) for r in jobs.land_scored_topic(spark, tables).collect()} == {
        (0, 0, "a", 3), (0, 1, "b", 3), (0, 2, "c", 4), (0, 3, "late", 3), (1, 0, "d", 4)}


def test_classes_per_hour(spark, tables):
    counts = jobs.class_counts_hourly(spark, tables).collect()
    assert {(hours(r.window_start), r.sentiment, r.messages) for r in counts} == {(0, 3, 3), (0, 4, 1), (1, 4, 1)}


def test_sliding_shares(spark, tables):
    found = {(hours(r.window_start), r.sentiment): (r.messages, round(r.share, 6))
             for r in jobs.class_trend_sliding(spark, tables).collect()}
    both = {(h, c): v for h in range(-4, 1) for c, v in ((3, (3, 0.6)), (4, (2, 0.4)))}
    assert found == both | {(-5, 3): (3, 0.75), (-5, 4): (1, 0.25), (1, 4): (1, 1.0)}


def test_traffic_per_minute(spark, tables):
    found = {round(60 * hours(r.minute)): (r.messages, r.payload_bytes)
             for r in jobs.messages_per_minute(spark, tables).collect()}
    size = [len(text or "") for _, _, text, _ in LOG]
    assert found == {0: (1, size[0]), 10: (1, size[1]), 20: (1, size[2]), 5: (2, size[3] + size[4]),
                     70: (2, size[6])}
