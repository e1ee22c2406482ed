"""Counting messages in offset ranges, also in ranges that span far more offsets than there are messages."""

from __future__ import annotations

import random

from textcurrent import schemas
from textcurrent.operators.ranges import messages_in_ranges
from textcurrent.plans import batches, topics
from tests.test_streams import START, messages

FAR = 10 ** 13


def test_matches_counting_one_by_one(spark):
    draw = random.Random(3)
    sent = [(p, draw.randrange(60) + base) for p in (0, 1) for base in (0, FAR) for _ in range(25)]
    spans = {(p, draw.randrange(70) + a, draw.randrange(70) + b) for p in (0, 1, 2)
             for a, b in ((0, 0), (0, FAR), (FAR, FAR)) for _ in range(15)}
    found = messages_in_ranges(spark.createDataFrame(sent, "partition int, offset long"), spark.createDataFrame(
        sorted(spans), "partition int, start long, end long"), ["partition"], chunk_size=16)
    expected = set()
    for part, start, end in spans:
        hits = [o for p, o in sent if p == part and start <= o < end]
        expected.add((part, start, end, len(hits), min(hits, default=None), max(hits, default=None)))
    assert {tuple(r) for r in found.select(
        "partition", "start", "end", "rows", "min_offset", "max_offset").collect()} == expected


def test_gap_of_many_offsets(spark, scratch_dir):
    log = [(0, offset, "{}", 0) for offset in (0, 9, 10, 500, FAR - 1, FAR)]
    messages(spark, log, topics.RAW).write.parquet(f"{scratch_dir}/topic_log.parquet")
    spark.createDataFrame([("relay", 1, topics.RAW, 0, 0, 10, True, START),
                           ("relay", 2, topics.RAW, 0, FAR, FAR + 5, True, START)],
                          schemas.TABLES["batch_log"]).write.parquet(f"{scratch_dir}/batch_log.parquet")
    assert [tuple(r) for r in batches.committed_coverage_gaps(spark, scratch_dir).collect()] == [
        ("relay", topics.RAW, 0, "gap", 10, FAR, 3)]
