"""Merging the small files of a table while its stream goes on. All messages are made up."""

from __future__ import annotations

import json

from tests.test_streams import messages
from textcurrent.plans import topics
from textcurrent.sinks.spans import SpanTable
from textcurrent.sources.topics import TopicSource
from textcurrent.streaming import jobs


def scored(spark, offsets):
    return messages(spark, [(o % 2, o, json.dumps({"message": f"m{o}", "sentiment": o % 28}), 0) for o in offsets],
                    topics.SCORED)


def found(rows):
    return sorted((r.offset, r.message, r.sentiment) for r in rows.collect())


def expected(offsets):
    return [(o, f"m{o}", o % 28) for o in offsets]


def test_stream_goes_on_over_compactions(spark, scratch_dir):
    topic = TopicSource(f"{scratch_dir}/topic")
    table = SpanTable(spark, f"{scratch_dir}/table", jobs.LANDED_ROWS)

    def deliver(parts):
        for part in parts:
            topic.publish(scored(spark, range(10 * part, 10 * part + 10)).coalesce(1), "test", part)
        jobs.run_land_spans(topic.stream(spark, topics.SCORED, max_files_per_trigger=1), table,
                            f"{scratch_dir}/checkpoint")

    assert table.read().count() == 0 and table.compact() == 0
    deliver(range(3))
    before = table.read()
    assert len(before.inputFiles()) == 3
    assert table.compact() == 1
    assert len(table.read().inputFiles()) == 1 and len(table.replaced()) == 3
    assert found(table.read()) == found(before) == expected(range(30))  # an earlier reader goes on
    assert table.compact() == 0

    deliver(range(3, 5))
    assert found(table.read()) == expected(range(50))
    assert table.compact() == 1
    assert len(table.read().inputFiles()) == 1
    table.append(scored(spark, [99]).selectExpr("partition", "offset", "'again' message", "1 sentiment"), 4)
    assert found(table.read()) == expected(range(50))  # batch 4 was tried again


def test_files_keep_to_the_target_size(spark, scratch_dir):
    table = SpanTable(spark, f"{scratch_dir}/table", "id long, text string")
    rows = spark.range(4000).selectExpr("id", "sha2(string(id), 256) text")
    for batch in range(4):
        table.append(rows.where(f"id % 4 = {batch}").repartition(6), batch)
    whole = sum(len(r.text) for r in rows.collect())
    assert table.compact(whole // 3) > 1
    assert 3 <= len(table.read().inputFiles()) < 24
    assert table.read().exceptAll(rows).count() == 0 and table.read().count() == 4000


def test_landed_table_compaction(spark, sf001):
    merged, landed = jobs.landed_table_compaction(spark, sf001), jobs.land_scored_topic(spark, sf001)
    assert merged.dtypes == landed.dtypes
    assert merged.exceptAll(landed).count() == 0 and merged.count() == landed.count()
    assert len(merged.inputFiles()) == 1
