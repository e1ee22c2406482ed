"""Jobs compared with their reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from textcurrent.plans import annotations, batches, post_reports, posts, reference_sql, topics

TABLES = ["posts", "feed_lines", "topic_log", "batch_log", "post_labels", "class_weights",
          "emotion_classes", "documents", "labels", "events"]

CASES = [
    ("classify_posts", posts.classify_posts, reference_sql.CLASSIFY_POSTS_SQL),
    ("top_posters", post_reports.top_posters, reference_sql.TOP_POSTERS_SQL),
    ("annotation_majority_label", annotations.annotation_majority_label,
     reference_sql.ANNOTATION_MAJORITY_SQL),
    ("topic_partition_skew", topics.topic_partition_skew, reference_sql.TOPIC_PARTITION_SKEW_SQL),
    ("offset_gap_report", topics.offset_gap_report, reference_sql.OFFSET_GAP_SQL),
    ("late_message_report", topics.late_message_report, reference_sql.LATE_MESSAGES_SQL),
    ("post_id_conflicts", post_reports.post_id_conflicts, reference_sql.POST_ID_CONFLICTS_SQL),
    ("relay_completeness", topics.relay_completeness, reference_sql.RELAY_COMPLETENESS_SQL),
    ("batch_progress_report", batches.batch_progress_report, reference_sql.BATCH_PROGRESS_SQL),
    ("consumer_lag_report", batches.consumer_lag_report, reference_sql.CONSUMER_LAG_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _rows(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, scale, name, job, sql):
    from tests.conftest import data_root
    folder = os.path.join(data_root(), scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    got = job(spark, folder)
    expected = duck(folder, sql)
    assert _rows(got.collect()) == _rows(expected)
