"""Reports and annotation figures on a handful of made-up posts, with results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from textcurrent import schemas
from textcurrent.plans import annotations, post_reports

MONDAY, TUESDAY = "Mon Oct 27 09:15:00 PDT 2025", "Tue Oct 28 09:15:00 PDT 2025"
D1, D2 = date(2025, 10, 27), date(2025, 10, 28)
POSTS = [
    ("1", "4", MONDAY, "-", "Ann", "happy day #sun @bob", "e1", 1),
    ("1", "4", MONDAY, "-", "Ann", "happy day #sun @bob", "e1", 1),
    ("2", "0", MONDAY, "-", "bob", "so mad #sun #rain @Ann", "e1", 2),
    ("3", "4", MONDAY, "-", "ann", "so happy #sun @carl", "e1", 3),
    ("3", "0", TUESDAY, "-", "ann", "mad MAD #sun", "e2", 1),
    ("5", "0", "some day", "-", None, "Happy   DAY #sun @bob ", "e2", 2),
]
EARLY, LATE = datetime(2025, 10, 29), datetime(2025, 10, 30)
VOTES = [("1", "x", 1, EARLY), ("1", "x", 0, LATE), ("1", "y", 0, EARLY), ("1", "z", 1, EARLY),
         ("2", "x", 0, EARLY), ("2", "y", 1, EARLY), ("3", "x", 1, EARLY), ("3", "y", None, EARLY)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return written(spark, str(tmp_path_factory.mktemp("tables")), POSTS, VOTES)


def written(spark, folder, posts, votes):
    rows = {
        "posts": posts, "post_labels": votes,
        "emotion_classes": [(0, "joy", "positive", 1), (1, "anger", "negative", 0)],
        "class_weights": [("happy", 0, 5), ("mad", 1, 5)],
    }
    for name, given in rows.items():
        spark.createDataFrame(given, schemas.TABLES[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def found(rows):
    return {tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows.collect()}


THIRD, TWO_THIRDS = round(1 / 3, 6), round(2 / 3, 6)


@pytest.mark.parametrize("report, expected", [
    (post_reports.hashtag_emotion_mix, {("sun", 5, 0, 3)}),
    (post_reports.mention_counts, {("bob", 2, 1, True), ("ann", 1, 1, True), ("carl", 1, 1, False)}),
    (post_reports.class_share_by_day, {(D1, 0, 2, TWO_THIRDS), (D1, 1, 1, THIRD), (D2, 1, 1, 1.0)}),
    (post_reports.emotion_drift_daily, {(D1, 3, round(1 / 6, 6)), (D2, 1, 0.5)}),
    (post_reports.user_emotion_profile, {("ann", 3, 0, TWO_THIRDS, TWO_THIRDS), ("bob", 1, 1, 1.0, 0.0)}),
    (post_reports.polarity_consistency,
     {("4", "positive", 2, 1.0), ("0", "negative", 2, TWO_THIRDS), ("0", "positive", 1, THIRD)}),
    (post_reports.post_id_conflicts, {("3", 2, 2, 2)}),
    (annotations.annotation_majority_label, {("1", 0, 3, TWO_THIRDS), ("2", 0, 2, 0.5), ("3", 1, 1, 1.0)}),
    (annotations.annotator_agreement, {("x", 2, 2, 1.0), ("y", 2, 1, 0.5), ("z", 1, 0, 0.0)}),
    (annotations.model_vs_gold_confusion, {(0, 0, 1), (0, 1, 1), (1, 1, 1)}),
    (annotations.per_class_precision_recall,
     {(0, 1, 0, 1, 1.0, 0.5, TWO_THIRDS), (1, 1, 1, 0, 0.5, 1.0, TWO_THIRDS)}),
], ids=lambda value: getattr(value, "__name__", ""))
def test_report(spark, tables, report, expected):
    assert found(report(spark, tables)) == expected


def test_only_annotated_posts_are_scored_and_once(spark, tables):
    plan = annotations.per_class_precision_recall(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("explode(_tokens") == 1
    assert "Join Inner, (post_id" in plan[plan.index("explode(_tokens"):]  # below: before texts are split


def test_figures_from_odd_annotations(spark, scratch_dir):
    """Posts without an id, a text or a vote; votes without a post or for an unknown class."""
    post = lambda i, body, line: (i, "4", MONDAY, "-", "ann", body, "e1", line)
    posts = [post(" 1", "happy", 1), post(" 1", "happy", 1), post("2", None, 2), post(None, "mad", 3),
             post("", "mad", 4), post("5", "mad", 5), post("6", "happy", 6)]
    votes = [("1", "x", 0, EARLY), ("2", "x", 1, EARLY), (None, "x", 1, EARLY), ("", "x", 1, EARLY),
             ("5", "x", None, EARLY), ("6", "x", 7, EARLY), ("9", "x", 1, EARLY)]
    folder = written(spark, scratch_dir, posts, votes)
    assert found(annotations.model_vs_gold_confusion(spark, folder)) == {(0, 0, 1), (1, 0, 1), (7, 0, 1)}
    assert found(annotations.per_class_precision_recall(spark, folder)) == {
        (0, 1, 2, 0, THIRD, 1.0, 0.5), (1, 0, 0, 1, None, 0.0, None)}


def test_first_hashtag_of_each_day(spark, tables):
    assert found(post_reports.hashtag_trends(spark, tables, k=1)) == {(D1, 1, "sun", 3), (D2, 1, "sun", 1)}


def test_current_posts(spark, tables):
    rows = {r.post_id: r for r in post_reports.posts_current_upsert(spark, tables).collect()}
    assert {i: r.versions for i, r in rows.items()} == {"1": 1, "2": 1, "3": 2, "5": 1}
    assert rows["3"].body == "mad MAD #sun"


def test_equal_texts(spark, tables):
    assert [(r.posts, r.users) for r in post_reports.exact_duplicate_texts(spark, tables).collect()] == [(2, 1)]


def test_validation(spark, tables):
    rows = post_reports.validate_posts(spark, tables).collect()
    assert len(rows) == 5
    assert [(r.source_file, r.line_no, r.reasons) for r in rows if not r.valid] == [
        ("e2", 2, ["bad_date", "missing_user"])]


def test_keyword_of_a_class(spark, tables):
    words = annotations.class_keywords(spark, tables, k=1, min_df=1)
    assert found(words.where("class_id = 1")) == {(1, 1, "mad", THIRD)}
