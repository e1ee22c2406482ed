"""CSV export parsing and the chunked ordered scans, on rows built here."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from textcurrent.operators import scan
from textcurrent.plans import feed

# Made-up export lines covering the feed's dirty cases.
LINES = [
    ("f.csv", 1, '\ufeff"4","1","d","q","u","hello "'), ("f.csv", 2, '"0","2","d","q","u","a ""q"" b"'),
    ("f.csv", 3, '"0","3","d","q","u","a "q" b"'), ("f.csv", 4, '"0","4","d","q","u","c:\\"'),
    ("f.csv", 5, ""), ("f.csv", 6, '"4","5","d","q","u","first'), ("f.csv", 7, 'and the rest"'),
    ("f.csv", 8, '"0","6","d","q","u","a "q", b"'), ("f.csv", 9, '"0","7","d","q","u",""\r'),
    ("f.csv", 10, '4,"8","d","q","u","x"'), ("f.csv", 11, '"1","2","3","4"'),
    ("g.csv", 1, '"4","9","d","q","u","open'),
]


def _lines(spark):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(LINES)],
                                 "line_id long, source_file string, line_no long, line string")


def test_parse_records(spark):
    got = {(r.source_file, r.line_no): r for r in feed.parse_records(_lines(spark)).collect()}
    assert got[("f.csv", 1)].body == "hello " and got[("f.csv", 1)].label == "4"
    assert got[("f.csv", 2)].body == 'a "q" b'
    assert got[("f.csv", 3)].body == 'a "q" b'
    assert got[("f.csv", 4)].body == "c:\\"
    assert got[("f.csv", 6)].body == "first\nand the rest"
    assert got[("f.csv", 8)].corrupt == '"0","6","d","q","u","a "q", b"'
    assert got[("f.csv", 9)].body == "" and got[("f.csv", 9)].corrupt is None
    assert got[("f.csv", 10)].label == "4"
    assert got[("f.csv", 11)].corrupt is not None and got[("f.csv", 11)].label is None
    assert got[("g.csv", 1)].corrupt is not None
    assert ("f.csv", 5) not in got and ("f.csv", 7) not in got
    assert len(got) == 10


def test_records_do_not_depend_on_chunking(spark):
    df = _lines(spark)
    base = sorted(feed.records(df).collect())
    for size in (1, 2, 3, 5):
        assert sorted(feed.records(df, chunk_size=size).collect()) == base


def _brute(rows):
    out = {}
    for g in {r[0] for r in rows}:
        seq = sorted((o, v) for k, o, v in rows if k == g)
        best, prev = None, None
        for pos, (o, v) in enumerate(seq):
            out[(g, o)] = (prev, best, pos, len(seq))
            best = v if best is None else max(best, v)
            prev = o
    return out


def test_scans_match_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("ab"), o, rnd.randint(0, 50)) for o in rnd.sample(range(200), 80)]
    # one hot group and gaps in the order column
    rows += [("hot", o * 3, rnd.randint(0, 50)) for o in range(60)]
    df = spark.createDataFrame(rows, "g string, o long, v long")
    expected = _brute(rows)
    for size in (4, 16, 1 << 20):
        a = scan.previous_value(df, ["g"], "o", "o", "prev", size)
        b = scan.running_max_before(a, ["g"], "o", "v", "best", size)
        c = scan.position_in_group(b, ["g"], "o", "pos", "n", size)
        for r in c.collect():
            assert (r.prev, r.best, r.pos, r.n) == expected[(r.g, r.o)]


def test_feed_quality_counts(spark, sf001):
    report = feed.feed_quality_report(spark, sf001)
    parsed = feed.parse_feed_csv(spark, sf001)
    totals = report.agg(F.sum("records").alias("r"), F.sum("good").alias("g")).first()
    assert totals.r == parsed.count()
    assert totals.g == parsed.where(F.col("corrupt").isNull()).count()
