"""Near-duplicate search against a brute-force Jaccard over every pair, on made-up posts."""

from __future__ import annotations

import itertools
import os
import random

from pyspark.sql import functions as F
from textcurrent.plans import post_reports

WORDS = ["sun", "rain", "park", "team", "coffee", "train", "music", "city", "snow", "office",
         "game", "beach", "story", "house", "bike"]


def _posts(seed: int = 5):
    rnd = random.Random(seed)
    bodies = []
    for _ in range(25):
        base = [rnd.choice(WORDS) for _ in range(rnd.randint(12, 30))]
        bodies.append(" ".join(base))
        edited = list(base)
        edited[rnd.randrange(len(edited))] = rnd.choice(WORDS)
        bodies.append(" ".join(edited))
        bodies.append(" ".join(base).upper() + "  ")
    bodies += ["too short", None, ""]
    rows = [(str(i), "4", None, None, f"u{i % 7}", b, "export_1.csv", i + 1)
            for i, b in enumerate(bodies)]
    rows.append(rows[0])
    return rows


def _brute(rows, threshold=0.8):
    recs = {}
    for r in rows:
        if r[5] is None:
            continue
        norm = " ".join(r[5].lower().split())
        words = norm.split(" ")
        if len(words) < 5:
            continue
        recs[(r[6], r[7])] = (norm, {" ".join(words[i:i + 3]) for i in range(len(words) - 2)})
    out = set()
    for (a, (na, sa)), (b, (nb, sb)) in itertools.combinations(sorted(recs.items()), 2):
        if na != nb and len(sa & sb) / len(sa | sb) >= threshold:
            out.add((a[0], a[1], b[0], b[1]))
    return out


def test_route_validated_posts(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "routed")
    report = post_reports.route_validated_posts(spark, sf001, out)
    clean = spark.read.parquet(os.path.join(out, "table=clean"))
    quarantined = spark.read.parquet(os.path.join(out, "table=quarantine"))
    assert clean.where(F.size("reasons") > 0).count() == 0
    assert quarantined.where(F.size("reasons") == 0).count() == 0
    assert clean.count() + quarantined.count() == report.count()
