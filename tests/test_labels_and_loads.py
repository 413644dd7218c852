"""Label predictions, the label audit and loads resumed at a named file."""

from __future__ import annotations

import random

import pytest

from spreadlab.plans import domain_scores
from spreadlab.session import work_dir
from spreadlab.sinks.files import CSV_WRITE_OPTIONS

LABEL = "domain string, misinfo string"


def scores(spark, posts, labels):
    folder = work_dir(spark, "test_scores")
    found = domain_scores.predict_domain_labels(posts, spark.createDataFrame(labels, LABEL), folder)
    rows = {r.domain: (r.label, r.score) for r in found.collect()}
    order = [r.value for r in spark.read.text(f"{folder}/to_label.txt").collect()]
    assert sorted(order) == sorted(d for d, (label, _) in rows.items() if label is None)
    assert [rows[d][1] for d in order] == sorted((rows[d][1] for d in order), reverse=True)
    return rows


def test_scores_rank_domains_and_never_use_their_own_label(spark):
    # Posts made up for the test: bad domains are mostly shared in two communities.
    rng = random.Random(8)
    rows = []
    for i in range(60):
        for _ in range(12):
            bad = i % 3 == 0 and rng.random() < 0.7
            rows.append((f"{'bad' if i % 3 == 0 else 'good'}{i}.example/x", rng.choice(["s1", "s2"] if bad else ["s3", "s4", "s5", "s1"]),
                         f"u{rng.randrange(300)}", False))
    rows += [("self", "s1", "u1", True), ("nohost", "s1", "u1", False), ("lone.example", "s9", "[deleted]", False)]
    posts = spark.createDataFrame(rows, "url string, subreddit string, author string, is_self boolean")
    labels = [(f"{'bad' if i % 3 == 0 else 'good'}{i}.example", "true" if i % 3 == 0 else "false") for i in range(48)]
    labels += labels[:4] + [("good1.example", "unknown"), ("good2.example", "true"), ("GOOD50.example", "true"), ("other.example", None)]
    found = scores(spark, posts, labels)
    assert len(found) == 61 and all(0 <= s <= 1 for _, s in found.values())
    assert found["good1.example"][0] == "false" and found["good2.example"][0] is None and found["good50.example"][0] is None
    pairs = [(a, b) for la, a in found.values() for lb, b in found.values() if (la, lb) == ("true", "false")]
    assert sum(a > b for a, b in pairs) / len(pairs) > 0.9
    changed = scores(spark, posts, [("bad0.example" if d == "bad0.example" else d, "false" if d == "bad0.example" else m) for d, m in labels])
    assert changed["bad0.example"] == ("false", pytest.approx(found["bad0.example"][1]))
    assert changed["bad51.example"][1] < found["bad51.example"][1]


def test_label_audit(spark):
    labels = [("a.example", "true"), ("A.example", "false"), ("a.example", "true"), ("b.example ", "unknown"), ("b.example", None),
              ("c.example", "TRUE"), ("c.example", "")]
    path = f"{work_dir(spark, 'test_audit')}/labels.csv"
    spark.createDataFrame(labels, LABEL).write.options(**CSV_WRITE_OPTIONS | {"header": "false"}).csv(path)
    got = domain_scores.audit_labels(domain_scores.read_label_file(spark, path))
    assert sorted(map(tuple, got.collect())) == [
        ("a.example", 2, 1, 0, 0, 2, True), ("b.example", 0, 0, 0, 1, 1, False), ("b.example ", 0, 0, 1, 0, 1, False),
        ("c.example", 0, 0, 0, 2, 1, False)]
