"""Crossposts, cited links, shared commenters and reposts, compared with plain Python."""

from __future__ import annotations

import itertools
from collections import defaultdict

import pytest
from spreadlab.plans import sharing
from spreadlab.session import work_dir
from spreadlab.tables import Archive


def test_comment_links(spark):
    # Comments made up for the test.
    comments = spark.createDataFrame([
        ("c1", "s", 5, "see [b](https://www.a.example/b/). and http://a.example/b"),
        ("c2", "t", 3, "https://a.example/b next http://nowhere"),
        ("c3", "t", 9, "HTTP://a.example/b"), ("c4", "t", 9, None)],
        "id string, subreddit string, created_utc long, body string")
    live = spark.createDataFrame([
        (1, "c1", "x", 1, "http://late.example"), (2, "c9", "x", 1, "http://old.example"),
        (3, "c9", "x", 1, "\"http://new.example/?q=1!\"")],
        "delivery long, id string, subreddit string, created_utc long, body string")
    posts = spark.createDataFrame([("a.example/b",), ("a.example/b",)], "url string")
    got = sharing.comment_links(sharing.all_comments(comments, live), posts).collect()
    assert sorted(map(tuple, got)) == [("a.example/b", "a.example", 2, 2, 3, True),
                                       ("new.example/?q=1", "new.example", 1, 1, 1, False)]


def _overlap(rows):
    people = defaultdict(set)
    for subreddit, author in rows:
        people[subreddit].add(author)
    return {(a, b): len(people[a] & people[b]) / len(people[a] | people[b])
            for a, b in itertools.combinations(sorted(people), 2) if people[a] & people[b]}


def test_commenter_overlap_is_exact_for_small_subreddits(spark, small):
    comments = Archive(spark, small).comments
    want = _overlap([tuple(r) for r in comments.where("author != '[deleted]'").select("subreddit", "author").collect()])
    got = {(r.subreddit_a, r.subreddit_b): r.share for r in sharing.commenter_overlap_job(spark, small).collect()}
    assert all(abs(got[p] - want[p]) < 1e-9 for p in got)
    assert {p for p, share in want.items() if share >= 0.05} <= set(got)


def test_commenter_overlap_from_samples(spark):
    rows = [(s, f"u{i}") for s, a, b in (("a", 0, 6000), ("b", 2000, 8000), ("c", 5500, 6500)) for i in range(a, b)]
    comments = spark.createDataFrame(rows, "subreddit string, author string")
    want = _overlap(rows)
    got = sharing.commenter_overlap(comments, work_dir(spark, "test_overlap"), size=2000).collect()
    assert {(r.subreddit_a, r.subreddit_b) for r in got} == set(want)
    assert all(abs(r.share - want[r.subreddit_a, r.subreddit_b]) < 0.05 for r in got)
