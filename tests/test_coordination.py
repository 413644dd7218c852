"""Coordinated accounts, compared with looking at every pair of shares."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pytest

from spreadlab.plans import coordination
from spreadlab.plans.sharing import all_comments
from spreadlab.tables import Archive

SHARE = "author string, url string, created_utc long"


def every_pair(shares, window, min_links):
    by_url, found = defaultdict(list), defaultdict(set)
    for author, url, t in shares:
        if None not in (author, url, t):
            by_url[url].append((author, t))
    for url, own in by_url.items():
        for (a, t), (b, u) in itertools.combinations(own, 2):
            if a != b and abs(t - u) <= window:
                found[min(a, b), max(a, b)].add(url)
    return {(*pair, len(urls)) for pair, urls in found.items() if len(urls) >= min_links}


@pytest.mark.parametrize("window, min_links", [(60, 3), (0, 1), (10, 2)])
def test_against_every_pair_of_shares(spark, window, min_links):
    # Shares made up for the test: few accounts, few links, times close to the window's ends.
    rng = random.Random(window)
    rows = [(f"u{rng.randrange(40)}", f"l{min(rng.randrange(60), rng.randrange(60))}",
             rng.randrange(12) * (window + 1) * 3 + rng.choice([0, 1, window, window + 1])) for _ in range(900)]
    rows += [("U1", "l1", 0), (None, "l1", 0), ("u1", None, 0), ("u1", "l1", None)] + rows[:5]
    got = coordination.coordinated_sharing(spark.createDataFrame(rows, SHARE).distinct(), window, min_links)
    want = every_pair(rows, window, min_links)
    assert want and {tuple(r) for r in got.collect()} == want


def test_both_ends_of_the_window_count(spark):
    rows = [(a, f"l{i}", 1000 * i + (gap if a == "b" else 0)) for i, gap in enumerate((60, -60, 61, 5)) for a in "ab"]
    got = coordination.coordinated_sharing(spark.createDataFrame(rows, SHARE))
    assert [tuple(r) for r in got.collect()] == [("a", "b", 3)]


def test_archive(spark, small):
    a = Archive(spark, small)
    comments = all_comments(a.comments, a.table("live_comments"), ["author", "created_utc", "body"])
    shares = coordination.link_shares(a.submissions, comments)
    want = every_pair([tuple(r) for r in shares.collect()], 86_400, 2)
    got = coordination.coordinated_sharing(shares, 86_400, 2)
    assert {tuple(r) for r in got.collect()} == want and want
