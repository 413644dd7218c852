"""Ranking, samples, approximate statistics and reply depth."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from spreadlab.operators import ranking
from spreadlab.plans import threads


def test_top_n_histogram_path_equals_sort(spark, small, monkeypatch):
    subs = spark.read.parquet(f"{small}/submissions.parquet").select("id", "num_comments")
    want = [(r.id, r.num_comments) for r in subs.orderBy(F.desc("num_comments"), "id").limit(150).collect()]
    monkeypatch.setattr(ranking, "SMALL_N", 10)
    got = ranking.top_n(subs, 150, "num_comments", "id").orderBy("rank").collect()
    assert [(r.id, r.num_comments) for r in got] == want
    assert [r.rank for r in got] == list(range(1, 151))


def test_global_rank_is_dense(spark):
    df = spark.range(0, 1000).withColumn("k", (F.col("id") * 7919) % 1000).repartition(7)
    ranked = ranking.global_rank(df, ["k"], "r").collect()
    assert sorted(r.r for r in ranked) == list(range(1, 1001))
    assert all(r.r == r.k + 1 for r in ranked)


def test_slice_rows_large_offset(spark, small, monkeypatch):
    subs = spark.read.parquet(f"{small}/submissions.parquet")
    want = [r.db_id for r in subs.orderBy("db_id").collect()][100:130]
    monkeypatch.setattr(threads, "SMALL_N", 5)
    assert [r.db_id for r in threads.slice_rows(subs, 100, 30).orderBy("db_id").collect()] == want
    assert threads.slice_rows(subs, 10 ** 6, 10).count() == 0


def test_sample_rate_and_repeatability(spark, small):
    comments = spark.read.parquet(f"{small}/comments.parquet")
    n = comments.count()
    for frac in (0.1, 0.5):
        k = threads.sample_rows(comments, frac).count()
        assert abs(k - n * frac) <= 4 * math.sqrt(n * frac * (1 - frac))
    a = {r.id for r in threads.sample_rows(comments, 0.2).collect()}
    b = {r.id for r in threads.sample_rows(comments.repartition(5), 0.2).collect()}
    assert a == b
    assert threads.sample_rows(comments, 0.0).count() == 0
    assert threads.sample_rows(comments, 1.0).count() == n


def test_approx_distinct_within_bounds(spark, small):
    comments = spark.read.parquet(f"{small}/comments.parquet")
    got = {r.subreddit: r.commenters for r in threads.approx_distinct_commenters(comments).collect()}
    exact = {r.subreddit: r.n for r in comments.where("author <> '[deleted]'").groupBy("subreddit")
             .agg(F.countDistinct("author").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= max(2, 0.15 * exact[k]) for k in exact)


def test_approx_quantiles_are_present_values(spark, small):
    comments = spark.read.parquet(f"{small}/comments.parquet")
    scores = {}
    for r in comments.select("subreddit", "score").collect():
        scores.setdefault(r.subreddit, []).append(r.score)
    for r in threads.approx_score_quantiles(comments).collect():
        vals = sorted(scores[r.subreddit])
        n = len(vals)
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(x - exact_rank) for x in ranks) <= max(1, 0.01 * n)


def _depth_model(rows):
    by_id = {r[0]: r for r in rows}
    memo = {}

    def depth(cid, seen):
        if cid in memo:
            return memo[cid]
        _, link, parent = by_id[cid]
        if parent is None:
            d = None
        elif parent == f"t3_{link}":
            d = 1
        elif parent.startswith("t1_") and parent[3:] in by_id and parent[3:] not in seen:
            up = depth(parent[3:], seen | {cid})
            d = None if up is None else up + 1
        else:
            d = None
        memo[cid] = d
        return d

    out = {}
    for cid in by_id:
        memo.clear()
        out[cid] = depth(cid, frozenset())
    return out


def test_reply_depth_with_loops(spark):
    rows = [("a", "p", "t3_p"), ("b", "p", "t1_a"), ("c", "p", "t1_b"), ("d", "p", "t1_zz"), ("e", "p", "t3_q"),
            ("f", "p", "t1_g"), ("g", "p", "t1_f"), ("h", "p", "t1_f"), ("i", "p", None), ("j", "p", "t1_c")]
    df = spark.createDataFrame(rows, "id string, link_id string, parent_id string")
    got = {r.id: r.depth for r in threads.reply_depth(df).collect()}
    assert got == _depth_model(rows)


def test_reply_depth_on_store(spark, small):
    comments = spark.read.parquet(f"{small}/comments.parquet")
    rows = [(r.id, r.link_id, r.parent_id) for r in comments.select("id", "link_id", "parent_id").collect()]
    got = {r.id: r.depth for r in threads.reply_depth(comments).collect()}
    assert got == _depth_model(rows)


def test_flagged_thread_depth_adds_up(spark, small):
    from spreadlab.plans.misinfo import flag_listed_domains
    comments = spark.read.parquet(f"{small}/comments.parquet")
    subs = spark.read.parquet(f"{small}/submissions.parquet")
    links = flag_listed_domains(subs, spark.read.parquet(f"{small}/flagged_domains.parquet"))
    depths = threads.reply_depth(comments)
    out = threads.flagged_thread_depth(depths, links).collect()
    want = (depths.where("depth is not null").join(links.select(F.col("id").alias("link_id")), "link_id").count())
    assert sum(r.comments for r in out) == want
    assert all(r.threads <= r.comments for r in out)
    by_flag = {}
    for r in out:
        by_flag.setdefault(r.flagged, {})[r.depth] = r.threads
    for d in by_flag.values():
        assert all(d.get(k, 0) >= d.get(k + 1, 0) for k in d)
