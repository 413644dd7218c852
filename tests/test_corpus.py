"""Topic corpus against a plain Python model over the same tables."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from spreadlab.functions import text
from spreadlab.plans import corpus
from spreadlab.plans.search import DEFAULT_PHRASES


def _lexemes(t):
    return [(p, lx) for p, lx in text.analyse_python(t) if lx is not None]


def _phrase(lex, phrase):
    want = _lexemes(phrase)
    if not want:
        return False
    pos = {}
    for p, lx in lex:
        pos.setdefault(lx, set()).add(p)
    p0, w0 = want[0]
    return any(all((s + p - p0) in pos.get(w, ()) for p, w in want[1:]) for s in pos.get(w0, ()))


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def model(folder):
    small = folder
    arts = pd.read_parquet(f"{small}/articles.parquet")
    subs = pd.read_parquet(f"{small}/submissions.parquet")
    comms = pd.read_parquet(f"{small}/comments.parquet")
    lex = {r.id: _lexemes(r.article_text) for r in arts.itertuples()}
    hit = {i for i, lx in lex.items() if {"covid", "coronavirus"} & {w for _, w in lx}}
    hashes = set(arts[arts.id.isin(hit)].url_hash)
    lo, hi = 1577836800, 1672444800
    posts = subs[subs.url_hash.isin(hashes) & subs.created_utc.between(lo, hi)]
    carts = arts[arts.url_hash.isin(set(posts.url_hash))].copy()
    carts["tags"] = [",".join(p for p in DEFAULT_PHRASES if _phrase(lex[i], p)) or None for i in carts.id]
    ccomms = comms[comms.link_id.isin(set(posts.id))]
    return posts, carts, ccomms


@pytest.fixture(scope="module")
def result(spark, folder):
    return corpus.run_topic_corpus(spark, folder)


def test_corpus_posts(result, model):
    assert sorted(r.id for r in result.submissions.collect()) == sorted(model[0].id)
    assert result.submissions.columns == corpus.SUBMISSION_COLUMNS


def test_corpus_articles_and_tags(result, model):
    got = {r.id: r.tags for r in result.articles.collect()}
    want = dict(zip(model[1].id, model[1].tags))
    assert got == want
    assert result.articles.columns == corpus.ARTICLE_COLUMNS


def test_corpus_comments(result, model):
    assert sorted(r.id for r in result.comments.collect()) == sorted(model[2].id)


def test_tag_subset_matches_any_term_exactly(spark, result):
    sub = corpus.tag_subset(result, ["lab leak", "bioweapon"])
    for r in sub.articles.collect():
        assert {"lab leak", "bioweapon"} & set(r.tags.split(","))
    assert corpus.tag_subset(result, ["lab_leak"]).articles.count() == 0


def test_tag_counts_sum(result):
    counts = corpus.tag_counts(result.articles).collect()
    assert sum(r.articles for r in counts) == result.articles.where("tags is not null").count()


def test_rolling_mean_counts_rows(spark):
    days = [dt.date(2021, 1, d) for d in (1, 2, 5, 6, 9, 11, 20, 28)]
    daily = spark.createDataFrame([(d, i + 1) for i, d in enumerate(days)], "day date, score bigint")
    got = [r.rolling_mean for r in corpus.rolling_score(daily).orderBy("day").collect()]
    assert got == [None] * 6 + [4.0, 5.0]


def test_daily_score_uses_utc_days(spark):
    posts = spark.createDataFrame([(86399, 2), (86400, 3), (86401, 4)], "created_utc bigint, score int")
    got = {str(r.day): (r.score, r.posts) for r in corpus.daily_score(posts).collect()}
    assert got == {"1970-01-01": (2, 1), "1970-01-02": (7, 2)}


def test_date_window_excludes_most_of_end_day():
    lo, hi = corpus.date_window("2022-12-30", "2022-12-31")
    assert hi == 1672444800 and lo == 1672358400
    assert corpus.date_window("2022-12-30", "2022-12-31", include_end_day=True)[1] == 1672444800 + 86399


def test_monthly_and_daily_tag_trend_match_model(spark, result, model):
    posts, carts, ccomms = model
    tags = {}
    for r in carts.itertuples():
        if r.tags:
            tags.setdefault(r.url_hash, set()).update(r.tags.split(","))
    per_thread = ccomms.groupby("link_id").size().to_dict()
    monthly, daily = {}, {}
    for p in posts.itertuples():
        day = dt.date(1970, 1, 1) + dt.timedelta(days=p.created_utc // 86400)
        month = day.replace(day=1)
        for t in tags.get(p.url_hash, ()):
            m = monthly.setdefault((month, t), [0, 0, 0])
            m[0] += 1
            m[1] += int(p.score)
            m[2] += per_thread.get(p.id, 0)
            d = daily.setdefault((day, t), [0, 0])
            d[0] += 1
            d[1] += int(p.score)
    got = {(r.month, r.tag): [r.posts, r.score, r.comments] for r in corpus.monthly_tag_trend(result).collect()}
    assert got == monthly
    got = {(r.day, r.tag): [r.posts, r.score] for r in corpus.daily_tag_score(result).collect()}
    assert got == daily
