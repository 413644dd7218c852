"""More jobs against plain Python models or their stated laws."""

from __future__ import annotations

import itertools

import pandas as pd
import pytest
from pyspark.sql import functions as F

from spreadlab.functions import text
from spreadlab.plans import corpus, search, threads
from spreadlab.plans.search import DEFAULT_PHRASES
from spreadlab.session import work_dir


def _lex(t):
    return [(p, lx) for p, lx in text.analyse_python(t) if lx is not None]


def _has_phrase(lex, phrase):
    want = _lex(phrase)
    if not want:
        return False
    pos = {}
    for p, w in lex:
        pos.setdefault(w, set()).add(p)
    p0, w0 = want[0]
    return any(all((s + p - p0) in pos.get(w, ()) for p, w in want[1:]) for s in pos.get(w0, ()))


@pytest.fixture(scope="module")
def arts_pd(small):
    return pd.read_parquet(f"{small}/articles.parquet")


@pytest.fixture(scope="module")
def arts(spark, small):
    return spark.read.parquet(f"{small}/articles.parquet")


def test_analyze_text_matches_python(spark, arts, arts_pd):
    got = {(r.id, r.field): dict(r.lexemes) for r in search.analyze_text(arts).collect()}
    for r in arts_pd.itertuples():
        for field, col in (("title", "article_title"), ("text", "article_text"), ("summary", "article_summary")):
            want = {}
            for p, w in _lex(getattr(r, col)):
                want.setdefault(w, []).append(p)
            assert {k: list(v) for k, v in got[(r.id, field)].items()} == want


def test_phrase_and_all_words_match_python(spark, arts, arts_pd):
    phrase = {r.id for r in search.search_phrase(arts, "lab leak").collect()}
    every = {r.id for r in search.search_all(arts, ["leak", "the", "lab"]).collect()}
    lex = {r.id: _lex(r.article_text) for r in arts_pd.itertuples()}
    assert phrase == {i for i, lx in lex.items() if _has_phrase(lx, "lab leak")}
    assert every == {i for i, lx in lex.items() if {"lab", "leak"} <= {w for _, w in lx}}
    assert search.search_all(arts, ["the"]).count() == 0


def test_tags_and_cooccurrence_match_python(spark, arts, arts_pd):
    tagged = search.tag_articles(arts)
    got = {r.id: r.tags for r in tagged.collect()}
    want = {r.id: ",".join(p for p in DEFAULT_PHRASES if _has_phrase(_lex(r.article_text), p)) or None
            for r in arts_pd.itertuples()}
    assert got == want
    pairs = {}
    for tags in want.values():
        if tags:
            for a, b in itertools.combinations(sorted(set(tags.split(","))), 2):
                pairs[(a, b)] = pairs.get((a, b), 0) + 1
    assert {(r.tag_a, r.tag_b): r.articles for r in search.tag_cooccurrence(tagged).collect()} == pairs


def test_topic_share_matches_python(spark, arts, arts_pd):
    got = {r.domain: (r.articles, r.matching) for r in search.topic_share_by_domain(arts).collect()}
    want = {}
    for r in arts_pd.itertuples():
        hit = bool({"covid", "coronavirus"} & {w for _, w in _lex(r.article_text)})
        a, m = want.get(r.domain, (0, 0))
        want[r.domain] = (a + 1, m + int(hit))
    assert got == want


def test_split_by_tags_laws(spark, small):
    c = corpus.run_topic_corpus(spark, small)
    split = corpus.split_by_tags(c.articles).collect()
    counts = {r.tags: r.articles for r in corpus.tag_counts(c.articles).collect()}
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:8]
    assert {r.tags: r.rank for r in split} == {t: i + 1 for i, (t, _) in enumerate(ranked)}
    assert len(split) == sum(n for _, n in ranked)


def test_block_sample_takes_whole_blocks(spark, small):
    comments = spark.read.parquet(f"{small}/comments.parquet")
    full = threads.block_sample(comments, 1.0)
    assert full.count() == comments.count()
    part = threads.block_sample(comments, 0.5).collect()
    blocks = {(r.file, r.block_start) for r in part}
    sizes = {(r.file, r.block_start): r["count"] for r in full.groupBy("file", "block_start").count().collect()}
    assert len(part) == sum(sizes[b] for b in blocks)


def test_indexed_articles_answer_like_text(spark, arts):
    indexed = search.index_articles(arts, work_dir(spark, "test_index"))
    assert {"title_ts", "text_ts", "summary_ts"} <= set(indexed.columns)
    assert sorted(r.id for r in search.search_any(indexed).collect()) == \
        sorted(r.id for r in search.search_any(arts).collect())
    a = {(r.id, r.field): dict(r.lexemes) for r in search.analyze_text(indexed).collect()}
    b = {(r.id, r.field): dict(r.lexemes) for r in search.analyze_text(arts).collect()}
    assert a == b


def test_lookups_with_empty_keys(spark, small):
    from spreadlab.plans import links
    subs = spark.read.parquet(f"{small}/submissions.parquet")
    arts = spark.read.parquet(f"{small}/articles.parquet")
    none = links.lookup_submissions_by_id(subs, spark.createDataFrame([], "id string"))
    assert none.count() == 0 and none.columns[:2] == ["db_id", "id"]
    assert links.lookup_articles_by_url(arts, spark.createDataFrame([], "url string")).count() == 0
    digits = subs.where(F.col("id").rlike("^[0-9]+$")).select("id").limit(3)
    assert links.lookup_submissions_by_id(subs, digits).count() == digits.count()
