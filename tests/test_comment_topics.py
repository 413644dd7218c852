from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import functions as F

from spreadlab.functions import stemmer, text
from spreadlab.plans import comment_topics, corpus
from spreadlab.plans.search import DEFAULT_PHRASES, search_phrase
from spreadlab.tables import Archive


def test_words_start_like_their_lexemes(spark, small):
    a = Archive(spark, small)
    bodies = [r[0] for r in a.comments.select("body").union(a.articles.select("article_text")).collect()]
    words = {w.lower() for b in bodies for w in re.findall(r"[^\W_]+", b or "")}
    stems = ["hop", "happ", "relat", "possib", "analog", "troubl", "siz", "d", "sk", "creat", "activ", "fall", "hesit"]
    ends = "ing ed y ies ied ational ization ibility ically ogies ogy eed edly ness ful ousness e es ly ative iveness ying ator s".split()
    words |= {s + e for s in stems for e in ends} | {"dying", "skies", "news", "5g", "İx".lower()}
    for word in words:
        lexeme = stemmer.lexeme(word)
        assert lexeme is None or word.startswith(tuple(comment_topics.word_beginnings(lexeme))), (word, lexeme)


def test_same_matches_as_the_article_search(spark, small):
    # Comments made up for the test, beside the stored ones.
    phrases = [*DEFAULT_PHRASES, "the", "dying sky", "lab the leak"]
    odd = ["Lab-LEAKS!", "lab a leaking", "leak lab", "FLU like", "bill\nGates'", "event 201", "event201", "they die in the sky",
           "dying skies", "5G", "15g", "", None, "MICROCHIPS microchipped", "lables leak"]
    bodies = spark.createDataFrame(list(enumerate(odd)), "id long, article_text string")
    stored = Archive(spark, small).comments.selectExpr("xxhash64(id) as id", "body as article_text")
    bodies = bodies.union(stored).withColumn("url_hash", text.F.lit("")).cache()
    found = comment_topics.phrase_mentions(bodies.selectExpr("id", "article_text as body"), phrases)
    got = defaultdict(set)
    for r in found.collect():
        got[r.phrase].add(r.id)
    for phrase in phrases:
        assert got[phrase] == {r.id for r in search_phrase(bodies, phrase).collect()}, phrase
    assert sum(map(len, got.values())) > 20


def test_trend(spark, small):
    comments = Archive(spark, small).comments
    posts = {r.id for r in corpus.topic_corpus_submissions_job(spark, small).select("id").collect()}
    want = defaultdict(lambda: [0, set(), 0])
    for r in comment_topics.phrase_mentions(comments.select("link_id", "author", "created_utc", "body")).collect():
        row = want[datetime.fromtimestamp(r.created_utc, timezone.utc).date().replace(day=1), r.phrase]
        row[0] += 1
        row[1] |= {r.author} - {"[deleted]"}
        row[2] += r.link_id in posts
    got = comment_topics.comment_phrase_trend_job(spark, small)
    assert got.columns == ["month", "phrase", "comments", "authors", "corpus_comments"]
    assert {tuple(r) for r in got.collect()} == {(*k, n, len(a), c) for k, (n, a, c) in want.items()} and want


def test_comments_reach_python_in_small_batches(spark):
    own = spark.newSession()
    comments = own.range(3000, numPartitions=1).selectExpr("id", "'a lab leak' as body")
    assert comment_topics.phrase_mentions(comments, ["lab leak"]).count() == 3000
    rows = F.arrow_udf(lambda ids: pa.array([len(ids)] * len(ids)), "long")
    assert own.range(3000, numPartitions=1).select(rows("id").alias("n")).agg(F.max("n")).first()[0] <= 500
