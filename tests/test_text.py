"""Stemmer, analyser and search predicates."""

from __future__ import annotations

from hypothesis import given, settings, strategies as st
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spreadlab.functions import stemmer, text
from spreadlab.plans import search

STEMS = {
    "consolingly": "consol", "consolidated": "consolid", "knackeries": "knackeri", "knightly": "knight",
    "generously": "generous", "communication": "communic", "happiness": "happi", "running": "run",
    "hopping": "hop", "hoped": "hope", "agreed": "agre", "feed": "feed", "caresses": "caress",
    "ponies": "poni", "ties": "tie", "cats": "cat", "gaps": "gap", "gas": "gas", "kiwis": "kiwi",
    "cry": "cri", "by": "by", "say": "say", "luxuriated": "luxuri", "coronaviruses": "coronavirus",
    "coronavirus": "coronavirus", "leaks": "leak", "dying": "die", "news": "news", "skies": "sky",
    "vaccination": "vaccin", "exaggerated": "exagger", "microchips": "microchip",
}


@pytest.mark.parametrize("word", sorted(STEMS))
def test_stems(word):
    assert stemmer.stem(word) == STEMS[word]


def test_lexeme_rules():
    assert stemmer.lexeme("the") is None
    assert stemmer.lexeme("5g") == "5g"
    assert stemmer.lexeme("covid") == "covid"


def _maps(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, t string")
    return [r["m"] for r in df.select("id", text.lexemes("t").alias("m")).orderBy("id").collect()]


def test_lexeme_map_positions(spark):
    m = _maps(spark, ["The lab-leak Lab leaks, 5G COVID-19!", "", None])
    assert m[0] == {"lab": [2, 4], "leak": [3, 5], "5g": [6], "covid": [7], "19": [8]}
    assert m[1] == {} and m[2] == {}


@settings(max_examples=50, deadline=None)
@given(st.lists(st.none() | st.lists(st.sampled_from(["lab", "labs", "the", "5g", "ünder", "leaks", "leak"]), max_size=12),
                max_size=6))
def test_lexeme_maps_of_a_batch(batch):
    want = []
    for tokens in batch:
        places = {}
        for i, token in enumerate(tokens or [], start=1):
            if stemmer.lexeme(token) is not None:
                places.setdefault(stemmer.lexeme(token), []).append(i)
        want.append(list(places.items()))
    lists = pa.array([["left", "out"], *batch], pa.list_(pa.string()))[1:]
    assert text._lexeme_maps(lists).to_pylist() == want


def test_searched_texts_reach_python_in_small_batches(spark):
    own = spark.newSession()
    arts = own.range(3000, numPartitions=1).selectExpr("id", "'h' as url_hash", "'covid news' as article_text")
    assert search.search_any(arts).count() == 3000
    rows = F.arrow_udf(lambda ids: pa.array([len(ids)] * len(ids)), "long")
    assert own.range(3000, numPartitions=1).select(rows("id").alias("n")).agg(F.max("n")).first()[0] <= 500


def _match(spark, texts, pred):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, t string")
    df = df.withColumn("ts", text.lexemes("t"))
    return [r[1] for r in df.select("id", pred(F.col("ts"))).orderBy("id").collect()]


def test_phrase_examples(spark):
    texts = ["Lab leaks", "lab-leak", "leak lab", "the lab did not leak", "a lab of leak"]
    got = _match(spark, texts, lambda ts: text.contains_phrase(ts, "lab leak"))
    assert got == [True, True, False, False, False]


def test_phrase_with_stop_word_slot(spark):
    got = _match(spark, ["bill of gates", "bill gates", "bill x gates"],
                 lambda ts: text.contains_phrase(ts, "bill of gates"))
    assert got == [True, False, True]


def test_terms_are_data(spark):
    got = _match(spark, ["covid & ! leak", "covid"], lambda ts: text.matches_term(ts, "covid & !"))
    assert got == [True, True]
    assert _match(spark, ["the a"], lambda ts: text.matches_term(ts, "the")) == [False]
    assert _match(spark, ["x"], lambda ts: text.matches_term(ts, "")) == [False]


def test_any_term_inflections(spark):
    got = _match(spark, ["Coronaviruses spread", "COVID-19 cases", "covidiot", "nothing"],
                 lambda ts: text.matches_any(ts, ["covid", "coronavirus"]))
    assert got == [True, True, False, False]


def test_tags_in_parameter_order(spark):
    got = _match(spark, ["5G towers and a lab leak", "nothing here"],
                 lambda ts: text.tags_for(ts, ["lab leak", "5g", "lab leak"]))
    assert got == ["lab leak,5g", None]
    assert _match(spark, ["5g"], lambda ts: text.tags_for(ts, [])) == [None]


WORDS = st.sampled_from(["lab", "leak", "leaks", "the", "did", "not", "covid", "5g", "bill", "gates"])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(WORDS, min_size=0, max_size=8).map(" ".join), min_size=1, max_size=6))
def test_phrase_subset_of_all_subset_of_any(spark, docs):
    arts = spark.createDataFrame([(i, f"h{i}", d) for i, d in enumerate(docs)],
                                 "id long, url_hash string, article_text string")
    phrase = {r.id for r in search.search_phrase(arts, "lab leak").collect()}
    every = {r.id for r in search.search_all(arts, ["lab", "leak"]).collect()}
    lab = {r.id for r in search.search_any(arts, ["lab"]).collect()}
    leak = {r.id for r in search.search_any(arts, ["leak"]).collect()}
    assert phrase <= every <= (lab & leak)


def test_search_any_matches_python_model(spark, small):
    arts = spark.read.parquet(f"{small}/articles.parquet")
    got = {r.id for r in search.search_any(arts).collect()}
    want = set()
    for r in arts.select("id", "article_text").collect():
        lex = {lx for _, lx in text.analyse_python(r.article_text)}
        if "covid" in lex or "coronavirus" in lex:
            want.add(r.id)
    assert got == want


def test_analyze_text_rows(spark, tiny):
    arts = spark.read.parquet(f"{tiny}/articles.parquet")
    out = search.analyze_text(arts)
    assert out.count() == 3 * arts.count()
    assert {r.field for r in out.select("field").distinct().collect()} == {"title", "text", "summary"}
