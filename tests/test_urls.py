"""URL forms against hand-derived vectors."""

from __future__ import annotations

import pytest

from spreadlab.functions import urls

# (input, post form, article form, domain, has extension)
VECTORS = [
    ("http://www.a.com/x/", "a.com/x", "a.com/x", "a.com", False),
    ("http://https://www.a.com", "a.com", "a.com", None, True),
    ("https://http://a.com", "http://a.com", "http://a.com", None, True),
    ("HTTP://A.com/x", "HTTP://A.com/x", "HTTP://A.com/x", None, True),
    ("www.com", "com", "com", "www.com", True),
    ("a.com/./b/:", "a.com/./b/:", "a.com/b", "a.com", True),
    ("https://", "", "", None, False),
    ("bücher.de/x", "bücher.de/x", "bücher.de/x", "bücher.de", True),
    ("a.com:8080/x", "a.com:8080/x", "a.com:8080/x", "a.com", False),
    ("a.co-op/x", "a.co-op/x", "a.co-op/x", "a.co", False),
    ("/r/x/comments/1", "/r/x/comments/1", "r/x/comments/1", None, False),
    ("m.a.com/p?q=1#t", "m.a.com/p?q=1#t", "m.a.com/p?q=1#t", "m.a.com", False),
    ("a.com/p.html", "a.com/p.html", "a.com/p.html", "a.com", True),
]


@pytest.fixture(scope="module")
def forms(spark):
    df = spark.createDataFrame([(v[0],) for v in VECTORS] + [(None,), ("",)], "url string")
    out = df.select("url", urls.post_url("url").alias("p"), urls.article_url("url").alias("a"),
                    urls.domain("url").alias("d"), urls.has_extension("url").alias("e"),
                    urls.with_scheme("url").alias("s"), urls.without_query("url").alias("q"))
    return {r["url"]: r for r in out.collect()}


@pytest.mark.parametrize("vec", VECTORS, ids=[v[0] for v in VECTORS])
def test_url_vectors(forms, vec):
    url, post, art, dom, ext = vec
    r = forms[url]
    assert (r["p"], r["a"], r["d"], r["e"]) == (post, art, dom, ext)


def test_empty_and_null(forms):
    assert forms[""]["p"] is None
    assert forms[None]["p"] is None


def test_scheme_and_query(forms):
    assert forms["www.com"]["s"] == "https://www.com"
    assert forms["http://www.a.com/x/"]["s"] == "http://www.a.com/x/"
    assert forms["m.a.com/p?q=1#t"]["q"] == "m.a.com/p"


def test_thread_id_anchored_after_subreddit(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("/r/xcomments/comments/ab1/t/c1/",), ("/r/x/comments/",), ("nope",)], "p string")
    got = [r[0] for r in df.select(urls.permalink_thread_id(F.col("p"))).collect()]
    assert got == ["ab1", None, None]


def test_minimal_url_and_prefix(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("https://www.a.com/x/", "t3_ab"), ("no host", "ab")], "u string, i string")
    got = [(r[0], r[1]) for r in df.select(urls.minimal_url("u"), urls.strip_id_prefix(F.col("i"), "t3_")).collect()]
    assert got == [("a.com/x/", "ab"), (None, None)]
