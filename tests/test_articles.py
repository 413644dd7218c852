"""Article extraction, summaries, frontier and backfill."""

from __future__ import annotations

import datetime as dt
import hashlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from spreadlab.operators.summarize import sentences, summarize

# A made-up news page for the test, with navigation, an ad, an unclosed
# paragraph, a closing paragraph tag inside a script, a footer and entities.
PAGE = """<!DOCTYPE html><html><head><title>Big  &amp; Bold   news</title>
<meta property="article:published_time" content="2021-03-04T05:06:07+02:00"></head>
<body><nav><p>Home | World</p></nav><p>outside the article</p>
<article><h1>Headline</h1><p>First  para&nbsp;here.</p><div class="ad big"><p>Buy now</p></div>
<p>Second para<p>Third para</p><script>var s = "</p><p>not text";</script><aside><p>aside</p></aside>
<p>Caf&eacute; &lt;ok&gt;</p></article><footer><p>(c) site</p></footer></body></html>"""


def test_summary_laws():
    txt = "One. Two! Three? Four. Five."
    assert summarize(txt, "t") == "One. Two! Three? Four. Five."
    assert summarize("", "t") == ""
    long = " ".join(f"Sentence {i} about covid cases." if i % 3 else f"Filler {i}." for i in range(12))
    s = summarize(long, "covid cases")
    parts = sentences(s)
    assert len(parts) == 5 and all(p in sentences(long) for p in parts)
    assert [sentences(long).index(p) for p in parts] == sorted(sentences(long).index(p) for p in parts)
