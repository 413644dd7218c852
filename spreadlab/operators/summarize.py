"""Extractive summaries: up to five of an article's own sentences.

Sentences are the pieces of the text ending at '.', '!' or '?' followed by
white space or the end.  A sentence scores by the mean frequency (in this
article) of its non-stop words plus twice the share of the title's words it
contains; the five best (ties by position) are joined in text order.  Texts of
five sentences or fewer are returned whole, sentence by sentence.  Scoring
needs only the article itself, so it runs as a vectorised pandas UDF within
the partition, with no shuffle.
"""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from spreadlab.functions.stemmer import STOP_WORDS

MAX_SENTENCES = 5
_SPLIT = re.compile(r"(?<=[.!?])\s+")
_WORD = re.compile(r"[^\W_]+")


def sentences(text: str | None) -> list[str]:
    if not text:
        return []
    return [s for s in (p.strip() for p in _SPLIT.split(text)) if s]


def _words(s: str) -> list[str]:
    return [w for w in _WORD.findall(s.lower()) if w not in STOP_WORDS]


def summarize(text: str | None, title: str | None = None, keep: int = MAX_SENTENCES) -> str:
    sents = sentences(text)
    if len(sents) <= keep:
        return " ".join(sents)
    freq = Counter(w for s in sents for w in _words(s))
    top = max(freq.values()) if freq else 1
    title_words = set(_words(title or ""))
    scored = []
    for i, s in enumerate(sents):
        ws = _words(s)
        kw = sum(freq[w] for w in ws) / (top * len(ws)) if ws else 0.0
        overlap = len(title_words.intersection(ws)) / len(title_words) if title_words else 0.0
        scored.append((-(kw + 2.0 * overlap), i))
    chosen = sorted(i for _, i in sorted(scored)[:keep])
    return " ".join(sents[i] for i in chosen)


def _summary_batch(texts: pd.Series, titles: pd.Series) -> pd.Series:
    return pd.Series([summarize(t, h) for t, h in zip(texts, titles)])


# Declared non-deterministic only so Catalyst keeps it after a spreading repartition.
_summaries = F.pandas_udf(_summary_batch, StringType()).asNondeterministic()


def summary(text: Column | str, title: Column | str) -> Column:
    from spreadlab.workers import ready_workers
    ready_workers()
    t = F.col(text) if isinstance(text, str) else text
    h = F.col(title) if isinstance(title, str) else title
    return _summaries(t, h)
