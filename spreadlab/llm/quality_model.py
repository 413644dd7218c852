"""Text quality scores learned from trusted good documents and unlabelled text.

Positive-unlabelled learning: labelled good documents are the positives, and the
whole corpus, whose quality nobody judged, is the mixture.  The classifier minimises
the non-negative unbiased risk

    prior * risk(positives as good)
    + max(0, risk(unlabelled as bad) - prior * risk(positives as bad))

with the logistic loss, so the score estimates the probability that a document
is good.  ``prior`` is the share of good documents, estimated from the labelled
rows.

The inputs are shape measures of the text alone (symbols, capitals, repeats,
line and word lengths); language, source, ids and labels are never used.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlab.llm.graphs import stored
from spreadlab.llm.wordarrays import TextBytes, Words, text_chunks
from spreadlab.workers import ready_workers
from spreadlab.session import work_dir
from spreadlab.tables import read_table

# Most labelled good documents used for training: those with the smallest hashes of
# their ids.
GOOD_ROWS = 20_000
GOOD_SCORE = 0.3

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_DIGIT = (np.arange(256) >= 48) & (np.arange(256) <= 57)
_MARKS = np.isin(np.arange(256), list(b"!?"))
_STOPS = np.isin(np.arange(256), list(b".,;:"))
_PLAIN = ((np.arange(256) | 32) >= 97) & ((np.arange(256) | 32) <= 122) | (np.arange(256) >= 128)


def text_measures(texts: TextBytes) -> np.ndarray:
    """One row of measures per text; empty texts have only zeros."""
    words = Words(texts)
    n = words.counts()
    per_word = lambda x: x / np.maximum(n, 1)
    data = texts.data
    letters = np.maximum(texts.per_text(_PLAIN[data]), 1)
    share = lambda flags: np.sqrt(np.minimum(per_word(flags), 4))

    def repeats(gap: int) -> np.ndarray:
        same = np.zeros(len(words.hash) + 1)
        same[gap + 1:] = np.cumsum(words.hash[gap:] == words.hash[:-gap]) if len(words.hash) > gap else 0
        found = same[words.first[1:]] - same[np.minimum(words.first[:-1] + gap, words.first[1:])]
        return np.sqrt(per_word(np.maximum(found, 0)))

    lines = texts.per_text(data == 10) + 1
    return np.column_stack([
        np.log1p(n) / 5, np.minimum(per_word(letters), 30) / 5,
        share(texts.per_text(_SYMBOLS[data])), np.sqrt(texts.per_text(_UPPER[data]) / letters),
        share(texts.per_text(_DIGIT[data])), share(texts.per_text(_MARKS[data])),
        share(texts.per_text(_STOPS[data])), repeats(1), repeats(2), np.log1p(n / lines) / 3,
    ]) * (n > 0)[:, None]


def measures(texts: pa.Array) -> pa.Array:
    rows = [m for chunk in text_chunks(texts) for m in text_measures(chunk)]
    return pa.array(rows, pa.list_(pa.float64()))


def _expanded(x: np.ndarray) -> np.ndarray:
    """The measures, their squares and a constant."""
    return np.hstack([x, x * x, np.ones((len(x), 1))])


@dataclass
class QualityModel:
    """A fitted classifier; small enough to travel with each task."""

    weights: np.ndarray | None

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.full(len(x), 0.5)
        return 1 / (1 + np.exp(-np.clip(_expanded(x) @ self.weights, -30, 30)))

    def score(self, text: Column | str) -> Column:
        """The score of a text column, 0 to 1."""
        model = self

        def scores(texts: pa.Array) -> pa.Array:
            parts = [model.probabilities(text_measures(chunk)) for chunk in text_chunks(texts)]
            return pa.array(np.concatenate(parts) if parts else [], pa.float64())

        return F.arrow_udf(scores, "double")(text)


@dataclass
class Totals:
    """Means over the unlabelled texts at some weights: the loss of calling them bad,
    its gradient and its second derivatives."""

    loss: float
    gradient: np.ndarray
    curve: np.ndarray


def _sums(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Count, loss, gradient and second derivatives of some texts, in one row."""
    x = _expanded(x)
    z = x @ w
    p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    curve = (x * (p * (1 - p))[:, None]).T @ x
    return np.concatenate([[len(x), np.logaddexp(0, z).sum()], x.T @ p, curve.ravel()])


def _means(sums: np.ndarray, size: int) -> Totals:
    means = sums[1:] / max(sums[0], 1)
    return Totals(means[0], means[1: size + 1], means[size + 1:].reshape(size, size))


def corpus_totals(measured: DataFrame, w: np.ndarray) -> Totals:
    """Totals of the array column ``m``, added up in the tasks and then by Spark."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = 0
        for batch in batches:
            if batch.num_rows:
                sums = sums + _sums(np.asarray(batch.column(0).flatten()).reshape(batch.num_rows, -1), w)
        if np.ndim(sums):
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(sums)), "value": sums})

    parts = measured.select("m").mapInArrow(partial, "place long, value double")
    rows = parts.groupBy("place").agg(F.sum("value")).collect()  # one row per weight and pair of weights
    sums = np.zeros(2 + len(w) + len(w) ** 2)
    for place, value in rows:
        sums[place] = value
    return _means(sums, len(w))


def fit_weights(good: np.ndarray, totals: Callable[[np.ndarray], Totals], prior: float, steps: int = 50,
                ridge: float = 1e-4) -> np.ndarray:
    """Weights of least non-negative unbiased risk.

    With the logistic loss and a linear score z the unbiased risk is the convex
    ``mean(log(1 + exp(z of unlabelled))) - prior * mean(z of positives)``, so
    Newton steps find its minimum.  ``totals`` goes over the unlabelled texts once
    per step.  A step that would push the estimated risk on bad documents below zero
    is shortened, and the fit ends there.
    """
    good = _expanded(good)
    pull = prior * good.mean(axis=0)
    w = np.zeros(good.shape[1])
    now = totals(w)
    for _ in range(steps):
        step = np.linalg.solve(now.curve + ridge * np.eye(len(w)), now.gradient - pull + ridge * w)
        size = 1.0
        while size > 1e-3:
            there = totals(w - size * step)
            if there.loss >= prior * np.logaddexp(0, good @ (w - size * step)).mean():
                break
            size /= 2
        else:
            break
        w, now = w - size * step, there
        if np.abs(size * step).max() < 1e-4:
            break
    return w


def held_out(doc_id: Column | str) -> Column:
    """Whether a document's labels are kept out of training: one id in five.  A
    null id counts as held out."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string"),
                              F.lit(""))) % 5 == 0


def fit_quality_model(docs: DataFrame, labels: DataFrame, good_rows: int = GOOD_ROWS) -> QualityModel:
    """Learn from ``labels (doc_id, quality)`` of documents that are not held out.

    The unlabelled side is every document that is not held out.  At most ``good_rows``
    labelled good ones are used.  A document labelled both ways counts as bad.  Without
    a good document there is nothing to learn, and every text scores 0.5.
    """
    ready_workers(docs.sparkSession)
    judged = labels.where("doc_id is not null and quality is not null").where(~held_out("doc_id"))
    judged = judged.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    prior = judged.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    if not prior:
        return QualityModel(None)
    free = docs.where("doc_id is not null").where(~held_out("doc_id"))
    free = stored(free.select("doc_id", F.arrow_udf(measures, "array<double>")("text").alias("m")),
                  f"{work_dir(docs.sparkSession, 'quality-model')}/measures")
    chosen = judged.where("quality = 1").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(good_rows)
    good = free.join(F.broadcast(chosen), "doc_id").select("m").toPandas()["m"]  # at most good_rows ids
    if good.empty:
        return QualityModel(None)
    return QualityModel(fit_weights(np.array(good.tolist()), lambda w: corpus_totals(free, w), min(prior, 0.99)))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``, one row per row of ``docs``.

    ``predicted`` is 1 from a score of 0.3 on.  Null texts score as empty ones.
    Repeated rows get equal scores.  Other columns of ``docs`` are not looked at.
    """
    model = fit_quality_model(docs, labels)
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def without_poor_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents predicted to be of poor quality."""
    return docs.where(fit_quality_model(docs, labels).score(docs["text"]) >= GOOD_SCORE)


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the whole documents table."""
    return quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
