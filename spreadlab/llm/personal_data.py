"""Personal data in texts: fixed forms plus a span classifier learned without labels.

Four fixed forms always count: e-mail addresses, IPv4 addresses, payment card
numbers that pass the Luhn test, and international phone numbers.  Looser spans
(grouped digits, addresses written with "(at)") are candidates.  Labelers vote
on every span, fixed or loose: by format, by lists of dialling codes and mail
words, and by the words around it.  Expectation-maximisation over the votes of
the whole corpus estimates how reliable each labeler is, and a logistic
classifier trained on the resulting probabilities decides on the loose spans.

Votes and shapes form a small set of patterns, so the corpus is summed up as
one count per pattern and the fit needs nothing else.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlab.llm.graphs import stored
from spreadlab.llm.spans import count_of, span_digest
from spreadlab.workers import ready_workers, return_freed_memory
from spreadlab.session import work_dir
from spreadlab.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOOSE = "other"
ORDER = {kind: i for i, kind in enumerate((*KINDS, LOOSE))}

# All of an address, card or phone number lies in one such run.
_DIGIT_RUN = re.compile(r"\+?[0-9][0-9\x20().-]*")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL_END = re.compile(r"[^A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_GROUPED = re.compile(r"(?<![0-9])\(?[0-9]{2,5}\)?(?:[\x20.-][0-9]{2,5}){1,4}(?![0-9])")
_SPELT = re.compile(r"[A-Za-z0-9._-]{1,64}\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{1,63}"
                    r"(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]{1,63})+")

_LAYOUT = re.compile(r"\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}"
                     r"|0[0-9]{1,4}(?:[\x20.-][0-9]{2,4}){2,4}")
# Words that introduce contact data, and words and signs that introduce other numbers.
_NEAR_CONTACT = re.compile(r"phone|mobile|call|fax|tel|contact|mail|ssn|social security"
                           r"|telefon|handy|llame|móvil|courriel|portable", re.I)
_NEAR_NUMBER = re.compile(r"isbn|issn|version|page|order|invoice|serial|total|price|score|[$€£%=#*&]", re.I)
# Dialling codes of frequent countries and trunk or service prefixes.
_DIAL_CODES = ("1", "33", "34", "44", "49", "39", "55", "52", "91", "86", "81", "0", "800", "888")
_MAIL_HOSTS = re.compile(r"mail|post|inbox|\.(?:com|org|net|edu|de|fr|es)\b", re.I)

LABELERS = ("format", "gazetteer", "contact words", "number words", "length")
ABSTAIN, NO, YES = 0, 1, 2
SHAPES = 4


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Leftmost, non-overlapping addresses.  Each @ is looked at once, so a long
    run of letters costs no more than its length."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and not _LOCAL_END.match(text, start - 1):
            start -= 1
        m = _DOMAIN.match(text, at + 1) if start < at else None
        if m:
            found.append((start, m.end()))
            last = m.end()
        at = text.find("@", max(at + 1, last))
    return found


def _octet(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or 0) <= 255


def fixed_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of the four fixed forms, by start and then kind."""
    found = [(a, b, "email") for a, b in _emails(text)]
    for run in _DIGIT_RUN.finditer(text):
        a, b = run.span()
        if b - a < 7:
            continue
        found += [(*m.span(), "ip") for m in _IP.finditer(text, a, b) if all(map(_octet, m.groups()))]
        for m in _CARD.finditer(text, a, b):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((*m.span(), "card"))
        if text[a] == "+":
            m = _PHONE.match(text, a, b)
            if m and 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], ORDER[s[2]]))


def loose_spans(text: str, fixed: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Candidates that overlap no fixed span."""
    found = [m.span() for run in _DIGIT_RUN.finditer(text) if run.end() - run.start() >= 7
             for m in _GROUPED.finditer(text, max(0, run.start() - 1), run.end())
             if 7 <= sum(c.isdigit() for c in m[0]) <= 15]
    if "at)" in text or "at]" in text:
        found += [m.span() for m in _SPELT.finditer(text)]
    # The furthest end among the fixed spans that start before a place.
    starts, reach, out = sorted(s[0] for s in fixed), list(accumulate((s[1] for s in sorted(fixed)), max)), []
    for a, b in sorted(found):
        before = bisect_left(starts, b)
        if (not before or reach[before - 1] <= a) and (not out or a >= out[-1][1]):
            out.append((a, b, LOOSE))
    return out


def pattern(text: str, start: int, end: int, kind: str) -> int:
    """Votes of the labelers and the shape of a span, as one small number."""
    span, before = text[start:end], text[max(0, start - 40):start]
    digits = sum(c.isdigit() for c in span)
    mail = "@" in span or "at)" in span or "at]" in span
    votes = (
        YES if kind != LOOSE or _LAYOUT.fullmatch(span) else NO,
        (YES if _MAIL_HOSTS.search(span) else NO) if mail else
        (YES if span.lstrip("+(").startswith(_DIAL_CODES) else ABSTAIN),
        YES if _NEAR_CONTACT.search(before) else ABSTAIN,
        NO if _NEAR_NUMBER.search(before[-12:]) else ABSTAIN,
        ABSTAIN if mail else YES if 9 <= digits <= 16 else NO,
    )
    shape = 0 if mail else 1 + min(2, sum(not c.isalnum() for c in span) // 2)
    code = shape + (SHAPES if kind != LOOSE else 0)
    for v in votes:
        code = code * 3 + v
    return code


def _votes(codes: np.ndarray) -> np.ndarray:
    return np.stack([codes // 3 ** i % 3 for i in range(len(LABELERS))][::-1], axis=1)


@dataclass
class SpanModel:
    """The loose patterns that count as personal data, with what was learned."""

    accepted: tuple[int, ...]
    reliability: dict[str, float]


def fit_span_model(codes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> SpanModel:
    """Expectation-maximisation over vote patterns, then a logistic classifier on
    votes and shape.  Fixed spans are personal data throughout; the loose ones
    start from their majority vote.  Without spans nothing is accepted."""
    if not len(codes):
        return SpanModel((), {})
    votes, weight = _votes(codes), counts / counts.sum()
    one_hot = votes[:, :, None] == np.arange(3)
    shape = codes // 3 ** len(LABELERS)
    known = shape >= SHAPES
    p = (0.5 + (votes == YES).sum(axis=1)) / (1 + (votes != ABSTAIN).sum(axis=1))
    p[known] = 1
    for _ in range(rounds):
        share = np.clip((p * weight).sum(), 1e-3, 1 - 1e-3)
        like = []
        for own in (p * weight, (1 - p) * weight):
            table = np.einsum("n,nlv->lv", own, one_hot) + 1e-3
            like.append(table / table.sum(axis=1, keepdims=True))
        odds = np.log(share / (1 - share)) + np.einsum("nlv,lv->n", one_hot, np.log(like[0]) - np.log(like[1]))
        p = np.where(known, 1, 1 / (1 + np.exp(-np.clip(odds, -30, 30))))
    shapes = (shape % SHAPES)[:, None] == np.arange(SHAPES)
    x = np.hstack([one_hot.reshape(len(codes), -1), shapes, np.ones((len(codes), 1))]).astype(float)
    w = np.zeros(x.shape[1])
    for _ in range(50):
        q = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (weight * q * (1 - q))[:, None]).T @ x + 1e-3 * np.eye(len(w))
        w -= np.linalg.solve(curve, x.T @ (weight * (q - p)) + 1e-3 * w)
    sure = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) >= 0.9
    # A loose span also needs the labeler on formats or on nearby words to speak for it.
    backed = (votes[:, 0] == YES) | (votes[:, 2] == YES)
    right = {name: float(like[0][i, YES] / (like[0][i, YES] + like[1][i, YES])) for i, name in enumerate(LABELERS)}
    return SpanModel(tuple(int(c) for c in codes[sure & backed & ~known]), right)


def _all_spans(texts: pa.Array) -> pa.Array:
    return_freed_memory()
    out = []
    for text in texts.to_pylist():
        text = text or ""
        fixed = fixed_spans(text)
        spans = sorted(fixed + loose_spans(text, fixed), key=lambda s: (s[0], ORDER[s[2]]))
        out.append([{"kind": k, "start": a, "end": b, "pattern": pattern(text, a, b, k)} for a, b, k in spans])
    return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                             ("pattern", pa.int32())])))


def span_candidates(text: Column | str) -> Column:
    """Fixed and loose spans of a text column; offsets are code points, ends exclusive."""
    return F.arrow_udf(_all_spans, "array<struct<kind:string,start:int,end:int,pattern:int>>")(text)


def learn_span_model(candidates: DataFrame) -> SpanModel:
    """Fit on a table with the column ``spans`` made by :func:`span_candidates`."""
    rows = candidates.select(F.explode("spans.pattern").alias("p")).groupBy("p").count().orderBy("p").collect()
    return fit_span_model(np.array([r["p"] for r in rows], dtype=np.int64), np.array([r["count"] for r in rows], float))


def personal_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs``: the fixed spans and the loose
    ones that the classifier accepts, by start and then kind.

    Null and empty texts have no spans.  Repeated rows give repeated results.
    Other columns of ``docs`` are not looked at.
    """
    ready_workers(docs.sparkSession)
    found = docs.select("doc_id", span_candidates("text").alias("spans"))
    found = stored(found, f"{work_dir(docs.sparkSession, 'personal-data')}/candidates")
    accepted = F.array(*[F.lit(c) for c in learn_span_model(found).accepted]).cast("array<int>")
    return found.withColumn("spans", F.filter(
        "spans", lambda s: (s["kind"] != LOOSE) | F.array_contains(accepted, s["pattern"])))


def _masked(text: str | None, accepted: frozenset[int]) -> str | None:
    if not text:
        return text
    fixed = fixed_spans(text)
    spans = fixed + [s for s in loose_spans(text, fixed) if pattern(text, *s) in accepted]
    parts, last = [], 0
    for a, b, kind in sorted(spans, key=lambda s: (s[0], -s[1])):
        if a >= last:
            parts += [text[last:a], f"[{kind}]"]
        last = max(last, b)
    return "".join(parts) + text[last:]


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every personal span of ``text`` replaced by its kind in
    brackets, and ``n_chars``, where present, counted anew.  All rows stay."""
    spark = docs.sparkSession
    ready_workers(spark)
    found = stored(docs.select(span_candidates("text").alias("spans")).where(F.size("spans") > 0),
                   f"{work_dir(spark, 'personal-data')}/candidates")
    accepted = frozenset(learn_span_model(found).accepted)

    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([_masked(t, accepted) for t in texts.to_pylist()], pa.string())

    out = docs.withColumn("text", F.arrow_udf(mask, "string")("text"))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the whole documents table: counts per fixed form, a digest
    of the fixed spans and the list of all spans."""
    found = personal_spans(read_table(spark, folder, "documents"))
    counts = [count_of(kind).alias(f"n_{kind}") for kind in KINDS]
    fixed = F.filter("spans", lambda s: s["kind"] != LOOSE)
    return found.select("doc_id", *counts, F.sha2(span_digest(fixed), 256).alias("base_sha256"),
                        span_digest(F.col("spans")).alias("spans"))
