"""Secrets in texts: fixed forms plus passwords that would be hard to guess.

Three fixed forms always count: values assigned to a name such as ``password``
or ``api_key``, access key ids, and long hexadecimal strings.  Other values that
stand where a credential would (after "pwd is", in the user part of a URL, after
"Bearer") count when guessing them would be costly.

The cost of guessing a value is that of its cheapest description: it is cut into
common words, dates, repeats, keyboard walks and plain characters, each with a
cost in bits, and dynamic programming finds the cheapest cut.  Placeholders such
as ``changeme`` or ``xxxxxxxx`` are cheap, random strings are not.

A vocabulary file of a tokenizer makes ordinary words cheap too, so that prose such
as "the pass is beautiful" holds no secret.
"""

from __future__ import annotations

import base64
import math
import os
import re
from collections.abc import Mapping
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlab.llm.spans import count_of, span_digest
from spreadlab.workers import ready_workers
from spreadlab.tables import read_table

KINDS = ("assign", "access", "hex")
GUESSED = "credential"
ORDER = {kind: i for i, kind in enumerate((*KINDS, GUESSED))}
# Bits from which on a value in a credential's place counts as a secret.
LEAST_BITS = 36.0

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
                     r"([A-Za-z0-9+/_.=-]+)")
_ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_CONTEXT = re.compile(
    r"""(?ai:\b(?:pwd|pass|passphrase|passcode|credentials?|private_key|access_key"""
    r"""|passwort|kennwort|contrase.a|clave|mot\ de\ passe))"""
    r"""["']?(?:\x20*+[:=]|\x20is|\x20ist|\x20es|\x20est)\x20*+["']?([!-~]{6,})"""
    r"""|(?i:\bbearer)\x20+([!-~]{6,})|://[^\s:/@]{1,64}:([^\s:/@]{6,})@""")
_CONTEXT_WORDS = (b"pwd", b"pass", b"credential", b"_key", b"kennwort", b"contrase", b"clave", b"bearer", b"://")
_TRAILING = "\"'`,;.)]}>"

# Words that passwords and placeholders are often made of, most frequent first.
COMMON_WORDS = """
password admin welcome login letmein dragon monkey master football baseball sunshine princess shadow superman
hello freedom whatever michael jordan secret summer winter spring autumn love money test guest user root default
change changeme example sample dummy demo your here none null value string token insert replace placeholder
please enter hidden redacted company server database access pass word qwerty azerty computer internet service
john david daniel thomas robert charlie jessica ashley andrew joshua batman pokemon starwars cookie cheese
flower purple orange yellow black silver golden tiger lion eagle angel devil happy lucky magic soccer hockey
""".split()
_RANK = {word: i + 1 for i, word in enumerate(COMMON_WORDS)}
_LONGEST = 20
_LOOKALIKES = str.maketrans("@4301$57", "aaeoisst")
_ROWS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz", "azertyuiop")
_NEXT = {a + b for row in _ROWS for a, b in zip(row, row[1:])} | {b + a for row in _ROWS for a, b in zip(row, row[1:])}
_DATE = re.compile(r"(?:19|20)[0-9]{2}(?:[-/._]?[01][0-9][-/._]?[0-3][0-9])?"
                   r"|[0-3]?[0-9][-/._][01]?[0-9][-/._](?:19|20)?[0-9]{2}")


def _character_bits(c: str) -> float:
    size = 10 if c.isdigit() else 26 if c.isalpha() and c.isascii() else 33 if c.isascii() else 500
    return math.log2(size)


def default_vocabulary() -> str:
    """The vocabulary of many languages in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@lru_cache(maxsize=2)
def word_ranks(vocabulary: str | None = None) -> Mapping[str, int]:
    """Known words with their ranks: the common parts of passwords, then the whole words
    of four letters or more in a vocabulary file of base64 tokens, frequent ones first."""
    ranks = dict(_RANK)
    if vocabulary is not None:
        with open(vocabulary, "rb") as lines:
            for line in lines:
                token = base64.b64decode(line.split()[0]).decode(errors="replace")
                word = token[1:].lower()
                if token[0] == " " and 4 <= len(word) <= _LONGEST and word.isalpha():
                    ranks.setdefault(word, len(ranks) + 1)
    return ranks


def guess_bits(value: str, ranks: Mapping[str, int] = _RANK) -> float:
    """Bits of the cheapest cut of a value into known parts and plain characters."""
    low = value.lower()
    plain = low.translate(_LOOKALIKES)
    best = [0.0] + [math.inf] * len(value)
    for i in range(len(value)):
        cost = best[i]

        def offer(end: int, bits: float) -> None:
            if cost + bits < best[end]:
                best[end] = cost + bits

        offer(i + 1, _character_bits(value[i]) + (value[i].isupper() and i > 0))
        for j in range(i + 3, min(len(value), i + _LONGEST) + 1):
            rank = ranks.get(low[i:j]) or ranks.get(plain[i:j])
            if rank:
                capitals = sum(c.isupper() for c in value[i + 1: j])
                offer(j, math.log2(rank) + 1 + min(capitals, j - i - capitals) + (low[i:j] not in ranks))
        m = _DATE.match(value, i)
        if m:
            offer(m.end(), math.log2(120) + (math.log2(365) if m.end() - i > 4 else 0))
        if i and low[i] == low[i - 1]:
            continue  # the run and the walk were offered from their start
        run = i + 1
        while run < len(value) and value[run] == value[i]:
            run += 1
        if run - i >= 3:
            offer(run, _character_bits(value[i]) + math.log2(run - i))
        if not (i and low[i - 1: i + 1] in _NEXT):
            walk = i + 1
            while walk < len(value) and low[walk - 1: walk + 1] in _NEXT:
                walk += 1
            if walk - i >= 3:
                offer(walk, math.log2(len(_ROWS) * 10) + math.log2(walk - i))
    return best[-1]


def secret_spans(text: str, ranks: Mapping[str, int] = _RANK, least_bits: float = LEAST_BITS) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the fixed forms, and of values with a high guess
    cost that overlap none of them, by start and then kind."""
    low = text.encode(errors="replace").lower()
    found = []
    if any(word in low for word in _ASSIGN_WORDS):
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if b"akia" in low:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    found.sort(key=lambda s: (s[0], ORDER[s[2]]))
    if any(word in low for word in _CONTEXT_WORDS):
        fixed, at = tuple(found), 0
        for m in _CONTEXT.finditer(text):
            a, b = m.span(m.lastindex)
            b = a + len(text[a:b].rstrip(_TRAILING))
            while at < len(fixed) and fixed[at][1] <= a:
                at += 1
            free = all(x >= b or y <= a for x, y, _ in fixed[at: at + len(KINDS)])
            if free and b - a >= 6 and guess_bits(text[a:b], ranks) >= least_bits:
                found.append((a, b, GUESSED))
        found.sort(key=lambda s: (s[0], ORDER[s[2]]))
    return found


SPANS = "array<struct<kind:string,start:int,end:int>>"


def secrets_in(text: Column | str, vocabulary: str | None = None) -> Column:
    """The spans of a text column; offsets are code points, ends exclusive."""
    def scan(texts: pa.Array) -> pa.Array:
        ranks = word_ranks(vocabulary)
        rows = [[{"kind": k, "start": a, "end": b} for a, b, k in secret_spans(t or "", ranks)]
                for t in texts.to_pylist()]
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array(rows, pa.list_(span))
    return F.arrow_udf(scan, SPANS)(text)


def find_secrets(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs``.  Null and empty texts have no
    spans; repeated rows give repeated results.  Other columns are not looked at.

    ``vocabulary`` is a file of words that cost little to guess, at the same path on
    all workers; without it only the common parts of passwords do."""
    ready_workers(docs.sparkSession)
    return docs.select("doc_id", secrets_in("text", vocabulary).alias("spans"))


def secret_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the whole documents table: counts per fixed form, a digest of the
    fixed spans and the list of all spans."""
    found = find_secrets(read_table(spark, folder, "documents"), default_vocabulary())
    fixed = F.filter("spans", lambda s: s["kind"] != GUESSED)
    counts = [count_of(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(span_digest(fixed), 256).alias("base_sha256"),
                        span_digest(F.col("spans")).alias("spans"))
