"""Full-text analysis and search predicates.

A text column is analysed into a lexeme map ``map<string, array<int>>``: each
distinct lexeme maps to the ascending 1-based word positions where it occurs.
Tokens are maximal runs of Unicode letters and digits, lower-cased; stop words
are dropped but keep their position; tokens with a digit stay as they are and
all others are stemmed (Porter2).

Tokenising runs in the JVM (``regexp_extract_all``); only stemming and map
building cross to Python, in Arrow batches.  Search terms are analysed once on
the driver, so every predicate is a plain JVM expression over the map and
composes with ``&``, ``|`` and ``~``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, MapType, StringType

from spreadlab.functions import stemmer
from spreadlab.workers import return_freed_memory

LEXEME_MAP = MapType(StringType(), ArrayType(IntegerType()))
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
_PY_TOKEN = re.compile(r"[^\W_]+")


def analyse_python(text: str | None) -> list[tuple[int, str | None]]:
    """Positions and lexemes of a short piece of text (used for query terms)."""
    if not text:
        return []
    tokens = _PY_TOKEN.findall(text)
    return [(i + 1, stemmer.lexeme(t.lower())) for i, t in enumerate(tokens)]


def _lexeme_maps(tokens: pa.Array) -> pa.Array:
    """Lexeme maps of a batch of token lists.

    Tokens stay in Arrow and numpy arrays: as Python objects, they and their positions
    would take many times the memory of the texts."""
    return_freed_memory()
    lengths = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy()
    words = pc.list_flatten(tokens).dictionary_encode()
    ids: dict[str, int] = {}
    found = [stemmer.lexeme(w) for w in words.dictionary.to_pylist()]
    id_of = np.array([-1 if lx is None else ids.setdefault(lx, len(ids)) for lx in found], dtype=np.int64)

    lexeme = id_of[words.indices.to_numpy()]
    kept = np.flatnonzero(lexeme >= 0)
    lexeme = lexeme[kept]
    text = np.repeat(np.arange(len(lengths)), lengths)[kept]
    position = kept - (np.cumsum(lengths) - lengths)[text] + 1

    # An entry is a lexeme of one text.  Entries stand in the order of their first tokens.
    _, first, entry = np.unique(text * len(ids) + lexeme, return_index=True, return_inverse=True)
    first_of = first[entry]
    order = np.argsort(first_of, kind="stable")
    first.sort()
    places = pa.ListArray.from_arrays(
        pa.array(np.append(np.searchsorted(first_of[order], first), len(order)), pa.int32()),
        pa.array(position[order], pa.int32()))
    return pa.MapArray.from_arrays(pa.array(np.searchsorted(text[first], np.arange(len(lengths) + 1)), pa.int32()),
                                   pa.array(list(ids), pa.string()).take(pa.array(lexeme[first])), places)


# Declared non-deterministic only so Catalyst keeps it where it is written: after
# a repartition that spreads a small input, instead of pushing it into the scan.
_lexemes_from_tokens = F.arrow_udf(_lexeme_maps, LEXEME_MAP).asNondeterministic()


def tokens(col: Column | str) -> Column:
    """Lower-cased tokens of a text column, in order (JVM side)."""
    c = F.col(col) if isinstance(col, str) else col
    # Split first: lower-casing can turn one letter into a letter and a mark.
    return F.transform(F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0), F.lower)


def lexemes(col: Column | str) -> Column:
    """Lexeme map of a text column. NULL or empty text gives an empty map."""
    c = F.col(col) if isinstance(col, str) else col
    return _lexemes_from_tokens(tokens(F.coalesce(c, F.lit(""))))


def _term_lexemes(term: str) -> list[tuple[int, str]]:
    return [(p, lx) for p, lx in analyse_python(term) if lx is not None]


def contains_word(ts: Column, word: str) -> Column:
    """The analysed column holds the lexeme of a one-word term."""
    lx = _term_lexemes(word)
    if not lx:
        return F.lit(False)
    return F.coalesce(F.map_contains_key(ts, F.lit(lx[0][1])), F.lit(False))


def contains_phrase(ts: Column, phrase: str) -> Column:
    """Lexemes of the phrase occur at the same relative positions (stop words
    keep their slots but need not match).  A phrase of stop words matches
    nothing."""
    lx = _term_lexemes(phrase)
    if not lx:
        return F.lit(False)
    if len(lx) == 1:
        return contains_word(ts, phrase)
    first_pos, first = lx[0]

    def at_all_offsets(p: Column) -> Column:
        cond = None
        for pos, word in lx[1:]:
            c = F.array_contains(F.coalesce(ts[F.lit(word)], F.array().cast("array<int>")),
                                 p + F.lit(pos - first_pos))
            cond = c if cond is None else cond & c
        return cond

    return F.coalesce(F.exists(ts[F.lit(first)], at_all_offsets), F.lit(False))


def matches_term(ts: Column, term: str) -> Column:
    """One search term: a single word matches its lexeme, several words match as
    a phrase, stop words or empty text match nothing."""
    words = _PY_TOKEN.findall((term or "").lower())
    if len(words) <= 1:
        return contains_word(ts, term or "")
    return contains_phrase(ts, term)


def matches_any(ts: Column, terms: Iterable[str]) -> Column:
    cond = F.lit(False)
    for t in terms:
        cond = cond | matches_term(ts, t)
    return cond


def contains_all(ts: Column, words: Sequence[str]) -> Column:
    """Every non-stop lexeme of the words is present, in any order."""
    lx = {w for t in words for _, w in _term_lexemes(t)}
    if not lx:
        return F.lit(False)
    cond = F.lit(True)
    for w in sorted(lx):
        cond = cond & F.coalesce(F.map_contains_key(ts, F.lit(w)), F.lit(False))
    return cond


def tags_for(ts: Column, phrases: Sequence[str]) -> Column:
    """Comma-joined phrases that match, in the given order, each at most once;
    NULL when none match."""
    seen: list[str] = []
    for p in phrases:
        if p not in seen:
            seen.append(p)
    if not seen:
        return F.lit(None).cast("string")
    parts = [F.when(matches_term(ts, p), F.lit(p)) for p in seen]
    return F.nullif(F.concat_ws(",", *parts), F.lit(""))
