"""Frequent words of a corpus and the more frequent spelling each one varies.

Two words are near when one inserted, deleted or replaced character turns one
into the other.  A word's form is its near word of largest count, if that is at
least ``DOMINANCE`` times the word's own; following forms leads to its root.

How near words are found without comparing all pairs:

* The letters of a word are a multiset, seen as a binary vector with one place for
  the first ``e``, one for the second ``e`` and so on.  One edit changes at most two places.
* The places are dealt to ``PARTS`` parts.  Two changed places touch two parts at
  most, so near words agree on all the others.  Every choice of ``PARTS - 2`` parts
  gives one exact signature.
* One edit also leaves the first or the second half of a word as it is.  That half is
  part of the signature, which keeps the many words with the same letters apart.
* Words are joined on equal signatures, and each pair is verified.
"""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlab.llm.graphs import stored
from spreadlab.llm.wordarrays import mix
from spreadlab.workers import ready_workers
from spreadlab.session import work_dir

WORD = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LEAST_LENGTH = 6
LEAST_COUNT = 5
DOMINANCE = 5
PARTS = 4
CHANGED = 2

_KEPT = np.array(list(combinations(range(PARTS), PARTS - CHANGED)))
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, PARTS, dtype=np.uint64) | np.uint64(1)


def _halves(word: str) -> list[int]:
    """Hashes of the halves of which a near word keeps at least one.  Both words of a
    pair are halved by the length of the shorter, so each word takes both roles."""
    out = []
    for shorter in (len(word), len(word) - 1):
        half = shorter // 2
        out += [crc32(word[:half].encode(), 2 * shorter), crc32(word[len(word) - shorter + half:].encode(), 2 * shorter + 1)]
    return out


def _part_sums(word: str) -> list[int]:
    """One number per part: the sum over its places that the word fills."""
    sums, seen = [0] * PARTS, Counter()
    for letter in word:
        seen[letter] += 1
        place = ord(letter) * 64 + seen[letter]
        sums[(ord(letter) + seen[letter]) % PARTS] += place * place * 0x9E3779B1
    return [s & 0xFFFFFFFFFFFFFFFF for s in sums]


def signatures(words: pa.Array) -> pa.Array:
    """The signatures of each word.  Hashes may collide; pairs are verified anyway."""
    words = words.to_pylist()
    if not words:
        return pa.array([], pa.list_(pa.int64()))
    sums = mix(np.array([_part_sums(w) for w in words], dtype=np.uint64)) * _FACTORS
    halves = mix(np.array([_halves(w) for w in words], dtype=np.uint64))
    letters = mix(sums[:, _KEPT].sum(axis=2, dtype=np.uint64) + np.arange(len(_KEPT), dtype=np.uint64))
    each = (letters[:, :, None] ^ halves[:, None, :]).reshape(len(words), -1).view(np.int64)
    offsets = np.arange(len(words) + 1, dtype=np.int32) * each.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(each.ravel()))


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)``: the words of all texts with A-Z in lower case, and how often each occurs."""
    found = docs.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    found = found.groupBy("word").agg(F.count("*").alias("n"))
    # Counted first, so that only distinct words are put in lower case.
    return found.groupBy(F.translate("word", CAPITALS, CAPITALS.lower()).alias("word")).agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, other)`` in both directions for the near words among the distinct
    ``word`` values of a table."""
    ready_workers(words.sparkSession)
    signed = words.select("word", F.explode(F.arrow_udf(signatures, "array<long>")("word")).alias("signature"))
    signed = stored(signed.distinct(), f"{work_dir(words.sparkSession, 'spelling')}/signatures")
    other = signed.withColumnRenamed("word", "other")
    pairs = signed.join(other, "signature").where(
        (F.col("word") < F.col("other")) & (F.levenshtein("word", "other", 1) == 1)).select("word", "other").distinct()
    return pairs.union(pairs.select("other", "word"))


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """``(word, root)`` from ``(word, form)``.  Every round doubles the steps taken."""
    roots, step = stored(forms.select("word", F.col("form").alias("root")), f"{folder}/roots-0"), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step += 1
        moved = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            f"{folder}/roots-{step}")
        if moved.where("moved").isEmpty():
            return roots
        roots = moved.select("word", "root")


def spelling_variants(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
                      dominance: int = DOMINANCE) -> DataFrame:
    """``(word, n, form, root, n_near, form_n)``: one row per word of at least
    ``least_length`` characters that occurs ``least_count`` times or more.

    ``form`` and ``form_n`` are null where no near word is frequent enough; such a
    word is its own ``root``.  Among near words of equal count the first in code-point
    order is the form.  Null and empty texts have no words; repeated rows count each
    time; an empty table gives an empty one.  Only ``text`` is looked at.
    """
    folder = work_dir(docs.sparkSession, "spelling")
    words = word_counts(docs).where((F.length("word") >= least_length) & (F.col("n") >= least_count))
    words = stored(words, f"{folder}/words")
    near = near_words(words).join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    near = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(
        (-F.col("other_n")).alias("order"), "other", "other_n")).alias("top"))
    found = words.join(near, "word", "left")
    dominant = F.col("top.other_n") >= F.col("n") * dominance
    found = stored(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                F.when(dominant, F.col("top.other")).alias("form"),
                                F.when(dominant, F.col("top.other_n")).alias("form_n")), f"{folder}/forms")
    roots = _roots(found.where("form is not null"), folder)
    return found.join(roots, "word", "left").select(
        "word", "n", "form", F.coalesce("root", "word").alias("root"), "n_near", "form_n")
