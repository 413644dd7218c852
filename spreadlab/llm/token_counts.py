"""Token counts under a unigram vocabulary, without building the tokens.

A unigram tokenizer cuts a text into the vocabulary pieces with the highest sum
of scores.  To count them only the best score and its number of pieces need to
be carried along: an Aho-Corasick automaton lists every vocabulary match by its
end, and dynamic programming keeps both numbers per position.

Ties go the library's way: of equally good cuts the one whose last piece is
longest wins.  A character outside the vocabulary costs the lowest score less
ten, and counts one token per byte where the model falls back to bytes.

No piece joins a word to the space after it, so words are counted on their own
and the counts of words seen before are looked up.  Scores therefore start at
zero for each word, where the library adds them up over the whole text in single
precision.
"""

from __future__ import annotations

import math
import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlab.llm.piece_encoding import REMEMBERED_WORDS, SPACE, default_model
from spreadlab.workers import ready_workers
from spreadlab.tables import read_table

_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
UNKNOWN_PENALTY = 10


class UnigramCounter:
    """Counts with the pieces and scores of one SentencePiece model file.

    The file may be of another kind than unigram: its pieces and scores are then
    read as a unigram vocabulary.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("only models that keep the text as it is are supported")
        pieces = [p for p in spec.pieces if p.type == p.NORMAL]
        if any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in pieces):
            raise ValueError("models with pieces across words are not supported")
        self.matches = ahocorasick.Automaton()
        for p in pieces:
            self.matches.add_word(p.piece, (len(p.piece), np.float32(p.score).item()))
        self.matches.make_automaton()
        self.unknown = min(p.score for p in pieces) - UNKNOWN_PENALTY
        self.by_bytes = spec.trainer_spec.byte_fallback
        self.known: dict[str, int] = {}

    def _count_word(self, word: str) -> int:
        best, count = [0.0], [0]
        score, tokens = -math.inf, 0  # of the position being filled

        def next_position() -> None:
            """Settle a position; where no piece ends, it is an unknown character."""
            if tokens:
                best.append(score)
                count.append(tokens)
            else:
                c = word[len(best) - 1]
                best.append(best[-1] + self.unknown)
                count.append(count[-1] + (len(c.encode()) if self.by_bytes else 1))

        end = 1
        for last, (size, gain) in self.matches.iter(word):  # by end, then longest first
            while last >= end:
                next_position()
                score, tokens, end = -math.inf, 0, end + 1
            total = best[end - size] + gain
            if total > score:
                score, tokens = total, count[end - size] + 1
        while len(best) <= len(word):
            next_position()
            tokens = 0
        return count[-1]

    def count(self, text: str) -> int:
        """Tokens of a text, without begin and end."""
        if not text:
            return 0
        known, total = self.known, 0
        for word in _WORD.findall(SPACE + text.replace(" ", SPACE)):
            n = known.get(word)
            if n is None:
                if len(known) >= REMEMBERED_WORDS:
                    known.clear()
                n = known[word] = self._count_word(word)
            total += n
        return total


_counters: dict[int, UnigramCounter] = {}


def unigram_tokens(text: Column | str, model_path: str | None = None) -> Column:
    """Tokens of a text column; 0 for null and empty texts."""
    with open(model_path or default_model(), "rb") as f:
        model = f.read()

    def count(texts: pa.Array) -> pa.Array:
        counter = _counters.get(hash(model))
        if counter is None:
            counter = _counters[hash(model)] = UnigramCounter(model)
        return pa.array([counter.count(t or "") for t in texts.to_pylist()], pa.int64())

    return F.arrow_udf(count, "long")(text)


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``(doc_id, n_tokens)``, one row per row of ``docs``; other columns are not
    looked at."""
    ready_workers(docs.sparkSession)
    return docs.select("doc_id", unigram_tokens("text", model_path).alias("n_tokens"))


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the whole documents table."""
    return count_tokens(read_table(spark, folder, "documents"))
