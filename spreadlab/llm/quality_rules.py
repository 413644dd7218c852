"""Quality rules whose limits follow the corpus.

Each text gets a few measures (word length, symbols, repeated lines, repeated
passages).  Instead of one cutoff for all, each language and source has limits
of its own: quantile sketches of every measure are built per language and
source, and a text fails where a measure lies far outside the middle half of its
group.  Sketches merge, so the fewer texts a group has, the more its limits lean on
those of its language, and the sketches of new data can be added to stored ones.

Two fixed rules hold everywhere: a text needs 20 words, and at most 30 percent
of its words may lie in passages of eight words that it repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlab.llm.graphs import stored
from spreadlab.llm.wordarrays import TextBytes, Words, text_chunks
from spreadlab.workers import ready_workers
from spreadlab.operators.joins import bounded_broadcast
from spreadlab.session import work_dir
from spreadlab.tables import read_table

LEAST_WORDS = 20
REPEATED_PERCENT = 30
WINDOW = 8
# The limits of a language count in each of its groups like this many texts.
LANGUAGE_TEXTS = 200
# How many times the width of the middle half a measure may lie outside it.
REACH = 5
# Measures with the least width that the middle half counts with, so that a group
# of nearly equal texts does not reject small differences.
MEASURES = {"word_length": 0.5, "symbols_per_word": 0.05, "repeated_lines": 0.07, "repeated_words": 0.1}

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CONTINUATION = (np.arange(256) & 0xC0) == 0x80
_SPACES = np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13])

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: Words) -> np.ndarray:
    """Per text, the words that lie in a window of ``WINDOW`` words found twice or
    more in the text."""
    windows, out = words.windows(WINDOW), np.zeros(len(words.first) - 1, dtype=np.int64)
    for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
        n = b - a - WINDOW + 1
        if n < 2:
            continue
        own = windows[a: a + n]
        ordered = np.sort(own)
        again = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(again):
            steps = np.zeros(b - a + 1, dtype=np.int64)
            at = np.flatnonzero(np.isin(own, again))
            steps[at] += 1
            steps[at + WINDOW] -= 1
            out[i] = np.count_nonzero(np.cumsum(steps))
    return out


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def _counts(texts: pa.Array) -> pa.Array:
    columns = [[] for _ in COUNTS]
    for chunk in text_chunks(texts):
        words = Words(chunk)
        data = chunk.data
        whole = data.tobytes()
        lines = [duplicate_lines(whole[a:b].decode()) for a, b in zip(chunk.bounds[:-1], chunk.bounds[1:])]
        for column, values in zip(columns, (
                words.counts(), chunk.per_text(~(_CONTINUATION | _SPACES)[data]), chunk.per_text(_SYMBOLS[data]),
                lines, repeated_words(words))):
            column.extend(values)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(COUNTS))


def text_counts(text: Column | str) -> Column:
    """A struct of the counts in ``COUNTS`` for a text column; zeros for null."""
    return F.arrow_udf(_counts, ", ".join(f"{c} long" for c in COUNTS))(text)


def _measured(rows: DataFrame) -> DataFrame:
    words = F.greatest("n_words", F.lit(1)).cast("double")
    made = (F.col("word_chars") / words, F.col("n_symbols") / words, F.col("n_dup_lines") / F.col("n_lines"),
            F.col("n_repeat_words") / words)
    return rows.withColumns(dict(zip(MEASURES, made)))


def measure_sketches(measured: DataFrame) -> DataFrame:
    """Quantile sketches of each measure per language and source, with the number
    of texts.  Texts that fail the fixed rules are not typical and stay out."""
    return measured.where("not base_failed").groupBy("lang", "source").agg(
        F.count("*").alias("texts"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])


def limits(sketches: DataFrame) -> DataFrame:
    """``(lang, source, low_*, high_*)``: the range of each measure per group.

    A group's quartiles are blended with those of its language by its share of texts.
    Where the two differ, the range is widened by the spread of such a mixture, which
    shrinks as the group grows.  So a source of its own kind keeps its typical texts."""
    wide = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(m).alias(f"{m}_of_lang") for m in MEASURES])
    both = sketches.alias("s").join(wide.withColumnRenamed("lang", "wide_lang"),
                                    F.col("lang").eqNullSafe(F.col("wide_lang")))
    share = F.col("texts") / (F.col("texts") + LANGUAGE_TEXTS)
    out = []
    for m, least in MEASURES.items():
        (low, lang_low), (high, lang_high) = (
            [F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for sketch in (m, f"{m}_of_lang")] for q in (0.25, 0.75))
        apart = F.sqrt(share * (1 - share)) * F.greatest(F.abs(low - lang_low), F.abs(high - lang_high))
        low, high = share * low + (1 - share) * lang_low, share * high + (1 - share) * lang_high
        reach = F.greatest(high - low, apart, F.lit(least)) * REACH
        out += [(low - reach).alias(f"low_{m}"), (high + reach).alias(f"high_{m}")]
    return both.select("lang", "source", *out)


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept)``, one row per row of ``docs``.

    Null and empty texts have no words, so they fail the fixed rules.  Null
    languages and sources are groups of their own; a group in which every text
    fails the fixed rules has no limits and needs none.  Other columns of ``docs``
    are not looked at.
    """
    ready_workers(docs.sparkSession)
    folder = work_dir(docs.sparkSession, "quality-rules")
    rows = docs.select("doc_id", "lang", "source", text_counts("text").alias("c"),
                       F.coalesce(F.regexp_count("text", F.lit("\n")), F.lit(0)).alias("breaks"))
    rows = rows.select("doc_id", "lang", "source", "c.*", (F.col("breaks") + 1).alias("n_lines"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    rows = stored(_measured(rows.withColumn("base_failed", failed)), f"{folder}/measured")
    ranges = stored(limits(stored(measure_sketches(rows), f"{folder}/sketches")), f"{folder}/limits")
    ranges = bounded_broadcast(ranges.withColumnsRenamed({"lang": "of_lang", "source": "of_source"}))
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    joined = rows.join(ranges, same, "left")
    inside = F.lit(True)
    for m in MEASURES:
        inside = inside & F.col(m).between(F.col(f"low_{m}"), F.col(f"high_{m}"))
    kept = ~F.col("base_failed") & F.coalesce(inside, F.lit(True))
    return joined.select("doc_id", *COUNTS, "base_failed", kept.alias("kept"))


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules over the whole documents table."""
    return apply_quality_rules(read_table(spark, folder, "documents"))
