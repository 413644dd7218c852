"""Sub-topic phrases followed through the comments.

Comments outnumber articles by far, and few of them mention a phrase.  Stemming
needs Python, so a pattern that every match must contain is looked for first, in
the JVM: a stem starts like the words it stands for, but for its last letter and
a few irregular words.  Only comments that pass are analysed like article text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlab.functions import stemmer, text
from spreadlab.functions.dates import epoch_month
from spreadlab.plans.corpus import run_topic_corpus
from spreadlab.plans.search import DEFAULT_PHRASES
from spreadlab.tables import Archive
from spreadlab.workers import ready_workers


def word_beginnings(lexeme: str) -> list[str]:
    """Beginnings of which every word with this lexeme has one."""
    if any(c.isdigit() for c in lexeme):
        return [lexeme]
    return [lexeme[:-1] or lexeme, *stemmer.irregular_words(lexeme)]


def may_mention(body: Column | str, phrases: Sequence[str]) -> Column:
    """Whether a text holds the beginnings of all words of a phrase.  True for every
    text that mentions one, and for some others."""
    found = F.lit(False)
    for phrase in phrases:
        lexemes = {lexeme for _, lexeme in text.analyse_python(phrase) if lexeme}
        every = F.lit(bool(lexemes))
        for lexeme in sorted(lexemes):
            words = "|".join(map(re.escape, word_beginnings(lexeme)))
            every = every & F.regexp_like(body, F.lit(rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{words})"))
        found = found | every
    return F.coalesce(found, F.lit(False))


def phrase_mentions(comments: DataFrame, phrases: Sequence[str] = DEFAULT_PHRASES) -> DataFrame:
    """One row per comment and phrase that its body contains, as articles are searched
    for phrases; the columns of ``comments`` but ``body``, and ``phrase``."""
    ready_workers(comments.sparkSession)
    likely = comments.where(may_mention("body", phrases)).withColumn("_ts", text.lexemes("body"))
    held = F.array(*[F.when(text.contains_phrase(F.col("_ts"), p), F.lit(p)) for p in dict.fromkeys(phrases)])
    return likely.select(*[c for c in comments.columns if c != "body"], F.explode(F.array_compact(held)).alias("phrase"))


def comment_phrase_trend(comments: DataFrame, corpus_posts: DataFrame, phrases: Sequence[str] = DEFAULT_PHRASES) -> DataFrame:
    """Per UTC month and phrase: comments that mention it, their distinct authors other
    than deleted ones, and how many of the comments are on corpus posts."""
    found = phrase_mentions(comments.select("link_id", "author", "created_utc", "body"), phrases)
    posts = corpus_posts.select(F.col("id").alias("link_id")).distinct().withColumn("in_corpus", F.lit(1))
    found = found.join(posts, "link_id", "left")
    # One row per author first, so that a phrase of all comments is summed up in many tasks.
    per_author = found.groupBy(epoch_month("created_utc").alias("month"), "phrase", "author").agg(
        F.count("*").alias("n"), F.count("in_corpus").alias("n_corpus"))
    return per_author.groupBy("month", "phrase").agg(
        F.sum("n").alias("comments"), F.count_if(F.col("author") != "[deleted]").alias("authors"),
        F.sum("n_corpus").alias("corpus_comments"))


# --- jobs over an archive folder -------------------------------------------------

def comment_phrase_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    posts = run_topic_corpus(spark, folder, parts=[]).submissions
    return comment_phrase_trend(Archive(spark, folder).comments, posts)
