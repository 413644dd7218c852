"""Article search and text analysis jobs.

Every article column can be analysed into a lexeme map (see
``spreadlab.functions.text``).  When the article table already stores the maps
(``title_ts``, ``text_ts``, ``summary_ts``), searches read them; otherwise the
column is analysed on the fly in the same stage as the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlab.functions import text
from spreadlab.operators.joins import spread_small
from spreadlab.tables import Archive
from spreadlab.workers import ready_workers

DEFAULT_TERMS = ("covid", "coronavirus")
# Sub-topic phrases used to tag corpus articles, in tag order.
DEFAULT_PHRASES = ("myocarditis", "bill gates", "depopulate", "lab leak", "bioweapon",
                   "bio weapon", "5g", "microchip", "event 201", "flu-like", "exaggerated flu")

FIELDS = {"title": "article_title", "text": "article_text", "summary": "article_summary"}
STORED_MAP = {"article_title": "title_ts", "article_text": "text_ts", "article_summary": "summary_ts"}

ARTICLE_COLUMNS = ["id", "date_entered", "date_published", "url", "url_trimmed", "url_hash", "domain",
                   "html", "article_title", "article_text", "article_summary"]


def analysed(articles: DataFrame, column: str = "article_text") -> Column:
    """The lexeme map of ``column``: the stored one when present."""
    stored = STORED_MAP.get(column)
    if stored and stored in articles.columns:
        return F.col(stored)
    ready_workers(articles.sparkSession)
    return text.lexemes(column)


def with_analysed(articles: DataFrame, column: str = "article_text", name: str = "_ts") -> DataFrame:
    """Articles with the lexeme map of ``column`` as ``name``, so predicates
    (which use higher-order functions) can refer to it as a plain column."""
    if STORED_MAP.get(column) in articles.columns:
        return articles.withColumn(name, analysed(articles, column))
    return spread_small(articles).withColumn(name, analysed(articles, column))


def with_lexeme_maps(articles: DataFrame) -> DataFrame:
    """Articles with the three lexeme maps added, ready to be stored."""
    ready_workers(articles.sparkSession)
    return articles.withColumns({ts: text.lexemes(col) for col, ts in STORED_MAP.items()})


def analyze_text(articles: DataFrame) -> DataFrame:
    """One row per article and field (title, text, summary) with its lexeme map."""
    ready_workers(articles.sparkSession)
    if all(ts in articles.columns for ts in STORED_MAP.values()):
        src = articles
    else:
        src = spread_small(articles)
    maps = src.select("id", *[analysed(articles, c).alias(f) for f, c in FIELDS.items()])
    return maps.select("id", F.expr("stack(3, 'title', title, 'text', text, 'summary', summary) "
                                    "as (field, lexemes)"))


def index_articles(articles: DataFrame, folder: str) -> DataFrame:
    """Write a new version of the article table with its three lexeme maps, so
    later searches read the maps instead of analysing the text again."""
    from spreadlab.sinks.files import materialise
    indexed = with_lexeme_maps(spread_small(articles.drop(*[c for c in STORED_MAP.values() if c in articles.columns])))
    return materialise(indexed, f"{folder}/articles.parquet")


def search_any(articles: DataFrame, terms: Sequence[str] = DEFAULT_TERMS,
               column: str = "article_text") -> DataFrame:
    """Articles whose column matches any term (one word: its lexeme; several
    words: a phrase).  Returns id and url_hash."""
    a = with_analysed(articles, column)
    return a.where(text.matches_any(F.col("_ts"), terms)).select("id", "url_hash")


def search_all(articles: DataFrame, words: Sequence[str] = ("lab", "leak"),
               column: str = "article_text") -> DataFrame:
    """Articles holding every non-stop word of ``words`` in any order; all stored columns."""
    a = with_analysed(articles, column)
    return a.where(text.contains_all(F.col("_ts"), words)).select(
        *[c for c in ARTICLE_COLUMNS if c in articles.columns])


def search_phrase(articles: DataFrame, phrase: str = "lab leak", column: str = "article_text") -> DataFrame:
    """Articles holding the phrase's lexemes at the same relative positions."""
    a = with_analysed(articles, column)
    return a.where(text.contains_phrase(F.col("_ts"), phrase)).select("id", "url_hash")


def tag_articles(articles: DataFrame, phrases: Sequence[str] = DEFAULT_PHRASES) -> DataFrame:
    """Every article with the comma-joined phrases it contains (NULL for none)."""
    a = with_analysed(articles, "article_text")
    return a.select("id", text.tags_for(F.col("_ts"), phrases).alias("tags"))


def score_articles(articles: DataFrame, terms: Sequence[str] = DEFAULT_TERMS,
                   phrases: Sequence[str] = DEFAULT_PHRASES) -> DataFrame:
    """One analysis pass over article_text giving, per article, whether it
    matches any topic term and its sub-topic tags."""
    a = with_analysed(articles.select("id", "url_hash", *[c for c in STORED_MAP.values() if c in articles.columns],
                                      "article_text"), "article_text")
    return a.select("id", "url_hash", text.matches_any(F.col("_ts"), terms).alias("matched"),
                    text.tags_for(F.col("_ts"), phrases).alias("tags"))


def tag_cooccurrence(tagged: DataFrame) -> DataFrame:
    """Articles per unordered pair of distinct tags found together.  Pairs come
    from each article's own tag set, which the phrase list bounds."""
    sets = tagged.where(F.col("tags").isNotNull()).select(
        F.array_sort(F.array_distinct(F.split("tags", ","))).alias("t"))
    pairs = sets.select(F.explode(F.expr(
        "flatten(transform(sequence(0, size(t) - 1), i -> "
        "transform(slice(t, i + 2, size(t)), b -> named_struct('a', t[i], 'b', b))))")).alias("p"))
    return (pairs.groupBy(F.col("p.a").alias("tag_a"), F.col("p.b").alias("tag_b"))
            .agg(F.count(F.lit(1)).alias("articles")))


def topic_share_by_domain(articles: DataFrame, terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """Per article domain: stored articles, those matching any term, and the share."""
    a = with_analysed(articles, "article_text")
    flagged = a.select("domain", text.matches_any(F.col("_ts"), terms).alias("m"))
    agg = flagged.groupBy("domain").agg(F.count(F.lit(1)).alias("articles"),
                                        F.count_if("m").alias("matching"))
    return agg.withColumn("share", F.col("matching") / F.col("articles"))


# --- jobs over an archive folder -------------------------------------------------

def analyze_text_job(spark: SparkSession, folder: str) -> DataFrame:
    from spreadlab.session import work_dir
    indexed = index_articles(Archive(spark, folder).articles, work_dir(spark, "analyze_text"))
    return analyze_text(indexed)


def search_any_job(spark: SparkSession, folder: str) -> DataFrame:
    return search_any(Archive(spark, folder).articles)


def search_all_job(spark: SparkSession, folder: str) -> DataFrame:
    return search_all(Archive(spark, folder).articles)


def search_phrase_job(spark: SparkSession, folder: str) -> DataFrame:
    return search_phrase(Archive(spark, folder).articles)


def tag_articles_job(spark: SparkSession, folder: str) -> DataFrame:
    return tag_articles(Archive(spark, folder).articles)


def tag_cooccurrence_job(spark: SparkSession, folder: str) -> DataFrame:
    return tag_cooccurrence(tag_articles(Archive(spark, folder).articles))


def topic_share_by_domain_job(spark: SparkSession, folder: str) -> DataFrame:
    return topic_share_by_domain(Archive(spark, folder).articles)
