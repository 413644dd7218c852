"""Topic corpus: the posts that shared articles on a topic in a date range,
those articles tagged by sub-topic phrase, and every comment on the posts.

Plan: the article search is a filter on the (small) article table; its url
hashes semi-join the posts of the date range; the post ids semi-join the
comments.  Semi-joins never pull keys to the driver: adaptive execution
broadcasts the key side when it turns out small and splits hot threads
otherwise.  No date filter is applied to comments, so late replies stay in.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spreadlab.functions import text
from spreadlab.functions.dates import date_to_epoch, epoch_day, epoch_month
from spreadlab.plans.ingest import ingest_submissions, monthly_submissions
from spreadlab.plans.search import DEFAULT_PHRASES, DEFAULT_TERMS, score_articles, search_any, with_analysed
from spreadlab.session import work_dir
from spreadlab.sinks.files import CSV_WRITE_OPTIONS, materialise, write_csv
from spreadlab.tables import Archive

DEFAULT_START = "2020-01-01"
DEFAULT_END = "2022-12-31"

SUBMISSION_COLUMNS = ["id", "url", "url_hash", "domain", "title", "permalink", "created_utc", "subreddit",
                      "upvote_ratio", "score", "gilded", "num_comments", "num_crossposts", "is_self",
                      "is_video", "gildings", "all_awardings"]
ARTICLE_COLUMNS = ["id", "tags", "date_published", "url_trimmed", "url_hash", "domain", "article_text",
                   "article_title", "article_summary"]
COMMENT_COLUMNS = ["id", "parent_id", "link_id", "body", "permalink", "created_utc", "subreddit_id",
                   "subreddit_type", "total_awards_received", "subreddit", "author", "author_created_utc",
                   "score", "gilded", "stickied", "is_submitter", "gildings", "all_awardings"]


@dataclass
class Corpus:
    submissions: DataFrame
    articles: DataFrame
    comments: DataFrame


def date_window(start: str, end: str, include_end_day: bool = False) -> tuple[int, int]:
    """Epoch bounds: start 00:00:00 to end 00:00:00 UTC, both inclusive (so the
    end day itself is nearly all excluded); ``include_end_day`` extends the
    range to the end day's last second."""
    hi = date_to_epoch(end) + (86399 if include_end_day else 0)
    return date_to_epoch(start), hi


def posts_in_range(submissions: DataFrame, start: str, end: str, include_end_day: bool = False) -> DataFrame:
    """Posts created in the range.  Of a table partitioned by ``month``, only the
    months of the range are read."""
    lo, hi = date_window(start, end, include_end_day)
    posts = submissions.where(F.col("created_utc").between(lo, hi))
    if "month" in submissions.columns:
        first, last = (int(day[:4] + day[5:7]) for day in (start, end))
        posts = posts.where(F.col("month").between(first, last))
    return posts


def corpus_submissions(articles: DataFrame, submissions: DataFrame, terms: Sequence[str] = DEFAULT_TERMS,
                       start: str = DEFAULT_START, end: str = DEFAULT_END,
                       include_end_day: bool = False, scored: DataFrame | None = None) -> DataFrame:
    """Posts in the date range sharing a url_hash with an article that matches
    any term.  ``scored`` (from ``score_articles``) avoids a second analysis."""
    hits = (scored.where(F.col("matched")) if scored is not None else search_any(articles, terms)).select("url_hash")
    posts = posts_in_range(submissions, start, end, include_end_day)
    return posts.join(hits, "url_hash", "left_semi").select(*SUBMISSION_COLUMNS)


def corpus_articles(articles: DataFrame, posts: DataFrame,
                    phrases: Sequence[str] = DEFAULT_PHRASES, scored: DataFrame | None = None) -> DataFrame:
    """Every article sharing a url_hash with a corpus post (copies included),
    tagged with the phrases its text contains."""
    shared = articles.join(posts.select("url_hash"), "url_hash", "left_semi")
    if scored is not None:
        return shared.join(scored.select("id", "tags"), "id").select(*ARTICLE_COLUMNS)
    tagged = with_analysed(shared, "article_text").withColumn("tags", text.tags_for(F.col("_ts"), phrases))
    return tagged.select(*ARTICLE_COLUMNS)


def corpus_comments(comments: DataFrame, posts: DataFrame) -> DataFrame:
    keys = posts.select(F.col("id").alias("link_id"))
    return comments.join(keys, "link_id", "left_semi").select(*COMMENT_COLUMNS)


def topic_corpus(articles: DataFrame, submissions: DataFrame, comments: DataFrame,
                 terms: Sequence[str] = DEFAULT_TERMS, start: str = DEFAULT_START, end: str = DEFAULT_END,
                 phrases: Sequence[str] = DEFAULT_PHRASES, include_end_day: bool = False) -> Corpus:
    """The three lazy corpus plans.  ``export_topic_corpus`` materialises them."""
    posts = corpus_submissions(articles, submissions, terms, start, end, include_end_day)
    return Corpus(posts, corpus_articles(articles, posts, phrases), corpus_comments(comments, posts))


EVERY_PART = ("submissions", "articles", "comments")


def run_topic_corpus(spark: SparkSession, folder: str, out: str | None = None,
                     parts: Sequence[str] = EVERY_PART, **params) -> Corpus:
    """Build the corpus and export the named ``parts`` as CSV.  The other parts stay
    plans that cost nothing until they are used."""
    arc = Archive(spark, folder)
    out = out or work_dir(spark, "topic_corpus")
    terms = params.get("terms", DEFAULT_TERMS)
    phrases = params.get("phrases", DEFAULT_PHRASES)
    # one analysis pass over the article text: match flag and tags, a small table
    scored = materialise(score_articles(arc.articles, terms, phrases), f"{out}/parquet/scored")
    posts = materialise(corpus_submissions(arc.articles, arc.submissions, terms,
                                           params.get("start", DEFAULT_START), params.get("end", DEFAULT_END),
                                           params.get("include_end_day", False), scored),
                        f"{out}/parquet/submissions")
    # the article and comment plans read the written posts and scores; they are
    # cheap to re-run, so they are written once, as CSV, and returned as plans
    arts = corpus_articles(arc.articles, posts, phrases, scored)
    comms = corpus_comments(arc.comments, posts)
    corpus = Corpus(posts, arts, comms)
    for part in parts:
        write_csv(getattr(corpus, part), f"{out}/{part}.csv")
    return corpus


# --- narrowing and trends --------------------------------------------------------

def tag_subset(corpus: Corpus, terms: Sequence[str] = ("lab leak",)) -> Corpus:
    """Corpus articles carrying any of the tags exactly, with their posts and
    the comments on those posts."""
    wanted = F.array(*[F.lit(t) for t in terms]) if terms else F.array().cast("array<string>")
    arts = corpus.articles.where(F.coalesce(F.arrays_overlap(F.split("tags", ","), wanted), F.lit(False)))
    posts = (corpus.submissions.join(arts.select("url_hash"), "url_hash", "left_semi")
             .select(*SUBMISSION_COLUMNS))
    comms = (corpus.comments.join(posts.select(F.col("id").alias("link_id")), "link_id", "left_semi")
             .select(*COMMENT_COLUMNS))
    return Corpus(posts, arts, comms)


def tag_counts(corpus_articles_df: DataFrame) -> DataFrame:
    return (corpus_articles_df.where(F.col("tags").isNotNull())
            .groupBy("tags").agg(F.count(F.lit(1)).alias("articles")))


def split_by_tags(corpus_articles_df: DataFrame, top: int = 8) -> DataFrame:
    """Articles whose whole tag combination is among the ``top`` most frequent
    (ties by tag text), with the combination's rank."""
    counts = tag_counts(corpus_articles_df)
    ranked = counts.orderBy(F.desc("articles"), F.asc("tags")).limit(top)
    # at most `top` rows reach this window and the broadcast
    ranked = ranked.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("articles"), F.asc("tags"))).cast("int"))
    return (corpus_articles_df.join(F.broadcast(ranked.select("tags", "rank")), "tags")
            .select("tags", "rank", "id"))


def write_tag_splits(corpus_articles_df: DataFrame, split: DataFrame, folder: str) -> str:
    """One CSV file of full article rows per selected tag combination, in a folder
    named by its rank."""
    rows = corpus_articles_df.join(split.select("id", "rank"), "id").repartition("rank")
    rows.write.mode("overwrite").partitionBy("rank").options(**CSV_WRITE_OPTIONS).csv(folder)
    return folder


def daily_score(posts: DataFrame) -> DataFrame:
    """Total score and number of posts per UTC day with at least one post."""
    return (posts.groupBy(epoch_day("created_utc").alias("day"))
            .agg(F.sum(F.col("score").cast("long")).alias("score"), F.count(F.lit(1)).alias("posts")))


def rolling_score(daily: DataFrame, rows: int = 7) -> DataFrame:
    """Mean score over each day and the ``rows - 1`` days with posts before it;
    NULL until a full window exists.  One row per day, so one ordered
    partition holds at most a few thousand rows."""
    w = Window.orderBy("day").rowsBetween(-(rows - 1), 0)
    return daily.select("day", "score",
                        F.when(F.count(F.lit(1)).over(w) == rows,
                               F.avg(F.col("score").cast("double")).over(w)).alias("rolling_mean"))


def monthly_tag_trend(corpus: Corpus) -> DataFrame:
    """Posts, score and comments per UTC month of the post and sub-topic tag."""
    post_tags = (corpus.submissions.select("id", "url_hash", "created_utc", "score")
                 .join(corpus.articles.where(F.col("tags").isNotNull())
                       .select("url_hash", F.explode(F.split("tags", ",")).alias("tag")), "url_hash")
                 .select("id", "created_utc", "score", "tag").dropDuplicates(["id", "tag"]))
    per_thread = corpus.comments.groupBy("link_id").agg(F.count(F.lit(1)).alias("n"))
    joined = post_tags.join(per_thread, post_tags.id == per_thread.link_id, "left")
    return (joined.groupBy(epoch_month("created_utc").alias("month"), "tag")
            .agg(F.count(F.lit(1)).alias("posts"), F.sum(F.col("score").cast("long")).alias("score"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("comments")))


def daily_tag_score(corpus: Corpus) -> DataFrame:
    """Posts and total score per UTC day and sub-topic tag of the corpus posts
    (a post counts once per tag carried by its articles)."""
    post_tags = (corpus.submissions.select("id", "url_hash", "created_utc", "score")
                 .join(corpus.articles.where(F.col("tags").isNotNull())
                       .select("url_hash", F.explode(F.split("tags", ",")).alias("tag")), "url_hash")
                 .select("id", "created_utc", "score", "tag").dropDuplicates(["id", "tag"]))
    return (post_tags.groupBy(epoch_day("created_utc").alias("day"), "tag")
            .agg(F.count(F.lit(1)).alias("posts"), F.sum(F.col("score").cast("long")).alias("score")))


# --- jobs over an archive folder -------------------------------------------------

def topic_corpus_submissions_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_topic_corpus(spark, folder, parts=["submissions"]).submissions


def topic_posts_after_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Topic corpus posts among the stored posts and those that the dumps add, from a
    store laid out by month."""
    out, arc = work_dir(spark, "topic_posts_after_load"), Archive(spark, folder)
    store = monthly_submissions(spark, f"{out}/store")
    store.append(arc.submissions, "archive")
    ingest_submissions(arc.dump_lines, store, out)
    return corpus_submissions(arc.articles, store.by_month())


def topic_corpus_articles_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_topic_corpus(spark, folder).articles


def topic_corpus_comments_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_topic_corpus(spark, folder, parts=["comments"]).comments


def _subset(spark: SparkSession, folder: str) -> tuple[Corpus, str]:
    out = work_dir(spark, "tag_subset")
    sub = tag_subset(run_topic_corpus(spark, folder, f"{out}/corpus", parts=[]))
    return sub, out


def tag_subset_articles_job(spark: SparkSession, folder: str) -> DataFrame:
    sub, out = _subset(spark, folder)
    write_csv(sub.articles, f"{out}/subset_articles.csv")
    return sub.articles


def tag_subset_submissions_job(spark: SparkSession, folder: str) -> DataFrame:
    sub, out = _subset(spark, folder)
    write_csv(sub.submissions, f"{out}/subset_submissions.csv")
    return sub.submissions


def tag_subset_comments_job(spark: SparkSession, folder: str) -> DataFrame:
    sub, out = _subset(spark, folder)
    write_csv(sub.comments, f"{out}/subset_comments.csv")
    return sub.comments


def split_by_tags_job(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "split_by_tags")
    corpus = run_topic_corpus(spark, folder, f"{out}/corpus", parts=[])
    split = split_by_tags(corpus.articles)
    write_tag_splits(corpus.articles, split, f"{out}/by_tags")
    return split


def corpus_daily_score_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_score(run_topic_corpus(spark, folder, parts=[]).submissions)


def rolling_score_job(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_score(daily_score(run_topic_corpus(spark, folder, parts=[]).submissions))


def tag_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return tag_counts(run_topic_corpus(spark, folder, parts=[]).articles)


def monthly_tag_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_tag_trend(run_topic_corpus(spark, folder, parts=[]))


def daily_tag_score_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_tag_score(run_topic_corpus(spark, folder, parts=[]))
