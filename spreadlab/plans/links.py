"""Joins between articles, posts and comments, and link analytics.

Comments are by far the largest table and one live thread can hold a tenth of
them, so comment-side work is pre-aggregated per thread (``link_id``) before
it meets the posts: the hot thread then shrinks to one row before any join
shuffle.  Where a row-level join is needed, adaptive execution splits the hot
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlab.functions import urls
from spreadlab.functions.dates import epoch_month
from spreadlab.session import work_dir
from spreadlab.sinks.files import write_csv
from spreadlab.tables import Archive


def join_article_submission(articles: DataFrame, submissions: DataFrame) -> DataFrame:
    a = articles.select(F.col("id").alias("article_id"), "url_hash", F.col("url").alias("article_url"),
                        F.col("domain").alias("article_domain"))
    s = submissions.select(F.col("id").alias("submission_id"), "url_hash", F.col("url").alias("submission_url"),
                           "subreddit", "created_utc")
    return a.join(s, "url_hash").select("article_id", "submission_id", "url_hash", "article_url",
                                        "submission_url", "article_domain", "subreddit", "created_utc")


def join_submission_comment(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    s = submissions.select(F.col("id").alias("submission_id"), "subreddit")
    c = comments.select(F.col("id").alias("comment_id"), F.col("link_id").alias("submission_id"),
                        F.col("created_utc").alias("comment_created"), F.col("score").alias("comment_score"))
    return c.join(s, "submission_id").select("submission_id", "comment_id", "subreddit", "comment_created",
                                             "comment_score")


def join_three_way(articles: DataFrame, submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Ids of every comment on a post whose article is stored.  The small
    article-post pairing is built first; comments meet it last."""
    pairs = (articles.select(F.col("id").alias("article_id"), "url_hash")
             .join(submissions.select(F.col("id").alias("submission_id"), "url_hash"), "url_hash"))
    c = comments.select(F.col("id").alias("comment_id"), F.col("link_id").alias("submission_id"))
    return c.join(pairs, "submission_id").select("submission_id", "article_id", "comment_id")


def join_counts(articles: DataFrame, submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Row counts of the three joins, computed from per-key counts so no join
    output is materialised."""
    a = articles.groupBy("url_hash").agg(F.count(F.lit(1)).alias("na"))
    s = submissions.select(F.col("id").alias("sid"), "url_hash")
    c = comments.groupBy(F.col("link_id").alias("sid")).agg(F.count(F.lit(1)).alias("nc"))
    s_a = s.join(a, "url_hash")
    s_c = s.join(c, "sid")
    three = s_a.join(c, "sid")
    parts = (s_a.select(F.lit("article_submission").alias("k"), F.col("na").cast("long").alias("v"))
             .unionByName(s_c.select(F.lit("submission_comment").alias("k"), F.col("nc").cast("long").alias("v")))
             .unionByName(three.select(F.lit("three_way").alias("k"), (F.col("na") * F.col("nc")).cast("long").alias("v"))))
    z = F.lit(0).cast("long")
    return parts.agg(*[F.coalesce(F.sum(F.when(F.col("k") == k, F.col("v"))), z).alias(k)
                       for k in ("article_submission", "submission_comment", "three_way")])


def join_on_trimmed_url(articles: DataFrame, submissions: DataFrame, fraction: float | None = None,
                        seed: int = 123) -> DataFrame:
    """Articles and posts paired on the URL text itself.  With ``fraction`` the
    articles are first sampled (seeded, by id) to time the join on a slice."""
    if fraction is not None:
        u = F.xxhash64(F.lit(seed), F.col("id")).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
        articles = articles.where(u < F.lit(fraction))
    a = articles.select(F.col("id").alias("article_id"), F.col("url_trimmed").alias("url"))
    s = submissions.select(F.col("id").alias("submission_id"), "url")
    return a.join(s, "url").select("article_id", "submission_id", "url")


def link_posts(submissions: DataFrame) -> DataFrame:
    """Posts that link out (not text posts), with the domain of their url."""
    return submissions.where(~F.col("is_self")).withColumn("link_domain", urls.domain("url"))


def domain_counts(submissions: DataFrame, blocked_hosts: DataFrame) -> DataFrame:
    from spreadlab.operators.joins import bounded_broadcast
    links = link_posts(submissions).where(F.col("link_domain").isNotNull())
    blocked = bounded_broadcast(blocked_hosts.select(F.col("host").alias("link_domain")).distinct())
    kept = links.join(blocked, "link_domain", "left_anti")
    return kept.groupBy(F.col("link_domain").alias("domain")).agg(F.count(F.lit(1)).alias("links"))


def comments_per_thread(comments: DataFrame) -> DataFrame:
    return comments.groupBy("link_id").agg(F.count(F.lit(1)).alias("n_comments"))


def domain_spread(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    posts = link_posts(submissions).where(F.col("link_domain").isNotNull())
    per_thread = comments_per_thread(comments)
    joined = posts.join(per_thread, posts.id == per_thread.link_id, "left")
    return (joined.groupBy(F.col("link_domain").alias("domain"))
            .agg(F.count(F.lit(1)).alias("posts"), F.countDistinct("subreddit").alias("subreddits"),
                 F.sum(F.col("score").cast("long")).alias("score"),
                 F.min("created_utc").alias("first_created"), F.max("created_utc").alias("last_created"),
                 F.coalesce(F.sum("n_comments"), F.lit(0)).cast("long").alias("comments")))


def thread_engagement(submissions: DataFrame, comments: DataFrame, late_after: int = 2_592_000) -> DataFrame:
    """Per post: comments drawn, distinct non-deleted authors, first and last
    comment time, comments more than ``late_after`` seconds after the post, the
    forum's reported count and the gap."""
    posts = submissions.select("id", F.col("created_utc").alias("post_created"), "num_comments")
    c = comments.select("link_id", "author", "created_utc")
    joined = c.join(posts.select(F.col("id").alias("link_id"), "post_created"), "link_id")
    # Dealt by thread and author, a live thread is summed up in many tasks.
    joined = joined.repartition("link_id", "author")
    agg = joined.groupBy("link_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.countDistinct(F.when(F.col("author") != "[deleted]", F.col("author"))).alias("authors"),
        F.min("created_utc").alias("first_comment"), F.max("created_utc").alias("last_comment"),
        F.count_if(F.col("created_utc") > F.col("post_created") + F.lit(late_after)).alias("late_comments"))
    out = posts.join(agg, posts.id == agg.link_id, "left")
    n = F.coalesce(F.col("comments"), F.lit(0))
    return out.select("id", n.alias("comments"), F.coalesce(F.col("authors"), F.lit(0)).alias("authors"),
                      "first_comment", "last_comment",
                      F.coalesce(F.col("late_comments"), F.lit(0)).alias("late_comments"),
                      F.col("num_comments").alias("reported"),
                      (F.col("num_comments").cast("long") - n).alias("gap"))


def subreddit_monthly_activity(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    p = submissions.groupBy("subreddit", epoch_month("created_utc").alias("month")).agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(~F.col("is_self")).alias("links"),
        F.sum(F.col("score").cast("long")).alias("post_score"))
    c = comments.groupBy("subreddit", epoch_month("created_utc").alias("month")).agg(
        F.count(F.lit(1)).alias("comments"), F.sum(F.col("score").cast("long")).alias("comment_score"))
    j = p.join(c, ["subreddit", "month"], "full")
    z = F.lit(0).cast("long")
    return j.select("subreddit", "month", F.coalesce("posts", z).alias("posts"), F.coalesce("links", z).alias("links"),
                    F.coalesce("post_score", z).alias("post_score"), F.coalesce("comments", z).alias("comments"),
                    F.coalesce("comment_score", z).alias("comment_score"))


def orphan_comments(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Monthly comments whose thread has no stored post.  Comments are first
    reduced to one row per thread and month."""
    per = comments.groupBy("link_id", epoch_month("created_utc").alias("month")).agg(
        F.count(F.lit(1)).alias("n"))
    orphans = per.join(submissions.select(F.col("id").alias("link_id")), "link_id", "left_anti")
    return orphans.groupBy("month").agg(F.sum("n").cast("long").alias("comments"),
                                        F.count(F.lit(1)).alias("threads"))


def flagged_comment_activity(comments: DataFrame, submissions: DataFrame, flagged_links: DataFrame) -> DataFrame:
    """Per post subreddit and UTC month of the comment: comments on stored
    posts, those under posts linking flagged domains, and the share.  Comments
    are reduced to one row per thread and month before meeting the posts."""
    per = comments.groupBy("link_id", epoch_month("created_utc").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    posts = submissions.select(F.col("id").alias("link_id"), "subreddit")
    flags = flagged_links.where(F.col("flagged")).select(F.col("id").alias("link_id"), F.lit(True).alias("_f"))
    j = per.join(posts, "link_id").join(flags, "link_id", "left")
    agg = j.groupBy("subreddit", "month").agg(
        F.sum("n").cast("long").alias("comments"),
        F.coalesce(F.sum(F.when(F.col("_f"), F.col("n"))), F.lit(0)).cast("long").alias("flagged_comments"))
    return agg.withColumn("share", F.col("flagged_comments").cast("double") / F.col("comments"))


def lookup_submissions_by_id(submissions: DataFrame, keys: DataFrame) -> DataFrame:
    """Stored posts whose id equals a key (column ``id``) exactly."""
    cols = ["db_id", "id", "url", "url_hash", "domain", "title", "created_utc", "subreddit", "score", "num_comments"]
    return submissions.join(keys.select("id").distinct(), "id", "left_semi").select(*cols)


def lookup_articles_by_url(articles: DataFrame, keys: DataFrame) -> DataFrame:
    """Stored articles whose url_trimmed equals the article form of a key URL."""
    k = keys.select("url").distinct().withColumn("url_trimmed", urls.article_url("url"))
    a = articles.select("id", "url_trimmed", "url_hash")
    return k.join(a, "url_trimmed").select("url", "id", "url_trimmed", "url_hash")


def url_forms(pages: DataFrame) -> DataFrame:
    u = pages.select("url").distinct()
    art = urls.article_url("url")
    return u.select("url", urls.post_url("url").alias("post_url"), art.alias("article_url"),
                    urls.with_scheme("url").alias("with_scheme"), urls.domain("url").alias("domain"),
                    urls.has_extension("url").alias("has_extension"),
                    urls.without_query("url").alias("without_query"), urls.url_hash(art).alias("url_hash"))


# --- jobs over an archive folder -------------------------------------------------

def join_article_submission_job(spark: SparkSession, folder: str) -> DataFrame:
    a = Archive(spark, folder)
    return join_article_submission(a.articles, a.submissions)


def join_submission_comment_job(spark: SparkSession, folder: str) -> DataFrame:
    a = Archive(spark, folder)
    return join_submission_comment(a.submissions, a.comments)


def join_three_way_job(spark: SparkSession, folder: str) -> DataFrame:
    a = Archive(spark, folder)
    rows = join_three_way(a.articles, a.submissions, a.comments)
    out = work_dir(spark, "join_three_way")
    write_csv(rows, f"{out}/three_way.csv")
    return spark.read.option("header", "true").schema(
        "submission_id string, article_id bigint, comment_id string").csv(f"{out}/three_way.csv")


def join_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    a = Archive(spark, folder)
    return join_counts(a.articles, a.submissions, a.comments)


def join_on_trimmed_url_job(spark: SparkSession, folder: str) -> DataFrame:
    a = Archive(spark, folder)
    return join_on_trimmed_url(a.articles, a.submissions)


def domain_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    a = Archive(spark, folder)
    return domain_counts(a.submissions, a.blocked_hosts)


def domain_spread_job(spark: SparkSession, folder: str) -> DataFrame:
    a = Archive(spark, folder)
    return domain_spread(a.submissions, a.comments)


def thread_engagement_job(spark: SparkSession, folder: str) -> DataFrame:
    a = Archive(spark, folder)
    return thread_engagement(a.submissions, a.comments)


def subreddit_monthly_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    a = Archive(spark, folder)
    return subreddit_monthly_activity(a.submissions, a.comments)


def orphan_comments_job(spark: SparkSession, folder: str) -> DataFrame:
    a = Archive(spark, folder)
    return orphan_comments(a.comments, a.submissions)


def flagged_comment_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    from spreadlab.plans.misinfo import flag_listed_domains
    a = Archive(spark, folder)
    return flagged_comment_activity(a.comments, a.submissions, flag_listed_domains(a.submissions, a.flagged_domains))


def lookup_submissions_by_id_job(spark: SparkSession, folder: str) -> DataFrame:
    a = Archive(spark, folder)
    return lookup_submissions_by_id(a.submissions, a.comments.select(F.col("link_id").alias("id")))


def lookup_articles_by_url_job(spark: SparkSession, folder: str) -> DataFrame:
    a = Archive(spark, folder)
    return lookup_articles_by_url(a.articles, a.fetched_pages.select("url"))


def url_forms_job(spark: SparkSession, folder: str) -> DataFrame:
    return url_forms(Archive(spark, folder).fetched_pages)


# --- reference SQL (DuckDB) over the stored tables, used to test the jobs ---------

_HOST = r"'^(?:https?://)?(?:www\.)?((?:[\p{L}\p{N}_-]+\.)+[\p{L}\p{N}_]+)'"
_PREFIX = r"'^(?:http://)?(?:https://)?(?:www\.)?'"
_MONTH = "date_trunc('month', DATE '1970-01-01' + CAST(floor({c} / 86400) AS INTEGER))::DATE"

URL_FORMS_SQL = f"""
SELECT url,
       rtrim(regexp_replace(nullif(url, ''), {_PREFIX}, ''), '/') AS post_url,
       trim(replace(regexp_replace(url, {_PREFIX}, ''), '/./', '/'), '/: ') AS article_url,
       CASE WHEN starts_with(url, 'http') THEN url ELSE 'https://' || url END AS with_scheme,
       nullif(regexp_extract(url, {_HOST}, 1), '') AS domain,
       contains(right(url, 6), '.') AS has_extension,
       split_part(url, '?', 1) AS without_query,
       md5(trim(replace(regexp_replace(url, {_PREFIX}, ''), '/./', '/'), '/: ')) AS url_hash
FROM (SELECT DISTINCT url FROM fetched_pages) u
"""

JOIN_ARTICLE_SUBMISSION_SQL = """
SELECT a.id AS article_id, s.id AS submission_id, a.url_hash, a.url AS article_url, s.url AS submission_url,
       a.domain AS article_domain, s.subreddit, s.created_utc
FROM articles a JOIN submissions s ON a.url_hash = s.url_hash
"""

JOIN_SUBMISSION_COMMENT_SQL = """
SELECT s.id AS submission_id, c.id AS comment_id, s.subreddit, c.created_utc AS comment_created,
       c.score AS comment_score
FROM comments c JOIN submissions s ON c.link_id = s.id
"""

JOIN_THREE_WAY_SQL = """
SELECT s.id AS submission_id, a.id AS article_id, c.id AS comment_id
FROM articles a JOIN submissions s ON a.url_hash = s.url_hash JOIN comments c ON c.link_id = s.id
"""

JOIN_COUNTS_SQL = """
SELECT (SELECT count(*) FROM articles a JOIN submissions s ON a.url_hash = s.url_hash) AS article_submission,
       (SELECT count(*) FROM comments c JOIN submissions s ON c.link_id = s.id) AS submission_comment,
       (SELECT count(*) FROM articles a JOIN submissions s ON a.url_hash = s.url_hash
                                        JOIN comments c ON c.link_id = s.id) AS three_way
"""

JOIN_ON_TRIMMED_URL_SQL = """
SELECT a.id AS article_id, s.id AS submission_id, s.url
FROM articles a JOIN submissions s ON a.url_trimmed = s.url
"""

DOMAIN_COUNTS_SQL = f"""
SELECT d AS domain, count(*) AS links
FROM (SELECT nullif(regexp_extract(url, {_HOST}, 1), '') AS d FROM submissions WHERE NOT is_self) x
WHERE d IS NOT NULL AND d NOT IN (SELECT host FROM blocked_hosts)
GROUP BY d
"""

DOMAIN_SPREAD_SQL = f"""
WITH p AS (SELECT id, subreddit, score, created_utc, nullif(regexp_extract(url, {_HOST}, 1), '') AS domain
           FROM submissions WHERE NOT is_self),
     c AS (SELECT link_id, count(*) AS n FROM comments GROUP BY link_id)
SELECT domain, count(*) AS posts, count(DISTINCT subreddit) AS subreddits, CAST(sum(score) AS BIGINT) AS score,
       min(created_utc) AS first_created, max(created_utc) AS last_created,
       CAST(coalesce(sum(c.n), 0) AS BIGINT) AS comments
FROM p LEFT JOIN c ON c.link_id = p.id
WHERE domain IS NOT NULL
GROUP BY domain
"""

THREAD_ENGAGEMENT_SQL = """
WITH j AS (SELECT c.link_id, c.author, c.created_utc, s.created_utc AS post_created
           FROM comments c JOIN submissions s ON c.link_id = s.id),
     agg AS (SELECT link_id, count(*) AS comments,
                    count(DISTINCT CASE WHEN author <> '[deleted]' THEN author END) AS authors,
                    min(created_utc) AS first_comment, max(created_utc) AS last_comment,
                    count(*) FILTER (WHERE created_utc > post_created + 2592000) AS late_comments
             FROM j GROUP BY link_id)
SELECT s.id, coalesce(agg.comments, 0) AS comments, coalesce(agg.authors, 0) AS authors,
       agg.first_comment, agg.last_comment, coalesce(agg.late_comments, 0) AS late_comments,
       s.num_comments AS reported, CAST(s.num_comments AS BIGINT) - coalesce(agg.comments, 0) AS gap
FROM submissions s LEFT JOIN agg ON agg.link_id = s.id
"""

SUBREDDIT_MONTHLY_ACTIVITY_SQL = f"""
WITH p AS (SELECT subreddit, {_MONTH.format(c='created_utc')} AS month, count(*) AS posts,
                  count(*) FILTER (WHERE NOT is_self) AS links, CAST(sum(score) AS BIGINT) AS post_score
           FROM submissions GROUP BY 1, 2),
     c AS (SELECT subreddit, {_MONTH.format(c='created_utc')} AS month, count(*) AS comments,
                  CAST(sum(score) AS BIGINT) AS comment_score
           FROM comments GROUP BY 1, 2)
SELECT coalesce(p.subreddit, c.subreddit) AS subreddit, coalesce(p.month, c.month) AS month,
       coalesce(p.posts, 0) AS posts, coalesce(p.links, 0) AS links, coalesce(p.post_score, 0) AS post_score,
       coalesce(c.comments, 0) AS comments, coalesce(c.comment_score, 0) AS comment_score
FROM p FULL JOIN c ON p.subreddit = c.subreddit AND p.month = c.month
"""

ORPHAN_COMMENTS_SQL = f"""
SELECT {_MONTH.format(c='created_utc')} AS month, count(*) AS comments, count(DISTINCT link_id) AS threads
FROM comments WHERE link_id NOT IN (SELECT id FROM submissions)
GROUP BY 1
"""

FLAGGED_COMMENT_ACTIVITY_SQL = f"""
WITH flagged AS (SELECT id FROM submissions
                 WHERE NOT is_self
                   AND nullif(regexp_extract(url, {_HOST}, 1), '') IN (SELECT domain FROM flagged_domains)),
     j AS (SELECT s.subreddit, {_MONTH.format(c='c.created_utc')} AS month, c.link_id IN (SELECT id FROM flagged) AS f
           FROM comments c JOIN submissions s ON c.link_id = s.id)
SELECT subreddit, month, count(*) AS comments, count(*) FILTER (WHERE f) AS flagged_comments,
       (count(*) FILTER (WHERE f))::DOUBLE / count(*) AS share
FROM j GROUP BY subreddit, month
"""

LOOKUP_SUBMISSIONS_BY_ID_SQL = """
SELECT db_id, id, url, url_hash, domain, title, created_utc, subreddit, score, num_comments
FROM submissions WHERE id IN (SELECT link_id FROM comments)
"""

LOOKUP_ARTICLES_BY_URL_SQL = f"""
SELECT k.url, a.id, a.url_trimmed, a.url_hash
FROM (SELECT url, trim(replace(regexp_replace(url, {_PREFIX}, ''), '/./', '/'), '/: ') AS t
      FROM (SELECT DISTINCT url FROM fetched_pages) u) k
JOIN articles a ON a.url_trimmed = k.t
"""
