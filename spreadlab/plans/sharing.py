"""How links and people move between communities: crossposts, links cited in
comments, and commenters that communities have in common."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spreadlab.functions import urls
from spreadlab.operators.insert import first_per_key
from spreadlab.plans.ingest import clean_submission_lines
from spreadlab.session import work_dir
from spreadlab.sinks.files import materialise
from spreadlab.tables import Archive

# A link in a comment: up to white space, a bracket or a quote.
LINK = r"""https?://[^\p{IsWhite_Space}<>()\[\]"]*"""
LINK_END = ".,;:!?*_'"

SKETCH_SIZE = 1 << 14
LEAST_SHARE = 0.05


def crosspost_lag(lines: DataFrame, folder: str) -> DataFrame:
    """Posts of links that at least two subreddits posted, with the seconds since
    the link's first post and the place of the subreddit in the order in which
    subreddits took the link up.

    First posts are found per link and subreddit by aggregation, so only one row
    per subreddit of a link is ordered, however often the link was posted."""
    valid = clean_submission_lines(lines).where(F.col("reason").isNull())
    posts = first_per_key(valid.select("_seq", "id", "url", "subreddit", "created_utc"), "id")
    posts = materialise(posts, f"{folder}/posts")
    firsts = posts.groupBy("url", "subreddit").agg(F.min(F.struct("created_utc", "_seq")).alias("first"))
    by_link = Window.partitionBy("url")
    order = firsts.select(
        "url", "subreddit", F.row_number().over(by_link.orderBy("first")).alias("subreddit_order"),
        F.min("first.created_utc").over(by_link).alias("start"), F.count(F.lit(1)).over(by_link).alias("n"))
    return posts.join(order.where("n > 1"), ["url", "subreddit"]).select(
        "url", "id", "subreddit", "created_utc", "subreddit_order",
        (F.col("created_utc") - F.col("start")).alias("lag_seconds"))


def all_comments(comments: DataFrame, live_comments: DataFrame,
                 columns: Sequence[str] = ("subreddit", "created_utc", "body")) -> DataFrame:
    """Archived comments, plus the last delivery of each live comment that the
    archive lacks, as ``id`` and the given columns."""
    columns = ["id", *columns]
    missing = live_comments.join(comments.select("id"), "id", "left_anti")
    last = missing.groupBy("id").agg(F.max_by(F.struct(*columns[1:]), "delivery").alias("c")).select("id", "c.*")
    return comments.select(*columns).unionByName(last.select(*columns))


def links_in(body: str) -> F.Column:
    """The distinct links of a comment in post form; those without a domain are left out."""
    found = F.regexp_extract_all(body, F.lit(LINK), F.lit(0))
    forms = F.transform(found, lambda link: urls.post_url(F.rtrim(link, F.lit(LINK_END))))
    return F.array_distinct(F.filter(forms, lambda url: urls.domain(url).isNotNull()))


def comment_links(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Links cited in comments: how many comments and subreddits cite each, since
    when, and whether a post ever carried it."""
    cited = comments.where(F.col("body").contains("://")).select(
        "subreddit", "created_utc", F.explode(links_in("body")).alias("url"))
    per = cited.groupBy("url", "subreddit").agg(F.count(F.lit(1)).alias("n"), F.min("created_utc").alias("first"))
    links = per.groupBy("url").agg(F.sum("n").alias("comments"), F.count("subreddit").alias("subreddits"),
                                   F.min("first").alias("first_cited"))
    posted = submissions.select("url").distinct().withColumn("posted", F.lit(True))
    return links.join(posted, "url", "left").select(
        "url", urls.domain("url").alias("domain"), "comments", "subreddits", "first_cited",
        F.coalesce("posted", F.lit(False)).alias("posted"))


def commenter_overlap(comments: DataFrame, folder: str, size: int = SKETCH_SIZE,
                      least_share: float = LEAST_SHARE) -> DataFrame:
    """Estimated share of commenters that two subreddits have in common, out of the
    commenters of either.

    Each subreddit keeps the ``size`` commenters with the smallest hashes, which
    is a uniform sample that subreddits draw alike; up to that size the share is
    exact.  Subreddits whose sizes alone put the share below ``least_share`` are
    not compared."""
    people = comments.where("author != '[deleted]' and subreddit is not null").select(
        "subreddit", F.xxhash64("author").alias("person")).distinct()
    people = materialise(people, f"{folder}/people")
    sizes = people.groupBy("subreddit").agg(F.count(F.lit(1)).alias("total"))
    place = F.row_number().over(Window.partitionBy("subreddit").orderBy("person"))
    sample = people.withColumn("place", place).where(F.col("place") <= size).drop("place")
    # The part of all hashes that lies below the largest one kept.
    reach = (F.max("person").cast("double") + 2.0 ** 63) / 2.0 ** 64
    known = sample.groupBy("subreddit").agg(reach.alias("reach")).join(sizes, "subreddit").withColumn(
        "reach", F.when(F.col("total") <= size, 1.0).otherwise(F.col("reach")))
    known = materialise(known, f"{folder}/sizes")
    sample = materialise(sample.join(known, "subreddit"), f"{folder}/sample")
    a, b = (sample.select("person", *[F.col(c).alias(f"{c}_{side}") for c in ("subreddit", "total", "reach")])
            for side in "ab")
    near = F.least("total_a", "total_b") >= F.greatest("total_a", "total_b") * least_share
    pairs = a.join(b, "person").where((F.col("subreddit_a") < F.col("subreddit_b")) & near)
    common = pairs.groupBy("subreddit_a", "subreddit_b").agg(
        (F.count(F.lit(1)) / F.min(F.least("reach_a", "reach_b"))).alias("common"),
        F.min(F.col("total_a") + F.col("total_b")).alias("both"), F.min(F.least("total_a", "total_b")).alias("most"))
    shared = F.least("common", "most")
    return common.select("subreddit_a", "subreddit_b", (shared / (F.col("both") - shared)).alias("share"))


# --- jobs over an archive folder -------------------------------------------------

def crosspost_lag_job(spark: SparkSession, folder: str) -> DataFrame:
    return crosspost_lag(Archive(spark, folder).dump_lines, work_dir(spark, "crosspost_lag"))


def comment_links_job(spark: SparkSession, folder: str) -> DataFrame:
    a = Archive(spark, folder)
    return comment_links(all_comments(a.comments, a.table("live_comments")), a.submissions)


def commenter_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    return commenter_overlap(Archive(spark, folder).comments, work_dir(spark, "commenter_overlap"))
