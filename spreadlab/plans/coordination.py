"""Accounts that keep sharing the same links at nearly the same time.

Two accounts coincide on a link when their shares of it lie at most ``window``
seconds apart.  Time is cut into slots of ``window + 1`` seconds: shares that
coincide lie in the same slot or in neighbouring ones, so a link shared a million
times over a year never meets itself as a whole.

A link that thousands share within one minute would still give millions of pairs.
A pair needs ``min_links`` links, so its rarest common link is never among the
``min_links - 1`` most shared ones of either account.  Candidate pairs are sought
without those, and only candidates are counted over all links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlab.plans.sharing import all_comments, links_in
from spreadlab.session import work_dir
from spreadlab.sinks.files import materialise
from spreadlab.tables import Archive

WINDOW = 60
MIN_LINKS = 3


def link_shares(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """``(author, url, created_utc)``: link posts, and the links that comments cite.
    Deleted accounts are left out."""
    posts = submissions.where(~F.col("is_self")).select("author", "url", "created_utc")
    cited = comments.where(F.col("body").contains("://")).select("author", F.explode(links_in("body")).alias("url"), "created_utc")
    return posts.union(cited).where("author != '[deleted]'").distinct()


def _neighbouring(slot: str = "slot") -> F.Column:
    return F.explode(F.sequence(F.col(slot) - 1, F.col(slot) + 1)).alias(slot)


def _with_company(shares: DataFrame) -> DataFrame:
    """Shares with another account's share of the link in the same slot or next to it."""
    seen = shares.select("url", "author", _neighbouring()).groupBy("url", "slot").agg(
        F.min("author").alias("least"), F.max("author").alias("most"))
    return shares.join(seen.where("least != most"), ["url", "slot"]).select(*shares.columns)


def _often_enough(shares: DataFrame, min_links: int) -> DataFrame:
    """Shares of accounts that have at least ``min_links`` different links."""
    counts = shares.select("author", "url").distinct().groupBy("author").count()
    return shares.join(counts.where(F.col("count") >= min_links), "author", "left_semi")


def _without_most_shared(shares: DataFrame, n: int) -> DataFrame:
    """Shares without each account's ``n`` most shared links."""
    spread = shares.groupBy("url").agg(F.count("*").alias("shares"))
    rest = shares.select("author", "url").distinct().join(spread, "url")
    for _ in range(n):
        most = rest.groupBy("author").agg(F.max(F.struct("shares", "url")).alias("most"))
        rest = rest.join(most, "author").where(F.col("url") != F.col("most.url")).drop("most")
    return shares.join(rest.select("author", "url"), ["author", "url"], "left_semi")


def coincidences(shares: DataFrame, window: int = WINDOW, min_links: int = MIN_LINKS, folder: str | None = None) -> DataFrame:
    """``(author_a, author_b, url)``: the links on which the accounts of a pair
    coincide, for pairs that do so on at least ``min_links`` links.

    ``author_a`` is the smaller name in binary order.  Shares without an author, a link
    or a time coincide with nothing."""
    folder = folder or work_dir(shares.sparkSession, "coincidences")
    slotted = shares.where("author is not null and url is not null and created_utc is not null").withColumn(
        "slot", F.floor(F.col("created_utc") / (window + 1)))
    # Dropping lone accounts leaves others alone, so this is done twice.
    for i in range(2):
        slotted = materialise(_often_enough(_with_company(slotted), min_links), f"{folder}/shares-{i}")
    near = F.abs(F.col("created_utc") - F.col("other_utc")) <= window

    rare = materialise(_without_most_shared(slotted, min_links - 1), f"{folder}/rare")
    other = rare.select(F.col("author").alias("author_b"), "url", F.col("created_utc").alias("other_utc"), _neighbouring())
    pairs = rare.withColumnRenamed("author", "author_a").join(other, ["url", "slot"]).where(
        (F.col("author_a") < F.col("author_b")) & near).select("author_a", "author_b").distinct()
    pairs = materialise(pairs, f"{folder}/candidates")

    a = slotted.select(F.col("author").alias("author_a"), "url", "created_utc")
    b = slotted.select(F.col("author").alias("author_b"), "url", F.col("created_utc").alias("other_utc"))
    found = pairs.join(a, "author_a").join(b, ["author_b", "url"]).where(near).select("author_a", "author_b", "url").distinct()
    found = materialise(found, f"{folder}/found")
    enough = found.groupBy("author_a", "author_b").count().where(F.col("count") >= min_links)
    return found.join(enough, ["author_a", "author_b"], "left_semi")


def coordinated_sharing(shares: DataFrame, window: int = WINDOW, min_links: int = MIN_LINKS) -> DataFrame:
    """``(author_a, author_b, links)``: pairs of accounts that coincide on at least
    ``min_links`` links, and on how many."""
    return coincidences(shares, window, min_links).groupBy("author_a", "author_b").agg(F.count("*").alias("links"))


# --- jobs over an archive folder -------------------------------------------------

def coordinated_sharing_job(spark: SparkSession, folder: str) -> DataFrame:
    a = Archive(spark, folder)
    comments = all_comments(a.comments, a.table("live_comments"), ["author", "created_utc", "body"])
    return coordinated_sharing(link_shares(a.submissions, comments))
