"""Thread-level reports over posts and comments: top lists, pages, samples,
approximate per-community statistics and reply depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlab.operators.ranking import SMALL_N, global_rank, top_n
from spreadlab.session import work_dir
from spreadlab.sinks.files import materialise, write_csv
from spreadlab.tables import Archive


def top_link_threads(submissions: DataFrame, n: int = 10_000_000) -> DataFrame:
    """The n most-commented link posts (ties by id), ranked."""
    links = submissions.where(~F.col("is_self")).select("id", "url", "num_comments")
    return top_n(links, n, "num_comments", "id").select("rank", "id", "url", "num_comments")


def top_threads(submissions: DataFrame, n: int = 500_000) -> DataFrame:
    cols = ["id", "url", "title", "subreddit", "created_utc", "num_comments", "is_self"]
    return top_n(submissions.select(*cols), n, "num_comments", "id").select("rank", *cols)


def slice_rows(submissions: DataFrame, offset: int = 0, limit: int = 10_000) -> DataFrame:
    """Rows ``offset + 1 .. offset + limit`` in db_id order."""
    rows = submissions.select("db_id", "id", "url")
    if offset + limit <= SMALL_N:
        return rows.orderBy("db_id").limit(offset + limit).offset(offset)
    ranked = global_rank(rows, ["db_id"], "_pos")
    return ranked.where(F.col("_pos").between(offset + 1, offset + limit)).drop("_pos")


def sample_rows(comments: DataFrame, fraction: float = 0.001, seed: int = 123) -> DataFrame:
    """Independent seeded sample: a row is kept when a 53-bit hash of (seed, id)
    falls below ``fraction``, so the same seed keeps the same rows whatever the
    layout."""
    u = F.xxhash64(F.lit(seed), F.col("id")).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
    return comments.where(u < F.lit(fraction)).select("id", "link_id")


def block_sample(comments: DataFrame, fraction: float = 0.01, seed: int = 123) -> DataFrame:
    """Sample whole files of the store: every row of a file is kept when a hash of
    (seed, file) falls below ``fraction``.  Cheap because Spark tests the file
    names before reading, so the other files are never opened."""
    key = F.xxhash64(F.lit(seed), F.col("_metadata.file_path"))
    u = key.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
    return comments.where(u < F.lit(fraction)).select(
        "id", "link_id", F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block_start"))


def approx_distinct_commenters(comments: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per subreddit; sketches merge
    map-side, so a huge subreddit costs one sketch per task.  A relative
    standard deviation of 2 percent puts 95 percent of estimates within 4
    percent, with a sketch of a few kilobytes per community."""
    kept = comments.where(F.col("author") != "[deleted]")
    return kept.groupBy("subreddit").agg(F.approx_count_distinct("author", rsd).alias("commenters"),
                                         F.count(F.lit(1)).alias("comments"))


def approx_score_quantiles(comments: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Median and 90th percentile of comment score per subreddit from mergeable
    quantile summaries; rank error at most count / accuracy."""
    agg = comments.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("comments"),
        F.percentile_approx("score", [0.5, 0.9], accuracy).alias("q"))
    return agg.select("subreddit", "comments", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"))


def reply_depth(comments: DataFrame) -> DataFrame:
    """Depth of each comment in its reply tree by pointer doubling.

    Each comment starts with a pointer to its parent comment and a distance of
    1.  Every round joins the unresolved comments with the current state of
    their pointer target: a resolved target adds its depth, an unresolved one
    passes on its own pointer and distance (doubling the span).  Chains of
    length L resolve in about log2(L) rounds; comments still unresolved when a
    round changes nothing sit on or above a loop and get NULL.  Resolved rows
    are checkpointed once, when they resolve; each round rewrites only the
    rows still open."""
    base = comments.select("id", "link_id", "parent_id")
    top = F.col("parent_id") == F.concat(F.lit("t3_"), F.col("link_id"))
    reply = F.col("parent_id").startswith("t1_")
    state = base.select(
        "id",
        F.when(top, F.lit("done")).when(reply, F.lit("open")).otherwise(F.lit("null")).alias("st"),
        F.when(reply & ~top, F.substring("parent_id", 4, 1 << 30)).alias("ptr"),
        F.lit(1).alias("acc")).checkpoint()
    finals = [state.where(F.col("st") != "open")]
    lookup = finals[0]
    opened = state.where(F.col("st") == "open").checkpoint()
    previous_open = None
    while True:
        open_n = opened.count()
        if open_n == 0 or open_n == previous_open:
            break
        previous_open = open_n
        # Later pointers are always among the present ones, so other rows are done with.
        lookup = lookup.join(opened.select(F.col("ptr").alias("id")).distinct(), "id", "left_semi").checkpoint()
        tgt = opened.unionByName(lookup.select(*opened.columns)).select(F.col("id").alias("ptr"), F.col("st").alias("t_st"), F.col("ptr").alias("t_ptr"),
                             F.col("acc").alias("t_acc"))
        stepped = opened.join(tgt, "ptr", "left").select(
            "id",
            F.when(F.col("t_st").isNull() | (F.col("t_st") == "null"), F.lit("null"))
            .otherwise(F.col("t_st")).alias("st"),
            F.when(F.col("t_st") == "open", F.col("t_ptr")).alias("ptr"),
            (F.col("acc") + F.coalesce(F.col("t_acc"), F.lit(0))).alias("acc")).checkpoint()
        finals.append(stepped.where(F.col("st") != "open"))
        lookup = lookup.unionByName(finals[-1])
        opened = stepped.where(F.col("st") == "open")
    resolved = finals[0]
    for part in finals[1:]:
        resolved = resolved.unionByName(part)
    resolved = resolved.unionByName(opened.withColumn("st", F.lit("null")))
    depth = resolved.select("id", F.when(F.col("st") == "done", F.col("acc")).cast("int").alias("depth"))
    return base.select("id", "link_id").join(depth, "id", "left")


def flagged_thread_depth(depths: DataFrame, flagged_links: DataFrame) -> DataFrame:
    """How deep discussion goes under link posts, flagged or not: per flag and
    reply depth, the comments at that depth and the threads reaching it.
    Comments whose depth is unknown (broken or looping parent chains) are left
    out.  Depths are pre-aggregated per thread before meeting the link posts."""
    per = (depths.where(F.col("depth").isNotNull())
           .groupBy("link_id", "depth").agg(F.count(F.lit(1)).alias("n")))
    flags = flagged_links.select(F.col("id").alias("link_id"), "flagged")
    j = per.join(flags, "link_id")
    return j.groupBy("flagged", "depth").agg(F.sum("n").cast("long").alias("comments"),
                                            F.count(F.lit(1)).alias("threads"))


# --- jobs over an archive folder -------------------------------------------------

def top_link_threads_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_link_threads(Archive(spark, folder).submissions)


def top_threads_job(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "top_threads")
    rows = materialise(top_threads(Archive(spark, folder).submissions), f"{out}/parquet")
    write_csv(rows.orderBy("rank"), f"{out}/top_threads.csv")
    return rows


def slice_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return slice_rows(Archive(spark, folder).submissions)


def sample_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return sample_rows(Archive(spark, folder).comments)


def block_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    return block_sample(Archive(spark, folder).comments)


def approx_distinct_commenters_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_commenters(Archive(spark, folder).comments)


def approx_score_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_score_quantiles(Archive(spark, folder).comments)


def reply_depth_job(spark: SparkSession, folder: str) -> DataFrame:
    from spreadlab.session import shared_root
    shared_root(spark)
    return reply_depth(Archive(spark, folder).comments)


# --- reference SQL (DuckDB) over the stored tables, used to test the jobs ---------

TOP_LINK_THREADS_SQL = """
SELECT row_number() OVER (ORDER BY num_comments DESC, id) AS rank, id, url, num_comments
FROM submissions WHERE NOT is_self
ORDER BY num_comments DESC, id LIMIT 10000000
"""
TOP_THREADS_SQL = """
SELECT row_number() OVER (ORDER BY num_comments DESC, id) AS rank, id, url, title, subreddit, created_utc,
       num_comments, is_self
FROM submissions ORDER BY num_comments DESC, id LIMIT 500000
"""
SLICE_ROWS_SQL = "SELECT db_id, id, url FROM submissions ORDER BY db_id LIMIT 10000 OFFSET 0"


def flagged_thread_depth_job(spark: SparkSession, folder: str) -> DataFrame:
    from spreadlab.plans.misinfo import flag_listed_domains
    from spreadlab.session import shared_root
    shared_root(spark)
    a = Archive(spark, folder)
    return flagged_thread_depth(reply_depth(a.comments), flag_listed_domains(a.submissions, a.flagged_domains))
