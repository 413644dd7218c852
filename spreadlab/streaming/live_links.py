"""Links to flagged domains in the live comment feed.

The feed is a stream of deliveries; a comment may be delivered again, edited or
deleted.  Each (day, community, domain, comment id) is written once: the stream's
state remembers what was written, for as long as the feed runs, since a delivery
may come at any time.  Only comments that link a flagged domain enter the state.
Counting the written rows therefore gives the same result for any order or
grouping of the deliveries.  Progress and state are kept in the checkpoint, and
the file sink ignores what a restart writes a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlab.functions import urls
from spreadlab.functions.dates import epoch_day
from spreadlab.operators.joins import bounded_broadcast
from spreadlab.plans.sharing import links_in
from spreadlab.session import work_dir
from spreadlab.tables import Archive, table_path

FOUND = ["day", "subreddit", "domain", "id"]
FOUND_SCHEMA = "day date, subreddit string, domain string, id string"


def flagged_mentions(deliveries: DataFrame, flagged_domains: DataFrame) -> DataFrame:
    """``(day, subreddit, domain, id)`` for every flagged domain that a delivery links."""
    flagged = bounded_broadcast(flagged_domains.select("domain").distinct())
    links = deliveries.where(F.col("body").contains("://")).select(
        epoch_day("created_utc").alias("day"), "subreddit", "id", F.explode(links_in("body")).alias("url"))
    return links.withColumn("domain", urls.domain("url")).join(flagged, "domain").select(*FOUND)


def watch_flagged_links(deliveries: DataFrame, flagged_domains: DataFrame, store: str, checkpoint: str) -> None:
    """Read what the feed holds now, add what is new to the store, and stop.  Run it
    again with the same folders to go on where it stopped."""
    found = flagged_mentions(deliveries, flagged_domains).dropDuplicates(FOUND)
    query = (found.writeStream.format("parquet").outputMode("append").option("path", store)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def live_flagged_links(spark: SparkSession, store: str) -> DataFrame:
    """Comments per day, community and flagged domain, from a store that
    :func:`watch_flagged_links` fills."""
    found = spark.read.schema(FOUND_SCHEMA).parquet(store)
    return found.groupBy("day", "subreddit", "domain").agg(F.count("*").alias("comments"))


def live_comment_stream(spark: SparkSession, path: str, files_per_batch: int = 100) -> DataFrame:
    """The feed as a stream of the Parquet files that deliveries arrive in: a folder,
    or one file."""
    # Written as a pattern, the path may name a single file.
    pattern = f"{path[:-1]}[{path[-1]}]"
    stream = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(pattern)


def live_flagged_links_job(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "live_flagged_links")
    deliveries = live_comment_stream(spark, table_path(folder, "live_comments"))
    watch_flagged_links(deliveries, Archive(spark, folder).flagged_domains, f"{out}/store", f"{out}/checkpoint")
    return live_flagged_links(spark, f"{out}/store")
