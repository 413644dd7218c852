"""The live feed: any order, grouping and restart of deliveries gives one result."""

from __future__ import annotations

import random

from spreadlab.plans.sharing import links_in
from spreadlab.session import work_dir
from spreadlab.streaming import live_links
from spreadlab.tables import Archive
from pyspark.sql import functions as F


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_order_grouping_and_restarts(spark):
    # Comments and domains made up for the test.
    flagged = spark.createDataFrame([("bad.example",), ("bad.example",), ("www.worse.example",), ("worse.example",)], "domain string")
    day = 86_400
    deliveries = [
        (1, "c1", 10, "s", "http://bad.example/a http://www.bad.example/b"), (2, "c1", 10, "s", "[deleted]"),
        (3, "c1", 10, "s", "https://worse.example/ (edited)"), (4, "c2", 20, "s", "see http://bad.example."),
        (5, "c2", 20, "s", "see http://bad.example."), (6, "c2", 20, "S", "http://BAD.example"),
        (7, "c3", day, "s", "http://bad.example:80/x"), (8, "c4", day, "s", None), (9, "c5", 5, "s", "bad.example")]
    want = None
    for seed in range(3):
        rng = random.Random(seed)
        order = rng.sample(deliveries, len(deliveries))
        out = work_dir(spark, "test_live")
        cuts = sorted(rng.sample(range(1, len(order)), 3)) if seed else [len(order)]
        for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(order)])):
            part = spark.createDataFrame(order[a:b], "delivery long, id string, created_utc long, subreddit string, body string")
            part.coalesce(1).write.mode("append").parquet(f"{out}/feed")
            if i != 1:  # sometimes two deliveries wait for the next run
                feed = live_links.live_comment_stream(spark, f"{out}/feed", 1 + seed)
                live_links.watch_flagged_links(feed, flagged, f"{out}/store", f"{out}/checkpoint")
        got = [(str(d), *r) for d, *r in rows(live_links.live_flagged_links(spark, f"{out}/store"))]
        want = want or got
        assert got == want == [("1970-01-01", "s", "bad.example", 2), ("1970-01-01", "s", "worse.example", 1),
                               ("1970-01-02", "s", "bad.example", 1)]


def test_archive_equals_a_batch_count(spark, small):
    a = Archive(spark, small)
    flagged = {r.domain for r in a.flagged_domains.collect()}
    want = {}
    for r in a.table("live_comments").select("id", "subreddit", F.to_date(F.timestamp_seconds("created_utc")).alias("day"),
                                             links_in("body").alias("links")).collect():
        for url in r.links or ():
            domain = url.split("/")[0].split(":")[0].split("?")[0].split("#")[0]
            if domain in flagged:
                want.setdefault((r.day, r.subreddit, domain), set()).add(r.id)
    assert want and rows(live_links.live_flagged_links_job(spark, small)) == sorted((*k, len(v)) for k, v in want.items())
