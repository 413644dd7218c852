"""Schemas of the three core stored tables, and creating them when absent.

The serial ids, the url hashes and the lexeme maps are computed by the jobs on
write (Parquet has no generated columns)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

SUBMISSION_DDL = (
    "db_id BIGINT NOT NULL, id STRING NOT NULL, url STRING NOT NULL, url_hash STRING, domain STRING NOT NULL, "
    "title STRING NOT NULL, permalink STRING, created_utc BIGINT NOT NULL, url_overridden_by_dest STRING, "
    "subreddit_id STRING NOT NULL, subreddit STRING NOT NULL, author STRING NOT NULL, author_created_utc BIGINT, "
    "upvote_ratio DECIMAL(9,6) NOT NULL, score INT NOT NULL, gilded INT NOT NULL, num_comments INT NOT NULL, "
    "num_crossposts INT NOT NULL, pinned BOOLEAN NOT NULL, stickied BOOLEAN NOT NULL, over_18 BOOLEAN NOT NULL, "
    "is_created_from_ads_ui BOOLEAN NOT NULL, is_self BOOLEAN NOT NULL, is_video BOOLEAN NOT NULL, "
    "media STRING, gildings STRING, all_awardings STRING"
)
COMMENT_DDL = (
    "id STRING NOT NULL, parent_id STRING, link_id STRING NOT NULL, body STRING NOT NULL, "
    "permalink STRING NOT NULL, created_utc BIGINT NOT NULL, subreddit_id STRING NOT NULL, subreddit_type STRING, "
    "total_awards_received INT NOT NULL, subreddit STRING NOT NULL, author STRING NOT NULL, "
    "author_created_utc BIGINT, score INT NOT NULL, gilded INT NOT NULL, stickied BOOLEAN NOT NULL, "
    "is_submitter BOOLEAN NOT NULL, gildings STRING, all_awardings STRING"
)
ARTICLE_DDL = (
    "id BIGINT NOT NULL, date_entered TIMESTAMP_NTZ, date_published TIMESTAMP_NTZ, url STRING NOT NULL, "
    "url_trimmed STRING NOT NULL, url_hash STRING, domain STRING NOT NULL, html STRING NOT NULL, "
    "article_title STRING NOT NULL, article_text STRING NOT NULL, article_summary STRING NOT NULL, "
    "title_ts MAP<STRING, ARRAY<INT>>, text_ts MAP<STRING, ARRAY<INT>>, summary_ts MAP<STRING, ARRAY<INT>>"
)
CORE_TABLES = {"submissions": SUBMISSION_DDL, "comments": COMMENT_DDL, "articles": ARTICLE_DDL}


def create_core_tables(spark: SparkSession, folder: str) -> list[str]:
    """Create each core table as an empty Parquet dataset unless it exists;
    returns the names created."""
    made = []
    for name, ddl in CORE_TABLES.items():
        path = f"{folder.rstrip('/')}/{name}.parquet"
        try:
            spark.read.parquet(path).limit(0).collect()
        except AnalysisException:
            spark.createDataFrame([], ddl).write.parquet(path)
            made.append(name)
    return made
