"""Reading the stored tables of an archive folder.

An archive folder holds one Parquet dataset per table (``<folder>/<name>.parquet``).
Readers return lazy DataFrames; Catalyst prunes columns and pushes filters into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SUBMISSIONS = "submissions"
COMMENTS = "comments"
ARTICLES = "articles"
DUMP_LINES = "dump_lines"
POST_CSV_ROWS = "post_csv_rows"
FETCHED_PAGES = "fetched_pages"
BLOCKED_HOSTS = "blocked_hosts"
FLAGGED_DOMAINS = "flagged_domains"
DOMAIN_LABELS = "domain_labels"
LOAD_LOG = "load_log"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# Declared schemas for raw inputs, so a file with other types fails the read
# instead of loading silently.
DECLARED = {
    "dump_lines": "file string, line_no bigint, line string",
    "fetched_pages": "url string, fetched_at timestamp_ntz, html string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(folder, name))


class Archive:
    """The tables of one archive folder."""

    def __init__(self, spark: SparkSession, folder: str):
        from spreadlab.workers import ready_workers
        self.spark = spark
        self.folder = folder
        # Ship the package before any Python worker starts; adding it later
        # makes Spark start the workers a second time.
        ready_workers(spark)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def submissions(self) -> DataFrame:
        return self.table(SUBMISSIONS)

    @property
    def comments(self) -> DataFrame:
        return self.table(COMMENTS)

    @property
    def articles(self) -> DataFrame:
        return self.table(ARTICLES)

    @property
    def dump_lines(self) -> DataFrame:
        return self.table(DUMP_LINES)

    @property
    def post_csv_rows(self) -> DataFrame:
        return self.table(POST_CSV_ROWS)

    @property
    def fetched_pages(self) -> DataFrame:
        return self.table(FETCHED_PAGES)

    @property
    def blocked_hosts(self) -> DataFrame:
        return self.table(BLOCKED_HOSTS)

    @property
    def flagged_domains(self) -> DataFrame:
        return self.table(FLAGGED_DOMAINS)

    @property
    def domain_labels(self) -> DataFrame:
        return self.table(DOMAIN_LABELS)

    @property
    def load_log(self) -> DataFrame:
        return self.table(LOAD_LOG)
