"""Restartable streaming load of monthly dump files into the stores.

A Structured Streaming file source lists the compressed dump files (only their
paths; content is decoded by the archive reader) and hands each micro-batch to
``foreachBatch``.  There, files already in the load log are skipped, and the new
files are loaded in name order, a few at a time (one task decodes one file): the
rows that a file inserts are written as the store batch named after it, then the
file is appended to the load log.

Progress therefore survives at file granularity in two places: the stream
checkpoint (which micro-batches finished) and the load log (which files
finished).  A restart replays an unfinished micro-batch, skips its logged
files and resumes at the first unfinished one; re-loading a file overwrites
its own store batch and reads the store without it, so a file is never
inserted twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlab.operators import cleaning
from spreadlab.plans import ingest
from spreadlab.sinks.files import materialise
from spreadlab.sinks.store import AppendTable, batch_name, batch_name_of
from spreadlab.sources.zstd import read_zstd_lines, relative_name

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
KINDS = {"submissions": ingest.SUBMISSION_FILES, "comments": ingest.COMMENT_FILES}


def load_log_table(spark: SparkSession, base: list[str], append_dir: str) -> AppendTable:
    return AppendTable(spark, base, append_dir, ["file", "finished_at"])


class DumpLoader:
    """The per-micro-batch work of the stream."""

    def __init__(self, spark: SparkSession, kind: str, root: str, store: AppendTable, load_log: AppendTable,
                 folder: str, files_per_commit: int = 8, first_file: str | None = None):
        if kind not in KINDS:
            raise ValueError(f"kind must be one of {sorted(KINDS)}")
        self.spark, self.kind, self.root = spark, kind, root
        self.store, self.load_log, self.folder = store, load_log, folder
        self.files_per_commit, self.first_file = files_per_commit, first_file

    def _load(self, names: list[str], lines: DataFrame, label: str) -> None:
        """Load neighbouring files together.  Arrival order is (file, line_no),
        so one pass over all of them inserts exactly what loading them one by
        one in name order would; the result is then committed file by file."""
        keys = [batch_name(n) for n in names]
        work = f"{self.folder}/{label}"
        stored = self.store.read(exclude_batches=keys)
        if self.kind == "submissions":
            cleaned = materialise(ingest.keep_line_for_quarantine(ingest.clean_submission_lines(lines)),
                                  f"{work}/cleaned")
            ingest.write_quarantine(cleaned, f"{work}/quarantine")
            new = ingest.select_new_submissions(cleaned.where(F.col("reason").isNull()), stored)
            start = int(stored.agg(F.max("db_id")).first()[0] or 0) + 1
            ranked = ingest.global_rank(new, ["_seq"], "_pos")
            rows = ranked.withColumn("db_id", (F.col("_pos") + F.lit(start - 1)).cast("long"))
        else:
            cleaned = materialise(ingest.keep_line_for_quarantine(ingest.clean_comment_lines(lines)),
                                  f"{work}/cleaned")
            ingest.write_quarantine(cleaned, f"{work}/quarantine")
            rows = ingest.select_new_comments(cleaned.where(F.col("reason").isNull()), stored)
        rows = rows.withColumn("source_file", F.col("file")).withColumn("_key", batch_name_of("file"))
        # each file's rows land in the store batch named after it, replacing an earlier attempt
        self.store.append_batches(rows, "_key")
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        log_rows = self.spark.createDataFrame([(n, now, k) for n, k in zip(names, keys)],
                                              "file string, finished_at timestamp_ntz, _key string")
        self.load_log.append_batches(log_rows, "_key")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        pattern = KINDS[self.kind]
        # one short row per dump file: a few thousand
        paths = [r["path"] for r in batch.select("path").collect()]
        names = {relative_name(p, self.root): p for p in paths}
        done = {r["file"] for r in self.load_log.read().select("file").collect()}
        todo = sorted(n for n in names if pattern in n and n not in done)
        if self.first_file is not None:
            todo = [n for n in todo if n.rsplit("/", 1)[-1] >= self.first_file]
        for i in range(0, len(todo), self.files_per_commit):
            group = todo[i: i + self.files_per_commit]
            files = self.spark.createDataFrame([(names[n],) for n in group], "path string")
            self._load(group, read_zstd_lines(files, self.root), f"epoch={epoch_id}/{batch_name(group[0])}")


def run_incremental_ingest(spark: SparkSession, kind: str, root: str, store: AppendTable, load_log: AppendTable,
                           checkpoint: str, folder: str, files_per_commit: int = 8, first_file: str | None = None) -> None:
    """Load every dump file now available under ``root`` and stop (availableNow).

    ``files_per_commit`` files are loaded side by side and then logged; more use
    more of a cluster, fewer repeat less after a crash.  ``first_file`` is the name
    of the first dump file to load; files named before it are passed over."""
    source = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.zst"))
    stream = source.load(root).select("path")
    query = (stream.writeStream.foreachBatch(DumpLoader(spark, kind, root, store, load_log, folder, files_per_commit, first_file))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def store_with_files(store: AppendTable, columns: list[str]) -> DataFrame:
    """The whole store with the dump file that inserted each row (NULL for rows
    stored before)."""
    base = store.spark.read.parquet(*store.base_paths).select(*columns, F.lit(None).cast("string").alias("file"))
    app = store._appended()
    if app is None:
        return base
    return base.unionByName(app.select(*columns, F.col("source_file").alias("file")))


SUBMISSION_OUTPUT = ["id", "url", "url_hash", "created_utc", "subreddit", "score"]
COMMENT_OUTPUT = ["id", "link_id", "created_utc", "subreddit", "score"]


def post_store(spark: SparkSession, base: list[str], append_dir: str) -> AppendTable:
    return AppendTable(spark, base, append_dir, ingest.STORED_SUBMISSION_COLUMNS, extra=["source_file"])


def comment_store(spark: SparkSession, base: list[str], append_dir: str) -> AppendTable:
    return AppendTable(spark, base, append_dir, cleaning.COMMENT_COLUMNS, extra=["source_file"])
