"""Zstandard-compressed dump files with long windows (up to 2 GiB).

Spark's built-in codec refuses frames whose window exceeds its default limit,
and a compressed stream cannot be split, so each file is decoded by one task:
the file paths become a DataFrame with one partition per file, and
``mapInPandas`` streams each file through ``zstandard`` and yields bounded
batches of ``(file, line_no, line)``.  Memory per task is the decoder window
plus one batch, never the whole file.  On executors with many cores, run this
stage with a resource profile that reserves memory per task.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlab.sources.ndjson import DUMP_LINE_SCHEMA

MAX_WINDOW = 1 << 31
BATCH_BYTES = 16 << 20
BATCH_ROWS = 20_000


def _open(path: str):
    if path.startswith("file:"):
        local = path[5:]
        while local.startswith("//"):
            local = local[1:]
        return open(local, "rb")
    if "://" in path:
        from pyarrow import fs
        filesystem, inner = fs.FileSystem.from_uri(path)
        return filesystem.open_input_stream(inner)
    return open(path, "rb")


def relative_name(path: str, root: str | None) -> str:
    """Path relative to ``root`` (scheme-insensitive), else the path itself."""
    if not root:
        return path
    def norm(p: str) -> str:
        if p.startswith("file:"):
            p = p[5:]
            while p.startswith("//"):
                p = p[1:]
        return p.rstrip("/")
    p, r = norm(path), norm(root)
    return p[len(r) + 1:] if p.startswith(r + "/") else p


def relative_path(col, root: str):
    """Column version of ``relative_name``."""
    import re
    pattern = r"^(?:file:)?/*" + re.escape(root.strip("/")) + "/"
    return F.regexp_replace(col, pattern, "")


def decode_lines(path: str, max_window: int = MAX_WINDOW):
    """Lines of one compressed file, without their newline, blank ones kept."""
    import zstandard
    with _open(path) as raw:
        reader = zstandard.ZstdDecompressor(max_window_size=max_window).stream_reader(raw)
        text = io.TextIOWrapper(reader, encoding="utf-8", newline="\n")
        for line in text:
            yield line[:-1] if line.endswith("\n") else line


def _decode_batches(root: str | None, max_window: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path in pdf["path"]:
                name = relative_name(path, root)
                rows, size, start = [], 0, 0
                for i, line in enumerate(decode_lines(path, max_window)):
                    rows.append(line)
                    size += len(line)
                    if len(rows) >= BATCH_ROWS or size >= BATCH_BYTES:
                        yield pd.DataFrame({"file": name, "line_no": range(start, start + len(rows)), "line": rows})
                        start += len(rows)
                        rows, size = [], 0
                if rows:
                    yield pd.DataFrame({"file": name, "line_no": range(start, start + len(rows)), "line": rows})
    return run


def list_files(spark: SparkSession, root: str, glob: str = "*.zst") -> DataFrame:
    """``path`` and ``length`` of matching files under root (content is not read)."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", glob).load(root).select("path", "length"))


def read_zstd_lines(paths: DataFrame, root: str | None = None, max_window: int = MAX_WINDOW) -> DataFrame:
    """Decode every file in ``paths`` (column ``path``), one task per file."""
    from spreadlab.session import ship_package
    spark = paths.sparkSession
    ship_package(spark)
    # The file list is listing metadata (one row per file).  Each path gets a
    # partition of its own, so every file is decoded by a separate task.
    names = sorted(r["path"] for r in paths.select("path").distinct().collect())
    if not names:
        return spark.createDataFrame([], DUMP_LINE_SCHEMA)
    one_per_task = spark.sparkContext.parallelize([(p,) for p in names], len(names)).toDF("path string")
    return one_per_task.mapInPandas(_decode_batches(root, max_window), DUMP_LINE_SCHEMA)


def scan_zstd_dump(spark: SparkSession, root: str, glob: str = "*.zst") -> DataFrame:
    """Every line of every compressed dump under root, numbered from 0 per file."""
    return read_zstd_lines(list_files(spark, root, glob), root)
