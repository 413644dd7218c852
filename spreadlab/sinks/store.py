"""Append-only stored tables.

A stored table is a base Parquet dataset (possibly read-only) plus batches
appended under ``<append_dir>/batch=<name>``.  Writing a batch overwrites only
that batch's folder, so re-running a batch after a failure replaces its rows
instead of adding a second copy.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_name(text: str) -> str:
    """A folder-safe batch name for a source file or run label.  Names that differ only
    in special characters stay apart by a part of their hash."""
    return re.sub(r"[^A-Za-z0-9._-]+", "_", text) + "-" + hashlib.md5(text.encode()).hexdigest()[:8]


def batch_name_of(column: str) -> Column:
    """``batch_name`` of a column."""
    return F.concat(F.regexp_replace(column, r"[^A-Za-z0-9._-]+", "_"), F.lit("-"), F.substring(F.md5(column), 1, 8))


class AppendTable:
    def __init__(self, spark: SparkSession, base_paths: list[str], append_dir: str, columns: list[str],
                 extra: list[str] | None = None):
        self.extra = list(extra or [])
        self.spark = spark
        self.base_paths = list(base_paths)
        self.append_dir = append_dir.rstrip("/")
        self.columns = list(columns)

    def _appended(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.append_dir)
        except AnalysisException:
            return None

    def read(self, with_batch: bool = False, exclude_batch: str | None = None,
             exclude_batches: list[str] | None = None) -> DataFrame:
        """All stored rows; ``with_batch`` adds the batch column (NULL for base rows)."""
        base = self.spark.read.parquet(*self.base_paths).select(*self.columns) if self.base_paths else None
        parts = []
        if base is not None:
            parts.append(base.withColumn("batch", F.lit(None).cast("string")) if with_batch else base)
        app = self._appended()
        if app is not None:
            if exclude_batch is not None:
                app = app.where(F.col("batch") != F.lit(exclude_batch))
            if exclude_batches:
                app = app.where(~F.col("batch").isin(*exclude_batches))
            parts.append(app.select(*self.columns, "batch") if with_batch else app.select(*self.columns))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def key_values(self, key: str, exclude_batch: str | None = None) -> DataFrame:
        """The stored values of a unique key.  A load leaves out its own batch, which an
        earlier attempt may have written and which it replaces."""
        return self.read(exclude_batch=exclude_batch).select(key)

    def append(self, rows: DataFrame, name: str) -> DataFrame:
        """Write ``rows`` as batch ``name`` (replacing an earlier attempt) and
        return them as written."""
        path = f"{self.append_dir}/batch={name}"
        keep = self.columns + [c for c in self.extra if c in rows.columns]
        rows.select(*keep).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def append_batches(self, rows: DataFrame, batch_col: str) -> None:
        """Write several batches in one job, one per value of ``batch_col``;
        only the batches present in ``rows`` are replaced."""
        keep = self.columns + [c for c in self.extra if c in rows.columns]
        (rows.select(*keep, F.col(batch_col).alias("batch")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(self.append_dir))

    def next_id(self, column: str) -> int:
        """One past the largest stored value of a serial column (a single scalar)."""
        if not self.base_paths and self._appended() is None:
            return 1
        row = self.read().agg(F.max(column).alias("m")).first()
        return int(row["m"] or 0) + 1
