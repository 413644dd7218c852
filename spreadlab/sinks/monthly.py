"""Stored tables laid out for archives of many months and billions of keys.

Rows lie in ``<folder>/rows/batch=<name>/month=<yyyymm>``, so a search over a date
range lists and reads only its months.

Each unique key also has a narrow table of its values, bucketed on the key.  A load
that drops rows already stored joins with these tables: only the new rows are
shuffled, never the stored ones.  The tables follow from the rows: values of batches
that a table lacks, for example because a load was stopped between the two writes,
are added before it is read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlab.functions.dates import month_number
from spreadlab.sinks.store import AppendTable, batch_name


class KeyTable:
    """The stored values of one key, in ``buckets`` buckets per batch.

    One task reads a bucket of all batches, so ``buckets`` should grow with the
    archive; another number makes a new table beside the old one."""

    def __init__(self, spark: SparkSession, folder: str, key: str, buckets: int):
        self.spark, self.key, self.buckets = spark, key, buckets
        path = f"{folder.rstrip('/')}/{key}-{buckets}"
        self.name = f"stored_{key}_{hashlib.md5(path.encode()).hexdigest()[:16]}"
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({key} string, batch string) USING parquet "
                  f"PARTITIONED BY (batch) CLUSTERED BY ({key}) INTO {buckets} BUCKETS LOCATION '{location}'")
        try:
            spark.read.parquet(path)
        except AnalysisException:
            return  # nothing is stored yet
        spark.catalog.recoverPartitions(self.name)  # what earlier sessions wrote

    def batches(self) -> set[str]:
        return {r[0].split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()}

    def put(self, rows: DataFrame, batch: str) -> None:
        """Store the key's values of one batch, replacing an earlier attempt."""
        values = rows.select(self.key).repartition(self.buckets, self.key)  # one file per bucket
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION (batch = '{batch}') SELECT * FROM {{values}}",
                       values=values)

    def read(self, exclude_batch: str | None = None) -> DataFrame:
        table = self.spark.table(self.name)
        return (table if exclude_batch is None else table.where(F.col("batch") != exclude_batch)).select(self.key)


class MonthlyTable(AppendTable):
    """An append-only table with month partitions and bucketed keys.

    An existing table is taken over by appending it once as a batch of its own."""

    def __init__(self, spark: SparkSession, folder: str, columns: list[str], keys: Sequence[str],
                 buckets: int, time_column: str = "created_utc", extra: list[str] | None = None):
        super().__init__(spark, [], f"{folder.rstrip('/')}/rows", columns, extra)
        self.time_column = time_column
        self.keys = {key: KeyTable(spark, f"{folder.rstrip('/')}/keys", key, buckets) for key in keys}

    def append(self, rows: DataFrame, name: str) -> DataFrame:
        batch = batch_name(name)
        path = f"{self.append_dir}/batch={batch}"
        keep = self.columns + [c for c in self.extra if c in rows.columns]
        # Rows of a month meet in few files; a large month is split by size.
        cut = rows.select(*keep, month_number(self.time_column).alias("month")).hint("rebalance", "month")
        cut.write.mode("overwrite").partitionBy("month").parquet(path)
        written = self.spark.read.schema(cut.schema).parquet(path)
        for table in self.keys.values():
            table.put(written, batch)
        return written.select(*keep)

    def key_values(self, key: str, exclude_batch: str | None = None) -> DataFrame:
        table, rows = self.keys[key], self._appended()
        if rows is not None:
            # one short name per load
            stored = {r["batch"] for r in rows.select("batch").distinct().collect()}
            for batch in sorted(stored - table.batches()):
                table.put(rows.where(F.col("batch") == batch), batch)
        return table.read(None if exclude_batch is None else batch_name(exclude_batch))

    def by_month(self) -> DataFrame:
        """All stored rows with their ``month``, by which date ranges skip partitions."""
        return self._appended().select(*self.columns, "month")
