"""Jobs over raw dump files: decoding compressed archives, reading JSON-array
extracts, and resharding huge dumps into bounded NDJSON files."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlab.operators.joins import bounded_broadcast
from spreadlab.sinks.store import batch_name_of
from spreadlab.sources.json_array import COMMENT_KEYS, read_json_arrays
from spreadlab.sources.zstd import scan_zstd_dump
from spreadlab.session import ship_package, work_dir
from spreadlab.tables import Archive

DEFAULT_MAX_BYTES = 2_000_000_000


def _shard_starts(max_bytes: int):
    """First line of every shard, over line sizes sorted by (file, line_no).  The fill
    carries across the batches of a partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, fill = None, 0
        for batch in batches:
            files, starts = [], []
            for file, line_no, size in zip(*(batch[c].to_pylist() for c in ("file", "line_no", "size"))):
                if file != current or fill + size > max_bytes:
                    files.append(file)
                    starts.append(line_no)
                    current, fill = file, 0
                fill += size
            yield pa.RecordBatch.from_arrays([pa.array(files, pa.string()), pa.array(starts, pa.int64())],
                                             names=["file", "start"])
    return run


def reshard(lines: DataFrame, max_bytes: int = DEFAULT_MAX_BYTES) -> DataFrame:
    """Non-blank lines with the shard each goes to.

    Filling is sequential within a file, but needs only the sizes of the lines: a few
    bytes of each reach the task that finds the file's shard starts.  The texts stay
    where they are, and the few starts are sent to them."""
    ship_package(lines.sparkSession)
    kept = lines.where(~F.regexp_like(F.col("line"), F.lit(r"(?U)^\s*$")))
    sizes = kept.select("file", "line_no", (F.octet_length("line") + 1).cast("long").alias("size"))
    ordered = sizes.repartition("file").sortWithinPartitions("file", "line_no")
    starts = ordered.mapInArrow(_shard_starts(max_bytes), "file string, start long")
    starts = starts.groupBy("file").agg(F.collect_list("start").alias("starts"))
    shard = F.size(F.filter("starts", lambda start: start <= F.col("line_no"))) - 1
    return kept.join(bounded_broadcast(starts), "file").select("file", "line_no", "line", shard.alias("shard"))


def write_shards(sharded: DataFrame, folder: str) -> str:
    """Each shard as one NDJSON file ``<source file>.<shard>.ndjson``, lines in order; the
    source file's path is written as by ``batch_name``."""
    spark = sharded.sparkSession
    name = F.concat_ws(".", batch_name_of("file"), F.col("shard"), F.lit("ndjson"))
    out = sharded.withColumn("name", name).repartition("name").sortWithinPartitions("name", "file", "line_no")
    out.select("name", "line").write.partitionBy("name").text(f"{folder}/parts")
    # Spark names the file in each folder itself; one folder per shard.
    paths = spark._jvm.org.apache.hadoop.fs.Path
    parts = paths(f"{folder}/parts")
    files = parts.getFileSystem(spark._jsc.hadoopConfiguration())
    for made in files.listStatus(parts):
        shard = made.getPath().getName()
        if shard.startswith("name="):
            for part in files.listStatus(made.getPath()):
                files.rename(part.getPath(), paths(f"{folder}/{shard.removeprefix('name=')}"))
    files.delete(parts, True)
    return folder


def reshard_dump_job(spark: SparkSession, folder: str) -> DataFrame:
    sharded = reshard(Archive(spark, folder).dump_lines)
    out = work_dir(spark, "reshard_dump")
    write_shards(sharded, f"{out}/shards")
    return sharded


def scan_zstd_dump_files(spark: SparkSession, root: str) -> DataFrame:
    return scan_zstd_dump(spark, root)


def scan_json_array_files(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    return read_json_arrays(spark, path, COMMENT_KEYS, root)

