"""Files holding one JSON array of records.

The JSON reader streams the array element by element (``multiLine``), so a
file is never held whole; chosen keys are read as VARIANT to keep their JSON
type.  Each file is one unsplittable input, so element order within a
partition is file order, and the element index is the row's position after
its file's first row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlab.sources.zstd import relative_path

COMMENT_KEYS = ("id", "link_id", "parent_id", "permalink", "subreddit")


def blank_if_falsy(v: Column) -> Column:
    """Text of a JSON value with falsy values (null, false, 0, '', {}, []) as
    ''; strings as they are, other values as JSON text."""
    typ = F.schema_of_variant(v)
    as_string = F.try_variant_get(v, "$", "string")
    as_double = F.try_variant_get(v, "$", "double")
    js = F.to_json(v)
    return (F.when(v.isNull() | (typ == "VOID"), F.lit(""))
            .when(typ == "STRING", as_string)
            .when(typ == "BOOLEAN", F.when(js == "true", F.lit("true")).otherwise(F.lit("")))
            .when(js.isin("{}", "[]"), F.lit(""))
            .when(~typ.startswith("OBJECT") & ~typ.startswith("ARRAY") & (as_double == 0), F.lit(""))
            .otherwise(js))


def read_json_arrays(spark: SparkSession, path: str, keys: Sequence[str] = COMMENT_KEYS,
                     root: str | None = None) -> DataFrame:
    """One row per array element: ``file``, ``idx`` (0-based) and each key as
    text with falsy values blank.  Repeated records are kept."""
    schema = ", ".join(f"`{k}` variant" for k in keys)
    raw = (spark.read.schema(schema).option("multiLine", "true").option("recursiveFileLookup", "true")
           .option("pathGlobFilter", "*.json").json(path))
    rows = raw.select(F.col("_metadata.file_path").alias("_path"), F.spark_partition_id().alias("_pid"),
                      F.monotonically_increasing_id().alias("_mid"), *keys)
    first = rows.groupBy("_path", "_pid").agg(F.min("_mid").alias("_first"))
    # one row per input file
    indexed = rows.join(F.broadcast(first), ["_path", "_pid"])
    file_col = relative_path(F.col("_path"), root) if root else F.col("_path")
    return indexed.select(file_col.alias("file"), (F.col("_mid") - F.col("_first")).alias("idx"),
                          *[blank_if_falsy(F.col(k)).alias(k) for k in keys])
