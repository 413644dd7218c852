"""File sinks.

CSV exports keep NULL apart from empty text (NULL is written as nothing,
empty text as ``""``), double embedded quotes, keep leading and trailing spaces
and keep newlines inside quoted fields, so a reader that follows RFC 4180 gets
the values back.  Tables between stages are Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False,
              null_marker: str | None = None) -> str:
    """Write df as CSV with a header.  ``single_file`` coalesces to one part,
    for exports small by construction (a top list, a ratio table).  With
    ``null_marker`` (for example ``\\N`` for bulk loaders) NULL is written as
    that marker and newlines inside text as the two characters ``\\n``."""
    out = df.coalesce(1) if single_file else df
    options = dict(CSV_WRITE_OPTIONS)
    if null_marker is not None:
        options["nullValue"] = null_marker
        out = out.select(*[F.replace(F.col(c), F.lit("\n"), F.lit("\\n")).alias(c)
                           if t == "string" else F.col(c) for c, t in out.dtypes])
    out.write.mode(mode).options(**options).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema, path_contains: str | None = None,
             header: bool = True) -> DataFrame:
    """Read CSV written by ``write_csv`` (or any RFC 4180 CSV) with a declared
    schema; quoted multi-line fields stay whole.  Columns are matched by the names
    in the header, in any order, or by position for files without one.  All files
    of one call share a header.  With ``path_contains``, only files whose path,
    folders included, holds that text are read."""
    fields = spark.createDataFrame([], schema).schema.fields
    reader = spark.read.options(**CSV_READ_OPTIONS | {"header": str(header).lower()})
    if path_contains:
        reader = reader.option("recursiveFileLookup", "true")
    rows = reader.csv(path)
    if path_contains:
        rows = rows.where(F.contains(F.col("_metadata.file_path"), F.lit(path_contains)))
    names = [f.name for f in fields] if header else rows.columns
    return rows.select(*[F.col(f"`{name}`").try_cast(f.dataType).alias(f.name) for name, f in zip(names, fields)])


def write_lines(df: DataFrame, column: str, path: str, order: list | None = None) -> str:
    """Write one value per line (a URL list, a domain list).  With ``order``,
    the rows are globally sorted first, so part files concatenate in order."""
    out = df.select(F.col(column).cast("string"))
    if order is not None:
        out = df.orderBy(*order).select(F.col(column).cast("string"))
    out.write.mode("overwrite").text(path)
    return path


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    df.write.mode(mode).parquet(path)
    return path


def materialise(df: DataFrame, path: str) -> DataFrame:
    """Write df as Parquet in a shared folder and read it back: cuts lineage
    and lets later stages survive lost executors."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
