"""Round trips through files written in a fresh folder."""

from __future__ import annotations

from spreadlab.schemas import create_core_tables
from spreadlab.session import work_dir
from spreadlab.sinks.files import read_csv, write_csv
from spreadlab.sinks.store import batch_name, batch_name_of


def test_csv_round_trip_keeps_text_and_nulls(spark):
    out = work_dir(spark, "test_csv")
    rows = [("a", 'say "hi", then\nleave', "  padded  "), ("b", None, "x")]
    df = spark.createDataFrame(rows, "k string, t string, p string")
    write_csv(df, f"{out}/t.csv")
    back = sorted(tuple(r) for r in read_csv(spark, f"{out}/t.csv", "k string, t string, p string").collect())
    assert back == sorted(rows)


def test_csv_null_marker(spark):
    out = work_dir(spark, "test_csv_marker")
    df = spark.createDataFrame([("a\nb", None)], "t string, u string")
    write_csv(df, f"{out}/m.csv", null_marker="\\N")
    text = "".join(r.value + "\n" for r in spark.read.text(f"{out}/m.csv").collect())
    assert "a\\nb" in text and "\\N" in text


def test_core_tables_created_once(spark):
    out = work_dir(spark, "test_core")
    assert sorted(create_core_tables(spark, out)) == ["articles", "comments", "submissions"]
    assert create_core_tables(spark, out) == []
    assert "text_ts" in spark.read.parquet(f"{out}/articles.parquet").columns


def test_batch_names_keep_files_apart(spark):
    names = ["a/RS_1.zst", "a_RS_1.zst", "é b/RC_2.zst", ""]
    rows = spark.createDataFrame([(n,) for n in names], "file string").select("file", batch_name_of("file").alias("batch"))
    assert {r.file: r.batch for r in rows.collect()} == {n: batch_name(n) for n in names}
    assert len(set(map(batch_name, names))) == len(names)
