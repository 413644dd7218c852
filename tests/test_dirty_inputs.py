"""Records, pages and files here are made up for the tests, broken ones on purpose."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from spreadlab.functions.text import analyse_python, tokens
from spreadlab.session import work_dir
from spreadlab.sinks.files import read_csv, write_csv


def test_csv_columns_by_name_and_paths(spark):
    out = work_dir(spark, "test_csv_names")
    write_csv(spark.createDataFrame([("u", "s", 1)], "url string, sub string, n int"), f"{out}/x/first.csv")
    got = read_csv(spark, f"{out}/x", "sub string, n int, url string", path_contains="first.csv")
    assert [tuple(r) for r in got.collect()] == [("s", 1, "u")]
    assert read_csv(spark, f"{out}/x", "sub string", path_contains="second").count() == 0
    spark.createDataFrame([("a.test,true",), ("b.test,false",)], "value string").write.text(f"{out}/plain")
    got = read_csv(spark, f"{out}/plain", "domain string, misinfo string", header=False)
    assert sorted(tuple(r) for r in got.collect()) == [("a.test", "true"), ("b.test", "false")]


def test_tokens_are_split_before_lower_casing(spark):
    row = spark.sql("select 'İstanbul Straße' as t").select(tokens("t").alias("t")).first()
    assert len(row.t) == 2 == len(analyse_python("İstanbul Straße"))
