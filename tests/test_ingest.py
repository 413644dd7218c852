"""Cleaning and first-wins inserts of dump lines."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from spreadlab.operators.insert import insert_one_key, insert_two_keys


def _lines(spark, records, file="dumps/submissions/RS_2021-01.zst"):
    rows = [(file, i, r if isinstance(r, str) else json.dumps(r)) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


# An invented post record, made up for the test.
BASE_POST = {"id": "p1", "url": "https://www.a.com/x/", "domain": "a.com", "title": "t", "created_utc": 1600000000,
             "subreddit_id": "t5_x", "subreddit": "s", "author": "u", "score": 3}


def test_first_wins_on_two_keys(spark):
    rows = spark.createDataFrame([(1, "a", "u1"), (2, "b", "u1"), (3, "b", "u2"), (4, "c", "u3"), (5, "c", "u3")],
                                 "_seq int, id string, url_hash string")
    stored = spark.createDataFrame([("z", "u3")], "id string, url_hash string")
    got = sorted(r._seq for r in insert_two_keys(rows, stored).collect())
    assert got == [1, 3]


def _sequential_two_keys(rows):
    ids, hashes, out = set(), set(), []
    for seq, i, h in sorted(rows):
        if i not in ids and h not in hashes:
            out.append(seq)
            ids.add(i)
            hashes.add(h)
    return out


def test_first_wins_matches_sequential_model(spark):
    import random
    rnd = random.Random(7)
    data = [(s, f"i{rnd.randrange(12)}", f"u{rnd.randrange(12)}") for s in range(60)]
    rows = spark.createDataFrame(data, "_seq int, id string, url_hash string")
    empty = spark.createDataFrame([], "id string, url_hash string")
    assert sorted(r._seq for r in insert_two_keys(rows, empty).collect()) == _sequential_two_keys(data)


def test_one_key_keeps_first(spark):
    rows = spark.createDataFrame([(2, "a", "second"), (1, "a", "first"), (3, "b", "x")], "_seq int, id string, v string")
    stored = spark.createDataFrame([("b",)], "id string")
    assert [(r.id, r.v) for r in insert_one_key(rows, stored, "id").collect()] == [("a", "first")]


def _model_inserted(folder, pattern):
    import pandas as pd
    lines = pd.read_parquet(f"{folder}/dump_lines.parquet")
    return lines[lines.file.str.contains(pattern)]


def _records(lines_pd, pattern):
    for r in lines_pd[lines_pd.file.str.contains(pattern)].itertuples():
        try:
            o = json.loads(r.line)
        except ValueError:
            continue
        if isinstance(o, dict):
            yield r.file, o


def _post_form(u):
    import re
    if u is None or u == "":
        return None
    return re.sub(r"^(?:http://)?(?:https://)?(?:www\.)?", "", u).rstrip("/")


def _epoch(v):
    try:
        f = float(v)
    except (TypeError, ValueError):
        return None
    return None if f == 0 else int(f)
