"""Resharding laws and the misinformation ratio examples."""

from __future__ import annotations

import os

from spreadlab.plans import dumps, misinfo
from spreadlab.session import work_dir
from spreadlab.sinks.store import batch_name


def _greedy(lines, max_bytes):
    out, shard, fill, cur = [], 0, 0, None
    for f, n, line in sorted(lines):
        if not line.strip():
            continue
        size = len(line.encode()) + 1
        if f != cur:
            cur, shard, fill = f, 0, size
        elif fill + size > max_bytes:
            shard, fill = shard + 1, size
        else:
            fill += size
        out.append((f, n, shard))
    return sorted(out)


def test_reshard_matches_greedy_model(spark, small):
    lines = spark.read.parquet(f"{small}/dump_lines.parquet")
    data = [(r.file, r.line_no, r.line) for r in lines.collect()]
    got = sorted((r.file, r.line_no, r.shard) for r in dumps.reshard(lines, 4000).collect())
    assert got == _greedy(data, 4000)


def test_reshard_oversized_line_alone(spark):
    df = spark.createDataFrame([("f", 0, "aaaa"), ("f", 1, "b" * 50), ("f", 2, "cc"), ("f", 3, "   ")],
                               "file string, line_no bigint, line string")
    assert [r.shard for r in dumps.reshard(df, 10).orderBy("line_no").collect()] == [0, 1, 2]


def test_one_file_per_shard(spark):
    lines = spark.createDataFrame([("d/RS_1.zst", i, "x" * i) for i in range(1, 7)] + [("d_RS_2.zst", 5, "é")],
                                  "file string, line_no bigint, line string").repartition(4)
    folder = dumps.write_shards(dumps.reshard(lines, 9), work_dir(spark, "test_shards"))
    read = {name: open(os.path.join(folder, name), encoding="utf-8").read().splitlines()
            for name in os.listdir(folder) if not name.startswith(".")}
    one, two = batch_name("d/RS_1.zst"), batch_name("d_RS_2.zst")
    assert read == {f"{one}.0.ndjson": ["x", "xx", "xxx"], f"{one}.1.ndjson": ["xxxx"], f"{one}.2.ndjson": ["xxxxx"],
                    f"{one}.3.ndjson": ["xxxxxx"], f"{two}.0.ndjson": ["é"]}


def test_ratio_examples(spark):
    links = spark.createDataFrame([
        ("1", "u", "s1", 30, "bad.example", True), ("2", "u", "s1", 70, "ok.example", False),
        ("3", "u", "s2", 5, "ok.example", False), ("4", "u", "s3", 0, "bad.example", True),
    ], "id string, url string, subreddit string, score int, domain string, flagged boolean")
    r = {x.subreddit: (x.misinfo_score, x.total_score, x.misinfo_ratio) for x in misinfo.misinfo_ratio(links).collect()}
    assert r == {"s1": (30, 100, 0.3), "s2": (0, 5, 0.0), "s3": (0, 0, None)}
    assert misinfo.candidate_domains(links, misinfo.misinfo_ratio(links)).count() == 0


def test_flagged_list_repeats_do_not_repeat_rows(spark):
    subs = spark.createDataFrame([("1", "https://www.bad.example/x", "s", 3, False), ("2", "nohost", "s", 1, False),
                                  ("3", "self.s", "s", 1, True)],
                                 "id string, url string, subreddit string, score int, is_self boolean")
    flagged = spark.createDataFrame([("bad.example",), ("bad.example",), ("www.bad.example",)], "domain string")
    got = {r.id: (r.domain, r.flagged) for r in misinfo.flag_listed_domains(subs, flagged).collect()}
    assert got == {"1": ("bad.example", True), "2": (None, False)}
