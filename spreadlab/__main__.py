"""Command line: run one job over an archive folder and write its result.

    python -m spreadlab list
    python -m spreadlab run topic_corpus_submissions --archive /data/archive --out /data/out/corpus_posts

The result is written as Parquet (``--format csv`` for CSV with a header).  The
session comes from ``spark-submit`` settings when run there, else local mode.
"""

from __future__ import annotations

import argparse
import sys

from spreadlab.plans import (articles, comment_topics, coordination, corpus, domain_scores, dumps, ingest, links, misinfo,
                             repair, search, sharing, threads)
from spreadlab.streaming import live_links

MODULES = (corpus, search, links, misinfo, ingest, articles, repair, threads, dumps, sharing, coordination, comment_topics,
           domain_scores, live_links)


def jobs() -> dict:
    """Every ``<name>_job(spark, folder)`` function of the plan modules, by name."""
    found = {}
    for mod in MODULES:
        for attr in dir(mod):
            if attr.endswith("_job") and callable(getattr(mod, attr)):
                found[attr[: -len("_job")]] = getattr(mod, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="spreadlab")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--archive", required=True, help="folder holding <table>.parquet datasets")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    run.add_argument("--master", default=None, help="Spark master when not run by spark-submit")
    args = parser.parse_args(argv)
    table = jobs()
    if args.cmd == "list":
        print("\n".join(sorted(table)))
        return 0
    if args.job not in table:
        print(f"unknown job {args.job!r}; see 'python -m spreadlab list'", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession
    from spreadlab.session import build_session
    from spreadlab.sinks.files import write_csv
    spark = SparkSession.getActiveSession() or build_session(args.master or "local[*]")
    result = table[args.job](spark, args.archive)
    if args.format == "csv":
        write_csv(result, args.out)
    else:
        result.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
