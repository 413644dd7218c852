"""spreadlab: Spark jobs for studying how news articles spread through forum threads.

The package loads monthly dumps of posts and comments into clean, deduplicated
tables, turns fetched web pages into stored articles, links articles to the
threads that shared them, and runs stemmed keyword and phrase searches that
produce tagged topic corpora, score trends and per-community misinformation
measures.  Everything is a DataFrame transformation planned by Catalyst.

Sub-packages:

* ``functions``  Column expressions: URL forms, dates, JSON, text analysis.
* ``sources``    Readers: NDJSON dumps, Zstandard archives, CSV, JSON arrays, file manifests.
* ``sinks``      Writers: CSV exports, line lists, table versions and appends.
* ``operators``  Reusable DataFrame operators: cleaning, first-wins inserts, ranking, search, HTML extraction.
* ``plans``      The jobs themselves, each taking ``(spark, folder)`` or DataFrames.
* ``streaming``  Restartable file-stream ingest.
"""

__version__ = "0.1.0"
