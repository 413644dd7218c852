"""Join helpers.

Side lists (blocked hosts, flagged domains, chosen subreddits) are broadcast
only after their size has been checked; a side over the bound is joined with an
ordinary shuffle join, and adaptive execution may still convert it at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side list may have to be broadcast.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when the side has at most ``max_rows`` rows, else df.

    The check reads at most ``max_rows + 1`` rows of the side, never the other
    side of the join."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread_small(df: DataFrame) -> DataFrame:
    """Round-robin a DataFrame that has fewer partitions than task slots, so
    heavy per-row work (JSON parsing, Python steps) does not run in one task.
    Tables of many files already have enough splits and are returned unchanged, so
    this adds no shuffle at scale.  The files are counted without running df."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) < slots:
        return df.repartition(slots)
    return df
