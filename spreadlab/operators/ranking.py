"""Distributed ranking and top-n.

``orderBy().limit(n)`` keeps up to n rows per task and ends in a single
partition, which is fine for small n but not for the ten million rows a scrape
seed list asks for.  ``global_rank`` numbers rows 1, 2, 3 ... in a total order
with a range-partitioned sort and per-partition offsets, so no task holds more
than its share.  ``top_n`` first cuts the input down with a histogram of the
leading sort key, then ranks only the survivors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadlab.session import shared_root

# Up to this n, Spark's TakeOrderedAndProject (bounded heap per task) is used.
SMALL_N = 100_000


def _order_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def global_rank(df: DataFrame, order: Sequence[Column | str], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = position (1-based, bigint) in the total order ``order``.

    The order must be total (end with a unique key).  The sort range-partitions
    on the whole key, so heavy ties on a leading column still spread over many
    tasks; each row's rank is its partition's offset plus its place within the
    partition."""
    shared_root(df.sparkSession)
    sorted_df = (df.orderBy(*_order_cols(order))
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id()))
    # Materialised once, so partition ids and positions are read from the same
    # copy by both the offset count and the final projection.
    local = sorted_df.withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)).checkpoint(eager=True)
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    # one row per partition of the sort: bounded by the partition count
    ranked = local.join(F.broadcast(offsets), "_pid")
    return (ranked.withColumn(rank_col, (F.col("_offset") + F.col("_local") + 1).cast("long"))
            .drop("_pid", "_mid", "_local", "_offset"))


def top_n(df: DataFrame, n: int, desc_key: str, tie_key: str, rank_col: str = "rank") -> DataFrame:
    """The n rows with the largest ``desc_key`` (ties by ascending ``tie_key``,
    which must be unique), numbered 1..n in ``rank_col``."""
    order = [F.col(desc_key).desc_nulls_last(), F.col(tie_key).asc()]
    if n <= 0:
        return df.withColumn(rank_col, F.lit(None).cast("long")).limit(0)
    if n <= SMALL_N:
        top = df.orderBy(*order).limit(n)
        w = Window.orderBy(*order)
        # at most n rows reach this single-partition window
        return top.withColumn(rank_col, F.row_number().over(w).cast("long"))
    # Histogram of the leading key: one row per distinct value.
    hist = df.groupBy(desc_key).agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.orderBy(F.col(desc_key).desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    above = hist.withColumn("_above", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    keep = above.where(F.col("_above") < F.lit(n)).select(desc_key)
    survivors = df.join(keep, df[desc_key].eqNullSafe(keep[desc_key]), "left_semi")
    ranked = global_rank(survivors, order, rank_col)
    return ranked.where(F.col(rank_col) <= F.lit(n))
