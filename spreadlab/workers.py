"""Getting Python workers ready for whole texts."""

from __future__ import annotations

import ctypes
from functools import cache

import pyarrow as pa
from pyspark.sql import SparkSession

from spreadlab.session import ship_package

# Rows and bytes per batch: Spark's default and what suits texts.  The bytes bound
# the memory of a batch that holds very long texts.
BATCH_LIMITS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": ("10000", "500"),
    "spark.sql.execution.arrow.maxBytesPerBatch": ("67108864b", "4m"),
}


def ready_workers(spark: SparkSession | None = None) -> None:
    """Ship the package, and send texts to the workers in batches of a few megabytes.
    A batch limit that the session sets itself stays."""
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    ship_package(spark)
    for name, (default, ours) in BATCH_LIMITS.items():
        if spark.conf.get(name, default) == default:
            spark.conf.set(name, ours)


@cache
def return_freed_memory() -> None:
    """Have this worker give large buffers back to the system as soon as they are freed.

    Workers serve one stage after another, and by default each keeps about the most it
    ever used.  To be called in a worker."""
    pa.set_memory_pool(pa.system_memory_pool())
    set_option = getattr(ctypes.CDLL(None), "mallopt", None)
    if set_option:
        set_option(-3, 4 << 20)  # M_MMAP_THRESHOLD: from this size on, buffers are mapped and unmapped
        set_option(-1, 64 << 20)  # M_TRIM_THRESHOLD: what may stay free for the many smaller ones
