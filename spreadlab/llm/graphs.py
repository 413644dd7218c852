"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlab.session import work_dir


def stored(df: DataFrame, path: str) -> DataFrame:
    """df written to a new folder and read from there."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _is_star_forest(pairs: DataFrame) -> bool:
    """Whether each ``u`` has one link and no ``v`` is linked on."""
    if not pairs.groupBy("u").count().where("count > 1").isEmpty():
        return False
    return pairs.join(pairs.select(F.col("u").alias("v")), "v", "left_semi").isEmpty()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of the links, where ``component`` is
    the smallest node reachable.

    Alternates two rewrites of the link table until it is one star per
    component: each node's larger neighbours are linked to its smallest
    neighbour, then each node's smaller neighbours are.  Every step is a grouped
    minimum and a join, so a node with very many links is pre-aggregated and its
    join partition can be split.  Each step is written to the shared folder,
    which ends its lineage.

    Links with a null end are ignored.  An empty table gives an empty table.
    """
    folder = work_dir(links.sparkSession, "components")
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    pairs = stored(pairs.where("u > v").distinct(), f"{folder}/links-0")
    step = 0
    while not _is_star_forest(pairs):
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
            F.struct(F.col("u"), F.col("m").alias("v")))).alias("x")).select("x.*")
        step += 1
        pairs = stored(small.where("u > v").distinct(), f"{folder}/links-{step}")
    roots = pairs.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
