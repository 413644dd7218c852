"""Near-duplicate embeddings: every pair with a cosine of at least ``LEAST_COSINE``.

Equal vectors are merged first.  The distinct ones are dealt into blocks of
bounded size, and each pair of blocks, a tile, is compared in one task:

1. Both blocks are scaled to unit length and quantised to 8-bit integers, with
   one scale per vector.  The length of what the rounding lost is kept.
2. One matrix product of the integers gives all cosines of the tile to within a
   bound that follows from those lengths.
3. Pairs surely below the threshold are dropped, pairs surely above it are
   links, and only the pairs in between are computed in double precision.

A tile returns the number of links per vector and one link into each group of
linked vectors, never the list of pairs, so thousands of near copies cost no
more output than single vectors.

The integer products run as single-precision matrix products: sums of products
of 8-bit integers are exact there up to 1040 dimensions, and longer vectors are
added up in parts.  The work grows with the square of the number of distinct
vectors; the memory of a task does not grow.
"""

from __future__ import annotations

import math
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlab.llm.graphs import connected_components, stored
from spreadlab.workers import ready_workers
from spreadlab.session import work_dir
from spreadlab.tables import read_table

LEAST_COSINE = 0.95
BLOCK_VECTORS = 8192
LEAST_BLOCKS = 6
# Rows of a tile that are multiplied at a time, and dimensions per exact product.
STRIP = 1024
EXACT_DIMENSIONS = 1024


def _prepared(column: pa.Array) -> pa.Array:
    """Per vector: a digest of its values and the values as doubles; null for
    vectors that cannot be compared."""
    nodes, values = [], []
    for v in column:
        x = None
        if v.is_valid and len(v.values) and not v.values.null_count:
            x = v.values.to_numpy(zero_copy_only=False).astype("<f8")
            if not np.isfinite(x).all() or not x.any():
                x = None
        data = None if x is None else (x + 0.0).tobytes()
        nodes.append(data and blake2b(data, digest_size=16).digest())
        values.append(data)
    return pa.StructArray.from_arrays([pa.array(nodes, pa.binary()), pa.array(values, pa.binary())],
                                      names=["node", "vector"])


class _Block:
    """Unit vectors of one length with their 8-bit forms."""

    def __init__(self, vectors: list[bytes], copies: np.ndarray):
        x = np.frombuffer(b"".join(vectors), "<f8").reshape(len(vectors), -1)
        x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps the squares in range
        self.unit = x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]
        scale = np.abs(self.unit).max(axis=1) / 127
        self.codes = np.rint(self.unit / scale[:, None]).astype(np.int8)
        self.scale = scale
        self.lost = np.linalg.norm(self.unit - self.codes * scale[:, None], axis=1)
        self.copies = copies


def _linked(a: _Block, b: _Block, rows: slice, least: float) -> np.ndarray:
    """Which vectors of ``a[rows]`` and ``b`` have a cosine of at least ``least``."""
    product = np.zeros((rows.stop - rows.start, len(b.codes)))
    for at in range(0, a.codes.shape[1], EXACT_DIMENSIONS):
        part = slice(at, at + EXACT_DIMENSIONS)
        product += a.codes[rows, part].astype(np.float32) @ b.codes[:, part].astype(np.float32).T
    product *= a.scale[rows, None]
    product *= b.scale
    # |x.y - qx.qy| <= |x||ey| + |ex||y| + |ex||ey| for unit x, y; the rest is rounding.
    lost = a.lost[rows, None]
    bound = lost + b.lost + lost * b.lost + 1e-9
    links = product - bound >= least
    i, j = np.nonzero((product + bound >= least) & ~links)
    for at in range(0, len(i), 100_000):
        p, q = i[at: at + 100_000], j[at: at + 100_000]
        exact = np.einsum("ij,ij->i", a.unit[rows][p], b.unit[q])
        links[p[exact >= least], q[exact >= least]] = True
    return links


def _tile_links(table: pa.Table, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links per row of the tile, copies counted, and for each row the smallest row
    that the tile links it to, directly or not."""
    block = table["block"].to_numpy()
    vectors, copies = table["vector"].to_pylist(), table["copies"].to_numpy().astype(float)
    n_links, group = np.zeros(len(block)), np.arange(len(block))
    sizes = np.array([len(v) for v in vectors])
    needed = 1 if table["alone"][0].as_py() else 2
    for size in np.unique(sizes):  # vectors of different lengths are never near
        own = np.flatnonzero(sizes == size)
        sides = [own[block[own] == k] for k in np.unique(block[own])]
        if len(sides) != needed:
            continue
        a_rows, b_rows = sides[0], sides[-1]
        a = _Block([vectors[i] for i in a_rows], copies[a_rows])
        b = a if needed == 1 else _Block([vectors[i] for i in b_rows], copies[b_rows])
        for start in range(0, len(a_rows), STRIP):
            rows = slice(start, min(start + STRIP, len(a_rows)))
            links = _linked(a, b, rows, least)
            if a is b:
                links[np.arange(len(links)), np.arange(rows.start, rows.stop)] = False
            n_links[a_rows[rows]] += links @ b.copies
            if a is not b:
                n_links[b_rows] += a.copies[rows] @ links
            for i in np.flatnonzero(links.any(axis=1)):
                own, others = group[a_rows[rows.start + i]], group[b_rows[links[i]]]
                if (others != own).any():
                    joined = np.append(np.unique(others), own)
                    group[np.isin(group, joined)] = joined.min()
    return n_links.astype(np.int64), group


def near_vector_groups(embeddings: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row per row of ``embeddings``.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest vec_id reachable by links and ``kept`` marks the row that bears it.
    Vectors that are null, empty or zero, or that hold null or non-finite values,
    are linked with nothing and kept.  Repeated rows are linked with each other.
    A vector without an id takes part and is kept only where its whole group has
    none.  Other columns are not looked at.
    """
    spark = embeddings.sparkSession
    ready_workers(spark)
    folder = work_dir(spark, "near-vectors")
    rows = embeddings.select("vec_id", F.arrow_udf(_prepared, "node binary, vector binary")("embedding").alias("p"))
    rows = stored(rows.select("vec_id", "p.*"), f"{folder}/vectors")
    copies = rows.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"))
    nodes = rows.where("node is not null").select("node", "vector").dropDuplicates(["node"])
    nodes = stored(nodes.join(copies, "node"), f"{folder}/nodes")

    blocks = max(LEAST_BLOCKS, math.ceil(nodes.count() / BLOCK_VECTORS))
    dealt = nodes.withColumn("block", F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    tiles = dealt.select("*", other).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    tiles = tiles.withColumn("alone", F.col("low") == F.col("high"))

    def compare(table: pa.Table) -> pa.Table:
        n_links, group = _tile_links(table, least_cosine)
        used = np.flatnonzero(n_links)
        node = table["node"].combine_chunks()
        return pa.table({"node": node.take(pa.array(used)), "n_links": pa.array(n_links[used]),
                         "head": node.take(pa.array(group[used]))})

    tiles = tiles.select("node", "vector", "copies", "block", "low", "high", "alone")
    found = tiles.groupBy("low", "high").applyInArrow(compare, "node binary, n_links long, head binary")
    found = stored(found, f"{folder}/links")
    groups = connected_components(found.where("node != head"), "node", "head")
    counts = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    out = rows.select("vec_id", "node")
    for known in (copies, counts, groups):
        out = out.join(known, "node", "left")
    out = out.withColumn("component", F.coalesce("component", "node"))
    lowest = out.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("lowest"))
    grouped = F.when(F.col("component").isNull(), F.col("vec_id")).otherwise(F.col("lowest"))
    n_links = F.coalesce("n_links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    return out.join(lowest, "component", "left").select(
        "vec_id", n_links.cast("long").alias("n_links"), grouped.alias("component_id"),
        F.col("vec_id").eqNullSafe(grouped).alias("kept"))


def near_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate vectors over the whole embeddings table."""
    return near_vector_groups(read_table(spark, folder, "embeddings"))
