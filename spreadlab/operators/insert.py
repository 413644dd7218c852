"""First-wins inserts into append-only tables.

A row is inserted unless one of its keys is already stored or was taken by an
earlier inserted row (arrival order ``_seq``).  With one key this is "earliest
row per key, minus stored keys".  With two keys (post id and url hash) a row can
lose to an earlier row that itself lost, so the rule is applied in rounds: rows
that come first on both keys among the remaining rows are accepted, rows that
clash with an accepted row are dropped, and the rest go to the next round.
Minima are found with partial aggregations (never a window over one key), so
a URL posted millions of times does not pile into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlab.session import shared_root


def first_per_key(rows: DataFrame, key: str, order: str = "_seq") -> DataFrame:
    """The earliest row of each key value (one aggregation, map-side combined)."""
    cols = [c for c in rows.columns if c != key]
    firsts = rows.groupBy(key).agg(F.min_by(F.struct(*cols), F.col(order)).alias("_r"))
    return firsts.select(key, "_r.*").select(*rows.columns)


def insert_one_key(rows: DataFrame, stored_keys: DataFrame, key: str, order: str = "_seq") -> DataFrame:
    """Rows to insert under a single unique key."""
    fresh = rows.join(stored_keys.select(key), key, "left_anti")
    return first_per_key(fresh, key, order)


def insert_two_keys(rows: DataFrame, stored: DataFrame, keys: Sequence[str] = ("id", "url_hash"),
                    order: str = "_seq", stored_second: DataFrame | None = None) -> DataFrame:
    """Rows to insert when a row must be new on both keys.  The rounds work on
    the narrow (order, key, key) projection; full rows are joined back once.
    ``stored_second`` holds the stored values of the second key, if not ``stored``."""
    k1, k2 = keys
    shared_root(rows.sparkSession)
    fresh = (rows.select(order, k1, k2)
             .join(stored.select(k1), k1, "left_anti")
             .join((stored if stored_second is None else stored_second).select(k2), k2, "left_anti"))
    # An exact repeat of (k1, k2) can never be inserted after its first copy.
    cand = (fresh.where(F.col(k1).isNotNull() & F.col(k2).isNotNull())
            .groupBy(k1, k2).agg(F.min(order).alias(order)).checkpoint())
    accepted: list[DataFrame] = []
    while True:  # each round accepts at least the first row left
        # The order is unique, so a row that is first on both keys is where both minima meet.
        first1 = cand.groupBy(k1).agg(F.min(order).alias(order))
        first2 = cand.groupBy(k2).agg(F.min(order).alias(order))
        won = first1.join(first2, order).select(order, k1, k2).checkpoint()
        accepted.append(won)
        cand = cand.join(won.select(k1), k1, "left_anti").join(won.select(k2), k2, "left_anti").checkpoint()
        if cand.isEmpty():
            break
    chosen = accepted[0]
    for part in accepted[1:]:
        chosen = chosen.unionByName(part)
    return rows.join(chosen.select(order), order, "left_semi")
