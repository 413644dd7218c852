"""Columns over lists of text spans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def span_digest(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(kind: str) -> Column:
    """How many of the column ``spans`` are of a kind."""
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
