"""Packing token sequences of fixed length with as little padding as possible.

Best-fit decreasing: pieces are placed longest first, each into the open sequence
with the least room that still holds it.  Pieces of equal length are
interchangeable, so the places depend on nothing but how many pieces of each
length there are.  That histogram has at most ``capacity`` entries for any corpus:

1. Documents are encoded and cut, and the pieces written.
2. The histogram is packed with a segment tree over the remaining capacities, all
   pieces of a length at a time.  The result is a table of *runs*: places for
   the pieces of one length, in sequences that follow each other.
3. Every piece has a number among those of its length, which finds its run.

This packs the whole corpus as one, however many tasks share the work.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spreadlab.llm.graphs import stored
from spreadlab.llm.merge_encoding import word_encoder
from spreadlab.workers import ready_workers
from spreadlab.operators.joins import bounded_broadcast
from spreadlab.session import work_dir
from spreadlab.tables import read_table

CAPACITY = 4096
END_ID = 1
RUNS = "length int, first long, n long, per_sequence int, sequence long, offset int"


def default_vocabulary() -> str:
    """The vocabulary file in the folder named by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class OpenSequences:
    """Open sequences by the room they have left, in a segment tree that finds the
    least sufficient room in logarithmic time."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.used = [False] * (2 * self.size)
        # Ranges (first sequence, how many) by room.
        self.ranges: dict[int, list[tuple[int, int]]] = {}

    def _mark(self, room: int, used: bool) -> None:
        at = room + self.size
        self.used[at] = used
        while at > 1:
            at //= 2
            self.used[at] = self.used[2 * at] or self.used[2 * at + 1]

    def add(self, room: int, first: int, n: int) -> None:
        if room not in self.ranges:
            self.ranges[room] = []
            self._mark(room, True)
        self.ranges[room].append((first, n))

    def take(self, room: int, most: int) -> tuple[int, int]:
        """Up to ``most`` sequences that follow each other and have this room."""
        first, n = self.ranges[room].pop()
        if n > most:
            self.ranges[room].append((first + most, n - most))
        if not self.ranges[room]:
            del self.ranges[room]
            self._mark(room, False)
        return first, min(n, most)

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length``."""
        at = length + self.size
        if not self.used[at]:
            while at > 1 and (at % 2 or not self.used[at + 1]):
                at //= 2
            if at <= 1:
                return None
            at += 1
            while at < self.size:
                at = 2 * at if self.used[2 * at] else 2 * at + 1
        return at - self.size


def pack_lengths(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Runs ``(length, first, n, per_sequence, sequence, offset)`` for pieces given as
    a count per length: the pieces of a length numbered from ``first`` on, ``n`` in
    all, go to ``sequence`` and those after it, ``per_sequence`` to each, from ``offset`` on.
    """
    sequences, opened, runs = OpenSequences(capacity), 0, []
    for length in sorted(counts, reverse=True):
        placed, count = 0, counts[length]
        while placed < count:
            room = sequences.tightest(length)
            # A sequence stays the tightest until it can't hold another piece.
            each = (capacity if room is None else room) // length
            each = min(each, count - placed)
            wanted = (count - placed) // each
            if room is None:
                room, first, n = capacity, opened, wanted
                opened += n
            else:
                first, n = sequences.take(room, wanted)
            runs.append((length, placed, n * each, each, first, capacity - room))
            placed += n * each
            if room > each * length:
                sequences.add(room - each * length, first, n)
    return runs


def cut_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """``(doc_id, piece, start, length, ids, part, turn)``: documents as ids with
    ``END_ID`` at the end, cut where they are longer than ``capacity``.  ``turn``
    numbers the pieces of one length within a task, ``part``."""
    ready_workers(docs.sparkSession)
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as f:
        spec = f.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(spec)
        turns, end = np.zeros(capacity + 1, dtype=np.int64), END_ID.to_bytes(4, "little")
        for batch in batches:
            rows, piece, start, ids, turn = [], [], [], [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                flat = encoder.encode(text or "") + end
                for k, at in enumerate(range(0, len(flat), 4 * capacity)):
                    own = flat[at: at + 4 * capacity]
                    for column, value in zip((rows, piece, start, ids, turn),
                                             (row, k, at // 4, own, turns[len(own) // 4])):
                        column.append(value)
                    turns[len(own) // 4] += 1
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(turn, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids", "turn"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary, turn long")
    return pieces.withColumn("part", F.spark_partition_id())


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """``(doc_id, piece, start, length, ids, sequence_id, offset)``, one row per piece.

    Sequences are numbered from 0 and filled without gaps from offset 0.  A null or
    empty text is a piece of the end id alone.  Repeated rows are packed each time.
    An empty table gives an empty one.  Only ``doc_id`` and ``text`` are looked at.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "sequence-packing")
    pieces = stored(cut_documents(docs, vocabulary, capacity), f"{folder}/pieces")
    per_part = stored(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), f"{folder}/lengths")
    counts = per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()  # at most ``capacity`` rows
    runs = spark.createDataFrame(pack_lengths({r["length"]: r["n"] for r in counts}, capacity), RUNS)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(bounded_broadcast(before), ["part", "length"]).withColumn("number", F.col("before") + F.col("turn"))
    run = F.col("number") - F.col("first")
    placed = numbered.join(bounded_broadcast(runs), "length").where((run >= 0) & (run < F.col("n")))
    return placed.select(
        "doc_id", "piece", "start", "length", "ids",
        (F.col("sequence") + F.floor(run / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("offset") + run % F.col("per_sequence") * F.col("length")).alias("offset"))


def sequence_packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a
    checksum of its ids."""
    packed = pack_documents(read_table(spark, folder, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
