"""How the tokens of two tokenizers overlap, and which pairs go together most.

Both tokenizers cut the same bytes: a space and the text.  Offsets at which both end
a token part the text into groups.  Two tokens are linked where their bytes overlap,
and a pair of ids counts the documents that hold it linked.

1. Documents are encoded by both tokenizers and the ids written.
2. First pass: each task lists its distinct linked pairs with their documents.
3. The distinct pairs of the corpus get a minimal perfect hash (:class:`PairTable`).
   Each task's counts become dense vectors indexed by it, which are summed up in a
   tree.
4. Second pass: the documents are aligned again and their links looked up.

Pairs are handled by at most ``TABLE_PAIRS`` at a time, which bounds what is sent to
every worker.  Beyond that the second pass runs once per table.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlab.llm.graphs import stored
from spreadlab.llm.merge_encoding import byte_encoder
from spreadlab.llm.pair_table import PairTable
from spreadlab.llm.piece_encoding import default_model, encoder_for
from spreadlab.workers import ready_workers
from spreadlab.session import work_dir
from spreadlab.tables import read_table

TABLE_PAIRS = 1 << 22
# Vectors summed by one task at each step of the tree, and slots in a block of a vector.
FAN_IN = 16
BLOCK = 1 << 16
# Bytes of text aligned at once.
ALIGNED_BYTES = 1 << 19
_ID_BITS = 20
_DIGITS = 8
FOUND = ["n_a", "n_b", "n_groups", "n_links", "best", "total", "groups"]


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Aligned:
    """The alignment of a run of documents, as arrays over all of their tokens.

    ``a`` and ``b`` are the ids of each side; ``a_ends`` and ``b_ends`` the offsets at which
    the tokens end when the documents follow each other.  Document i has the bytes
    ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, a: list[bytes], b: list[bytes], a_size: np.ndarray, b_size: np.ndarray):
        self.a, self.b = (np.frombuffer(b"".join(side), "<u4").astype(np.int64) for side in (a, b))
        self.a_ends, self.b_ends = np.cumsum(a_size[self.a]), np.cumsum(b_size[self.b])
        self.n_a, self.n_b = (np.array([len(ids) // 4 for ids in side], dtype=np.int64) for side in (a, b))
        self.bounds = np.concatenate(([0], self.a_ends))[np.concatenate(([0], np.cumsum(self.n_a)))]
        total = int(self.bounds[-1]) + 1
        a_end, b_end = np.zeros(total, dtype=bool), np.zeros(total, dtype=bool)
        a_end[self.a_ends] = b_end[self.b_ends] = True
        self.shared = np.flatnonzero(a_end & b_end)
        # Between two neighbouring ends lie one token of each side: one link.
        self.link_ends = np.flatnonzero(a_end | b_end)
        at_a, at_b = (np.cumsum(end, dtype=np.int64)[self.link_ends] - end[self.link_ends] for end in (a_end, b_end))
        self.links = (self.a[at_a] << _ID_BITS) | self.b[at_b]

    def per_document(self, ends: np.ndarray) -> np.ndarray:
        """Where the entries of each document start and end among sorted offsets."""
        return np.searchsorted(ends, self.bounds, side="right")

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct linked pairs and how many of the documents hold each."""
        doc = np.repeat(np.arange(len(self.n_a)), np.diff(self.per_document(self.link_ends)))
        each = np.unique((doc << (2 * _ID_BITS)) | self.links)
        return np.unique(each & ((1 << (2 * _ID_BITS)) - 1), return_counts=True)

    def groups(self) -> pa.Array:
        """Per document ``a1,a2|b1;a3|b2,b3``: the ids of both sides, group by group."""
        ends = np.concatenate((self.a_ends, self.b_ends))
        group = np.searchsorted(self.shared, ends)
        side = np.repeat([0, 1], [len(self.a), len(self.b)])
        order = np.argsort(group * 2 + side, kind="stable")
        ids, key, ends = np.concatenate((self.a, self.b))[order], (group * 2 + side)[order], ends[order]
        last = np.concatenate((key[1:] != key[:-1], [True]))[: len(key)]
        after = np.where(last, np.where(key % 2, ord(";"), ord("|")), ord(",")).astype(np.uint8)
        digits, widths = _decimals(1 << (int(ids.max(initial=0))).bit_length())
        text = digits[ids]
        text[np.arange(len(ids)), widths[ids]] = after
        used = widths[ids] + 1
        # The last separator of a document is left out.
        final = np.cumsum(self.n_a + self.n_b) - 1
        used[final[self.n_a > 0]] -= 1
        flat = text[np.arange(_DIGITS) < used[:, None]]
        stops = np.concatenate(([0], np.cumsum(used)))[np.concatenate(([0], final + 1))]
        return pa.Array.from_buffers(pa.large_string(), len(self.n_a),
                                     [None, pa.py_buffer(stops.astype(np.int64)), pa.py_buffer(flat)])


@lru_cache
def _decimals(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal digits of 0 to n - 1, left-aligned, and how many each has."""
    text = np.char.encode(np.arange(n).astype("U"), "ascii").astype(f"S{_DIGITS}")
    return text.view(np.uint8).reshape(n, _DIGITS), np.char.str_len(text)


def _runs(a: pa.Array, b: pa.Array, a_size: np.ndarray, b_size: np.ndarray) -> Iterator[Aligned]:
    """Alignments of documents in order, about ALIGNED_BYTES of ids at a time."""
    a, b = a.to_pylist(), b.to_pylist()
    first, size = 0, 0
    for i in range(len(a)):
        size += len(a[i])
        if size > ALIGNED_BYTES or i + 1 == len(a):
            yield Aligned(a[first: i + 1], b[first: i + 1], a_size, b_size)
            first, size = i + 1, 0


class Tokenizers:
    """Both tokenizers, with the length in bytes of each of their tokens."""

    def __init__(self, vocabulary: str, model: bytes):
        self.vocabulary, self.model = vocabulary, model
        self.a_size = np.array(list(map(len, byte_encoder(vocabulary).token_bytes)), dtype=np.int64)
        self.b_size = encoder_for(model).source_bytes
        if max(len(self.a_size), len(self.b_size)) > 1 << _ID_BITS:
            raise ValueError(f"vocabularies of more than {1 << _ID_BITS} tokens are not supported")

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of both sides; none where the tokens of a side don't give back the text."""
        a, b = byte_encoder(self.vocabulary), encoder_for(self.model)
        out_a, out_b, texts = [], [], texts.to_pylist()
        for at in range(0, len(texts), 64):
            some = [t or "" for t in texts[at: at + 64]]
            for text, (ids_b, _) in zip(some, b.encode(some)):
                ids_a = a.encode(f" {text}") if text else b""
                sizes = [int(size[np.frombuffer(ids, "<u4")].sum())
                         for ids, size in ((ids_a, self.a_size), (ids_b, self.b_size))]
                # Both are lossless but for the mark that stands for a space, which is longer.
                whole = text and sizes == [len(text.encode()) + 1] * 2
                out_a.append(ids_a if whole else b"")
                out_b.append(ids_b if whole else b"")
        return pa.StructArray.from_arrays([pa.array(out_a, pa.binary()), pa.array(out_b, pa.binary())], names=["a", "b"])


def _summed(vectors: DataFrame, folder: str) -> DataFrame:
    """One vector per block from ``(block, part, counts)``, summed up in a tree."""
    def add(group: pa.Table) -> pa.Table:
        total = np.zeros(BLOCK, dtype="<i8")
        for v in group["counts"]:
            total += np.frombuffer(v.as_buffer(), "<i8")
        return pa.table({"block": group["block"][:1], "part": group["part"][:1], "counts": [total.tobytes()]},
                        schema=pa.schema([("block", pa.int32()), ("part", pa.int32()), ("counts", pa.binary())]))

    step = 0
    while not vectors.where("part > 0").isEmpty():
        step += 1
        up = vectors.withColumn("part", F.floor(F.col("part") / FAN_IN).cast("int")).groupBy("block", "part")
        vectors = stored(up.applyInArrow(add, "block int, part int, counts binary"), f"{folder}-{step}")
    return vectors


def _merged(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in found]), len(keys)).astype(np.int64)


def _pair_counts(encoded: DataFrame, sizes: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``(pair, n)``: the distinct linked pairs of each task with their documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for run in _runs(batch["a"], batch["b"], *sizes):
                found.append(run.pairs())
                size += len(found[-1][0])
                if size > TABLE_PAIRS:
                    found = [_merged(found)]
                    size = len(found[0][0])
                    if size > TABLE_PAIRS // 2:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, found.pop())), names=["pair", "n"])
                        size = 0
        if found:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, _merged(found))), names=["pair", "n"])

    return encoded.select("a", "b").mapInArrow(count, "pair long, n long")


def _counted(partial: DataFrame, folder: str) -> tuple[PairTable, np.ndarray]:
    """The distinct pairs behind a perfect hash, and the documents of each by slot."""
    keys = partial.select("pair").distinct().toArrow()["pair"].to_numpy()  # about TABLE_PAIRS
    table = PairTable(np.sort(keys.astype(np.uint64)))
    shared = partial.sparkSession.sparkContext.broadcast(table)

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        total = np.zeros(-(-len(table.keys) // BLOCK) * BLOCK, dtype="<i8")
        for batch in batches:
            np.add.at(total, table.slots(batch["pair"].to_numpy().astype(np.uint64)), batch["n"].to_numpy())
        for block, own in enumerate(total.reshape(-1, BLOCK)):
            if own.any():
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([own.tobytes()], pa.binary())],
                                                 names=["block", "counts"])

    vectors = partial.mapInArrow(dense, "block int, counts binary").withColumn("part", F.spark_partition_id())
    counts = np.zeros(len(table.keys), dtype=np.int64)
    for row in _summed(stored(vectors, f"{folder}-0"), folder).collect():  # as many counts as pairs
        at = row["block"] * BLOCK
        counts[at: at + BLOCK] = np.frombuffer(row["counts"], "<i8")[: len(counts) - at]
    shared.unpersist()
    return table, counts


def _looked_up(encoded: DataFrame, table: PairTable, counts: np.ndarray, sizes: tuple[np.ndarray, np.ndarray]) -> F.Column:
    """The alignment of each document, with sums over its links found in the table."""
    first = (table.keys >> np.uint64(_ID_BITS)).astype(np.int64)
    highest = np.zeros(int(first.max(initial=0)) + 1, dtype=np.int64)
    np.maximum.at(highest, first, counts)
    # One more entry, which slot -1 finds, for pairs of other tables.
    best = np.append(counts == highest[first], False)
    shared = encoded.sparkSession.sparkContext.broadcast((table, best, np.append(counts, 0)))

    def look_up(a: pa.Array, b: pa.Array) -> pa.Array:
        table, *by_slot = shared.value
        parts = []
        for run in _runs(a, b, *sizes):
            slots, at = table.slots(run.links.astype(np.uint64)), run.per_document(run.link_ends)
            sums = [np.concatenate(([0], np.cumsum(values[slots], dtype=np.int64)))[at] for values in by_slot]
            columns = [run.n_a, run.n_b, np.diff(run.per_document(run.shared)), np.diff(at), *map(np.diff, sums)]
            parts.append(pa.StructArray.from_arrays([*map(pa.array, columns), run.groups().cast(pa.string())], names=FOUND))
        return pa.concat_arrays(parts)

    return F.arrow_udf(look_up, ", ".join(f"{name} {'string' if name == 'groups' else 'long'}" for name in FOUND))("a", "b")


def align_documents(docs: DataFrame, vocabulary: str | None = None, model_path: str | None = None,
                    table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)``, one row per row of ``docs``.

    ``groups`` lists the ids of both sides, as ``a1,a2|b1;a3|b2,b3``.  ``n_best`` counts the links
    whose pair is among the most frequent of its first id, and ``count_sum`` adds up
    the documents of every link's pair.  Texts that are null, empty or not given back
    by one of the tokenizers have no tokens.  Repeated rows count each time.  An
    empty table gives an empty one.  Only ``doc_id`` and ``text`` are looked at.
    """
    spark = docs.sparkSession
    ready_workers(spark)
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as f, open(model_path or default_model(), "rb") as g:
        both = Tokenizers(f.read(), g.read())
    sizes = both.a_size, both.b_size
    folder = work_dir(spark, "token-alignment")
    encoded = docs.select("doc_id", F.arrow_udf(both.encode, "a binary, b binary")("text").alias("e"))
    encoded = stored(encoded.select("doc_id", "e.*"), f"{folder}/ids")
    partial = stored(_pair_counts(encoded, sizes), f"{folder}/pairs")

    # All pairs of a first id are in one table.
    tables = partial.select("pair").distinct().count() // table_pairs + 1
    table_of = F.pmod(F.hash(F.shiftright("pair", _ID_BITS)), F.lit(tables))
    found = encoded.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for i in range(tables):
        if i:
            found = stored(found, f"{folder}/found-{i}")
        table, counts = _counted(partial.where(table_of == i), f"{folder}/counts-{i}")
        found = found.withColumn("f", _looked_up(encoded, table, counts, sizes)).select(
            "doc_id", "a", "b", "f.n_a", "f.n_b", "f.n_groups", "f.n_links", (F.col("n_best") + F.col("f.best")).alias("n_best"),
            (F.col("count_sum") + F.col("f.total")).alias("count_sum"), "f.groups")
    return found.drop("a", "b")


def token_alignment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment counts of every document, with a digest of its groups."""
    found = align_documents(read_table(spark, folder, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
