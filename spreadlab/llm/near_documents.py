"""Near-duplicate documents by MinHash signatures.

A document is the set of its distinct shingles: runs of ``shingle_words`` words,
A-Z in lower case.  A shorter text is one shingle.  Two documents are linked when their sets have a Jaccard
similarity of at least ``similarity``; linked documents form groups.

How the links are found:

1. Equal sets are merged first, so exact copies cost one row each.
2. Each distinct set gets a signature of ``COORDINATES`` minimum hashes.  Two
   sets agree on each coordinate with a probability equal to their similarity.
   A pair is a candidate when at least ``MATCHES`` coordinates agree.
3. Sets are posted under ``BANDS`` groups of coordinates.  A posting list holds
   the sets that agree on a whole group, so unlike texts rarely meet in one.
4. The members of a list are compared with its head, the member that most others
   resemble, and with the head of the family around it.  That finds most groups.
5. Two members of different groups can only be linked if both differ from a common
   reference in the same shingles.  They meet where they share a rare one of those
   differences, so no list is expanded into all its pairs and no link is left out.
6. Candidates are confirmed on the full shingle sets.  A set meets each of its
   references once.  What it has differently is all that later comparisons need, so
   whole sets are not sent to every pair.

A pair at exactly 0.8 is missed by the signature with a probability below
0.0003, at 0.85 below 0.000002.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spreadlab.llm.graphs import connected_components, stored
from spreadlab.llm.wordarrays import Words, mix, text_chunks
from spreadlab.workers import ready_workers, return_freed_memory
from spreadlab.session import work_dir
from spreadlab.tables import read_table

SHINGLE_WORDS = 5
COORDINATES = 64
MATCHES = 38
BANDS = 24
BAND_COORDINATES = 4
# The columns of a parity bitmap, 64 bits each.
BITMAP = [f"bits{i}" for i in range(8)]

_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, (2, COORDINATES), dtype=np.uint64) | np.uint64(1)

# Each coordinate is in one band or two, with other companions in the second.
_BANDS = np.concatenate([np.random.default_rng(k).permutation(COORDINATES) for k in (1, 2)])[
    : BANDS * BAND_COORDINATES].reshape(BANDS, BAND_COORDINATES)


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per chunk of texts: the sorted distinct shingle hashes of all its texts
    one after another, and the size of each text's set."""
    for chunk in text_chunks(texts):
        words = Words(chunk, lower=True)
        shingles = words.windows(shingle_words)
        sets, first = [], words.first
        for i in range(len(chunk)):
            a, b = first[i], first[i + 1]
            if b - a >= shingle_words:
                own = np.sort(shingles[a: b - shingle_words + 1])
            else:
                own = words.windows(b - a, a, b) if b > a else words.hash[a:b]
            if len(own) > 1:
                own = own[np.concatenate(([True], own[1:] != own[:-1]))]
            sets.append(own)
        sizes = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
        yield np.concatenate(sets), sizes


def _node(own: np.ndarray) -> bytes | None:
    return blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None


def _signatures(texts: pa.Array, shingle_words: int) -> pa.Array:
    counts, nodes, signatures = [], [], []
    for flat, sizes in shingle_sets(texts, shingle_words):
        full = np.flatnonzero(sizes)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        table = np.empty((len(full), COORDINATES), dtype="<u4")
        for k in range(COORDINATES if len(full) else 0):
            values = ((flat ^ _SEEDS[0, k]) * _SEEDS[1, k]) >> np.uint64(32)
            table[:, k] = np.minimum.reduceat(values.astype(np.uint32), starts[full])
        own = dict(zip(full.tolist(), table))
        counts.extend(sizes.tolist())
        nodes.extend(_node(flat[a:b]) for a, b in zip(starts, ends))
        signatures.extend(own[i].tobytes() if i in own else None for i in range(len(sizes)))
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(nodes, pa.binary()), pa.array(signatures, pa.binary())],
        names=["n_shingles", "node", "signature"])


def _full_sets(texts: pa.Array, shingle_words: int) -> pa.Array:
    nodes, sets = [], []
    for flat, sizes in shingle_sets(texts, shingle_words):
        for own in np.split(flat, np.cumsum(sizes)[:-1]):
            nodes.append(_node(own))
            sets.append(own.tobytes())
    return pa.StructArray.from_arrays([pa.array(nodes, pa.binary()), pa.array(sets, pa.binary())],
                                      names=["node", "shingles"])


def _band_values(signatures: pa.Array) -> pa.Array:
    """One integer per band of each signature."""
    return_freed_memory()
    table = np.frombuffer(b"".join(signatures.to_pylist()), dtype="<u4").reshape(-1, COORDINATES).astype(np.uint64)
    values = np.tile(np.arange(BANDS, dtype=np.uint64), (len(table), 1))
    for k in range(BAND_COORDINATES):
        values = mix(values * np.uint64(3) + table[:, _BANDS[:, k]])
    return pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1, dtype=np.int32) * BANDS),
                                    pa.array(values.ravel().view(np.int64)))


def _agreements(a: pa.Array, b: pa.Array) -> pa.Array:
    return_freed_memory()
    same = np.frombuffer(b"".join(a.to_pylist()), np.uint8) == np.frombuffer(b"".join(b.to_pylist()), np.uint8)
    return pa.array(same.reshape(-1, COORDINATES).sum(axis=1, dtype=np.int32))


def _differences(sets: pa.Array, references: pa.Array) -> pa.Array:
    """The shingles that only one of a set and its reference has, how many of them the
    reference lacks, and their parity bitmap: bit i tells whether an odd number of
    them fall on i."""
    return_freed_memory()
    differences, added, bitmaps = [], [], []
    for x, y in zip(sets, references):
        own, other = np.frombuffer(x.as_buffer(), "<u8"), np.frombuffer(y.as_buffer(), "<u8")
        apart = np.setxor1d(own, other, assume_unique=True)
        differences.append(apart.view(np.int64))
        added.append((len(apart) + len(own) - len(other)) // 2)
        odd = np.bincount((mix(apart) % np.uint64(64 * len(BITMAP))).astype(np.int64), minlength=64 * len(BITMAP)) & 1
        bitmaps.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
    longs = np.array(bitmaps, dtype=np.int64).reshape(-1, len(BITMAP))
    return pa.StructArray.from_arrays(
        [pa.array(differences, pa.list_(pa.int64())), pa.array(added, pa.int64()), *(pa.array(c) for c in longs.T.copy())],
        names=["shingles", "n_added", *BITMAP])


def _low_bytes(signatures: pa.Array) -> pa.Array:
    """One byte per coordinate: agreeing values agree here too."""
    return pa.array([s[::4] for s in signatures.to_pylist()], pa.binary())


class _Corpus:
    """The distinct shingle sets of one document table."""

    def __init__(self, docs: DataFrame, percent: int, shingle_words: int):
        def signatures(texts: pa.Array) -> pa.Array:
            return _signatures(texts, shingle_words)

        def full_sets(texts: pa.Array) -> pa.Array:
            return _full_sets(texts, shingle_words)

        spark = docs.sparkSession
        ready_workers(spark)
        self.percent = percent
        self.full_sets = F.arrow_udf(full_sets, "node binary, shingles binary")
        self.folder = work_dir(spark, "near-documents")
        self.docs = docs.select("doc_id", "text")
        sign = F.arrow_udf(signatures, "n_shingles long, node binary, signature binary")
        made = self.docs.select("doc_id", sign("text").alias("s")).select("doc_id", "s.*")
        self.members = stored(made, f"{self.folder}/signatures")
        nodes = self.members.where("node is not null").dropDuplicates(["node"])
        nodes = nodes.withColumns({"id": F.monotonically_increasing_id(),
                                   "sketch": F.arrow_udf(_low_bytes, "binary")("signature")})
        self.nodes = stored(nodes, f"{self.folder}/nodes")

    def similar_sizes(self, a: str, b: str):
        return F.least(a, b) * 100 >= F.greatest(a, b) * self.percent

    def full_sets_of(self, ids: DataFrame) -> DataFrame:
        """``ids`` with the shingles of these distinct sets; other columns stay."""
        wanted = stored(self.nodes.select("id", "node", "doc_id").join(ids, "id"), f"{self.folder}/wanted")
        doc_ids = wanted.select(F.col("doc_id").alias("wanted")).distinct()
        texts = self.docs.join(doc_ids, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
        sets = texts.select(self.full_sets("text").alias("s")).select("s.*")
        sets = sets.where("node is not null").dropDuplicates(["node"]).join(wanted.drop("doc_id"), "node")
        return stored(sets.drop("node"), f"{self.folder}/sets")

    def with_agreements(self, pairs: DataFrame, a: str, b: str) -> DataFrame:
        """The pairs with the number of coordinates on which their signatures agree."""
        sketch = self.nodes.select("id", "sketch")
        ends = [sketch.select(F.col("id").alias(x), F.col("sketch").alias(f"s{x}")) for x in (a, b)]
        agreements = F.arrow_udf(_agreements, "int")(f"s{a}", f"s{b}")
        return pairs.join(ends[0], a).join(ends[1], b).select(*pairs.columns, agreements.alias("agreements"))

    def confirmed(self, pairs: DataFrame, name: str) -> DataFrame:
        """The pairs ``(a, b)`` whose sets are similar enough.  ``total`` is the sum of
        both sizes, ``apart`` the number of shingles that only one of them has."""
        found = pairs.where((F.col("total") - F.col("apart")) * 100 >= (F.col("total") + F.col("apart")) * self.percent)
        return stored(found.select("a", "b"), f"{self.folder}/{name}-links")

    def lists(self) -> DataFrame:
        """``(value, id, head, root)`` for the posting lists with several members.

        ``head`` is the member whose own lists are the longest, so the one most like
        the others.  ``root`` is the best head that any member has in any of its lists."""
        postings = self.nodes.select("id", F.explode(F.arrow_udf(_band_values, "array<long>")("signature")).alias("value"))
        lengths = postings.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
        shared = stored(postings.join(lengths, "value"), f"{self.folder}/postings")
        weights = shared.groupBy("id").agg(F.sum("n").alias("weight"))
        heads = shared.join(weights, "id").groupBy("value").agg(F.max(F.struct("weight", "id")).alias("head"))
        headed = stored(shared.select("value", "id").join(heads, "value"), f"{self.folder}/heads")
        best = headed.groupBy("id").agg(F.max("head").alias("best"))
        roots = headed.join(best, "id").groupBy("value").agg(F.max("best").alias("root"))
        return stored(headed.join(roots, "value").select("value", "id", F.col("head.id").alias("head"),
                                                         F.col("root.id").alias("root")), f"{self.folder}/lists")

    def differences(self, compared: DataFrame) -> DataFrame:
        """``compared``, pairs ``(reference, id, member)``, with the sizes of both sets and
        the shingles that only one of them has."""
        to = F.struct("reference", "member")
        ends = compared.select("id", to.alias("to"), F.lit(False).alias("is_reference")).union(
            compared.select("reference").distinct().select("reference", F.lit(None), F.lit(True)))
        sets = self.full_sets_of(ends.groupBy("id").agg(F.collect_list("to").alias("to"),
                                                        F.max("is_reference").alias("is_reference")))
        references = sets.where("is_reference").select(F.col("id").alias("reference"), F.col("shingles").alias("sreference"))
        differ = sets.select("id", F.col("shingles").alias("sid"), F.explode("to").alias("to")).select("id", "sid", "to.*")
        differ = differ.join(references, "reference").select(
            "reference", "id", "member", (F.length("sid") / 8).cast("long").alias("size"),
            (F.length("sreference") / 8).cast("long").alias("reference_size"),
            F.arrow_udf(_differences, "shingles array<long>, n_added long, " + ", ".join(f"{c} long" for c in BITMAP))(
                "sid", "sreference").alias("d"))
        differ = differ.select("reference", "id", "member", "size", "reference_size", "d.*")
        return stored(differ.withColumn("n", F.size("shingles").cast("long")), f"{self.folder}/differences")

    def apart(self, differ: DataFrame) -> DataFrame:
        """Pairs ``(a, b, total, apart)`` of different components that may be linked, among
        the members of each reference, given with their differences and ``component``.

        Let x and y differ from their reference in the shingles D(x) and D(y).  Then x and
        y differ in what only one of D(x) and D(y) has, so links share many differences.
        Of two members in different components one, x, is not linked with the reference.
        From that follow two lower bounds for the number they share, one from x alone and
        one from y alone.  So both have a shared difference among their rarest ones,
        counted from the front until fewer than the bound are left."""
        p = self.percent
        # Twice (100 + p) times the least number shared, from x; below zero if x is linked with the reference.
        differ = differ.withColumn("excess", F.col("n") * (100 + p) - (F.col("size") + F.col("reference_size")) * (100 - p))
        differ = differ.withColumns({
            "from_x": F.when(F.col("excess") > 0, F.col("n") - F.floor(F.col("excess") / (2 * (100 + p)))).otherwise(0),
            "from_y": F.col("n") - F.floor((F.col("n_added") * p + (F.col("n") - F.col("n_added")) * 100) / (100 + p))})
        differ = stored(differ, f"{self.folder}/split")

        tokens = differ.select("reference", "id", "n", "from_x", "from_y", F.explode("shingles").alias("shingle"))
        counts = tokens.groupBy("reference", "shingle").agg(F.count("*").alias("holders")).where("holders > 1")
        own = Window.partitionBy("reference", "id")
        tokens = tokens.join(counts, ["reference", "shingle"]).withColumn(
            "rank", F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("holders", "shingle")))
        tokens = tokens.where(F.col("rank") <= F.greatest("from_x", "from_y")).select(
            "reference", "shingle", "id", (F.col("rank") <= F.col("from_x")).alias("as_x"),
            (F.col("rank") <= F.col("from_y")).alias("as_y"))
        about = differ.select("reference", "id", "component", "size", *BITMAP)
        tokens = stored(tokens.join(about, ["reference", "id"]), f"{self.folder}/rare-differences")
        x, y = (tokens.where(f"as_{e}").select("reference", "shingle", *(F.col(c).alias(f"{e}_{c}") for c in (
            "id", "component", "size", *BITMAP))) for e in "xy")
        # No more bits can differ than shingles do.
        bits = sum((F.bit_count(F.col(f"x_{c}").bitwiseXOR(F.col(f"y_{c}"))) for c in BITMAP), F.lit(0))
        near = bits * (100 + p) <= (F.col("x_size") + F.col("y_size")) * (100 - p)
        pairs = x.join(y, ["reference", "shingle"]).where(
            (F.col("x_component") != F.col("y_component")) & self.similar_sizes("x_size", "y_size") & near)
        # Any reference that both have in common tells how far they are apart.
        pairs = pairs.groupBy(F.least("x_id", "y_id").alias("a"), F.greatest("x_id", "y_id").alias("b")).agg(
            F.min("reference").alias("reference"))
        for end in "ab":
            pairs = pairs.join(differ.select("reference", F.col("id").alias(end), F.col("size").alias(f"size_{end}"),
                                             F.col("shingles").alias(f"d{end}")), ["reference", end])
        return pairs.select("a", "b", (F.col("size_a") + F.col("size_b")).alias("total"), (
            F.size("da") + F.size("db") - 2 * F.size(F.array_intersect("da", "db"))).alias("apart"))

    def groups(self) -> DataFrame:
        """``(node, component)`` for every set linked with another; both are ids of
        the distinct sets."""
        lists = self.lists()
        spokes = lists.select("id", F.explode(F.array("head", "root")).alias("reference")).where("id != reference").distinct()
        likely = self.with_agreements(spokes, "id", "reference").where(F.col("agreements") >= MATCHES)

        # The root is the reference of a list unless its head is quite another text.
        near = self.with_agreements(lists.select("head", "root").distinct(), "head", "root")
        reference = F.when(F.col("agreements") * 2 >= COORDINATES, F.col("root")).otherwise(F.col("head"))
        members = lists.join(near, ["head", "root"]).select(reference.alias("reference"), "id").where(
            "id != reference").distinct()
        members = stored(members, f"{self.folder}/members")
        # A single member has no other to be compared with.
        several = members.groupBy("reference").count().where("count > 1")
        members = members.join(several, "reference", "left_semi").select("reference", "id", F.lit(True).alias("member"))
        compared = members.union(likely.select("reference", "id", F.lit(False)))
        compared = stored(compared.groupBy("reference", "id").agg(F.max("member").alias("member")), f"{self.folder}/compared")

        differ = self.differences(compared)
        spokes = differ.select(F.col("id").alias("a"), F.col("reference").alias("b"),
                               (F.col("size") + F.col("reference_size")).alias("total"), F.col("n").alias("apart"))
        stars = stored(connected_components(self.confirmed(spokes, "first")), f"{self.folder}/stars")

        members = compared.where("member").join(stars.withColumnRenamed("node", "id"), "id", "left").select(
            "reference", "id", F.coalesce("component", "id").alias("component"))
        members = stored(members, f"{self.folder}/components")
        split = members.groupBy("reference").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        members = members.join(split.where("low != high").select("reference"), "reference")
        links = self.confirmed(self.apart(differ.join(members, ["reference", "id"])), "second")
        return connected_components(links.union(stars.where("node != component")))


def _grouped(docs: DataFrame, percent: int, shingle_words: int) -> tuple[_Corpus, DataFrame]:
    """``(doc_id, n_shingles, node, component)``, one row per document; both last are
    null for documents without shingles."""
    corpus = _Corpus(docs, percent, shingle_words)
    groups = corpus.groups().withColumnRenamed("node", "id").join(corpus.nodes.select("id", "node"), "id", "right")
    groups = groups.select("node", F.coalesce("component", "id").alias("component"))
    return corpus, corpus.members.select("doc_id", "n_shingles", "node").join(groups, "node", "left")


def near_document_groups(docs: DataFrame, percent: int = 80, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``, one row per row of ``docs``.

    ``component_id`` is the smallest doc_id of the group and ``kept`` marks the
    row or rows that bear it.  ``percent`` is the least similarity in percent,
    ``shingle_words`` the length of a shingle.
    Texts that are null or without words have no shingles and are linked with
    nothing, so they are kept.  Repeated rows are exact copies of each other.  A
    document without an id takes part and is kept only where its whole group has
    none.  Other columns of ``docs`` are not looked at.
    """
    _, members = _grouped(docs, percent, shingle_words)
    lowest = members.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("lowest"))
    out = members.join(lowest, "component", "left")
    grouped = F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("lowest"))
    return out.select("doc_id", "n_shingles", grouped.alias("component_id"),
                      F.col("doc_id").eqNullSafe(grouped).alias("kept"))


def without_near_copies(docs: DataFrame, percent: int = 80, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, all columns kept.

    The row with the smallest doc_id stays, one without an id only where its whole
    group has none.  Rows whose text is null or has no words all stay.  Different texts
    may share an id or have none: each is judged by its own text.
    """
    corpus, members = _grouped(docs, percent, shingle_words)
    folder = work_dir(docs.sparkSession, "near-documents")
    members = stored(members.select("doc_id", "node", "component"), f"{folder}/members")
    # Null ids are last in this order.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "node")).alias("first")
    kept = members.where("node is not null").groupBy("component").agg(first).select("first.doc_id", "first.node")
    kept = stored(kept.union(members.where("node is null").select("doc_id", "node").distinct()), f"{folder}/kept")

    # Rows that their id doesn't tell apart, which are few if any, are found by their text.
    shared = members.groupBy("doc_id").count().where("count > 1 or doc_id is null").select(F.col("doc_id").alias("shared_id"))
    shared = stored(shared, f"{folder}/shared")
    # The others are found by the ids that go.  These are mostly the shorter list, short enough
    # to be sent to the texts where they are.
    gone = members.select("doc_id").join(kept.select("doc_id"), "doc_id", "left_anti").union(shared)
    gone = stored(gone.where("doc_id is not null").distinct().withColumnRenamed("doc_id", "gone_id"), f"{folder}/gone")
    rows = docs.where(docs["doc_id"].isNotNull()).join(gone, docs["doc_id"] == F.col("gone_id"), "left_anti")
    if shared.isEmpty():
        return rows
    # Kept in one column, so that no name can clash.
    same = docs.join(shared, docs["doc_id"].eqNullSafe(F.col("shared_id")), "left_semi").select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    same = same.withColumn("node", corpus.full_sets("row.text")["node"])
    kept = kept.withColumnsRenamed({"doc_id": "kept_id", "node": "kept_node"})
    same = stored(same.join(kept, F.col("row.doc_id").eqNullSafe(F.col("kept_id")) & F.col("node").eqNullSafe(F.col("kept_node")),
                            "left_semi").withColumn("doc_id", F.col("row.doc_id")), f"{folder}/same")
    one = same.where("node is not null").dropDuplicates(["doc_id", "node"])
    return rows.union(one.union(same.where("node is null")).select("row.*"))


def near_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most word pairs, over the whole documents table."""
    return near_document_groups(read_table(spark, folder, "documents"), shingle_words=2)
