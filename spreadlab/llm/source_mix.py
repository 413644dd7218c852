"""Mixing the sources of a corpus to target weights.

The mix is as large as the corpus.  Each source gets a share by weight, but at
most ``MAX_REPEATS`` times its own size; what a full source cannot take is
shared out again by weight.

The mix is laid out in shards of ``BLOCKS`` blocks with equally many words.  Blocks go
to sources by Sainte-Laguë's rule: a source's 1st, 2nd, 3rd block has its target
divided by 1, 3, 5 and so on, and the highest quotients win, shard after shard.  So
every shard keeps the weights as well as whole blocks can.  What is left between a
source's blocks and its target is settled in the last shard, so a source gets its
target however small it is beside the others.  A source fills its quotas from its
documents in a seeded order, starting over when it runs out.

Everything here is DataFrame expressions.  The order is never materialised:
words are summed per slice of the order, and only the slices in which a quota ends
are looked at row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spreadlab.llm.graphs import stored
from spreadlab.operators.joins import bounded_broadcast
from spreadlab.session import work_dir
from spreadlab.tables import read_table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SHARDS = 8
BLOCKS = 1024
# Slices of the seeded order per source.
SLICES = 4096
_SLICE_WIDTH = (1 << 62) // SLICES


def word_count(text: Column | str) -> Column:
    """Runs of characters other than space and U+0009-U+000D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _sized(docs: DataFrame, seed: int) -> tuple[Column, Column, Column]:
    """Word count, source key and place in the seeded order.  The key of a null
    source sorts after every other."""
    key = F.when(docs["source"].isNull(), "1").otherwise(F.concat(F.lit("0"), docs["source"]))
    return word_count(docs["text"]), key, F.shiftrightunsigned(F.xxhash64(docs["doc_id"], F.lit(seed)), 2)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(key, source_size, target)`` from ``(key, source_size)``, one row per source.

    Sources take the weights in turn by key.  Targets are
    ``least(max_repeats * source_size, level * weight)`` with the one level at
    which they add up to the size of all sources.
    """
    every = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy("key")) - 1
    t = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    t = t.withColumn("most", F.col("source_size") * max_repeats)
    full_first = Window.orderBy(F.col("most") / F.col("weight"), "key")
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    t = t.withColumn("level", left / weight_left)
    # The first source that the level does not fill sets the level of all.
    t = t.withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"),
                                           F.struct(F.col("most") / F.col("weight"), F.col("level").alias("level"))))
                     .over(every)["level"])
    target = F.least(F.col("most").cast("double"), F.col("level") * F.col("weight"))
    return t.select("key", "source_size", F.coalesce(target, F.col("most").cast("double")).alias("target"))


def shard_quotas(targets: DataFrame, shards: int = SHARDS, blocks: int = BLOCKS) -> DataFrame:
    """``(key, shard, quota)``: the words each shard takes from each source, from
    ``(key, target)``.  The quotas of a source add up to its rounded target."""
    every = Window.partitionBy()
    t = targets.select("key", "target", F.sum("target").over(every).alias("total"), F.count("*").over(every).alias("sources"))
    # No source can win more blocks than this.
    most = F.ceil(F.col("target") * (shards * blocks + F.col("sources") / 2) / F.col("total") + 0.5)
    each = t.where("target > 0").select("key", "target", F.explode(F.sequence(F.lit(1), most)).alias("n"))
    place = F.row_number().over(Window.orderBy((F.col("target") / (2 * F.col("n") - 1)).desc(), "key", "n")) - 1
    won = each.select("key", F.floor(place / blocks).alias("shard")).where(F.col("shard") < shards)
    won = won.groupBy("key", "shard").agg(F.count("*").alias("won"))

    by_shard = Window.partitionBy("key").orderBy("shard")
    grid = t.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).join(won, ["key", "shard"], "left")
    words = F.round("target").cast("long")
    so_far = F.floor(F.sum(F.coalesce("won", F.lit(0))).over(by_shard) * F.col("total") / (shards * blocks))
    until = F.when(F.col("shard") == shards - 1, words).otherwise(F.least(words, so_far))
    grid = grid.withColumn("until", until)
    before = F.coalesce(F.lag("until").over(by_shard), F.lit(0))
    return grid.select("key", "shard", (F.col("until") - before).alias("quota"))


def _plan(sized: DataFrame, folder: str) -> DataFrame:
    """Per source, ``ends`` has for each shard in turn where its words end: full
    passes over the source's documents, and the place up to which one more pass
    goes.  ``sized`` has ``key``, ``place`` and ``size``."""
    sized = sized.withColumn("slice", F.floor(F.col("place") / _SLICE_WIDTH))
    slices = stored(sized.groupBy("key", "slice").agg(F.sum("size").alias("words")), f"{folder}/slices")
    sizes = slices.groupBy("key").agg(F.sum("words").alias("source_size"))
    targets = stored(source_targets(sizes), f"{folder}/targets")
    t = targets.join(shard_quotas(targets), "key")
    t = t.withColumn("quota", F.sum("quota").over(Window.partitionBy("key").orderBy("shard")))
    t = t.withColumn("passes", F.coalesce(F.expr("try_divide(quota, source_size)"), F.lit(0)).cast("long"))
    t = stored(t.withColumn("rest", F.col("quota") - F.col("passes") * F.col("source_size")), f"{folder}/quotas")

    # The slice in which each shard's last pass ends, then the place within it.
    by_slice = Window.partitionBy("key").orderBy("slice")
    last = slices.withColumn("until", F.sum("words").over(by_slice)).join(t, "key")
    last = last.where((F.col("until") > F.col("rest")) & (F.col("until") - F.col("words") <= F.col("rest")))
    last = last.select("key", "shard", "slice", (F.col("rest") - F.col("until") + F.col("words")).alias("left"))
    rows = sized.join(bounded_broadcast(last), ["key", "slice"])
    places = rows.groupBy("key", "shard", "place").agg(F.sum("size").alias("words"), F.first("left").alias("left"))
    places = places.withColumn("until", F.sum("words").over(Window.partitionBy("key", "shard").orderBy("place")))
    places = places.where((F.col("until") > F.col("left")) & (F.col("until") - F.col("words") <= F.col("left")))
    end = places.select("key", "shard", F.col("place").alias("end_place"),
                        ((F.col("left") - F.col("until") + F.col("words")) / F.col("words")).alias("end_share"))
    ends = F.array_sort(F.collect_list(F.struct("shard", "passes", "end_place", "end_share")))
    plan = t.join(end, ["key", "shard"], "left").groupBy("key", "source_size", "target").agg(ends.alias("ends"))
    return stored(plan, f"{folder}/plan")


def _taken(size: Column, place: Column, end: Column) -> Column:
    """Words taken from a document up to the end of a shard."""
    part = F.when(place < end["end_place"], size).when(
        place == end["end_place"], F.floor(size * end["end_share"])).otherwise(0)
    return (size * end["passes"] + part).cast("long")


def mixed_words(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``(doc_id, size, source_size, target, taken, shard_words)``, one row per row of ``docs``.

    ``taken`` is the number of words the mix takes from the document, repeats
    counted, and ``shard_words`` how many of them each shard gets.  The document in which a source's quota ends gives only a part.
    Null texts have no words and give none.  A null source is a source of its own.
    Rows with the same id have one place in the order and share what is taken
    there in proportion.  The same rows and seed give the same mix.
    """
    folder = work_dir(docs.sparkSession, "source-mix")
    size, key, place = _sized(docs, seed)
    sized = stored(docs.select("doc_id", size.alias("size"), key.alias("key"), place.alias("place")), f"{folder}/sizes")
    plan = bounded_broadcast(_plan(sized, folder))
    until = F.transform("ends", lambda end: _taken(F.col("size"), F.col("place"), end))
    rows = sized.join(plan, "key").withColumn("until", until)
    before = F.concat(F.array(F.lit(0).cast("long")), F.slice("until", 1, SHARDS - 1))
    return rows.select("doc_id", "size", "source_size", "target", F.element_at("until", -1).alias("taken"),
                       F.zip_with("until", before, lambda a, b: a - b).alias("shard_words"))


def mix_documents(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The mix as documents: each row of ``docs`` as often as the mix takes it, the
    one in which a source's quota ends rounded to whole copies."""
    folder = work_dir(docs.sparkSession, "source-mix")
    size, key, place = _sized(docs, seed)
    sized = stored(docs.select(size.alias("size"), key.alias("key"), place.alias("place")), f"{folder}/sizes")
    plan = bounded_broadcast(_plan(sized, folder))
    rows = docs.join(plan, key == plan["key"])
    end = F.element_at(plan["ends"], -1)
    part = F.when(place < end["end_place"], 1).when(
        place == end["end_place"], F.round(end["end_share"])).otherwise(0)
    copies = F.when(size > 0, end["passes"] + part).otherwise(0).cast("int")
    # Kept in one column, so that no name can clash with that of the exploded one.
    repeated = rows.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                           F.explode(F.array_repeat(F.lit(0), copies)).alias("copy"))
    return repeated.select("row.*")


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of the whole documents table."""
    return mixed_words(read_table(spark, folder, "documents"))
