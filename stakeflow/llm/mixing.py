"""Mixing sources to target weights, with a limit on how often a source repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakeflow.llm.text import word_count
from stakeflow.operators.relational import broadcast_if_small
from stakeflow.session import shared_dir

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_EPOCHS = 2.0
SEED = 42
# Documents of a source that repeat together: one of this many parts of each class of sizes.
PARTS = 64


def repeating_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``sources`` with ``weight``: the given weights in turn, sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(values, F.pmod(place, F.lit(len(weights)))))


def water_fill(sources: DataFrame, share: float = SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``source, source_size, weight`` with ``target``: the words each source gives to the mix.

    The mix has ``share`` times all words, split by weight. A source stops at
    ``max_epochs`` times its size, and what it cannot give goes to the others by
    weight, again and again until none is above its limit. Sources reach their
    limits in the order of limit per weight, so one ordered pass finds the level
    at which that ends: the highest of the levels left over after each source.
    If all limits together are below the mix, every source gives its limit.
    """
    limit = F.col("source_size") * F.lit(max_epochs)
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    left = (F.sum("source_size").over(everything) * F.lit(share) - before) / weight_left
    return (sources.withColumn("_left", left).withColumn("_level", F.max("_left").over(everything))
            .withColumn("target", F.least(limit, F.col("_level") * F.col("weight")))
            .drop("_left", "_level"))


def _size_class(size: Column) -> Column:
    return F.when(size > 0, F.floor(F.log2(size))).otherwise(-1).cast("int")


def _part(doc_id: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(PARTS)).cast("int")


def repetitions(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """How often the documents of ``sizes`` (``doc_id, source, size``) go into the mix.

    One row per source, size class and hashed part of its documents: ``source,
    size_class, part, source_size, target, repeats``. Every document of a source
    repeats as often as its target holds the source in whole, and some once
    more for the fraction. Those are chosen part by part, from the longest
    documents to the shortest, each part by whether the words taken so far are
    behind the fraction of the words seen so far; the error left at the end is
    at most that of a part of the shortest documents. The parts follow from a
    seeded hash of the id, so reruns agree.
    """
    parts = (sizes.groupBy("source", _size_class(F.col("size")).alias("size_class"),
                           _part(F.col("doc_id"), seed).alias("part"))
             .agg(F.sum("size").alias("words")))
    # The levels need one total per source; the parts join them afterwards.
    totals = parts.groupBy("source").agg(F.sum("words").alias("source_size"))
    levels = water_fill(repeating_weights(totals, weights), share, max_epochs).alias("f")
    # At most PARTS entries for each of the up to 64 size classes of a source.
    entries = (parts.groupBy("source")
               .agg(F.sort_array(F.collect_list(F.struct("size_class", "part", "words")), asc=False).alias("parts")).alias("e"))
    filled = (entries.join(levels, F.col("e.source").eqNullSafe(F.col("f.source")))
              .select("e.source", "parts", "source_size", "target"))

    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    filled = filled.withColumn("whole", F.floor(epochs)).withColumn("fraction", epochs - F.floor(epochs))

    def decide(state: Column, entry: Column) -> Column:
        due = F.col("fraction") * (state["seen"] + entry["words"]) - state["taken"]
        more = (F.col("fraction") > 0) & (due * 2 >= entry["words"])
        return F.struct((state["seen"] + entry["words"]).alias("seen"),
                        (state["taken"] + F.when(more, entry["words"]).otherwise(0)).alias("taken"),
                        F.concat(state["more"], F.array(more.cast("int"))).alias("more"))

    start = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(0).cast("long").alias("taken"),
                     F.array().cast("array<int>").alias("more"))
    chosen = F.aggregate("parts", start, decide, lambda state: state["more"])
    return (filled.withColumn("more", chosen)
            .select("source", "source_size", "target", "whole", F.explode(F.arrays_zip("parts", "more")).alias("p"))
            .select("source", "p.parts.size_class", "p.parts.part", "source_size", "target",
                    (F.col("whole") + F.col("p.more")).cast("int").alias("repeats")))


def _with_repetitions(rows: DataFrame, repeats: DataFrame, size: Column, seed: int) -> DataFrame:
    # As columns, the keys are computed once per row and not for every comparison of the sort.
    keyed = rows.withColumn("_size_class", _size_class(size)).withColumn("_part", _part(F.col("doc_id"), seed))
    r, t = keyed.alias("r"), broadcast_if_small(repeats).alias("t")
    return r.join(t, F.col("r.source").eqNullSafe(F.col("t.source"))
                  & (F.col("r._size_class") == F.col("t.size_class")) & (F.col("r._part") == F.col("t.part")))


def mix_sizes(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every row: its words and those the mix takes.

    A null text has size 0 and a null source is a source like any other, the
    last in order. Repeated rows repeat equally often. Other columns of ``docs``
    are ignored.
    """
    shared_dir(docs.sparkSession)
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    joined = _with_repetitions(sizes, repetitions(sizes, seed=seed), F.col("size"), seed)
    return joined.select("r.doc_id", "r.size", F.col("t.source_size").cast("long").alias("source_size"), "t.target",
                         (F.col("r.size") * F.col("t.repeats")).cast("long").alias("taken"))


def mix(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``docs`` in the proportions of the mix: each row as often as it is taken, or not at all, in random order.

    Every copy has a seeded hash of its own as its place in the order, so the
    repeats of a document lie far apart, sources alternate, and reruns give the
    same order on any number of partitions. Hashes are spread evenly, which tells
    each copy's partition without sampling. Nulls and repeated rows are treated as
    in ``mix_sizes``; all columns are kept.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    joined = _with_repetitions(docs, repetitions(sizes, seed=seed), word_count(F.col("text")), seed)
    copies = joined.select(*[F.col(f"r.`{c}`") for c in docs.columns],
                           F.posexplode(F.array_repeat(F.lit(1), F.col("t.repeats"))).alias("_copy", "_one"))
    # 31 bits choose the partition, in order; the rest of the hash orders the copies within it.
    hashed = copies.withColumn("_place", F.xxhash64("doc_id", "_copy", F.lit(seed)).bitwiseAND(F.lit(2**62 - 1)))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    at = F.floor(F.shiftright("_place", 31) * partitions / 2**31).cast("int")
    return hashed.repartitionById(partitions, at).sortWithinPartitions("_place", "text").select(docs.columns)
