"""Stable assignment of rows to shards by jump consistent hashing."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakeflow.session import shared_dir

# Rows of a shard are numbered in this many ranges side by side.
NUMBERING_RANGES = 4096


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards - 1``, of each value of ``key``.

    A key jumps forward from shard to shard; the length of each jump is drawn
    from a hash of the key and the shard it stands on, and the last shard below
    ``shards`` is its own. The draws do not depend on the number of shards, so
    one more shard only takes over the keys whose next jump lands on it. There
    is no table of shards to keep. All null keys share one shard.
    """
    def jumps(count: int) -> Column:
        start = F.struct(F.lit(0).cast("double").alias("at"), F.lit(0).cast("double").alias("next"))

        def jump(state: Column, _: Column) -> Column:
            draw = (F.shiftrightunsigned(F.xxhash64(key, state["next"].cast("long")), 33) + 1) / F.lit(float(1 << 31))
            ahead = F.floor((state["next"] + 1) / draw).cast("double")
            return (F.when(state["next"] >= shards, state)
                    .otherwise(F.struct(state["next"].alias("at"), ahead.alias("next"))))

        return F.aggregate(F.sequence(F.lit(1), F.lit(count)), start, jump)

    # About ln(shards) jumps are usual; the rare key that needs more is followed to its end.
    usual = min(shards, 16 + 4 * math.ceil(math.log(shards + 1)))
    short = jumps(usual)
    at = short["at"] if usual == shards else F.when(short["next"] >= shards, short["at"]).otherwise(jumps(shards)["at"])
    return at.cast("int")


def number_within(rows: DataFrame, group: str, order: list[str], name: str,
                  ranges: int = NUMBERING_RANGES) -> DataFrame:
    """``rows`` with ``name``: 0, 1, 2, ... within each value of ``group``.

    A group is cut into ranges by a hash of ``order``, numbered side by side and
    shifted by the rows of the ranges before, so a large group needs no task of
    its own. ``rows`` must give the same rows each time it is read.
    """
    ranged = rows.withColumn("_range", F.pmod(F.xxhash64(*order), F.lit(ranges)))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per group and range.
    first = (ranged.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_n"))
             .select(group, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first")))
    within = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order))
    return (ranged.withColumn("_at", within).join(first, [group, "_range"])
            .withColumn(name, (F.col("_first") + F.col("_at") - 1).cast("long"))
            .drop("_range", "_first", "_at"))


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The shard of every document now and with one more shard, with its place and size.

    Returns ``id_col``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard``, ``slot`` (0, 1, 2, ... within the shard) and ``grown_shard``. The
    id and the number of shards alone decide the shard.

    A null text counts as empty. Rows with one id, or with none, share a shard
    and get slots of their own. Other columns of ``docs`` are ignored.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        jump_shard(F.col(id_col), shards).alias("shard"),
        jump_shard(F.col(id_col), shards + 1).alias("grown_shard")).checkpoint()
    return (number_within(rows, "shard", ["id", "text_crc32", "size"], "slot")
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot", "grown_shard"))
