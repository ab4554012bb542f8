"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.session import shared_dir


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, root``: every node that has a link to another, with the smallest node it reaches.

    Alternating star contraction: each round first hangs every node's larger
    neighbours on its smallest neighbour, then the smaller ones, so the length
    of a chain shrinks by a constant factor per round and the rounds grow with
    its logarithm. Both steps are aggregates and joins: a hub's links are never
    gathered in one task, and no links come to the driver. The loop ends when a
    round changes nothing. Each round is written to the shared checkpoint
    folder, which keeps the plan short and survives lost executors.

    Links with a null end and links of a node with itself are ignored; a node
    with no other link does not appear. Both columns must have one ordered type.
    """
    shared_dir(links.sparkSession)
    edges = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .distinct().checkpoint())
    state = _fingerprint(edges)
    while state[0]:
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = (both.join(lowest, "u").where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = (edges.join(lowest, "u").where(F.col("v") != F.col("m"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(lowest).distinct().checkpoint())
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)


def _fingerprint(edges: DataFrame) -> tuple[int, int | None]:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
    return row[0], row[1]
