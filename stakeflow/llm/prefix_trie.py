"""The trie of conversation openings: which conversations share their first turns, and what storing them once saves."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.llm.scan import running
from stakeflow.operators.relational import broadcast_if_small
from stakeflow.session import shared_dir

# Nodes whose arcs are followed in one call.
BLOCK_NODES = 1 << 17
NO_ARC = -1


def _nodes(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The numbered nodes of the trie, and ``node, conv_id`` for the node at which each conversation ends.

    The turns up to and including a node are known by the exclusive or of their
    hashes, each salted with its place, so that running totals give it for
    conversations of any length. Two such totals make up the 128 bits of a key.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit(1), text, role).alias("y"),
        F.char_length(text).cast("long").alias("chars"))
    placed = running(hashed, "conv_id", ("turn", "x", "y"), keep=("x", "y", "chars"))
    salted = placed.select("conv_id", F.col("place").alias("depth"), "chars",
                           F.xxhash64("place", "x", "y").alias("a"), F.xxhash64("y", "place", "x").alias("b"))
    paths = running(salted.select("*", F.col("a").alias("own_a"), F.col("b").alias("own_b")), "conv_id", ("depth",),
                    keep=("depth", "chars", "own_a", "own_b"), xors=("a", "b"))
    zero = F.lit(0).cast("long")
    roots = (turns.select("conv_id").union(conversations.select("conv_id")).where("conv_id is not null").distinct()
             .select("conv_id", *[zero.alias(c) for c in ("depth", "chars", "own_a", "own_b", "a", "b")]))
    members = paths.select(roots.columns).union(roots)

    nodes = members.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("chars").alias("chars"),
        F.min(F.col("a").bitwiseXOR(F.col("own_a"))).alias("above_a"),
        F.min(F.col("b").bitwiseXOR(F.col("own_b"))).alias("above_b"))
    # A node's smallest member and depth name it. In this order, most arcs lead to a node close by.
    numbered = running(nodes.withColumn("all", zero), "all", ("conv_id", "depth"), keep=tuple(nodes.columns)).drop("all")
    last = members.groupBy("conv_id").agg(F.max_by(F.struct("depth", "a", "b"), "depth").alias("end")).select("conv_id", "end.*")
    ends = last.join(numbered.select("depth", "a", "b", F.col("place").alias("node")), ["depth", "a", "b"])
    return numbered.withColumnRenamed("place", "node"), ends.select("node", "conv_id")


def _tour_arcs(tree: DataFrame) -> DataFrame:
    """``arc, next``: the Euler tour through ``tree`` as a linked list.

    Arc ``2 * node`` enters a node and ``2 * node + 1`` leaves it. A node's row
    gives the arcs that lead into it, out of it, and on from it to its parent.
    """
    below = tree.where("parent is not null")
    siblings = running(below.select("parent", "node", "n_siblings", "n_children"), "parent", ("node",),
                       keep=("node", "n_siblings", "n_children"))
    before = siblings.select("parent", (F.col("place") + 1).alias("place"), F.col("node").alias("left"))
    enter, leave = lambda node: F.col(node) * 2, lambda node: F.col(node) * 2 + 1
    arc = lambda at, to: F.struct(at.alias("arc"), to.alias("next"))
    turn_round = F.when(F.col("n_children") == 0, arc(enter("node"), leave("node")))
    inner = siblings.join(before, ["parent", "place"], "left").select(F.explode(F.array_compact(F.array(
        arc(F.coalesce(leave("left"), enter("parent")), enter("node")), turn_round,
        F.when(F.col("place") == F.col("n_siblings"), arc(leave("node"), leave("parent")))))).alias("arcs"))
    root = tree.where("parent is null").select(F.explode(F.array_compact(F.array(
        turn_round, arc(leave("node"), F.lit(NO_ARC).cast("long"))))).alias("arcs"))
    return inner.union(root).select("arcs.*")


def _follow(arcs: pd.DataFrame) -> pd.DataFrame:
    """For each of ``arcs``: the first arc after it that is not among them, and the steps to there or to the end."""
    arcs = arcs.sort_values("arc")
    names, after = arcs["arc"].to_numpy(), arcs["next"].to_numpy()
    at = np.minimum(np.searchsorted(names, after), len(names) - 1)
    inside = names[at] == after
    jump, steps = np.where(inside, at, np.arange(len(names))), inside.astype(np.int64)
    while (jump != jump[jump]).any():
        steps, jump = steps + steps[jump], jump[jump]
    out = after[jump]
    return pd.DataFrame({"arc": names, "next": out, "steps": steps + (out != NO_ARC)})


def rank_list(arcs: DataFrame, block: int = 2 * BLOCK_NODES) -> DataFrame:
    """``arc, left``: how many arcs follow each one of the linked list ``arcs`` (``arc, next``).

    Blocks of arcs with neighbouring numbers are followed to where the list
    leaves them. Only arcs on which the list enters a block are left; each round
    doubles how far they see, until all see the end. So the rounds grow with the
    logarithm of their number, and no task holds more than a block.
    """
    followed = (arcs.groupBy(F.expr(f"arc div {block}").alias("block"))
                .applyInPandas(_follow, "arc bigint, next bigint, steps bigint")).checkpoint()
    entries = followed.select(F.col("next").alias("arc")).where(F.col("arc") != NO_ARC).distinct()
    seen = followed.join(entries, "arc").checkpoint()
    while seen.where(F.col("next") != NO_ARC).take(1):
        further = seen.select(F.col("arc").alias("next"), F.col("next").alias("then"), F.col("steps").alias("more"))
        seen = seen.join(further, "next", "left").select(
            "arc", F.coalesce("then", "next").alias("next"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"))
        seen = seen.checkpoint()
    rest = broadcast_if_small(seen.select(F.col("arc").alias("next"), F.col("steps").alias("more")))
    return followed.join(rest, "next", "left").select("arc", (F.col("steps") + F.coalesce("more", F.lit(0))).alias("left"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie over ``turns`` (``conv_id, turn, role, text``), and where each conversation ends.

    A node is a distinct sequence of first turns, compared by role and text; the
    root has none. Its row has ``node`` (a number), ``conv_id`` (its smallest
    member), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children in its subtree) and
    ``saved``: over its subtree, the characters of each node's last turn times
    the members beyond the first, which need not be stored or computed again.
    The second table has ``node, conv_id``, one row per conversation.

    An Euler tour enters and leaves every node. Its arcs form a linked list that
    is ranked in parts, and prefix sums at the arcs of a node give the totals of
    its subtree, however deep or wide the trie is.

    Turns come by ``turn``, null first, then by hash. Null roles and texts are
    empty, repeated rows are turns of their own, and rows without ``conv_id`` take
    no part. Conversations without turns, named in ``conversations``, end at the
    root. Without any conversation there are no nodes.
    """
    shared_dir(turns.sparkSession)
    nodes, ends = _nodes(turns, turns if conversations is None else conversations)
    above = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("above_a").alias("a"),
                                             F.col("above_b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = (nodes.join(above, ["depth", "a", "b"], "left")
             .withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))).checkpoint()
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("above_a"), F.col("b").alias("above_b"),
                           F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                           F.col("n_children").alias("n_siblings"))
    leaf, saved = (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("chars")
    tree = (nodes.join(parents, ["depth", "above_a", "above_b"], "left")
            .withColumn("leaf", leaf).withColumn("saving", saved)
            .select("node", "conv_id", "depth", "parent", "parent_conv_id", "n_convs", "n_children", "n_siblings", "leaf",
                    "saving")).checkpoint()

    ranked = rank_list(_tour_arcs(tree)).select((-F.col("left")).alias("position"), F.expr("arc div 2").alias("node"),
                                                (F.col("arc") % 2 == 0).cast("long").alias("enters"))
    tour = (ranked.join(tree.select("node", "leaf", "saving"), "node")
            .select("node", "position", F.lit(0).cast("long").alias("all"), (F.col("leaf") * F.col("enters")).alias("leaves"),
                    (F.col("saving") * F.col("enters")).alias("saved")))
    totals = running(tour, "all", ("position",), keep=("node",), sums=("leaves", "saved"))
    within = totals.groupBy("node").agg((F.max("leaves") - F.min("leaves")).alias("leaves"),
                                        (F.max("saved") - F.min("saved")).alias("saved"))
    return (tree.join(within, "node").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("leaves") + F.col("leaf")).alias("n_leaves"), (F.col("saved") + F.col("saving")).alias("saved")), ends)


def id_digests(ends: DataFrame) -> DataFrame:
    """``node, sha256``: the digest of the ascending, comma-joined ``conv_id`` of each node in ``ends``.

    Spark sorts the ids; tasks join those of a node into pieces of text, and a
    second pass hashes the pieces in order, holding one at a time.
    """
    def join(batches):
        for batch in batches:
            if len(batch):
                found = batch.groupby("node", sort=False)["conv_id"]
                yield pd.DataFrame({"first": found.first(), "ids": found.agg(lambda ids: ",".join(map(str, ids)))}).reset_index()

    def digest(batches):
        node = state = None
        for batch in batches:
            for row in batch.itertuples():
                if row.node != node:
                    if state:
                        yield pd.DataFrame({"node": [node], "sha256": [state.hexdigest()]})
                    node, state = row.node, hashlib.sha256(row.ids.encode())
                else:
                    state.update(f",{row.ids}".encode())
        if state:
            yield pd.DataFrame({"node": [node], "sha256": [state.hexdigest()]})

    pieces = (ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
              .mapInPandas(join, "node bigint, first bigint, ids string"))
    return (pieces.repartition("node").sortWithinPartitions("node", "first")
            .mapInPandas(digest, "node bigint, sha256 string"))
