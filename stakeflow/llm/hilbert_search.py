"""Nearest neighbours by cosine, found along several shifted Hilbert curves."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakeflow.llm.text import bind
from stakeflow.session import shared_dir


@dataclass(frozen=True)
class CurveSearch:
    """``curves`` orderings, each of a projection to ``dims`` axes of ``2 ** bits`` steps.

    A query is compared with the ``window`` share of all vectors that lie around
    it on each curve, but with at least ``least`` on either side. Rows are
    compared in blocks of neighbours, ``block`` at most. Steps are so fine that
    only vectors of practically one direction share a place.
    """

    curves: int = 24
    dims: int = 8
    bits: int = 21
    window: float = 0.03
    least: int = 256
    block: int = 2048
    seed: int = 42


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place along a Hilbert curve of each row of ``cells`` (integers below ``2 ** bits``), as sortable bytes.

    The axes are turned into the transposed index by undoing, from the coarsest
    level to the finest, the swaps and mirrors of the subcubes, then Gray-coded
    and interleaved.
    """
    axes = [column.astype(np.int64) for column in cells.T]
    for level in range(bits - 1, 0, -1):
        half, below = 1 << level, (1 << level) - 1
        for i, axis in enumerate(axes):
            upper = axis & half != 0
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] = axes[0] ^ np.where(upper, below, swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    mirror = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        mirror ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    levels = [np.stack([(axis ^ mirror) >> level & 1 for axis in axes], axis=1) for level in range(bits - 1, -1, -1)]
    packed = np.packbits(np.concatenate(levels, axis=1).astype(np.uint8), axis=1)
    return packed.view(f"S{packed.shape[1]}").ravel()


def curve_keys(units: np.ndarray, search: CurveSearch) -> np.ndarray:
    """One column per curve: the key of each unit vector under that curve's own projection and shift."""
    width = units.shape[1]
    dims, steps = min(search.dims, width), 1 << search.bits
    random = np.random.default_rng(search.seed)
    keys = []
    for _ in range(search.curves):
        axes = np.linalg.qr(random.normal(size=(width, width)))[0][:, :dims]
        # Projections of unit vectors spread by about 1 / sqrt(width): three deviations each way fill the grid,
        # which is shifted by up to half of its coarsest cells.
        spread = (units @ axes) * math.sqrt(width) / 6 + 0.5 + random.uniform(-0.25, 0.25, dims)
        keys.append(hilbert_keys(np.clip(spread * steps, 0, steps - 1).astype(np.int64), search.bits))
    return np.stack(keys, axis=1)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64) if len(vectors) else np.empty((0, 0))


def cosines(query: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Each row is computed alike, so equal vectors get equal values. Dividing by the largest components
    first keeps the squares of very large and very small numbers in range."""
    query, others = query / np.abs(query).max(), others / np.abs(others).max(axis=1, keepdims=True)
    norms = np.sqrt((others * others).sum(axis=1))
    return (others * query).sum(axis=1) / (norms * np.sqrt((query * query).sum()))


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` and ``copy``, a hash of the direction to nine decimals: closer ones have equal cosines."""
    values = F.col(vector_col).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.where(F.col(id_col).isNotNull() & F.coalesce(finite, F.lit(False))
                            & F.exists(values, lambda x: x != 0))
              .select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), values.alias("values")))
    largest = F.array_max(F.transform("values", F.abs))
    scaled = usable.withColumn("values", bind(largest, lambda most: F.transform("values", lambda x: x / most)))
    length = F.sqrt(F.aggregate("values", F.lit(0.0), lambda total, x: total + x * x))
    direction = bind(length, lambda n: F.transform("values", lambda x: F.round(x / n * 1e9).cast("long")))
    return scaled.select("id", "vector", F.xxhash64(direction).alias("copy"))


def _best(query: np.ndarray, others: np.ndarray, close: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and cosines of the ``k`` nearest of ``others``, the smallest ``ids`` among equal ones.

    ``close`` has the cosines from a product of matrices, which can differ in the last digits.
    """
    most = min(k, len(ids))
    rows = np.nonzero(close >= np.partition(close, -most)[-most] - 1e-12)[0]
    scores = cosines(query, others[rows])
    order = np.lexsort((ids[rows], -scores.round(13)))[:most]
    return rows[order], scores[order]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, search: CurveSearch = CurveSearch(),
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, id_col, score``: the ``k`` rows of ``vectors`` found nearest to each query.

    ``queries`` has ids of ``vectors`` in ``id_col``; a query is no neighbour of
    itself. ``score`` is the cosine in double precision, ties go to the smaller
    id, and a query with fewer than ``k`` candidates gets them all.

    Every vector is projected and placed on several Hilbert curves. Spark
    range-partitions all places by curve and key; counts per partition turn them
    into ranks, and each query meets the blocks that its window of ranks touches.
    The best of every block are merged over the curves. Keys are fine enough to
    order even a crowd of nearly equal vectors, and those that share one come in
    another order on every curve.

    Vectors of one direction are searched as one with their ``k + 1`` smallest
    ids, so no amount of copies fills a window. One more block has the smallest
    ids of all and meets every query: where very many rows are equally near, the
    first of them are there.

    Vectors that are null, zero, or hold a null or non-finite component take no
    part, nor do rows without an id; repeated rows count once. All vectors must
    have one length.
    """
    shared_dir(vectors.sparkSession)
    usable = _usable(vectors, id_col, vector_col).dropDuplicates(["id"]).checkpoint()
    asked = queries.select(F.col(id_col).alias("id")).distinct()

    # Copies of a vector: the smallest ids, chosen in parts first so that no task gets all of a large group.
    split = Window.partitionBy("copy", F.pmod(F.xxhash64("id"), F.lit(64))).orderBy("id")
    whole = Window.partitionBy("copy").orderBy("id")
    firsts = (usable.select("id", "copy").withColumn("n", F.row_number().over(split)).where(F.col("n") <= k + 1)
              .withColumn("n", F.row_number().over(whole)).where(F.col("n") <= k + 1))
    groups = firsts.groupBy("copy").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn("id", F.col("ids")[0])
    points = usable.select("id", "vector").join(groups, "id").select("id", "ids", "copy", "vector").checkpoint()
    seekers = usable.join(asked, "id").select("copy", F.col("id").alias("query_id"), "vector").checkpoint()
    total, asking_total = points.count(), seekers.select("copy").distinct().count()

    def place(batches):
        for batch in batches:
            if len(batch):
                matrix = _matrix(batch["vector"])
                matrix /= np.abs(matrix).max(axis=1, keepdims=True)
                keys = curve_keys(matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True)), search)
                yield pd.DataFrame({"copy": np.repeat(batch["copy"].to_numpy(), search.curves),
                                    "curve": np.tile(np.arange(search.curves, dtype=np.int32), len(batch)),
                                    "key": keys.ravel().tolist()})

    def number(batches):
        part, first = TaskContext.get().partitionId(), 0
        for batch in batches:
            yield batch.assign(part=part, at=np.arange(first, first + len(batch)))
            first += len(batch)

    placed = (points.select("copy", "vector").mapInPandas(place, "copy bigint, curve int, key binary")
              .withColumn("tie", F.xxhash64("copy", "curve")))
    ordered = (placed.repartitionByRange("curve", "key", "tie").sortWithinPartitions("curve", "key", "tie")
               .select("copy").mapInPandas(number, "copy bigint, part int, at bigint")).checkpoint()
    # One row per partition of the ordering.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (ordered.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
              .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    ranked = ordered.join(F.broadcast(before), "part").select("copy", (F.col("before") + F.col("at")).alias("rank"))

    reach = max(search.least, math.ceil(total * search.window / 2))
    size = max(1, min(search.block, reach // 2))
    block = lambda rank: F.floor(rank / size)
    last = max(total * search.curves - 1, 0)
    # Large windows bring many queries to a block; each part of them meets it in a task of its own.
    parts = max(1, math.ceil(asking_total / max(total, 1) * (2 * reach + size) / search.block))
    parts_of_first = max(1, math.ceil(asking_total / search.block))
    of_block = lambda: F.when(F.col("block") < 0, parts_of_first).otherwise(parts)
    smallest = points.select("copy", "id").orderBy("id").limit(search.block).select("copy", F.lit(-1).cast("long").alias("block"))
    every = seekers.select("copy").distinct()
    asking = (ranked.join(every, "copy")
              .select("copy", F.explode(F.sequence(block(F.greatest(F.col("rank") - reach, F.lit(0))),
                                                   block(F.least(F.col("rank") + reach, F.lit(last))))).alias("block"))
              .distinct().union(every.select("copy", F.lit(-1).cast("long")))
              .select(F.col("copy").alias("copy"), F.col("block").alias("block")))
    members = (ranked.select("copy", block(F.col("rank")).alias("block")).distinct().union(smallest)
               .select(F.col("copy").alias("copy"), F.col("block").alias("block")))
    # Both sides of the comparison read the same tables; names of their own keep the two reads apart.
    vectors_of = lambda: points.select(F.col("copy").alias("copy"), F.col("id").alias("id"), F.col("vector").alias("vector"))
    left = (asking.withColumn("part", F.pmod(F.xxhash64("copy"), of_block()).cast("int")).join(vectors_of(), "copy")
            .groupBy("block", "part"))
    right = (members.withColumn("part", F.explode(F.sequence(F.lit(0), of_block() - 1))).join(vectors_of(), "copy")
             .groupBy("block", "part"))

    def compare(seeking: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = {"copy": [], "near": [], "score": []}
        if len(seeking) and len(found):
            a, b = _matrix(seeking["vector"]), _matrix(found["vector"])
            a, b = a / np.abs(a).max(axis=1, keepdims=True), b / np.abs(b).max(axis=1, keepdims=True)
            ids, copies = found["id"].to_numpy(), found["copy"].to_numpy()
            close = (a / np.sqrt((a * a).sum(axis=1, keepdims=True))) @ (b / np.sqrt((b * b).sum(axis=1, keepdims=True))).T
            best = [_best(query, b, row, ids, k + 1) for query, row in zip(a, close)]
            out = {"copy": np.repeat(seeking["copy"].to_numpy(), [len(rows) for rows, _ in best]),
                   "near": copies[np.concatenate([rows for rows, _ in best])],
                   "score": np.concatenate([scores for _, scores in best])}
        return pd.DataFrame(out).astype({"copy": "int64", "near": "int64", "score": "float64"})

    pairs = (left.cogroup(right).applyInPandas(compare, "copy bigint, near bigint, score double")
             .withColumn("score", F.round("score", 13)).distinct())
    # A vector's neighbours are at most k + 1 from each block that its windows touch.
    by_score = Window.partitionBy("copy").orderBy(F.desc("score"), "first")
    ids = points.select(F.col("copy").alias("near"), "ids", F.col("id").alias("first"))
    top = (pairs.join(ids, "near").withColumn("n", F.row_number().over(by_score)).where(F.col("n") <= k + 1))
    by_rank = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = (seekers.join(top, "copy").select("query_id", F.col("vector").alias("of"), "score", F.explode("ids").alias("id"))
             .where(F.col("id") != F.col("query_id"))
             .withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= k))

    @F.pandas_udf("double")
    def score(of: pd.Series, vector: pd.Series) -> pd.Series:
        return pd.Series([cosines(a, b[None])[0] for a, b in zip(_matrix(of), _matrix(vector))], dtype="float64")

    # Scores above are those of one vector for all of its direction; these are each row's own.
    return (found.join(usable.select("id", "vector"), "id")
            .select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_col),
                    score("of", "vector").alias("score")))
