"""Generic relational operators used across the pipelines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALT_BUCKETS = 16


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", salt_by: str | None = None,
                    salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (a total order), numbered 1..k.

    One group may hold a large share of all rows (a stock every manager holds,
    a quarter of all stocks), so the ranking runs in two rounds: first inside
    sub-groups split by a hash of ``salt_by``, keeping at most ``k`` rows each,
    then over the at most ``k * salt_buckets`` survivors of each group. No task
    ever sees more than one sub-group's rows, and the result is exact because
    every global top-k row is in the top k of its sub-group.
    """
    rows = df
    if salt_by is not None and salt_buckets > 1:
        salt = F.pmod(F.xxhash64(F.col(salt_by)), F.lit(salt_buckets))
        w1 = Window.partitionBy(*keys, salt).orderBy(*order)
        rows = rows.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1")
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(rank_col, F.row_number().over(w2).cast("int")).where(F.col(rank_col) <= k)


def with_deciles(stocks: DataFrame, by: str) -> DataFrame:
    """``stocks`` with ``decile``: 1 to 10 by rank of ``by`` within each ``rdate``, equal values together.

    The rank is a window over one quarter with one row per listed security, so a
    task holds at most one quarter's securities, never holdings.
    """
    below = F.rank().over(Window.partitionBy("rdate").orderBy(by)) - 1
    n = F.count(F.lit(1)).over(Window.partitionBy("rdate"))
    return stocks.withColumn("decile", (F.floor(F.lit(10) * below / n) + 1).cast("int"))


# Narrow dimension rows (ids, dates, a few doubles) take well under 100 bytes each, so this bound keeps a
# broadcast table below about 200 MB per executor.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows (``BROADCAST_MAX_ROWS``
    unless given), else left to a shuffle join.

    The table is materialised first (a reliable checkpoint in the shared
    checkpoint folder), so the count is exact and the join reads the stored
    rows instead of recomputing them. Use it for the small side of a join
    with the large positions table: a broadcast there avoids shuffling the
    large side at all, which runtime re-planning alone cannot undo once the
    shuffle has started.
    """
    limit = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    stored = df.checkpoint(eager=True)
    return F.broadcast(stored) if stored.count() <= limit else stored
