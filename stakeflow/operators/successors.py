"""Managers that leave under one number and return under another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakeflow.functions import next_quarter_end, safe_divide
from stakeflow.operators.reports import priced_values

MATCH_SCHEMA = "mgrno bigint, rdate date, prev_mgrno bigint, overlap double, n_shared bigint"


def _best_match(entering, leaving):
    """The leaving manager of this block that each entering one resembles most."""
    import numpy as np
    import pandas as pd

    leaving = leaving.sort_values("permno")
    stocks, weights = leaving["permno"].to_numpy(), leaving["w"].to_numpy()
    managers, owner = np.unique(leaving["mgrno"].to_numpy(), return_inverse=True)
    found = []
    for mgrno, portfolio in entering.groupby("mgrno"):
        first = np.searchsorted(stocks, portfolio["permno"], "left")
        n = np.searchsorted(stocks, portfolio["permno"], "right") - first
        # Rows of ``leaving`` with a stock of this portfolio, stock after stock.
        at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        smaller = np.minimum(np.repeat(portfolio["w"].to_numpy(), n), weights[at])
        overlap = np.bincount(owner[at], smaller, len(managers))
        if (overlap > 0).any():
            best = np.argmax(np.where(overlap > 0, np.round(overlap, 12), -1))
            found.append((mgrno, portfolio["rdate"].iloc[0], managers[best], overlap[best],
                          np.count_nonzero(owner[at] == best)))
    return pd.DataFrame(found, columns=["mgrno", "rdate", "prev_mgrno", "overlap", "n_shared"])


def manager_successors(h: DataFrame, block_size: int = 1024) -> DataFrame:
    """For each entering manager, the one that left a quarter before with the most similar portfolio.

    ``overlap`` adds up the smaller of both portfolio weights over the stocks
    they share (ties: the smaller id, overlaps equal to 12 places being ties).
    Entering and leaving managers are hashed into blocks of about
    ``block_size``, and each pair of blocks is one task that gives out one match
    per entering manager, so a stock that all of them hold makes no extra rows.
    """
    portfolio = Window.partitionBy("mgrno", "rdate")
    w = (priced_values(h).where((F.col("first_report") == 1) | (F.col("last_report") == 1))
         .select("mgrno", "rdate", "permno", "first_report", "last_report",
                 safe_divide("v", F.sum("v").over(portfolio)).alias("w"))
         .where(F.col("w").isNotNull()).checkpoint())
    largest = w.groupBy("rdate").agg(F.count_distinct("mgrno").alias("n")).agg(F.max("n")).first()[0] or 0
    n_blocks = max(1, -(-largest // block_size))
    block = F.pmod(F.xxhash64("mgrno"), F.lit(n_blocks)).cast("int")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    entering = (w.where(F.col("first_report") == 1).select("mgrno", "rdate", "permno", "w")
                .withColumn("i", block).withColumn("j", every_block))
    leaving = (w.where(F.col("last_report") == 1)
               .select(F.col("mgrno").alias("mgrno"), next_quarter_end("rdate").alias("rdate"),
                       F.col("permno").alias("permno"), F.col("w").alias("w"))
               .withColumn("j", block).withColumn("i", every_block))
    matches = (entering.groupBy("rdate", "i", "j").cogroup(leaving.groupBy("rdate", "i", "j"))
               .applyInPandas(_best_match, MATCH_SCHEMA))
    best = F.max_by(F.struct("prev_mgrno", "overlap", "n_shared"),
                    F.struct(F.round("overlap", 12), -F.col("prev_mgrno")))
    return matches.groupBy("mgrno", "rdate").agg(best.alias("b")).select("mgrno", "rdate", "b.*")
