"""Do stocks with the same institutional owners move together afterwards?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakeflow.functions import safe_divide
from stakeflow.operators.holdings import held
from stakeflow.session import shared_dir

MONTHS = 12
COLUMNS_AT_ONCE = 4096
# Overlaps closer than this are equal but for rounding.
EQUAL = 1e-12
SUMS = "rdate date, n double, o double, c double, oo double, oc double, lowest double, highest double"


def yearly_return_profiles(months: DataFrame) -> DataFrame:
    """``permno, rdate, returns``: the returns of the 12 months after each month end, centred and scaled to length 1.

    Only stocks with a price above 0 in all 13 months and returns that differ.
    """
    prices = months.groupBy("permno", "mdate").agg(F.max_by("p", "mthcaldt").alias("p"))
    month = F.year("mdate") * 12 + F.month("mdate")
    year = Window.partitionBy("permno").orderBy(month).rangeBetween(0, MONTHS)
    after = F.collect_list(F.when(F.col("p") > 0, F.col("p"))).over(year)
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    r = F.col("r")
    return (prices.withColumn("ps", after).where(F.size("ps") == MONTHS + 1)
            .withColumn("r", F.transform(F.sequence(F.lit(1), F.lit(MONTHS)),
                                         lambda k: F.get("ps", k) / F.get("ps", k - 1) - 1))
            .where(F.array_min("r") < F.array_max("r")).withColumn("mean", total(r) / MONTHS)
            .withColumn("r", F.transform("r", lambda x: x - F.col("mean")))
            .withColumn("length", F.sqrt(total(F.transform("r", lambda x: x * x))))
            .select("permno", F.col("mdate").alias("rdate"),
                    F.transform("r", lambda x: x / F.col("length")).alias("returns")))


def _pair_sums(left, right):
    """Sums over all pairs of a stock of either side of their overlap in owners and their comovement."""
    import numpy as np
    import pandas as pd

    a, b = np.unique(left["permno"]), np.unique(right["permno"])

    def products(of_return: bool):
        x, y = left[left["of_return"] == of_return], right[right["of_return"] == of_return]
        shared, out = np.intersect1d(x["dim"], y["dim"]), np.zeros((len(a), len(b)))
        for start in range(0, len(shared), COLUMNS_AT_ONCE):
            some = shared[start:start + COLUMNS_AT_ONCE]
            sides = []
            for stocks, rows in ((a, x), (b, y)):
                rows = rows[rows["dim"].isin(some)]
                side = np.zeros((len(stocks), len(some)))
                side[np.searchsorted(stocks, rows["permno"]), np.searchsorted(some, rows["dim"])] = rows["w"]
                sides.append(side)
            out += sides[0] @ sides[1].T
        return out

    # Within one block every pair shows up twice, and each stock with itself.
    pairs = np.ones((len(a), len(b)), dtype=bool)
    if len(a) and len(b) and left["i"].iloc[0] == left["j"].iloc[0]:
        pairs = a[:, None] < b[None, :]
    o, c = products(False)[pairs], products(True)[pairs]
    if not len(o):
        return pd.DataFrame(columns=["rdate", "n", "o", "c", "oo", "oc", "lowest", "highest"])
    return pd.DataFrame([(left["rdate"].iloc[0], len(o), o.sum(), c.sum(), o @ o, o @ c, o.min(), o.max())],
                        columns=["rdate", "n", "o", "c", "oo", "oc", "lowest", "highest"])


def common_owner_comovement(h: DataFrame, months: DataFrame, block_size: int = 512) -> DataFrame:
    """Overlap in ownership of all stock pairs of a quarter against their return correlation over the next year.

    Both are products of unit vectors: a stock's shares by manager, and its
    centred returns by month. The stocks of a quarter are hashed into blocks of
    about ``block_size``; each pair of blocks is one task that multiplies their
    matrices and gives out one row of sums, so no pair of stocks becomes a row.
    """
    shared_dir(h.sparkSession)
    profiles = yearly_return_profiles(months)
    own = held(h).select("rdate", "permno", "mgrno", "shares_adj")
    lengths = own.groupBy("rdate", "permno").agg(F.sqrt(F.sum(F.col("shares_adj") * F.col("shares_adj"))).alias("length"))
    stocks = lengths.join(profiles, ["rdate", "permno"]).checkpoint()
    owners = (own.join(stocks.select("rdate", "permno", "length"), ["rdate", "permno"])
              .select("rdate", "permno", F.lit(False).alias("of_return"), F.col("mgrno").alias("dim"),
                      (F.col("shares_adj") / F.col("length")).alias("w")))
    returns = (stocks.select("rdate", "permno", F.lit(True).alias("of_return"), F.posexplode("returns").alias("dim", "w"))
               .withColumn("dim", F.col("dim").cast("bigint")))
    rows = owners.unionByName(returns).checkpoint()
    counts = stocks.groupBy("rdate").agg(F.count(F.lit(1)).alias("n_stocks")).checkpoint()
    n_blocks = max(1, -(-(counts.agg(F.max("n_stocks")).first()[0] or 0) // block_size))
    block = F.pmod(F.xxhash64("permno"), F.lit(n_blocks)).cast("int")
    left = rows.withColumn("i", block).withColumn("j", F.explode(F.sequence("i", F.lit(n_blocks - 1))))
    # Fresh aliases give the right side its own column identities (it is the same data as the left).
    right = (rows.select(*[F.col(c).alias(c) for c in rows.columns])
             .withColumn("j", block).withColumn("i", F.explode(F.sequence(F.lit(0), "j"))))
    sums = (left.groupBy("rdate", "i", "j").cogroup(right.groupBy("rdate", "i", "j")).applyInPandas(_pair_sums, SUMS)
            .groupBy("rdate").agg(*[F.sum(x).alias(x) for x in ("n", "o", "c", "oo", "oc")],
                                  (F.max("highest") - F.min("lowest")).alias("spread")))
    c = F.col
    slope = safe_divide(c("oc") - c("o") * c("c") / c("n"), c("oo") - c("o") * c("o") / c("n"))
    return (sums.join(counts, "rdate")
            .select("rdate", "n_stocks", c("n").cast("bigint").alias("n_pairs"), (c("o") / c("n")).alias("mean_overlap"),
                    (c("c") / c("n")).alias("mean_comovement"), F.when(c("spread") > EQUAL, slope).alias("slope")))
