"""Regressions with one effect per stock and one per quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.functions import quarter_index
from stakeflow.operators.demand import DEPENDENT, with_past_return
from stakeflow.operators.holdings import held
from stakeflow.session import shared_dir

TERMS = ("ln_me", "past_return")
RESULT = "term string, estimate double, std_error double, t_stat double, n bigint"


def _within_stocks(batch, n_quarters: int):
    """Where each stock's rows start, and all rows' outcome, regressors and quarter indicators less their
    stock's averages."""
    import numpy as np

    sizes = batch["rows"].str.len().to_numpy() // 4
    values = np.concatenate(batch["rows"].to_list()).reshape(-1, 4)
    columns = np.zeros((len(values), 3 + n_quarters))
    columns[:, :3] = values[:, :3]
    columns[np.arange(len(values)), 3 + values[:, 3].astype(int)] = 1
    starts = np.cumsum(sizes) - sizes
    averages = np.add.reduceat(columns, starts) / sizes[:, None]
    return starts, columns - np.repeat(averages, sizes, axis=0)


def _products(n_quarters: int):
    """Sums of products of all columns, one row per task and pair of columns."""
    import numpy as np
    import pandas as pd

    def run(batches):
        total = np.zeros((3 + n_quarters, 3 + n_quarters))
        for batch in batches:
            if len(batch):
                columns = _within_stocks(batch, n_quarters)[1]
                total += columns.T @ columns
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "v": total.ravel()})

    return run


def _clustered(n_quarters: int, effects, slopes):
    """Sums over stocks of the products of their summed regressor x residual."""
    import numpy as np
    import pandas as pd

    def run(batches):
        total = np.zeros((2, 2))
        for batch in batches:
            if len(batch):
                starts, columns = _within_stocks(batch, n_quarters)
                free = columns[:, :3] - columns[:, 3:] @ effects
                residual = free[:, 0] - free[:, 1:] @ slopes
                scores = np.add.reduceat(free[:, 1:] * residual[:, None], starts)
                total += scores.T @ scores
        yield pd.DataFrame({"i": [0, 0, 1, 1], "j": [0, 1, 0, 1], "v": total.ravel()})

    return run


def _summed(stocks: DataFrame, kernel, size: int):
    import numpy as np

    out = np.zeros((size, size))
    for r in stocks.mapInPandas(kernel, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).collect():
        out[r.i, r.j] = r.v
    return out


def ownership_fixed_effects(h: DataFrame, sq: DataFrame) -> DataFrame:
    """How institutional ownership follows size and past return, net of stock and quarter effects.

    Stock effects vanish by subtracting each stock's averages, which needs one
    stock's quarters at a time. Tasks add up the products of what is left, so the
    driver only solves a system as large as the number of quarters. Standard
    errors are clustered by stock. All values are NULL without a unique fit.
    """
    import numpy as np

    spark = h.sparkSession
    shared_dir(spark)
    owned = held(h).groupBy("permno", "rdate").agg(F.sum("shares_adj").alias("io_total"))
    rows = (with_past_return(sq).where(F.col("tso") > 0).join(owned, ["permno", "rdate"], "left")
            .select("permno", (F.coalesce("io_total", F.lit(0.0)) / F.col("tso")).alias("y"), F.log("me").alias("x1"),
                    F.col("past_return").alias("x2"), quarter_index("rdate").alias("q")).checkpoint())
    n, first, last, *squares = rows.agg(F.count(F.lit(1)), F.min("q"), F.max("q"), F.sum(F.col("x1") * F.col("x1")),
                                        F.sum(F.col("x2") * F.col("x2"))).first()
    none = spark.createDataFrame([(term, None, None, None, n) for term in TERMS], RESULT)
    if not n:
        return none
    n_quarters = last - first + 1
    values = F.array("y", "x1", "x2", (F.col("q") - first).cast("double"))
    stocks = rows.groupBy("permno").agg(F.flatten(F.collect_list(values)).alias("rows")).select("rows")
    products = _summed(stocks, _products(n_quarters), 3 + n_quarters)
    within, crossed = products[:3, :3], products[3:, :3]
    effects = np.linalg.pinv(products[3:, 3:], rcond=1e-10, hermitian=True) @ crossed
    free = within - crossed.T @ effects
    left, spread = np.diag(free)[1:], np.diag(within)[1:]
    if (spread <= DEPENDENT ** 2 * np.array(squares)).any() or (left <= DEPENDENT * spread).any():
        return none
    sd = np.sqrt(left)
    if 1 - abs(free[1, 2] / sd[0] / sd[1]) <= DEPENDENT:
        return none
    inverse = np.linalg.inv(free[1:, 1:] / np.outer(sd, sd)) / np.outer(sd, sd)
    slopes = inverse @ free[1:, 0]
    errors = np.sqrt(np.diag(inverse @ _summed(stocks, _clustered(n_quarters, effects, slopes), 2) @ inverse))
    return spark.createDataFrame([(term, float(b), float(e), float(b / e) if e else None, n)
                                  for term, b, e in zip(TERMS, slopes, errors)], RESULT)
