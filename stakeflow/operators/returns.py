"""Do ownership signals predict stock returns, and how did managers' portfolios do?

Returns run from one quarter end to the next and come from quarter-end market
data, which has one row per listed security and quarter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakeflow.functions import next_quarter_end, safe_divide
from stakeflow.operators.holdings import held
from stakeflow.operators.relational import broadcast_if_small, with_deciles

REGRESSORS = ("dbreadth", "ior", "ioc_hhi", "ln_me")
# Below this smallest eigenvalue of their correlations, regressors count as linearly dependent.
DEPENDENT = 1e-12


def next_quarter_returns(sq: DataFrame) -> DataFrame:
    """``permno, rdate, p, tso, me, ret`` for stocks with shares outstanding.

    ``ret`` is the price change up to the next calendar quarter end, NULL unless
    both prices are known and the first is above 0.
    """
    w = Window.partitionBy("permno").orderBy("qdate")
    next_p = F.when(F.lead("qdate").over(w) == next_quarter_end("qdate"), F.lead("p").over(w))
    return (sq.withColumn("ret", F.when(F.col("p") > 0, safe_divide(next_p, "p") - 1))
            .where(F.col("tso") > 0).select("permno", F.col("qdate").alias("rdate"), "p", "tso", "me", "ret"))


def weighted_mean(value: str, weight: Column) -> Column:
    """Average of ``value`` over the rows that have one."""
    return safe_divide(F.sum(weight * F.col(value)), F.sum(F.when(F.col(value).isNotNull(), weight)))


def breadth_portfolio_returns(metrics: DataFrame, sq: DataFrame) -> DataFrame:
    """Next-quarter return of each quarter's stocks by decile of change in breadth.

    Stocks without a return are ranked too, so a decile does not depend on what
    happens after its date.
    """
    rows = metrics.where(F.col("dbreadth").isNotNull()).join(next_quarter_returns(sq), ["permno", "rdate"])
    return with_deciles(rows, "dbreadth").groupBy("rdate", "decile").agg(
        F.count(F.lit(1)).alias("n_stocks"), F.count("ret").alias("n_returns"),
        F.avg("dbreadth").alias("mean_dbreadth"), F.avg("ret").alias("ew_return"),
        weighted_mean("ret", F.col("me")).alias("vw_return"))


def _coefficients(batches):
    """Least-squares coefficients of each quarter from its means and covariances."""
    import numpy as np
    import pandas as pd

    k = len(REGRESSORS)
    for batch in batches:
        rows = []
        for q in batch.itertuples(index=False):
            cov, with_ret, means = np.reshape(q.cov, (k, k)), np.array(q.with_ret), np.array(q.means)
            sd = np.sqrt(np.diag(cov))
            if q.n <= k or (sd <= DEPENDENT * np.abs(means)).any():
                continue
            correlations = cov / np.outer(sd, sd)
            if np.linalg.eigvalsh(correlations)[0] < DEPENDENT:
                continue
            slopes = np.linalg.solve(correlations, with_ret / sd) / sd
            found = [q.mean_ret - slopes @ means, *slopes]
            rows += [(q.rdate, term, float(b), q.n) for term, b in zip(("const", *REGRESSORS), found)]
        yield pd.DataFrame(rows, columns=["rdate", "term", "estimate", "n"])


def ownership_return_regressions(metrics: DataFrame, sq: DataFrame) -> DataFrame:
    """Cross-sectional regressions of next-quarter returns, and the averages of their coefficients.

    One row per quarter and term, and one per term with a NULL ``rdate``: the
    average over quarters with its t statistic. Spark reduces each quarter to
    its means and covariances, so no task gathers a quarter's stocks. Quarters
    whose regressors are linearly dependent have no unique fit and are left out.
    """
    rows = (metrics.where(F.col("dbreadth").isNotNull()).join(next_quarter_returns(sq), ["permno", "rdate"])
            .where((F.col("me") > 0) & F.col("ret").isNotNull())
            .select("rdate", "ret", "dbreadth", (F.col("io_total") / F.col("tso")).alias("ior"), "ioc_hhi",
                    F.log("me").alias("ln_me")))
    moments = rows.groupBy("rdate").agg(
        F.count(F.lit(1)).alias("n"), F.avg("ret").alias("mean_ret"),
        F.array(*[F.avg(x) for x in REGRESSORS]).alias("means"),
        F.array(*[F.covar_pop(x, "ret") for x in REGRESSORS]).alias("with_ret"),
        F.array(*[F.covar_pop(x, y) for x in REGRESSORS for y in REGRESSORS]).alias("cov"))
    fitted = moments.mapInPandas(_coefficients, "rdate date, term string, estimate double, n bigint")
    both = fitted.rollup("term", "rdate").agg(
        F.grouping_id().alias("_level"), F.avg("estimate").alias("estimate"), F.max("n").alias("_stocks"),
        F.count(F.lit(1)).alias("_quarters"), F.stddev_samp("estimate").alias("_s"))
    average = F.col("_level") == 1
    t_stat = safe_divide(F.col("estimate"), F.col("_s") / F.sqrt("_quarters"))
    return both.where(F.col("_level") <= 1).select(
        "rdate", "term", "estimate", F.when(average, F.col("_quarters")).otherwise(F.col("_stocks")).alias("n"),
        F.when(average, t_stat).alias("t_stat"))


def manager_performance(h: DataFrame, sq: DataFrame) -> DataFrame:
    """Next-quarter return of each manager's reported portfolio, and of stocks of similar size.

    The benchmark of a stock is the value-weighted return of its size decile.
    Positions are valued at the report date, so late reports count like others.
    """
    stocks = with_deciles(next_quarter_returns(sq).where(F.col("me").isNotNull()), "me").where(F.col("ret").isNotNull())
    stocks = stocks.checkpoint()
    benchmark = stocks.groupBy("rdate", "decile").agg(weighted_mean("ret", F.col("me")).alias("bench"))
    priced = stocks.join(benchmark, ["rdate", "decile"]).select("permno", "rdate", "p", "ret", "bench")
    value = F.col("shares_adj") * F.col("p")
    return (held(h).select("mgrno", "permno", "rdate", "shares_adj")
            .join(broadcast_if_small(priced), ["permno", "rdate"]).groupBy("mgrno", "rdate")
            .agg(F.count(F.lit(1)).alias("n_stocks"), weighted_mean("ret", value).alias("port_return"),
                 weighted_mean("bench", value).alias("bench_return")))
