"""Institutions' demand for stocks: what it depends on, whether it persists, and what their money flows do to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakeflow.functions import next_quarter_end, previous_quarter_end, quarter_index, safe_divide
from stakeflow.operators.holdings import held
from stakeflow.operators.relational import broadcast_if_small
from stakeflow.operators.trades import manager_flows, priced_changes

# Below this share of its own size, a spread counts as rounding: the variable is constant, or follows from the others.
DEPENDENT = 1e-12


def with_past_return(sq: DataFrame) -> DataFrame:
    """``permno, rdate, p, tso, me, past_return`` of stocks with a market value and a price a year earlier.

    ``past_return`` is the price change since the quarter end four calendar quarters before.
    """
    year_ago = Window.partitionBy("permno").orderBy(quarter_index("qdate")).rangeBetween(-4, -4)
    before = F.max("p").over(year_ago)
    return (sq.withColumn("_before", before).where((F.col("me") > 0) & (F.col("_before") > 0))
            .select("permno", F.col("qdate").alias("rdate"), "p", "tso", "me",
                    (F.col("p") / F.col("_before") - 1).alias("past_return")))


def _varies(variance: str, mean: str) -> Column:
    return F.sqrt(variance) > DEPENDENT * F.abs(mean)


def manager_demand_curves(h: DataFrame, sq: DataFrame, min_holdings: int = 30) -> DataFrame:
    """How the size of each manager's positions depends on a stock's market value and past return.

    One least-squares fit per manager and quarter of the logarithm of position
    value. A manager that owns the same fraction of every stock has a
    ``size_slope`` of 1 and a ``return_slope`` of 0. Spark reduces every fit to
    its means and covariances before the shuffle, so an index manager costs no
    more than others. Fits without unique coefficients are left out.
    """
    stocks = broadcast_if_small(with_past_return(sq).select("permno", "rdate", "p", F.log("me").alias("s"),
                                                            F.col("past_return").alias("r")))
    rows = (held(h).select("mgrno", "permno", "rdate", "shares_adj").join(stocks, ["permno", "rdate"])
            .withColumn("v", F.log(F.col("shares_adj") * F.col("p"))))
    moments = rows.groupBy("mgrno", "rdate").agg(
        F.count(F.lit(1)).alias("n_stocks"), *[F.avg(x).alias(f"mean_{x}") for x in "vsr"],
        *[F.covar_pop(x, y).alias(x + y) for x, y in ("vv", "ss", "rr", "sr", "sv", "rv")])
    c = F.col
    # The share of either regressor's variance that the other leaves.
    free = 1 - safe_divide(c("sr") * c("sr"), c("ss") * c("rr"))
    unique = _varies("ss", "mean_s") & _varies("rr", "mean_r") & (free > DEPENDENT)
    size = (c("sv") - c("rv") * c("sr") / c("rr")) / (c("ss") * c("free"))
    past = (c("rv") - c("sv") * c("sr") / c("ss")) / (c("rr") * c("free"))
    explained = (c("size_slope") * c("sv") + c("return_slope") * c("rv")) / c("vv")
    return (moments.where(c("n_stocks") >= min_holdings).withColumn("free", free).where(unique)
            .withColumn("size_slope", size).withColumn("return_slope", past)
            .select("mgrno", "rdate", "n_stocks",
                    (c("mean_v") - c("size_slope") * c("mean_s") - c("return_slope") * c("mean_r")).alias("intercept"),
                    "size_slope", "return_slope", F.when(_varies("vv", "mean_v"), explained).alias("r2")))


def institutional_demand_persistence(changes: DataFrame) -> DataFrame:
    """Correlation of stocks' share of buyers with that of the quarter before, and who accounts for it.

    ``own_part`` comes from managers that repeat their own trades, ``others_part``
    from managers that follow others. All pairs of traders of a stock count, but
    only a manager's pair with itself is ever formed: the rest is the difference.
    """
    traded = changes.where(F.col("trade") != 0).select("mgrno", "permno", "rdate",
                                                       (F.col("trade") > 0).cast("int").alias("buy"))
    own = Window.partitionBy("mgrno", "permno").orderBy("rdate")
    buy_before = F.when(F.lag("rdate").over(own) == previous_quarter_end("rdate"), F.lag("buy").over(own))
    stocks = traded.withColumn("before", buy_before).groupBy("permno", "rdate").agg(
        F.count(F.lit(1)).alias("n"), F.avg("buy").alias("f"), F.count("before").alias("both"),
        F.coalesce(F.sum(F.when(F.col("before").isNotNull(), F.col("buy"))), F.lit(0)).alias("now"),
        F.coalesce(F.sum("before"), F.lit(0)).alias("then"),
        F.coalesce(F.sum(F.col("before") * F.col("buy")), F.lit(0)).alias("twice"))
    w = Window.partitionBy("permno").orderBy("rdate")
    adjacent = F.lag("rdate").over(w) == previous_quarter_end("rdate")
    pairs = (stocks.withColumn("f0", F.when(adjacent, F.lag("f").over(w))).withColumn("n0", F.lag("n").over(w))
             .where(F.col("f0").isNotNull()))
    weight = F.col("n") * F.col("n0")
    c = F.col
    quarters = pairs.groupBy("rdate").agg(
        F.count(F.lit(1)).alias("n_stocks"), F.avg("f").alias("m"), F.avg("f0").alias("m0"),
        F.stddev_pop("f").alias("s"), F.stddev_pop("f0").alias("s0"), F.covar_pop("f", "f0").alias("cov"),
        ((F.min("f") < F.max("f")) & (F.min("f0") < F.max("f0"))).alias("varies"),
        *[F.avg(c(x) / weight).alias(x) for x in ("both", "now", "then", "twice")])
    # The average of (buy - m)(buy before - m0) / weight, multiplied out.
    repeated = c("twice") - c("m0") * c("now") - c("m") * c("then") + c("m") * c("m0") * c("both")
    scale = F.when(c("varies"), c("s") * c("s0"))
    return (quarters.withColumn("persistence", safe_divide("cov", scale))
            .withColumn("own_part", safe_divide(repeated, scale))
            .select("rdate", "n_stocks", "persistence", "own_part",
                    (c("persistence") - c("own_part")).alias("others_part")))


def ownership_fragility(h: DataFrame, changes: DataFrame, sq: DataFrame, window: int = 8) -> DataFrame:
    """Variance of the trades that each stock's present holders would have made on their recent money flows.

    Each manager's flows of the last ``window`` quarters form one row of that
    many columns, so a holding is read once and never multiplied by quarters.
    A holder without a flow in a quarter adds nothing there; quarters in which no
    manager has a flow do not count.
    """
    flows = manager_flows(priced_changes(changes, sq)).checkpoint()
    lags = range(window)
    # A flow of quarter s is seen from the report dates s, s + 1, ..., s + window - 1.
    later, dates = F.col("rdate"), []
    for lag in lags:
        dates.append(F.struct(F.lit(lag).alias("lag"), later.alias("rdate")))
        later = next_quarter_end(later)
    seen = flows.select("mgrno", "flow", F.explode(F.array(*dates)).alias("d")).select("mgrno", "flow", "d.*")
    recent = seen.groupBy("mgrno", "rdate").agg(*[F.max(F.when(F.col("lag") == i, F.col("flow"))).alias(f"f{i}")
                                                  for i in lags])
    known = seen.groupBy("rdate").agg(F.collect_set("lag").alias("lags"))
    stocks = broadcast_if_small(sq.where(F.col("tso") > 0).select("permno", F.col("qdate").alias("rdate"), "tso"))
    rows = (held(h).select("mgrno", "permno", "rdate", "shares_adj").join(stocks, ["permno", "rdate"])
            .join(broadcast_if_small(recent), ["mgrno", "rdate"], "left"))
    owned = F.col("shares_adj") / F.col("tso")
    trades = rows.groupBy("permno", "rdate").agg(
        F.array(*[F.coalesce(F.sum(owned * F.col(f"f{i}")), F.lit(0.0)) for i in lags]).alias("all"))
    xs = F.transform("lags", lambda lag: F.get("all", lag))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    n = F.col("n_quarters")
    return (trades.join(broadcast_if_small(known), "rdate").withColumn("xs", xs)
            .withColumn("n_quarters", F.size("xs")).withColumn("mean", total(F.col("xs")) / n)
            .select("permno", "rdate", "n_quarters",
                    safe_divide(total(F.transform("xs", lambda x: (x - F.col("mean")) * (x - F.col("mean")))),
                                n - 1).alias("fragility")))
