"""Trades inferred from consecutive quarterly holdings, and what they say about managers and stocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakeflow.functions import next_quarter_end, quarter_index, safe_divide
from stakeflow.operators.holdings import held
from stakeflow.operators.relational import broadcast_if_small


def position_changes(h: DataFrame, fq: DataFrame) -> DataFrame:
    """Each manager's change in split-adjusted shares of each security between adjacent quarters.

    Only quarters where the manager filed both then and in the quarter before
    count. Every holding gives two rows: what is held now, at its own quarter, and
    what was held before, at the next one. Their sums per (mgrno, permno, rdate)
    bring both together with one pass over the holdings and one shuffle.
    """
    none = F.lit(0.0)
    sides = F.array(F.struct(F.col("rdate"), F.col("shares_adj").alias("now"), none.alias("prev")),
                    F.struct(next_quarter_end("rdate").alias("rdate"), none.alias("now"),
                             F.col("shares_adj").alias("prev")))
    held_rows = held(h).select("mgrno", "permno", F.explode(sides).alias("s")).select("mgrno", "permno", "s.*")
    filed = fq.select("mgrno", "rdate")
    both = broadcast_if_small(
        filed.join(filed.select("mgrno", next_quarter_end("rdate").alias("rdate")), ["mgrno", "rdate"]))
    moves = (held_rows.join(both, ["mgrno", "rdate"]).groupBy("mgrno", "permno", "rdate")
             .agg(F.sum("prev").alias("shares_prev"), F.sum("now").alias("shares_now")))
    return moves.withColumn("trade", F.col("shares_now") - F.col("shares_prev"))


def stock_trade_flows(changes: DataFrame) -> DataFrame:
    """Per stock and quarter: buyers, sellers, unchanged holders and net and gross shares traded."""
    t = F.col("trade")
    return changes.groupBy("permno", "rdate").agg(
        F.count_if(t > 0).alias("n_buyers"), F.count_if(t < 0).alias("n_sellers"),
        F.count_if(t == 0).alias("n_unchanged"), F.sum(t).alias("net_trade"),
        F.coalesce(F.sum(F.when(t > 0, t)), F.lit(0.0)).alias("gross_buys"),
        F.coalesce(F.sum(F.when(t < 0, -t)), F.lit(0.0)).alias("gross_sells"))


def expected_abs_deviation(n: str, p: str) -> F.Column:
    """E|B/n - p| for B ~ Binomial(n, p), summed over k = 0..n inside the JVM.

    The probabilities are built in log space (log C(n,k) accumulated term by
    term), so large ``n`` neither overflows nor underflows to a wrong zero.
    """
    nn, pp = F.col(n), F.col(p)
    ks = F.sequence(F.lit(0), nn.cast("int"))
    lp, lq = F.log(pp), F.log(F.lit(1.0) - pp)
    start = F.struct(F.lit(0.0).alias("logc"), F.lit(0.0).alias("total"))

    def step(acc, k):
        logc = F.when(k == 0, F.lit(0.0)).otherwise(acc["logc"] + F.log(nn - k + 1) - F.log(k))
        term = F.exp(logc + k * lp + (nn - k) * lq) * F.abs(k / nn - pp)
        return F.struct(logc.alias("logc"), (acc["total"] + term).alias("total"))

    summed = F.aggregate(ks, start, step)["total"]
    return F.when((pp <= 0) | (pp >= 1), F.lit(0.0)).otherwise(summed)


def herding_measure(flows: DataFrame, min_traders: int = 5) -> DataFrame:
    """Herding per stock and quarter: |p_buy - p_bar| minus its expectation under no herding.

    ``p_bar`` is the quarter's share of buyers among all traders; the per-quarter
    totals are one row per quarter, joined back.
    """
    f = flows.withColumn("n", F.col("n_buyers") + F.col("n_sellers"))
    totals = (f.where(F.col("n") > 0).groupBy("rdate")
              .agg((F.sum("n_buyers") / F.sum("n")).alias("p_bar")))
    rows = f.where(F.col("n") >= min_traders).join(totals, "rdate")
    rows = rows.withColumn("p_buy", F.col("n_buyers") / F.col("n"))
    # The expectation depends on the quarter and the number of traders only.
    expected = (rows.select("rdate", "n", "p_bar").distinct()
                .select("rdate", "n", expected_abs_deviation("n", "p_bar").alias("adj_factor")))
    rows = rows.join(expected, ["rdate", "n"])
    return rows.select("permno", "rdate", F.col("n").alias("n_traders"), "p_buy", "p_bar", "adj_factor",
                       (F.abs(F.col("p_buy") - F.col("p_bar")) - F.col("adj_factor")).alias("herding"))


def manager_turnover(changes: DataFrame, sq: DataFrame) -> DataFrame:
    """Churn per manager and quarter: min(buys, sells) in value over average portfolio value."""
    px = sq.select("permno", "qdate", "p")
    now_p = broadcast_if_small(px.select("permno", F.col("qdate").alias("rdate"), F.col("p").alias("p_now")))
    prev_p = broadcast_if_small(px.select("permno", next_quarter_end("qdate").alias("rdate"), F.col("p").alias("p_prev")))
    rows = changes.join(now_p, ["permno", "rdate"], "left").join(prev_p, ["permno", "rdate"], "left")
    t, pn, pp = F.col("trade"), F.col("p_now"), F.col("p_prev")
    z = F.lit(0.0)
    agg = rows.groupBy("mgrno", "rdate").agg(
        F.coalesce(F.sum(F.when(t > 0, t * pn)), z).alias("buys"),
        F.coalesce(F.sum(F.when(t < 0, -t * pn)), z).alias("sells"),
        F.coalesce(F.sum(F.col("shares_now") * pn), z).alias("aum_now"),
        F.coalesce(F.sum(F.col("shares_prev") * pp), z).alias("aum_prev"))
    churn = safe_divide(F.least("buys", "sells"), (F.col("aum_now") + F.col("aum_prev")) / 2)
    return agg.withColumn("churn", churn)


def holding_spells(h: DataFrame) -> DataFrame:
    """Maximal runs of consecutive quarters in which a manager holds a security.

    Gaps-and-islands: within (mgrno, permno), ``quarter_index - row_number`` is
    constant along a run. The window holds one manager's history of one
    security, a few dozen rows at most.
    """
    rows = held(h).select("mgrno", "permno", "rdate", "shares_adj")
    w = Window.partitionBy("mgrno", "permno").orderBy("rdate")
    island = quarter_index("rdate") - F.row_number().over(w)
    runs = rows.withColumn("_island", island)
    return (runs.groupBy("mgrno", "permno", "_island")
            .agg(F.min("rdate").alias("first_rdate"), F.max("rdate").alias("last_rdate"),
                 F.count(F.lit(1)).cast("int").alias("n_quarters"), F.avg("shares_adj").alias("mean_shares_adj"))
            .drop("_island"))


def position_initiations(changes: DataFrame) -> DataFrame:
    """Per stock and quarter: managers opening a new position, closing one out, and keeping one.

    Among managers that filed in both quarters, an initiation is a holding now
    with none the quarter before, a termination the reverse; ``net_owner_change``
    is their difference, the part of the change in owners that continuing
    filers account for.
    """
    prev, now = F.col("shares_prev"), F.col("shares_now")
    return changes.groupBy("permno", "rdate").agg(
        F.count_if((prev == 0) & (now > 0)).alias("n_initiations"),
        F.count_if((prev > 0) & (now == 0)).alias("n_terminations"),
        F.count_if((prev > 0) & (now > 0)).alias("n_continuing"),
    ).withColumn("net_owner_change", F.col("n_initiations") - F.col("n_terminations"))


def priced_changes(changes: DataFrame, sq: DataFrame) -> DataFrame:
    """Position changes with the stock's price ``p`` at the report date, NULL if unknown."""
    p = broadcast_if_small(sq.select("permno", F.col("qdate").alias("rdate"), "p"))
    return changes.join(p, ["permno", "rdate"], "left")


def manager_flows(priced: DataFrame) -> DataFrame:
    """``mgrno, rdate, flow``: the growth of each manager's portfolio at constant prices, where it is known."""
    return (priced.where(F.col("p").isNotNull()).groupBy("mgrno", "rdate")
            .agg(safe_divide(F.sum(F.col("trade") * F.col("p")), F.sum(F.col("shares_prev") * F.col("p"))).alias("flow"))
            .where(F.col("flow").isNotNull()))


def flow_induced_trading(changes: DataFrame, sq: DataFrame) -> DataFrame:
    """Trades in each stock that its holders' money flows explain, next to those they made.

    If a manager scaled all positions alike, it would trade the share of its
    flow of each of them.
    """
    # Read twice: for the managers' flows and for their positions.
    rows = priced_changes(changes, sq).checkpoint()
    flows = manager_flows(rows)
    before = F.col("shares_prev")
    return (rows.where(before > 0).join(broadcast_if_small(flows), ["mgrno", "rdate"]).groupBy("permno", "rdate")
            .agg(F.count(F.lit(1)).alias("n_managers"), F.sum(before).alias("held_before"),
                 F.sum(before * F.col("flow")).alias("expected_trade"), F.sum("trade").alias("actual_trade"))
            .withColumn("pressure", F.col("expected_trade") / F.col("held_before")))
