"""Data-quality views of the raw inputs: what the pipeline drops, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.config import DEFAULT, Params
from stakeflow.functions import usable_positive
from stakeflow.operators.holdings import mapped_positions, with_market
from stakeflow.operators.relational import broadcast_if_small


def position_conflicts(fq: DataFrame, positions: DataFrame, security_names: DataFrame, sq: DataFrame,
                       params: Params = DEFAULT) -> DataFrame:
    """Security-quarter-manager keys with competing positions of different size."""
    rows = with_market(mapped_positions(fq, positions, security_names, params), sq)
    agg = rows.groupBy("permno", "rdate", "mgrno").agg(
        F.count_distinct("shares").alias("n_values"), F.max("shares").alias("kept_shares"),
        F.sum_distinct("shares").alias("_all"))
    return (agg.where(F.col("n_values") >= 2)
            .select("permno", "rdate", "mgrno", "n_values", "kept_shares",
                    (F.col("_all") - F.col("kept_shares")).alias("dropped_shares")))


def lost_holdings_no_market(fq: DataFrame, positions: DataFrame, security_names: DataFrame, sq: DataFrame,
                            params: Params = DEFAULT) -> DataFrame:
    """Per quarter, mapped positions lost because the stock has no market row at the vintage.

    One pass over the positions: each mapped (security, quarter, manager) key
    is marked kept or lost by a left join to the market keys (one row per
    security and quarter end), and both counts come from the same aggregate.
    ``n_kept`` counts the keys that reach holdings.
    """
    keys = (mapped_positions(fq, positions, security_names, None)
            .select("permno", "rdate", "mgrno", "fdate").distinct())
    market_keys = broadcast_if_small(sq.select("permno", F.col("qdate").alias("fdate"), F.lit(True).alias("_priced")))
    marked = keys.join(market_keys, ["permno", "fdate"], "left")
    lost = F.col("_priced").isNull()
    pair = F.struct("permno", "mgrno")
    per_q = marked.groupBy("rdate").agg(
        F.count_distinct(F.when(lost, pair)).alias("n_lost"),
        F.count_distinct(F.when(lost & (F.col("fdate") > F.col("rdate")), pair)).alias("n_lost_late"),
        F.count_if(~lost).alias("n_kept"))
    return per_q.where(F.col("n_lost") > 0).select("rdate", "n_lost", "n_lost_late", "n_kept")


def orphan_positions(positions: DataFrame, filings: DataFrame) -> DataFrame:
    """Position vintages that no filing row announces."""
    pos = positions.where(F.col("mgrno").isNotNull() & F.col("fdate").isNotNull())
    announced = broadcast_if_small(
        filings.where(F.col("mgrno").isNotNull() & F.col("fdate").isNotNull()).select("mgrno", "fdate").distinct())
    sh = F.col("shares")
    ok = sh.isNotNull() & ~F.isnan(sh)
    return (pos.join(announced, ["mgrno", "fdate"], "left_anti")
            .groupBy("mgrno", "fdate")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("cusip").alias("n_cusips"),
                 F.coalesce(F.sum(F.when(ok, sh)), F.lit(0.0)).alias("total_shares")))


def position_reject_reason() -> F.Column:
    """The first failed check of a raw position line, NULL when the line is usable."""
    c, sh = F.col, F.col("shares")
    return (F.when(c("mgrno").isNull(), "missing mgrno")
            .when(c("fdate").isNull(), "missing fdate")
            .when(c("cusip").isNull(), "missing cusip")
            .when(sh.isNull(), "missing shares")
            .when(F.isnan(sh), "shares not a number")
            .when(sh <= 0, "shares not positive"))


def split_positions(positions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable distinct lines, unusable lines with a reason)."""
    tagged = positions.withColumn("reason", position_reject_reason())
    usable = tagged.where(F.col("reason").isNull()).drop("reason").distinct()
    rejected = tagged.where(F.col("reason").isNotNull())
    return usable, rejected
