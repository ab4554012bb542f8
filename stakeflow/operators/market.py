"""Monthly stock file -> adjusted monthly values and quarter-end market data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.config import DEFAULT, Params
from stakeflow.functions import as_date, month_end, nan_to_null, quarter_end, safe_divide

MARKET_VALUES = ("shrout", "mthprc", "mthcumfacpr", "mthcumfacshr")


def common_stock_universe(stock_monthly: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Rows whose universe codes are exactly those of ordinary US common stock.

    Plain equality and IN predicates, so they are pushed into the Parquet or JDBC scan.
    """
    c = F.col
    return stock_monthly.where(
        (c("sharetype") == params.share_type)
        & (c("securitytype") == params.security_type)
        & (c("securitysubtype") == params.security_subtype)
        & (c("usincflg") == params.us_incorporated)
        & c("issuertype").isin(*params.issuer_types)
    )


def in_period(df: DataFrame, date_col: str, params: Params = DEFAULT) -> DataFrame:
    """Rows with ``date_col`` in the sample period, both ends included."""
    return df.where(F.col(date_col).between(as_date(params.start), as_date(params.end)))


def period_stock_rows(stock_monthly: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Common-stock rows in the period with NaN turned into NULL."""
    rows = in_period(common_stock_universe(stock_monthly, params), "mthcaldt", params)
    return rows.select("permno", "mthcaldt", *[nan_to_null(x).alias(x) for x in MARKET_VALUES])


def with_adjusted_values(df: DataFrame) -> DataFrame:
    """Adds ``p = |mthprc| / mthcumfacpr``, ``tso = shrout * mthcumfacshr * 1000`` and
    ``me = p * tso / 1e6``; each is NULL when an operand is NULL or a divisor is 0."""
    p = safe_divide(F.abs("mthprc"), "mthcumfacpr")
    tso = F.col("shrout") * F.col("mthcumfacshr") * F.lit(1000.0)
    return df.withColumn("p", p).withColumn("tso", tso).withColumn("me", F.col("p") * F.col("tso") / F.lit(1e6))


def monthly_market_values(stock_monthly: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """One row per common stock and month in the period, with month and quarter ends.

    Rows repeated for one (permno, mthcaldt) are copies, so any one of them stands for all.
    """
    rows = period_stock_rows(stock_monthly, params).dropDuplicates(["permno", "mthcaldt"])
    return (with_adjusted_values(rows)
            .select("permno", "mthcaldt", month_end("mthcaldt").alias("mdate"),
                    quarter_end("mthcaldt").alias("qdate"), "p", "tso", "me"))


def security_quarters(stock_monthly: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Quarter-end market data: one row per security and calendar quarter.

    Values come from the latest month of the quarter, so a security last seen
    mid-quarter keeps that month's values. ``max_by`` per value column keeps a
    fixed-width buffer, so this is a hash aggregate with map-side combining.
    """
    rows = period_stock_rows(stock_monthly, params).withColumn("qdate", quarter_end("mthcaldt"))
    last = rows.groupBy("permno", "qdate").agg(
        *[F.max_by(x, "mthcaldt").alias(x) for x in MARKET_VALUES])
    return (with_adjusted_values(last)
            .select("permno", "qdate", F.col("mthcumfacshr").alias("cfacshr"), "p", "tso", "me"))


def split_events(stock_monthly: DataFrame) -> DataFrame:
    """Changes in a security's cumulative share factor between consecutive observed months.

    ``split_ratio = prev_factor / factor``: above 1 a split, below 1 a reverse split.
    The window is partitioned by security, whose history is a few hundred months.
    """
    from pyspark.sql import Window

    rows = (stock_monthly
            .where(F.col("mthcumfacshr").isNotNull() & ~F.isnan("mthcumfacshr"))
            .select("permno", "mthcaldt", F.col("mthcumfacshr").alias("factor"))
            .dropDuplicates(["permno", "mthcaldt", "factor"]))
    w = Window.partitionBy("permno").orderBy("mthcaldt", "factor")
    with_prev = rows.select(
        "permno", "mthcaldt", "factor",
        F.lag("mthcaldt").over(w).alias("prev_mthcaldt"),
        F.lag("factor").over(w).alias("prev_factor"))
    return (with_prev.where(F.col("prev_factor").isNotNull() & (F.col("prev_factor") != F.col("factor")))
            .select("permno", "mthcaldt", "prev_mthcaldt", "prev_factor", "factor",
                    safe_divide("prev_factor", "factor").alias("split_ratio")))


def market_data_checks(stock_monthly: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Per quarter, counts of suspect values among common-stock rows in the period.

    One scan: rows are first collapsed to distinct rows with their repeat
    count, then each check sums the repeat counts of the rows it flags.
    """
    rows = in_period(common_stock_universe(stock_monthly, params), "mthcaldt", params)
    c = F.col

    def missing(x: str):
        return c(x).isNull() | F.isnan(x)

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, c("_copies"))), F.lit(0)).cast("bigint")

    distinct = rows.groupBy(*stock_monthly.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_q = distinct.withColumn("qdate", quarter_end("mthcaldt"))
    return per_q.groupBy("qdate").agg(
        F.sum("_copies").alias("n_rows"),
        rows_where(c("mthprc") < 0).alias("n_negative_price"),
        rows_where(missing("mthprc")).alias("n_missing_price"),
        rows_where(c("mthcumfacpr") == 0).alias("n_zero_price_factor"),
        rows_where(missing("mthcumfacshr")).alias("n_missing_share_factor"),
        rows_where(missing("shrout") | (c("shrout") <= 0)).alias("n_bad_shrout"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("n_repeated"))
