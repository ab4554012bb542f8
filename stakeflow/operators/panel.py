"""Holdings + market data + classifications -> the stock-by-quarter ownership panel.

The panel keeps every security-quarter with positive shares outstanding; the
metrics, the breadth lag and the type shares all come from a single aggregate
over held positions (the classification counts are joined on (mgrno, year)
first, which never fans out because they are one row per manager-year).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeflow.config import DEFAULT, Params
from stakeflow.functions import safe_divide
from stakeflow.operators.holdings import held
from stakeflow.operators.metrics import COMPONENT_COLUMNS, component_aggregates, with_breadth_change
from stakeflow.operators.relational import broadcast_if_small

PANEL_COLUMNS = ("permno", "rdate", "numowners", "io_total", "ioc_hhi", "dbreadth", "cfacshr", "p", "tso", "me",
                 "io_missing", "ior", "io_g1", "io_ded", "io_qix", "io_tra")


def class_counts(classes: DataFrame, column: str, values: tuple[str, ...]) -> DataFrame:
    """Per manager and year, how many classification rows carry each value of ``column``.

    Repeated rows count again, which is how a repeated classification weighs
    more than once in the ratios. One row per (mgrno, year): its size follows
    managers and years, not holdings.
    """
    return (classes.where(F.col("mgrno").isNotNull() & F.col("year").isNotNull())
            .groupBy("mgrno", "year")
            .agg(*[F.count_if(F.col(column) == v).alias(f"n_{v.lower()}") for v in values]))


def class_presence(classes: DataFrame, column: str, values: tuple[str, ...]) -> DataFrame:
    """Per manager and year, 1 if at least one row carries each value, else 0."""
    return (classes.where(F.col("mgrno").isNotNull() & F.col("year").isNotNull())
            .groupBy("mgrno", "year")
            .agg(*[F.max(F.when(F.col(column) == v, 1).otherwise(0)).alias(f"n_{v.lower()}") for v in values]))


def typed_share_sums(values: tuple[str, ...], prefix: str = "s_") -> list[Column]:
    """``sum(shares_adj * n_<value>)`` for each value."""
    return [F.sum(F.col("shares_adj") * F.col(f"n_{v.lower()}")).alias(f"{prefix}{v.lower()}") for v in values]


def stock_aggregates(h: DataFrame, weights: DataFrame | None, values: tuple[str, ...]) -> DataFrame:
    """Breadth components plus, per value, the shares weighted by classification counts."""
    rows = held(h)
    extra: list[Column] = []
    if weights is not None:
        rows = rows.withColumn("year", F.year("rdate")).join(broadcast_if_small(weights), ["mgrno", "year"], "left")
        extra = typed_share_sums(values)
    return rows.groupBy("permno", "rdate").agg(*component_aggregates(), *extra)


def attach_to_universe(sq: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every security-quarter with positive shares outstanding, with its metrics if any."""
    universe = sq.where(F.col("tso") > 0).withColumnRenamed("qdate", "rdate")
    return universe.join(metrics, ["permno", "rdate"], "left")


def ratio_or_zero(x: Column | str) -> Column:
    """``x / tso``, 0 when ``x`` is NULL."""
    c = F.col(x) if isinstance(x, str) else x
    return F.coalesce(safe_divide(c, "tso"), F.lit(0.0))


def ownership_panel_from(h: DataFrame, sq: DataFrame, classes: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """The 16-column panel from holdings, quarter-end market data and parsed classifications."""
    types = params.investor_types
    agg = stock_aggregates(h, class_counts(classes, "tqi", types), types)
    metrics = with_breadth_change(agg)
    full = attach_to_universe(sq, metrics)
    ior = F.coalesce(F.col("io_total"), F.lit(0.0)) / F.col("tso")
    type_cols = [ratio_or_zero(f"s_{t.lower()}").alias(f"io_{t.lower()}") for t in types]
    return full.select(
        "permno", "rdate", "numowners", "io_total", "ioc_hhi", "dbreadth", "cfacshr", "p", "tso", "me",
        F.col("io_total").isNull().cast("int").alias("io_missing"),
        ior.alias("ior"),
        (ior > 1).cast("int").alias("io_g1"),
        *type_cols,
    )


def panel_components(h: DataFrame, classes: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Breadth components plus the type share sums: the stored state behind a panel quarter."""
    types = params.investor_types
    return stock_aggregates(h, class_counts(classes, "tqi", types), types).select(
        *COMPONENT_COLUMNS, *[f"s_{t.lower()}" for t in types])
