"""Holdings -> per-stock quarterly ownership metrics and change in breadth.

All per-stock quantities come from one aggregate over held positions, keyed
by (permno, rdate) and combined map-side, so a widely held stock is reduced
inside each task before the shuffle. The breadth lag is a window partitioned
by security over that small aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakeflow.functions import previous_quarter_end, safe_divide
from stakeflow.operators.holdings import held

COMPONENT_COLUMNS = ("permno", "rdate", "numowners", "newinst", "oldinst", "numinst", "io_total", "io_ss")
METRIC_COLUMNS = ("permno", "rdate", "numowners", "io_total", "ioc_hhi", "dbreadth")


def component_aggregates() -> list[Column]:
    """The aggregate expressions behind breadth and concentration."""
    x = F.col("shares_adj")
    return [
        F.count(F.lit(1)).alias("numowners"),
        F.sum("first_report").alias("newinst"),
        F.sum("last_report").alias("oldinst"),
        F.max("num_inst").alias("numinst"),
        F.sum(x).alias("io_total"),
        F.sum(x * x).alias("io_ss"),
    ]


def breadth_components(h: DataFrame) -> DataFrame:
    """Per stock and quarter with holders: owners, new and leaving filers among them,
    the filer universe, total shares and the sum of squared shares."""
    return held(h).groupBy("permno", "rdate").agg(*component_aggregates()).select(*COMPONENT_COLUMNS)


def with_breadth_change(comps: DataFrame, adjacent_only: bool = False) -> DataFrame:
    """Adds ``ioc_hhi`` and ``dbreadth``.

    ``dbreadth = ((numowners - newinst) - (numowners' - oldinst')) / numinst'``
    where the primed values come from the security's previous row with holders,
    however far back. With ``adjacent_only`` the previous row must be the
    calendar quarter just before, else ``dbreadth`` is NULL.
    """
    w = Window.partitionBy("permno").orderBy("rdate")
    prev_stay = F.lag(F.col("numowners") - F.col("oldinst")).over(w)
    prev_numinst = F.lag("numinst").over(w)
    change = safe_divide((F.col("numowners") - F.col("newinst") - prev_stay).cast("double"),
                         prev_numinst.cast("double"))
    if adjacent_only:
        change = F.when(F.lag("rdate").over(w) == previous_quarter_end("rdate"), change)
    return (comps.withColumn("ioc_hhi", safe_divide("io_ss", F.col("io_total") * F.col("io_total")))
            .withColumn("dbreadth", change))


def ownership_metrics(h: DataFrame, adjacent_only: bool = False) -> DataFrame:
    """Owner count, institutional shares, holder concentration and change in breadth."""
    return with_breadth_change(breadth_components(h), adjacent_only).select(*METRIC_COLUMNS)
