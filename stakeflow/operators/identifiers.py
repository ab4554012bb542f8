"""Security identifier history: the historical-code map and its collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.functions import usable_positive
from stakeflow.operators.relational import broadcast_if_small


def cusip_pairs(security_names: DataFrame) -> DataFrame:
    """Distinct (ncusip, permno) pairs with a code; validity dates are not used.

    One row per code and security, so its size follows the number of
    securities, never the number of holdings.
    """
    return (security_names.where(F.col("ncusip").isNotNull())
            .select("ncusip", "permno").distinct())


def cusip_permno_map(security_names: DataFrame) -> DataFrame:
    """The code map with the number of securities sharing each code."""
    pairs = cusip_pairs(security_names)
    per_code = pairs.groupBy("ncusip").agg(F.count(F.lit(1)).alias("n_permnos"))
    return pairs.join(per_code, "ncusip").select("ncusip", "permno", "n_permnos")


def ambiguous_cusips(security_names: DataFrame) -> DataFrame:
    """Codes assigned to two or more securities, with those securities in ascending order."""
    return (cusip_pairs(security_names)
            .groupBy("ncusip")
            .agg(F.count(F.lit(1)).alias("n_permnos"), F.sort_array(F.collect_list("permno")).alias("permnos"))
            .where(F.col("n_permnos") >= 2))


def unmapped_cusips(positions: DataFrame, security_names: DataFrame) -> DataFrame:
    """Reported codes that match no identifier record, with what they carry.

    Exact repeated position rows count once. The anti-join keeps the code map on
    the small side, so the positions are scanned once and never fanned out.
    """
    rows = positions.where(F.col("cusip").isNotNull() & usable_positive("shares")).distinct()
    codes = broadcast_if_small(
        security_names.where(F.col("ncusip").isNotNull()).select(F.col("ncusip").alias("cusip")).distinct())
    return (rows.join(codes, "cusip", "left_anti")
            .groupBy("cusip")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct("mgrno").alias("n_managers"),
                 F.min("fdate").alias("first_fdate"),
                 F.max("fdate").alias("last_fdate"),
                 F.sum("shares").alias("total_shares")))
