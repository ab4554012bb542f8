"""First-vintage positions -> split-adjusted holdings, one row per security, quarter and manager.

Plan at scale: ``positions`` is the only large input. It is filtered to usable
rows and to the vintages the period can use (pushed into the scan), joined to
the filer table on (mgrno, fdate), to the code map on the code and, after the
aggregate, to quarter-end market data. Those three sides grow with managers,
securities and quarters, not with holdings: each is materialised and
broadcast when its row count is within a fixed bound, so the positions are
never shuffled for a join; beyond the bound the join falls back to a shuffle
(with adaptive skew splitting). The one full shuffle of the positions is the
aggregate on (permno, rdate, mgrno), which combines map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.config import DEFAULT, Params
from stakeflow.functions import as_date, quarter_end, usable_positive
from stakeflow.operators.identifiers import cusip_pairs
from stakeflow.operators.market import security_quarters
from stakeflow.operators.filers import filer_quarters
from stakeflow.operators.relational import broadcast_if_small

HOLDINGS_COLUMNS = ("rdate", "fdate", "first_report", "last_report", "mgrno", "permno", "num_inst",
                    "shares", "cfacshr", "p", "tso", "me", "shares_adj")
FILER_COLUMNS = ("mgrno", "rdate", "fdate", "first_report", "last_report", "num_inst")
MARKET_COLUMNS = ("cfacshr", "p", "tso", "me")


def usable_positions(positions: DataFrame, params: Params | None = DEFAULT,
                     distinct_lines: bool = False, further: tuple[str, ...] = ()) -> DataFrame:
    """Position lines with shares above 0 (NULL and NaN drop), with the columns ``further`` if any.

    With ``params``, only vintages that can meet a quarter-end market row of the
    period are kept; the date range is pushed into the scan. With
    ``distinct_lines``, exact repeats of a whole line count once.
    """
    if distinct_lines:
        positions = positions.distinct()
    rows = positions.where(usable_positive("shares") & F.col("mgrno").isNotNull()
                           & F.col("fdate").isNotNull() & F.col("cusip").isNotNull())
    if params is not None:
        last_qdate = F.lit(params.end).cast("date")
        rows = rows.where(F.col("fdate").between(as_date(params.start), quarter_end(last_qdate)))
    return rows.select("mgrno", "fdate", "cusip", "shares", *further)


def mapped_positions(fq: DataFrame, positions: DataFrame, security_names: DataFrame,
                     params: Params | None = DEFAULT, distinct_lines: bool = False,
                     further: tuple[str, ...] = ()) -> DataFrame:
    """Positions of each report's first vintage, mapped to permanent ids.

    Joins on the vintage, not the report date, so two reports sharing a first
    vintage both get its positions. Unmapped codes drop; a code shared by two
    securities yields a row for each.
    """
    pos = usable_positions(positions, params, distinct_lines, further)
    pairs = broadcast_if_small(cusip_pairs(security_names).withColumnRenamed("ncusip", "cusip"))
    filers = broadcast_if_small(fq.select(*FILER_COLUMNS))
    return pos.join(filers, ["mgrno", "fdate"]).join(pairs, "cusip")


def with_market(df: DataFrame, sq: DataFrame) -> DataFrame:
    """Attaches market data at the vintage date; rows without a market row drop."""
    m = broadcast_if_small(sq.select("permno", F.col("qdate").alias("fdate"), *MARKET_COLUMNS))
    return df.join(m, ["permno", "fdate"])


def holdings_from(fq: DataFrame, positions: DataFrame, security_names: DataFrame, sq: DataFrame,
                  params: Params | None = DEFAULT, combine: str = "largest") -> DataFrame:
    """Split-adjusted holdings from prepared filer and market tables.

    ``combine='largest'`` keeps the largest of competing positions for one
    security, quarter and manager; ``combine='sum'`` adds up the distinct
    position lines instead (exact repeats count once).
    """
    if combine not in ("largest", "sum"):
        raise ValueError(f"unknown combine rule {combine!r}")
    mapped = mapped_positions(fq, positions, security_names, params, distinct_lines=combine == "sum")
    keys = ["permno", "rdate", "mgrno", "fdate", "first_report", "last_report", "num_inst"]
    agg = F.max("shares") if combine == "largest" else F.sum("shares")
    one = mapped.groupBy(*keys).agg(agg.alias("shares"))
    return (with_market(one, sq)
            .withColumn("shares_adj", F.col("shares") * F.col("cfacshr"))
            .select(*HOLDINGS_COLUMNS))


def holdings(filings: DataFrame, positions: DataFrame, security_names: DataFrame, stock_monthly: DataFrame,
             params: Params = DEFAULT, combine: str = "largest") -> DataFrame:
    """Split-adjusted institutional holdings for the period."""
    fq = filer_quarters(filings, params)
    sq = security_quarters(stock_monthly, params)
    return holdings_from(fq, positions, security_names, sq, params, combine)


def held(h: DataFrame) -> DataFrame:
    """Holdings rows that count as ownership: ``shares_adj`` above 0."""
    return h.where(usable_positive("shares_adj"))
