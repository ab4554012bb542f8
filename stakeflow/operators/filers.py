"""Filing headers -> first vintages, entry and exit flags, and the filer universe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakeflow.config import DEFAULT, Params
from stakeflow.functions import quarter_index
from stakeflow.operators.market import in_period


def usable_filings(filings: DataFrame) -> DataFrame:
    """Filing rows with a manager, a report date and a vintage."""
    return filings.where(F.col("mgrno").isNotNull() & F.col("rdate").isNotNull() & F.col("fdate").isNotNull())


def first_vintages(filings: DataFrame) -> DataFrame:
    """One row per manager and report date over the whole history: the earliest
    vintage (restatements are ignored) and the number of distinct vintages."""
    return (usable_filings(filings)
            .groupBy("mgrno", "rdate")
            .agg(F.min("fdate").alias("fdate"), F.count_distinct("fdate").alias("n_vintages")))


def flagged_first_vintages(filings: DataFrame) -> DataFrame:
    """First vintages with entry and exit flags taken over the whole filing history.

    ``first_report`` is 1 on a manager's first quarter or after a skipped quarter;
    ``last_report`` is 1 on its last quarter or before a skipped one. The
    filings are hash-partitioned by manager once, which serves both the
    per-report aggregate and the per-manager window, so there is one shuffle.
    """
    fv = (usable_filings(filings).select("mgrno", "rdate", "fdate")
          .repartition("mgrno")
          .groupBy("mgrno", "rdate").agg(F.min("fdate").alias("fdate")))
    w = Window.partitionBy("mgrno").orderBy("rdate")
    qi = quarter_index("rdate")
    prev_qi = F.lag(qi).over(w)
    next_qi = F.lead(qi).over(w)
    return fv.select(
        "mgrno", "rdate", "fdate",
        F.when(prev_qi.isNull() | (qi - prev_qi > 1), 1).otherwise(0).alias("first_report"),
        F.when(next_qi.isNull() | (next_qi - qi > 1), 1).otherwise(0).alias("last_report"),
    )


def filer_quarters(filings: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """One flagged filing per manager and report quarter in the period, with the
    quarter's filer count ``num_inst``.

    Flags are computed before the period filter. The count is a per-quarter
    aggregate joined back; it has one row per quarter end of the period, a
    bound fixed by the parameters, so broadcasting it is safe at any data size
    (a window over report date alone would put a whole quarter in one task).
    """
    flagged = in_period(flagged_first_vintages(filings), "rdate", params)
    counts = flagged.groupBy("rdate").agg(F.count(F.lit(1)).alias("num_inst"))
    return (flagged.join(F.broadcast(counts), "rdate")
            .select("mgrno", "rdate", "fdate", "first_report", "last_report", "num_inst"))


def late_first_vintages(filings: DataFrame) -> DataFrame:
    """Reports whose first vintage came after the report date.

    ``shared_vintage`` marks a report whose first vintage is also the first
    vintage of another report of the same manager, so both get its positions.
    """
    fv = first_vintages(filings)
    per_vintage = fv.groupBy("mgrno", "fdate").agg(F.count(F.lit(1)).alias("n_reports"))
    return (fv.where(F.col("fdate") > F.col("rdate"))
            .join(per_vintage, ["mgrno", "fdate"])
            .select("mgrno", "rdate", "fdate",
                    (quarter_index("fdate") - quarter_index("rdate")).cast("int").alias("quarters_late"),
                    (F.col("n_reports") > 1).alias("shared_vintage")))


def restated_reports(filings: DataFrame) -> DataFrame:
    """Reports filed under two or more vintages; the panel uses only the first."""
    return (usable_filings(filings)
            .groupBy("mgrno", "rdate")
            .agg(F.count_distinct("fdate").alias("n_vintages"),
                 F.min("fdate").alias("first_fdate"),
                 F.max("fdate").alias("last_fdate"),
                 F.count_distinct("mgrname").alias("n_names"))
            .where(F.col("n_vintages") >= 2))


def manager_reporting_gaps(filings: DataFrame) -> DataFrame:
    """Pairs of consecutive report dates of a manager more than one quarter apart."""
    fv = first_vintages(filings).select("mgrno", "rdate")
    w = Window.partitionBy("mgrno").orderBy("rdate")
    nxt = fv.select("mgrno", F.col("rdate").alias("last_rdate"), F.lead("rdate").over(w).alias("next_rdate"))
    gap = quarter_index("next_rdate") - quarter_index("last_rdate")
    return (nxt.where(F.col("next_rdate").isNotNull() & (gap > 1))
            .select("mgrno", "last_rdate", "next_rdate", (gap - 1).cast("int").alias("missing_quarters")))


def filer_universe_dynamics(filings: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Per report quarter: filers, entrants, leavers, and entrants returning after a gap."""
    fq = filer_quarters(filings, params)
    seen = filings.where(F.col("mgrno").isNotNull() & F.col("rdate").isNotNull())
    first_seen = seen.groupBy("mgrno").agg(F.min("rdate").alias("first_rdate"))
    returning = (F.col("first_report") == 1) & (F.col("first_rdate") < F.col("rdate"))
    return (fq.join(first_seen, "mgrno")
            .groupBy("rdate")
            .agg(F.count(F.lit(1)).alias("n_filers"),
                 F.count_if(F.col("first_report") == 1).alias("n_entering"),
                 F.count_if(F.col("last_report") == 1).alias("n_leaving"),
                 F.count_if(returning).alias("n_returning")))


def filer_type_codes(filings: DataFrame) -> DataFrame:
    """The smallest reported type code per manager, report date and vintage."""
    return (usable_filings(filings).groupBy("mgrno", "rdate", "fdate")
            .agg(F.min("typecode").alias("typecode")))


def filer_type_mix(filings: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Filing managers per quarter and reported filer type (NULL type is its own group)."""
    fq = filer_quarters(filings, params)
    typed = fq.join(filer_type_codes(filings), ["mgrno", "rdate", "fdate"], "left")
    return (typed.groupBy("rdate", "typecode")
            .agg(F.count(F.lit(1)).alias("n_filers"),
                 F.count_if(F.col("first_report") == 1).alias("n_entering")))


def normalized_name(name: Column) -> Column:
    """Name for matching spellings: white space (Unicode) trimmed and collapsed to one
    space, then case-folded; upper- then lower-casing folds ``ß`` to ``ss`` as well."""
    spaced = F.regexp_replace(F.regexp_replace(name, "(?U)\\s+", " "), "^ | $", "")
    return F.lower(F.upper(spaced))


def manager_name_variants(filings: DataFrame) -> DataFrame:
    """Per manager: distinct names as filed, distinct normalised names, and the name
    on the row with the latest vintage (ties: smallest name)."""
    rows = filings.where(F.col("mgrno").isNotNull() & F.col("mgrname").isNotNull())
    counts = rows.groupBy("mgrno").agg(
        F.count_distinct("mgrname").alias("n_names"),
        F.count_distinct(normalized_name(F.col("mgrname"))).alias("n_normalized"),
        F.min_by("mgrname", F.struct(F.col("fdate").isNull(), F.datediff(F.lit("9999-12-31").cast("date"),
                                                                         F.col("fdate")),
                                     F.col("mgrname"))).alias("latest_name"))
    return counts.select("mgrno", "n_names", "n_normalized", "latest_name")
