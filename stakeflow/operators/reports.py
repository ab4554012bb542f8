"""Analyses of holdings and of the panel: leaders, concentration, distributions and splits by type."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakeflow.config import DEFAULT, Params
from stakeflow.functions import month_end, previous_quarter_end, safe_divide
from stakeflow.functions.numeric import nan_to_null, usable_positive
from stakeflow.operators.filers import filer_type_codes
from stakeflow.operators.holdings import held, mapped_positions, with_market
from stakeflow.operators.panel import attach_to_universe, class_counts, class_presence, ratio_or_zero
from stakeflow.operators.relational import broadcast_if_small, top_k_per_group, with_deciles

QUANTILE_ACCURACY = 10000  # rank error at most 1/10000 of the group's rows


def typed_holdings(h: DataFrame, parsed_classes: DataFrame) -> DataFrame:
    """Held positions tagged with each classification row of their manager-year.

    A holding with no classification keeps one row with NULL ``tqi``; one with
    two rows (a repeated or second version line) appears twice.
    """
    cls = broadcast_if_small(parsed_classes.select("mgrno", "year", "tqi"))
    return (held(h).withColumn("year", F.year("rdate"))
            .join(cls, ["mgrno", "year"], "left")
            .select("permno", "rdate", "mgrno", "shares_adj", "tqi"))


def class_conflicts(parsed_classes: DataFrame) -> DataFrame:
    """Manager-years classified more than once, with their distinct yearly types."""
    return (parsed_classes.where(F.col("mgrno").isNotNull() & F.col("year").isNotNull())
            .groupBy("mgrno", "year")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_set("tqi")).alias("tqis"))
            .where(F.col("n_rows") >= 2)
            .withColumn("conflicting", F.size("tqis") > 1))


def top_holders(h: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest holders of each stock and quarter with their share of institutional holdings."""
    rows = held(h).select("permno", "rdate", "mgrno", "shares_adj")
    totals = rows.groupBy("permno", "rdate").agg(F.sum("shares_adj").alias("_total"))
    top = top_k_per_group(rows, ["permno", "rdate"], [F.desc("shares_adj"), F.asc("mgrno")], k, salt_by="mgrno")
    return (top.join(totals, ["permno", "rdate"])
            .select("permno", "rdate", "rank", "mgrno", "shares_adj",
                    (F.col("shares_adj") / F.col("_total")).alias("frac_io")))


def top5_ownership_share(panel: DataFrame, h: DataFrame, k: int = 5) -> DataFrame:
    """Share of each panel stock held by its ``k`` largest holders, of ``tso`` and of institutional shares."""
    rows = held(h).select("permno", "rdate", "mgrno", "shares_adj")
    top = top_k_per_group(rows, ["permno", "rdate"], [F.desc("shares_adj"), F.asc("mgrno")], k, salt_by="mgrno")
    sums = top.groupBy("permno", "rdate").agg(F.sum("shares_adj").alias("_top"))
    return (panel.select("permno", "rdate", "tso", "io_total").join(sums, ["permno", "rdate"], "left")
            .select("permno", "rdate",
                    F.coalesce(F.col("_top") / F.col("tso"), F.lit(0.0)).alias("top5"),
                    F.when(F.col("io_total").isNotNull(),
                           F.coalesce(F.col("_top"), F.lit(0.0)) / F.col("io_total")).alias("top5_of_io")))


def top_held_stocks(panel: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most widely held stocks of each quarter."""
    rows = panel.where(F.col("numowners").isNotNull()).select("rdate", "permno", "numowners", "io_total", "ior")
    top = top_k_per_group(rows, ["rdate"], [F.desc("numowners"), F.desc("io_total"), F.asc("permno")], k,
                          salt_by="permno")
    return top.select("rdate", "rank", "permno", "numowners", "ior")


def overowned_stocks(panel: DataFrame, h: DataFrame) -> DataFrame:
    """Panel rows with ownership above shares outstanding, with their largest holder."""
    over = panel.where(F.col("io_g1") == 1).select("permno", "rdate", "ior", "numowners", "tso", "io_total")
    rows = held(h).select("permno", "rdate", "mgrno", "shares_adj").join(over.select("permno", "rdate"),
                                                                         ["permno", "rdate"], "left_semi")
    top = top_k_per_group(rows, ["permno", "rdate"], [F.desc("shares_adj"), F.asc("mgrno")], 1, salt_by="mgrno")
    return (over.join(top, ["permno", "rdate"], "left")
            .select("permno", "rdate", "ior", "numowners", "tso", F.col("mgrno").alias("top_mgrno"),
                    F.col("shares_adj").alias("top_shares_adj"),
                    (F.col("shares_adj") / F.col("io_total")).alias("top_fraction")))


def manager_aum(h: DataFrame) -> DataFrame:
    """Holdings count and market value (millions, priced at the vintage) per manager and quarter."""
    value = F.col("shares_adj") * F.col("p")
    return (held(h).groupBy("mgrno", "rdate")
            .agg(F.count(F.lit(1)).alias("n_holdings"),
                 F.count_if(F.col("p").isNull()).alias("n_unpriced"),
                 (F.coalesce(F.sum(value), F.lit(0.0)) / F.lit(1e6)).alias("aum_musd")))


def priced_values(h: DataFrame) -> DataFrame:
    """Held positions with a price, with their value ``v = shares_adj * p``."""
    return held(h).where(F.col("p").isNotNull()).withColumn("v", F.col("shares_adj") * F.col("p"))


def manager_concentration(h: DataFrame) -> DataFrame:
    """Herfindahl index and largest weight of each manager's value-weighted portfolio."""
    v = F.col("v")
    agg = priced_values(h).groupBy("mgrno", "rdate").agg(
        F.count(F.lit(1)).alias("n_priced"), F.sum(v).alias("_s"), F.sum(v * v).alias("_ss"), F.max(v).alias("_m"))
    return agg.select("mgrno", "rdate", "n_priced",
                      safe_divide("_ss", F.col("_s") * F.col("_s")).alias("hhi"),
                      safe_divide("_m", "_s").alias("max_weight"))


def approx_owner_counts(h: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct owners per stock and quarter, in one pass.

    The sketch keeps small sets exactly, so counts of a hundred or less are right.
    """
    return (held(h).groupBy("permno", "rdate")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("mgrno", F.lit(sketch_bits))).alias("owners_approx")))


def approx_position_value_quantiles(h: DataFrame) -> DataFrame:
    """Per quarter, the exact count and approximate median, 90th and 99th percentile position value."""
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = priced_values(h).groupBy("rdate").agg(F.count(F.lit(1)).alias("n_positions"), q.alias("_q"))
    return agg.select("rdate", "n_positions", *[F.col("_q")[i].alias(n) for i, n in enumerate(("q50", "q90", "q99"))])


def approx_ior_quantiles(panel: DataFrame) -> DataFrame:
    """Per quarter, approximate cross-sectional quantiles of the ownership ratio."""
    fr = (0.10, 0.25, 0.50, 0.75, 0.90)
    agg = panel.groupBy("rdate").agg(F.count(F.lit(1)).alias("n_stocks"),
                                     F.percentile_approx("ior", list(fr), QUANTILE_ACCURACY).alias("_q"))
    return agg.select("rdate", "n_stocks", *[F.col("_q")[i].alias(f"q{int(f * 100)}") for i, f in enumerate(fr)])


def ownership_size_deciles(panel: DataFrame) -> DataFrame:
    """Ownership by market-cap decile; equal ``me`` share a decile."""
    ranked = with_deciles(panel.where(F.col("me").isNotNull()), "me")
    return (ranked.groupBy("rdate", "decile")
            .agg(F.count(F.lit(1)).alias("n_stocks"), F.avg("ior").alias("mean_ior"),
                 (F.sum(F.coalesce(F.col("io_total"), F.lit(0.0))) / F.sum("tso")).alias("vw_ior"),
                 F.avg(F.coalesce(F.col("numowners"), F.lit(0))).alias("mean_owners")))


def quarterly_type_rollup(typed: DataFrame) -> DataFrame:
    """Shares by quarter and type, quarter subtotals and a grand total (a ROLLUP)."""
    agg = typed.rollup("rdate", "tqi").agg(F.sum("shares_adj").alias("shares"), F.count(F.lit(1)).alias("n_rows"),
                                            F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "type").when(F.col("_g") == 1, "quarter").otherwise("all")
    return agg.where(F.col("_g").isin(0, 1, 3)).select(level.alias("level"), "rdate", "tqi", "shares", "n_rows")


def panel_quality_summary(panel: DataFrame, h: DataFrame, parsed_classes: DataFrame,
                          params: Params = DEFAULT) -> DataFrame:
    """Per quarter counts of panel rows, missing ownership, ownership above one and type excess.

    The type ratios of a stock add up to more than its ownership ratio when
    repeated classifications outweigh missing ones. That is decided from the
    shares: each holding counts once for every classification beyond the first,
    and negatively without one, so rounded ratios play no part.
    """
    c = F.col
    counts = class_counts(parsed_classes, "tqi", params.investor_types)
    n_types = sum((c(f"n_{t.lower()}") for t in params.investor_types), F.lit(0))
    counts = broadcast_if_small(counts.select("mgrno", "year", n_types.alias("n_types")))
    excess = (held(h).withColumn("year", F.year("rdate")).join(counts, ["mgrno", "year"], "left")
              .groupBy("permno", "rdate")
              .agg(F.sum(c("shares_adj") * (F.coalesce("n_types", F.lit(0)) - 1)).alias("_excess")))
    return panel.join(excess, ["permno", "rdate"], "left").groupBy("rdate").agg(
        F.count(F.lit(1)).alias("n_stocks"),
        F.count_if(c("io_missing") == 1).alias("n_missing"),
        F.count_if(c("io_g1") == 1).alias("n_g1"),
        F.count_if(c("_excess") > 0).alias("n_types_over"),
        F.count_if(c("p").isNull()).alias("n_null_price"),
        F.avg("ior").alias("mean_ior"))


def ownership_known_history(h: DataFrame, sq: DataFrame) -> DataFrame:
    """What was known of each stock's ownership from each date on, as late reports came in.

    One row per stock, quarter and vintage that added holders, valid from
    ``known_from`` until before ``known_to`` (NULL: still valid). Holdings are
    added up per vintage first; the running totals see one row per vintage.
    """
    universe = broadcast_if_small(sq.where(F.col("tso") > 0).select("permno", F.col("qdate").alias("rdate"), "tso"))
    added = (held(h).groupBy("permno", "rdate", F.col("fdate").alias("known_from"))
             .agg(F.count(F.lit(1)).alias("_n"), F.sum("shares_adj").alias("_shares")).join(universe, ["permno", "rdate"]))
    w = Window.partitionBy("permno", "rdate").orderBy("known_from")
    total = F.sum("_shares").over(w)
    return added.select("permno", "rdate", "known_from", F.lead("known_from").over(w).alias("known_to"),
                        F.sum("_n").over(w).alias("numowners"), total.alias("io_total"),
                        (total / F.col("tso")).alias("ior"))


def monthly_known_ownership(h: DataFrame, fq: DataFrame, months: DataFrame, lapse_months: int = 6) -> DataFrame:
    """The ownership of every stock known at each month end, from each manager's newest available report.

    A report counts from its vintage until a report for a later date is there,
    and lapses ``lapse_months`` calendar months after its own date. Reports that
    arrive later change nothing. Holdings with the same report date and span are
    added up first, so only those totals, not holdings, are repeated per month.
    """
    later = Window.partitionBy("mgrno").orderBy("rdate").rowsBetween(1, Window.unboundedFollowing)
    first = month_end(F.greatest("rdate", "fdate"))
    lapsed = F.last_day(F.add_months("rdate", lapse_months - 1))
    replaced = F.last_day(F.add_months(F.min("first").over(later), -1))
    spans = (fq.select("mgrno", "rdate", first.alias("first")).withColumn("last", F.least(lapsed, replaced))
             .where(F.col("first") <= F.col("last")))
    totals = (held(h).select("permno", "rdate", "mgrno", "shares_adj").join(broadcast_if_small(spans), ["mgrno", "rdate"])
              .groupBy("permno", "first", "last").agg(F.count(F.lit(1)).alias("n"), F.sum("shares_adj").alias("shares")))
    starts = F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("interval 1 month"))
    known = (totals.withColumn("mdate", F.explode(starts)).groupBy("permno", month_end("mdate").alias("mdate"))
             .agg(F.sum("n").alias("numowners"), F.sum("shares").alias("io_total")))
    ior = F.when(F.col("tso") > 0, F.coalesce("io_total", F.lit(0.0)) / F.col("tso"))
    return (months.join(known, ["permno", "mdate"], "left")
            .select("permno", "mthcaldt", "mdate", "numowners", "io_total", ior.alias("ior")))


def ownership_change(panel: DataFrame) -> DataFrame:
    """Quarter-on-quarter change in ownership ratio and owner count (previous calendar quarter only)."""
    cur = panel.select("permno", "rdate", "ior", "numowners")
    prev = panel.select("permno", F.col("rdate").alias("_prev_rdate"), F.col("ior").alias("prev_ior"),
                        F.col("numowners").alias("_prev_owners"), F.lit(True).alias("_has_prev"))
    j = cur.join(prev, (cur.permno == prev.permno) & (prev._prev_rdate == previous_quarter_end(cur.rdate)), "left")
    owners_now = F.coalesce(F.col("numowners"), F.lit(0))
    owners_prev = F.coalesce(F.col("_prev_owners"), F.lit(0))
    return j.select(cur.permno, cur.rdate, "ior", "prev_ior", (F.col("ior") - F.col("prev_ior")).alias("d_ior"),
                    F.when(F.col("_has_prev"), owners_now - owners_prev).cast("bigint").alias("d_numowners"))


def ownership_by_filer_type(h: DataFrame, filings: DataFrame, sq: DataFrame) -> DataFrame:
    """Ownership of each stock and quarter split by the filer type code of the first vintage."""
    types = broadcast_if_small(filer_type_codes(filings))
    universe = broadcast_if_small(sq.where(F.col("tso") > 0).select("permno", F.col("qdate").alias("rdate"), "tso"))
    rows = (held(h).select("permno", "rdate", "mgrno", "fdate", "shares_adj")
            .join(types, ["mgrno", "rdate", "fdate"], "left").join(universe, ["permno", "rdate"]))
    return (rows.groupBy("permno", "rdate", "typecode")
            .agg(F.count(F.lit(1)).alias("n_holders"), F.sum("shares_adj").alias("shares"), F.first("tso").alias("_t"))
            .select("permno", "rdate", "typecode", "n_holders", "shares", (F.col("shares") / F.col("_t")).alias("io")))


def _ratio_panel(h: DataFrame, sq: DataFrame, weights: DataFrame, values: tuple[str, ...],
                 out_names: list[str], with_ior: bool) -> DataFrame:
    rows = held(h).withColumn("year", F.year("rdate")).join(broadcast_if_small(weights), ["mgrno", "year"], "left")
    sums = [F.sum(F.col("shares_adj") * F.col(f"n_{v.lower()}")).alias(f"s_{v.lower()}") for v in values]
    agg = rows.groupBy("permno", "rdate").agg(F.sum("shares_adj").alias("io_total"), *sums)
    full = attach_to_universe(sq, agg)
    cols = [ratio_or_zero(f"s_{v.lower()}").alias(n) for v, n in zip(values, out_names)]
    lead = [ratio_or_zero("io_total").alias("ior")] if with_ior else []
    return full.select("permno", "rdate", *lead, *cols)


def ownership_by_style(h: DataFrame, sq: DataFrame, parsed_classes: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Ownership ratios by yearly investment style; repeated classifications count again."""
    st = params.styles
    return _ratio_panel(h, sq, class_counts(parsed_classes, "isc", st), st, [f"io_{s.lower()}" for s in st], False)


def ownership_by_permanent_type(h: DataFrame, sq: DataFrame, parsed_classes: DataFrame,
                                params: Params = DEFAULT) -> DataFrame:
    """Ownership ratios by the managers' permanent investor type."""
    ty = params.investor_types
    return _ratio_panel(h, sq, class_counts(parsed_classes, "p_tqi", ty), ty, [f"io_{t.lower()}_p" for t in ty], False)


def type_ratios_unique_classes(h: DataFrame, sq: DataFrame, parsed_classes: DataFrame,
                               params: Params = DEFAULT) -> DataFrame:
    """Type ratios where a manager counts at most once per type and year."""
    ty = params.investor_types
    return _ratio_panel(h, sq, class_presence(parsed_classes, "tqi", ty), ty, [f"io_{t.lower()}" for t in ty], True)


def unclassified_residual(h: DataFrame, sq: DataFrame, parsed_classes: DataFrame) -> DataFrame:
    """Ownership held by managers with no yearly type for the year."""
    classified = (parsed_classes.where(F.col("mgrno").isNotNull() & F.col("year").isNotNull()
                                       & F.col("tqi").isNotNull())
                  .select("mgrno", "year").distinct().withColumn("_classified", F.lit(True)))
    classified = broadcast_if_small(classified)
    rows = held(h).withColumn("year", F.year("rdate")).join(classified, ["mgrno", "year"], "left")
    un = F.col("_classified").isNull()
    agg = rows.groupBy("permno", "rdate").agg(
        F.sum("shares_adj").alias("io_total"),
        F.sum(F.when(un, F.col("shares_adj"))).alias("_s_un"),
        F.count_if(un).alias("_n_un"))
    full = attach_to_universe(sq, agg)
    return full.select("permno", "rdate", ratio_or_zero("io_total").alias("ior"),
                       ratio_or_zero("_s_un").alias("io_unclassified"),
                       F.coalesce(F.col("_n_un"), F.lit(0)).cast("bigint").alias("n_unclassified"))


def voting_authority(fq: DataFrame, positions: DataFrame, security_names: DataFrame, sq: DataFrame,
                     params: Params = DEFAULT) -> DataFrame:
    """Split-adjusted shares per stock and quarter by who votes them.

    Every distinct position line counts, as in summed holdings. A line that
    leaves one of its three amounts open is unreported as a whole. ``vote_ratio``
    is the part of the shares outstanding at the report date that institutions
    vote, alone or jointly.
    """
    authority = ("sole", "shared", "novote")
    lines = mapped_positions(fq, positions, security_names, params, distinct_lines=True, further=authority)
    known = lines.select("permno", "rdate", "fdate", "shares", *[nan_to_null(c).alias(c) for c in authority])
    rows = with_market(known, sq.withColumn("cfacshr", nan_to_null("cfacshr"))).where(F.col("cfacshr").isNotNull())
    reports = F.col("sole").isNotNull() & F.col("shared").isNotNull() & F.col("novote").isNotNull()
    total = lambda amount, counts: F.coalesce(F.sum(F.when(counts, F.col(amount) * F.col("cfacshr"))), F.lit(0.0))
    sums = rows.groupBy("permno", "rdate").agg(*[total(c, reports).alias(f"{c}_shares") for c in authority],
                                               total("shares", ~reports).alias("unreported_shares"))
    # One row per stock and quarter on either side.
    outstanding = sq.select("permno", F.col("qdate").alias("rdate"), "tso")
    voted = F.when(usable_positive("tso"), safe_divide(F.col("sole_shares") + F.col("shared_shares"), "tso"))
    return sums.join(outstanding, ["permno", "rdate"], "left").select(*sums.columns, voted.alias("vote_ratio"))
