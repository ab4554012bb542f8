"""Analyses built on the core tables, each a function of (spark, data_dir) with default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakeflow.config import DEFAULT
from stakeflow.operators import (comovement, demand, filers, fixed_effects, graphs, identifiers, quality, reports, returns,
                                 successors, trades)
from stakeflow.operators.filers import filer_quarters as build_filer_quarters
from stakeflow.operators.holdings import holdings_from
from stakeflow.operators.market import monthly_market_values as build_monthly_market_values
from stakeflow.operators.market import security_quarters as build_security_quarters
from stakeflow.operators.metrics import ownership_metrics as build_ownership_metrics
from stakeflow.operators.panel import ownership_panel_from
from stakeflow.session import new_output_dir
from stakeflow.sources.class_lines import manager_classes, parse_class_lines
from stakeflow.sources.sinks import write_parquet
from stakeflow.sources.tables import Tables, load_tables
from stakeflow.sources.sinks import read_parquet


class Built:
    """The shared intermediate plans of one data folder, built lazily once each.

    With ``reuse_holdings`` the holdings are materialised once (a reliable
    checkpoint), for analyses that read them several times; otherwise they
    stay a lazy plan that is computed inside the one query that reads them.
    """

    def __init__(self, spark: SparkSession, data_dir: str, reuse_holdings: bool = False):
        self.t: Tables = load_tables(spark, data_dir)
        self.reuse_holdings = reuse_holdings
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, make):
        if name not in self._cache:
            self._cache[name] = make()
        return self._cache[name]

    @property
    def sq(self) -> DataFrame:
        return self._get("sq", lambda: build_security_quarters(self.t.stock_monthly, DEFAULT))

    @property
    def fq(self) -> DataFrame:
        return self._get("fq", lambda: build_filer_quarters(self.t.filings, DEFAULT))

    @property
    def h(self) -> DataFrame:
        """Holdings; materialised when the analysis reads them more than once (this quarter and the
        last, holders and panel), so the large positions table is scanned only once."""
        def make():
            h = holdings_from(self.fq, self.t.positions, self.t.security_names, self.sq, DEFAULT)
            return h.checkpoint(eager=True) if self.reuse_holdings else h

        return self._get("h", make)

    @property
    def parsed(self) -> DataFrame:
        return self._get("parsed", lambda: parse_class_lines(self.t.manager_class_lines))

    @property
    def panel(self) -> DataFrame:
        return self._get("panel", lambda: ownership_panel_from(self.h, self.sq, manager_classes(
            self.t.manager_class_lines), DEFAULT))

    @property
    def changes(self) -> DataFrame:
        return self._get("changes", lambda: trades.position_changes(self.h, self.fq))


# --- filings -----------------------------------------------------------------------------------

def late_first_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    return filers.late_first_vintages(load_tables(spark, data_dir).filings)


def restated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return filers.restated_reports(load_tables(spark, data_dir).filings)


def manager_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return filers.manager_reporting_gaps(load_tables(spark, data_dir).filings)


def filer_universe_dynamics(spark: SparkSession, data_dir: str) -> DataFrame:
    return filers.filer_universe_dynamics(load_tables(spark, data_dir).filings, DEFAULT)


def filer_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return filers.filer_type_mix(load_tables(spark, data_dir).filings, DEFAULT)


def manager_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return filers.manager_name_variants(load_tables(spark, data_dir).filings)


# --- identifiers and raw positions -----------------------------------------------------------

def cusip_permno_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return identifiers.cusip_permno_map(load_tables(spark, data_dir).security_names)


def ambiguous_cusips(spark: SparkSession, data_dir: str) -> DataFrame:
    return identifiers.ambiguous_cusips(load_tables(spark, data_dir).security_names)


def unmapped_cusips(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return identifiers.unmapped_cusips(t.positions, t.security_names)


def cusip_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    new_output_dir(spark, "cusip_identity_groups")  # makes sure a shared checkpoint folder is set
    return graphs.cusip_identity_groups(load_tables(spark, data_dir).security_names)


def orphan_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return quality.orphan_positions(t.positions, t.filings)


def positions_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable position lines once each, written partitioned by vintage; the rest quarantined with a reason."""
    t = load_tables(spark, data_dir)
    out = new_output_dir(spark, "positions_ingest")
    usable, rejected = quality.split_positions(t.positions)
    write_parquet(usable, f"{out}/positions", partition_by="fdate")
    write_parquet(rejected, f"{out}/quarantine")
    schema = t.positions.schema
    return read_parquet(spark, f"{out}/positions", schema)


def position_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Built(spark, data_dir)
    return quality.position_conflicts(b.fq, b.t.positions, b.t.security_names, b.sq, DEFAULT)


def lost_holdings_no_market(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Built(spark, data_dir)
    return quality.lost_holdings_no_market(b.fq, b.t.positions, b.t.security_names, b.sq, DEFAULT)


# --- classifications -------------------------------------------------------------------------

def typed_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Built(spark, data_dir)
    return reports.typed_holdings(b.h, b.parsed)


def class_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.class_conflicts(Built(spark, data_dir).parsed)


def quarterly_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Built(spark, data_dir)
    return reports.quarterly_type_rollup(reports.typed_holdings(b.h, b.parsed))


def ownership_by_style(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Built(spark, data_dir)
    return reports.ownership_by_style(b.h, b.sq, b.parsed, DEFAULT)


def ownership_by_permanent_type(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Built(spark, data_dir)
    return reports.ownership_by_permanent_type(b.h, b.sq, b.parsed, DEFAULT)


def type_ratios_unique_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Built(spark, data_dir)
    return reports.type_ratios_unique_classes(b.h, b.sq, b.parsed, DEFAULT)


def unclassified_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Built(spark, data_dir)
    return reports.unclassified_residual(b.h, b.sq, b.parsed)


def ownership_by_filer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Built(spark, data_dir)
    return reports.ownership_by_filer_type(b.h, b.t.filings, b.sq)


# --- holders and managers --------------------------------------------------------------------

def top_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_holders(Built(spark, data_dir, reuse_holdings=True).h)


def top5_ownership_share(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Built(spark, data_dir, reuse_holdings=True)
    return reports.top5_ownership_share(b.panel, b.h)


def top_held_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_held_stocks(Built(spark, data_dir).panel)


def overowned_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Built(spark, data_dir, reuse_holdings=True)
    return reports.overowned_stocks(b.panel, b.h)


def manager_aum(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.manager_aum(Built(spark, data_dir).h)


def manager_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.manager_concentration(Built(spark, data_dir).h)


def approx_owner_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_owner_counts(Built(spark, data_dir).h)


def approx_position_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_position_value_quantiles(Built(spark, data_dir).h)


def approx_ior_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_ior_quantiles(Built(spark, data_dir).panel)


def ownership_size_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ownership_size_deciles(Built(spark, data_dir).panel)


def panel_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Built(spark, data_dir, reuse_holdings=True)
    return reports.panel_quality_summary(b.panel, b.h, b.parsed)


def ownership_change(spark: SparkSession, data_dir: str) -> DataFrame:
    # The panel is read twice (this quarter and the one before): materialise it once.
    return reports.ownership_change(Built(spark, data_dir).panel.checkpoint(eager=True))


def common_owner_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.common_owner_pairs(Built(spark, data_dir).h, min_shared=20)


def voting_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares per stock and quarter that institutions may vote alone, jointly or not at all."""
    b = Built(spark, data_dir)
    return reports.voting_authority(b.fq, b.t.positions, b.t.security_names, b.sq)


# --- trades ----------------------------------------------------------------------------------

def position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Built(spark, data_dir).changes


def stock_trade_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return trades.stock_trade_flows(Built(spark, data_dir).changes)


def herding_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    return trades.herding_measure(trades.stock_trade_flows(Built(spark, data_dir).changes))


def manager_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Built(spark, data_dir)
    return trades.manager_turnover(b.changes, b.sq)


def holding_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return trades.holding_spells(Built(spark, data_dir).h)


def manager_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.manager_similarity(Built(spark, data_dir).h, k=5)


# --- styles and investor types ---------------------------------------------------------------

def _style_inputs(b: "Built"):
    from stakeflow.operators import styles

    return styles.training_and_targets(b.h, b.changes, b.sq, b.parsed, DEFAULT)


def manager_tqi_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted yearly investor type of unclassified manager-years with holdings."""
    from stakeflow.operators import styles

    b = Built(spark, data_dir, reuse_holdings=True)
    train, targets = _style_inputs(b)
    return styles.predict_tqi(train.checkpoint(), targets.checkpoint(), DEFAULT)


def manager_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    from stakeflow.operators import styles

    b = Built(spark, data_dir, reuse_holdings=True)
    return styles.manager_style_clusters(b.h, b.changes, b.sq)


def panel_with_imputed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    from stakeflow.operators import styles

    b = Built(spark, data_dir, reuse_holdings=True)
    train, targets = _style_inputs(b)
    pred = styles.predict_tqi(train.checkpoint(), targets.checkpoint(), DEFAULT).checkpoint()
    return styles.panel_with_imputed_types(b.h, b.sq, b.parsed, pred, DEFAULT)


def position_initiations(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, closed and continuing positions per stock and quarter among continuing filers."""
    return trades.position_initiations(Built(spark, data_dir).changes)


def flow_induced_trading(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Built(spark, data_dir)
    return trades.flow_induced_trading(b.changes, b.sq)


# --- returns and histories -------------------------------------------------------------------

def breadth_portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Built(spark, data_dir)
    return returns.breadth_portfolio_returns(build_ownership_metrics(b.h), b.sq)


def ownership_return_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Built(spark, data_dir)
    return returns.ownership_return_regressions(build_ownership_metrics(b.h), b.sq)


def manager_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Built(spark, data_dir)
    return returns.manager_performance(b.h, b.sq)


def ownership_known_history(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Built(spark, data_dir)
    return reports.ownership_known_history(b.h, b.sq)


def manager_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    return successors.manager_successors(Built(spark, data_dir).h)


def monthly_known_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Built(spark, data_dir)
    return reports.monthly_known_ownership(b.h, b.fq, build_monthly_market_values(b.t.stock_monthly, DEFAULT))


# --- demand for stocks -----------------------------------------------------------------------

def manager_demand_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Built(spark, data_dir)
    return demand.manager_demand_curves(b.h, b.sq)


def institutional_demand_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.institutional_demand_persistence(Built(spark, data_dir).changes)


def ownership_fragility(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Built(spark, data_dir, reuse_holdings=True)
    return demand.ownership_fragility(b.h, b.changes, b.sq)


def ownership_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Built(spark, data_dir)
    return fixed_effects.ownership_fixed_effects(b.h, b.sq)


def common_owner_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Built(spark, data_dir, reuse_holdings=True)
    return comovement.common_owner_comovement(b.h, build_monthly_market_values(b.t.stock_monthly, DEFAULT))
