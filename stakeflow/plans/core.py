"""The core ownership queries, each a function of (spark, data_dir) with default parameters.

``data_dir`` holds the five input tables as ``<name>.parquet``. Queries that
must leave files behind write them to a fresh folder below the shared folder
named by ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakeflow import schemas
from stakeflow.config import DEFAULT
from stakeflow.operators import filers, holdings as holdings_ops, market, metrics, panel as panel_ops
from stakeflow.plans.ownership_job import read_panel, run_ownership_job
from stakeflow.session import new_output_dir
from stakeflow.sources.class_lines import manager_classes, parse_class_lines, rejected_class_lines
from stakeflow.sources.sinks import read_csv, read_parquet, write_csv, write_parquet
from stakeflow.sources.tables import Tables, load_tables


def build_holdings(t: Tables, combine: str = "largest") -> DataFrame:
    return holdings_ops.holdings(t.filings, t.positions, t.security_names, t.stock_monthly, DEFAULT, combine)


def build_panel(t: Tables) -> DataFrame:
    """The panel as a lazy plan, for analyses that read it without storing it."""
    sq = market.security_quarters(t.stock_monthly, DEFAULT)
    fq = filers.filer_quarters(t.filings, DEFAULT)
    h = holdings_ops.holdings_from(fq, t.positions, t.security_names, sq, DEFAULT)
    return panel_ops.ownership_panel_from(h, sq, manager_classes(t.manager_class_lines), DEFAULT)


def security_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter-end market data per common stock, written as CSV and read back."""
    t = load_tables(spark, data_dir)
    path = new_output_dir(spark, "security_quarters")
    write_csv(market.security_quarters(t.stock_monthly, DEFAULT), path)
    return read_csv(spark, path, schemas.SECURITY_QUARTERS)


def monthly_market_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.monthly_market_values(load_tables(spark, data_dir).stock_monthly, DEFAULT)


def market_data_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.market_data_checks(load_tables(spark, data_dir).stock_monthly, DEFAULT)


def split_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.split_events(load_tables(spark, data_dir).stock_monthly)


def first_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    return filers.first_vintages(load_tables(spark, data_dir).filings)


def filer_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    return filers.filer_quarters(load_tables(spark, data_dir).filings, DEFAULT)


def holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split-adjusted holdings, written as Parquet partitioned by report date and read back."""
    t = load_tables(spark, data_dir)
    path = new_output_dir(spark, "holdings")
    write_parquet(build_holdings(t), path, partition_by="rdate")
    return read_parquet(spark, path, schemas.HOLDINGS)


def holdings_summed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings with competing position lines summed instead of keeping the largest."""
    return build_holdings(load_tables(spark, data_dir), combine="sum")


def breadth_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.breadth_components(build_holdings(load_tables(spark, data_dir)))


def ownership_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.ownership_metrics(build_holdings(load_tables(spark, data_dir)))


def dbreadth_adjacent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in breadth against the immediately preceding calendar quarter only."""
    return metrics.ownership_metrics(build_holdings(load_tables(spark, data_dir)), adjacent_only=True)


def ownership_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full job: writes every output and returns the stored panel."""
    out = run_ownership_job(spark, load_tables(spark, data_dir), new_output_dir(spark, "ownership_panel"), DEFAULT)
    return read_panel(spark, out)


def manager_classes_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed classification rows; lines that do not parse are written aside with the reason."""
    t = load_tables(spark, data_dir)
    write_parquet(rejected_class_lines(t.manager_class_lines), new_output_dir(spark, "rejected_class_lines"))
    return parse_class_lines(t.manager_class_lines)
