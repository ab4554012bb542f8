"""The full ownership job: quarter-end market data, holdings and the panel, written out.

Outputs (below one fresh folder per run):

* ``security_quarters/`` CSV with a header, NULL as ``NA``;
* ``holdings/`` Parquet partitioned by ``rdate``;
* ``panel/`` Parquet ordered by ``permno`` and ``rdate``;
* ``rejected_class_lines/`` classification lines that did not parse, with the reason.

The holdings are written once and read back for the panel, so the large
join is never run twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stakeflow import schemas
from stakeflow.config import DEFAULT, Params
from stakeflow.operators.filers import filer_quarters
from stakeflow.operators.holdings import holdings_from
from stakeflow.operators.market import security_quarters
from stakeflow.operators.panel import ownership_panel_from
from stakeflow.session import shared_dir
from stakeflow.sources.class_lines import manager_classes, rejected_class_lines
from stakeflow.sources.sinks import read_parquet, write_csv, write_parquet
from stakeflow.sources.tables import Tables


@dataclass(frozen=True)
class JobOutputs:
    security_quarters: str
    holdings: str
    panel: str
    rejected_class_lines: str


def run_ownership_job(spark: SparkSession, tables: Tables, out_dir: str, params: Params = DEFAULT) -> JobOutputs:
    """Builds and writes all outputs into ``out_dir`` (which must not exist yet)."""
    out = JobOutputs(f"{out_dir}/security_quarters", f"{out_dir}/holdings", f"{out_dir}/panel",
                     f"{out_dir}/rejected_class_lines")
    write_parquet(rejected_class_lines(tables.manager_class_lines), out.rejected_class_lines)

    shared_dir(spark)
    sq = security_quarters(tables.stock_monthly, params).checkpoint()
    write_csv(sq, out.security_quarters)

    fq = filer_quarters(tables.filings, params)
    h = holdings_from(fq, tables.positions, tables.security_names, sq, params)
    write_parquet(h, out.holdings, partition_by="rdate")
    h_stored = read_parquet(spark, out.holdings, schemas.HOLDINGS)

    classes = manager_classes(tables.manager_class_lines)
    panel = ownership_panel_from(h_stored, sq, classes, params)
    write_parquet(panel.orderBy("permno", "rdate"), out.panel)
    return out


def read_panel(spark: SparkSession, out: JobOutputs) -> DataFrame:
    return read_parquet(spark, out.panel, schemas.PANEL)
