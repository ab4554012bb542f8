"""The streaming jobs.

Each takes a landing folder where input files arrive, an output folder for
its stored tables and a checkpoint folder; calling it again after new files
arrive (or after a stop) continues from the checkpoint.

Scale notes: stateful operators keep one entry per key (a manager report, a
distinct position line, a holding key). Use the RocksDB state store provider
so that state lives on local disk with changelog checkpoints rather than in
executor memory.
"""

from __future__ import annotations

from datetime import date
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stakeflow import schemas
from stakeflow.config import DEFAULT, Params
from stakeflow.operators.filers import filer_quarters, usable_filings
from stakeflow.operators.holdings import HOLDINGS_COLUMNS, FILER_COLUMNS, MARKET_COLUMNS, usable_positions
from stakeflow.operators.identifiers import cusip_pairs
from stakeflow.operators.market import security_quarters
from stakeflow.operators.quality import position_reject_reason
from stakeflow.operators.relational import broadcast_if_small
from stakeflow.sources.class_lines import parse_class_lines, rejected_class_lines
from stakeflow.sources.tables import FILINGS, MANAGER_CLASS_LINES, POSITIONS, Tables
from stakeflow.streaming.common import read_landing, run_available, stored_or_empty, upsert_by_key

FIRST_VINTAGE = T.StructType([
    T.StructField("mgrno", T.LongType()), T.StructField("rdate", T.DateType()),
    T.StructField("fdate", T.DateType()), T.StructField("n_vintages", T.LongType())])

ARRIVALS = T.StructType([
    T.StructField("rdate", T.DateType()), T.StructField("n_filers", T.LongType()),
    T.StructField("n_late", T.LongType()), T.StructField("n_restated", T.LongType())])


# --- classification lines --------------------------------------------------------------------

def class_lines_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int = 1000) -> DataFrame:
    """Parses classification lines as they arrive; lines that do not parse are written
    aside with the reason. Both outputs are exactly-once file sinks."""
    lines = read_landing(spark, landing_dir, MANAGER_CLASS_LINES, max_files_per_trigger)
    run_available(parse_class_lines(lines).writeStream.format("parquet")
                  .option("checkpointLocation", f"{checkpoint_dir}/parsed").option("path", f"{out_dir}/parsed"))
    run_available(rejected_class_lines(lines).writeStream.format("parquet")
                  .option("checkpointLocation", f"{checkpoint_dir}/rejected").option("path", f"{out_dir}/rejected"))
    from stakeflow.sources.class_lines import PARSED_SCHEMA

    return stored_or_empty(spark, f"{out_dir}/parsed", PARSED_SCHEMA)


# --- filings ---------------------------------------------------------------------------------

def first_vintage_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int = 1000) -> DataFrame:
    """Keeps each manager report's earliest vintage and vintage count as filings arrive.

    The streaming aggregate holds, per (mgrno, rdate), the earliest vintage and
    the set of vintages seen (a handful per report), so repeats and arrival order
    do not matter. Each micro-batch upserts the changed reports into
    ``first_vintages`` and recounts the touched quarters of ``arrivals``.
    """
    filings = usable_filings(read_landing(spark, landing_dir, FILINGS, max_files_per_trigger))
    state = filings.groupBy("mgrno", "rdate").agg(F.min("fdate").alias("fdate"),
                                                  F.collect_set("fdate").alias("_vintages"))
    fv_path, arr_path = f"{out_dir}/first_vintages", f"{out_dir}/arrivals"

    def fold(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("mgrno", "rdate", "fdate", F.size("_vintages").cast("bigint").alias("n_vintages"))
        quarters = upsert_by_key(spark, rows, fv_path, ["mgrno", "rdate"], "rdate", FIRST_VINTAGE)
        if quarters:
            fv = stored_or_empty(spark, fv_path, FIRST_VINTAGE).where(F.col("rdate").isin(*quarters))
            from stakeflow.sources.sinks import replace_partitions

            replace_partitions(arrivals_from(fv).checkpoint(eager=True), arr_path, "rdate")

    run_available(state.writeStream.outputMode("update").foreachBatch(fold)
                  .option("checkpointLocation", f"{checkpoint_dir}/first_vintages"))
    return stored_or_empty(spark, fv_path, FIRST_VINTAGE)


def arrivals_from(first_vintages: DataFrame) -> DataFrame:
    """Per report date: managers arrived, how many first arrived late, how many restated."""
    return (first_vintages.groupBy("rdate")
            .agg(F.count(F.lit(1)).alias("n_filers"),
                 F.count_if(F.col("fdate") > F.col("rdate")).alias("n_late"),
                 F.count_if(F.col("n_vintages") > 1).alias("n_restated"))
            .select(*ARRIVALS.fieldNames()))


def filing_arrivals_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                           max_files_per_trigger: int = 1000) -> DataFrame:
    """Per report date counts of arrived, late and restated reports, kept current as filings arrive."""
    first_vintage_stream(spark, landing_dir, out_dir, checkpoint_dir, max_files_per_trigger)
    return stored_or_empty(spark, f"{out_dir}/arrivals", ARRIVALS)


# --- positions -------------------------------------------------------------------------------

def positions_stream_clean(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                           max_files_per_trigger: int = 1000) -> DataFrame:
    """Appends usable position lines once each (however far apart repeats arrive) to a
    table partitioned by vintage, and quarantines the rest with a reason."""
    raw = read_landing(spark, landing_dir, POSITIONS, max_files_per_trigger)
    tagged = raw.withColumn("reason", position_reject_reason())
    usable = tagged.where(F.col("reason").isNull()).drop("reason").dropDuplicates()
    rejected = tagged.where(F.col("reason").isNotNull())
    run_available(usable.writeStream.format("parquet").partitionBy("fdate")
                  .option("checkpointLocation", f"{checkpoint_dir}/usable").option("path", f"{out_dir}/positions"))
    run_available(rejected.writeStream.format("parquet")
                  .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
                  .option("path", f"{out_dir}/quarantine"))
    return stored_or_empty(spark, f"{out_dir}/positions", POSITIONS)


def _holdings_state(spark: SparkSession, positions: DataFrame, tables: Tables, params: Params) -> DataFrame:
    """Streaming holdings keyed by (permno, rdate, mgrno) with the largest shares so far.

    The stream joins static tables built once from the other inputs (filer
    quarters, code map, quarter-end market data); the aggregate's state is one
    entry per holding key.
    """
    # The static sides are materialised once (not re-derived for every micro-batch) and
    # broadcast when their size allows, so the stream is never shuffled for a join.
    fq = broadcast_if_small(filer_quarters(tables.filings, params).select(*FILER_COLUMNS))
    pairs = broadcast_if_small(cusip_pairs(tables.security_names).withColumnRenamed("ncusip", "cusip"))
    sq = broadcast_if_small(security_quarters(tables.stock_monthly, params).select(
        "permno", F.col("qdate").alias("fdate"), *MARKET_COLUMNS))
    mapped = (usable_positions(positions, params).join(fq, ["mgrno", "fdate"]).join(pairs, "cusip")
              .join(sq, ["permno", "fdate"]))
    keys = ["permno", "rdate", "mgrno", "fdate", "first_report", "last_report", "num_inst", *MARKET_COLUMNS]
    return mapped.groupBy(*keys).agg(F.max("shares").alias("shares"))


def holdings_stream(spark: SparkSession, tables: Tables, landing_dir: str, out_dir: str, checkpoint_dir: str,
                    params: Params = DEFAULT, max_files_per_trigger: int = 1000, on_quarters=None) -> DataFrame:
    """Split-adjusted holdings kept current as position lines arrive.

    ``tables`` supplies filings, identifiers and market data (read whole); its
    positions are ignored. ``on_quarters`` is called with the report quarters
    each micro-batch changed.
    """
    positions = read_landing(spark, landing_dir, POSITIONS, max_files_per_trigger)
    state = _holdings_state(spark, positions, tables, params)
    path = f"{out_dir}/holdings"

    def fold(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("shares_adj", F.col("shares") * F.col("cfacshr")).select(*HOLDINGS_COLUMNS)
        quarters = upsert_by_key(spark, rows, path, ["permno", "rdate", "mgrno"], "rdate", schemas.HOLDINGS)
        if quarters and on_quarters is not None:
            on_quarters(quarters)

    run_available(state.writeStream.outputMode("update").foreachBatch(fold)
                  .option("checkpointLocation", f"{checkpoint_dir}/holdings"))
    return stored_or_empty(spark, path, schemas.HOLDINGS)


def ownership_panel_stream(spark: SparkSession, tables: Tables, landing_dir: str, out_dir: str,
                           checkpoint_dir: str, params: Params = DEFAULT, max_files_per_trigger: int = 1000) -> DataFrame:
    """The ownership panel kept current as position lines arrive.

    Holdings are folded in as in ``holdings_stream``; after each micro-batch the
    panel is re-derived from the earliest changed quarter onwards (change in
    breadth looks back to the previous quarter with holders). Before the first
    line arrives the panel holds every security-quarter with no holders.
    """
    from stakeflow.plans.incremental import Store, _exists, read_stored, rebuild_panel_since

    store, sq = Store(out_dir), security_quarters(tables.stock_monthly, params)
    if not _exists(spark, store.path("panel")):
        rebuild_panel_since(spark, store, tables, date.fromisoformat(params.start), params, sq)

    def refresh(quarters: list) -> None:
        rebuild_panel_since(spark, store, tables, min(quarters), params, sq)

    holdings_stream(spark, tables, landing_dir, out_dir, checkpoint_dir, params, max_files_per_trigger, refresh)
    return read_stored(spark, store, "panel", schemas.PANEL)
