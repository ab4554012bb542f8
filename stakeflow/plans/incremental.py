"""Stored ownership tables kept current without rebuilding them.

A *store* is one folder holding, each partitioned by ``rdate``:

* ``holdings``   - the holdings table;
* ``components`` - per stock and quarter, the aggregates behind the panel
  (owners, new and leaving filers, the filer count, share sums);
* ``panel``      - the ownership panel;

plus small bookkeeping tables: ``holdings_state`` and ``panel_state`` (per quarter,
a digest of everything its stored rows were made from) and ``progress``
(quarters committed by a backfill).

Partitions are replaced with Spark's dynamic partition overwrite, which
stages files and swaps each partition at commit, so a stopped or failed job
never leaves half a partition. A state is written last, after the table that
it describes; whatever stops a run before that is made again by the next one.
A replaced quarter also gets one row without a security, which readers skip:
with it, a quarter that has lost all its rows is replaced like any other.
Change in breadth reaches back to the last quarter with holders, so a change in
quarter ``q`` re-derives the panel from ``q`` onwards; the components of earlier
quarters are read back, not recomputed.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeflow import schemas
from stakeflow.config import DEFAULT, Params
from stakeflow.operators.filers import filer_quarters
from stakeflow.operators.holdings import holdings_from
from stakeflow.operators.identifiers import cusip_pairs
from stakeflow.operators.market import security_quarters
from stakeflow.operators.metrics import with_breadth_change
from stakeflow.operators.panel import attach_to_universe, panel_components, ratio_or_zero
from stakeflow.operators.relational import broadcast_if_small
from stakeflow.sources.class_lines import manager_classes
from stakeflow.sources.sinks import replace_partitions
from stakeflow.sources.tables import Tables


@dataclass(frozen=True)
class Store:
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_stored(spark: SparkSession, store: Store, name: str, schema) -> DataFrame:
    """A stored table, or an empty frame of its schema before the first write."""
    path = store.path(name)
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    return rows.where(F.col("permno").isNotNull()) if "permno" in schema.fieldNames() else rows


def replace_quarters(df: DataFrame, store: Store, name: str, schema, quarters: list[date]) -> None:
    """Makes the rows of ``df`` the stored rows of ``quarters``; those without any become empty."""
    marks = df.sparkSession.createDataFrame(
        [tuple(q if c == "rdate" else None for c in schema.fieldNames()) for q in quarters], schema)
    replace_partitions(df.select(*schema.fieldNames()).unionByName(marks), store.path(name), "rdate")


def _materialize(df: DataFrame) -> DataFrame:
    """Cuts lineage with a reliable checkpoint, so a table can be rewritten from its own rows."""
    return df.checkpoint(eager=True)


def _quarters(df: DataFrame) -> list[date]:
    """Distinct report quarters of a small frame: bounded by the number of quarters in the period."""
    return sorted(r[0] for r in df.select("rdate").distinct().collect())


# --- panel from components ---------------------------------------------------------------------

def panel_from_components(comps: DataFrame, sq: DataFrame, since: date | None, params: Params = DEFAULT) -> DataFrame:
    """Panel rows for quarters from ``since`` on (all when None); ``comps`` must hold every
    earlier quarter a breadth lag may need, or at least each security's last one."""
    metrics = with_breadth_change(comps)
    if since is not None:
        metrics = metrics.where(F.col("rdate") >= F.lit(since))
        sq = sq.where(F.col("qdate") >= F.lit(since))
    full = attach_to_universe(sq, metrics)
    ior = F.coalesce(F.col("io_total"), F.lit(0.0)) / F.col("tso")
    return full.select(
        "permno", "rdate", "numowners", "io_total", "ioc_hhi", "dbreadth", "cfacshr", "p", "tso", "me",
        F.col("io_total").isNull().cast("int").alias("io_missing"), ior.alias("ior"),
        (ior > 1).cast("int").alias("io_g1"),
        *[ratio_or_zero(f"s_{t.lower()}").alias(f"io_{t.lower()}") for t in params.investor_types])


def _last_components(comps: DataFrame) -> DataFrame:
    """Each security's latest components row."""
    cols = [c for c in schemas.COMPONENTS.fieldNames() if c not in ("permno", "rdate")]
    return comps.groupBy("permno").agg(F.max("rdate").alias("rdate"),
                                       *[F.max_by(c, "rdate").alias(c) for c in cols])


def _last_components_before(spark: SparkSession, store: Store, since: date) -> DataFrame:
    """Each security's latest stored components row before ``since`` (the breadth lag's source)."""
    stored = read_stored(spark, store, "components", schemas.COMPONENTS)
    return _last_components(stored.where(F.col("rdate") < F.lit(since)))


def rebuild_panel_since(spark: SparkSession, store: Store, tables: Tables, since: date, params: Params,
                        sq: DataFrame) -> None:
    """Re-derives components and panel partitions for quarters from ``since`` out of the stored holdings."""
    held = read_stored(spark, store, "holdings", schemas.HOLDINGS).where(F.col("rdate") >= F.lit(since))
    new_comps = _materialize(panel_components(held, manager_classes(tables.manager_class_lines), params))
    # The breadth lag needs each security's last components before that.
    comps = _last_components_before(spark, store, since).unionByName(new_comps)
    panel = _materialize(panel_from_components(comps, sq, since, params).select(*schemas.PANEL.fieldNames()))
    for name, df, schema in (("components", new_comps, schemas.COMPONENTS), ("panel", panel, schemas.PANEL)):
        stored = read_stored(spark, store, name, schema).where(F.col("rdate") >= F.lit(since))
        replace_quarters(df, store, name, schema, _quarters(df.select("rdate").union(stored.select("rdate"))))


# --- backfill --------------------------------------------------------------------------------

def backfill_panel(spark: SparkSession, tables: Tables, store_root: str, params: Params = DEFAULT,
                   stop_after: int | None = None) -> DataFrame:
    """Builds holdings and the panel quarter by quarter, committing each quarter once.

    A quarter is committed when its ``progress`` partition is written, after
    its holdings, components and panel partitions. A restart skips committed
    quarters and redoes a half-finished one, whose partitions are replaced, so
    no quarter is lost or doubled. Each security's last components are carried
    from quarter to quarter, so a long history is not read again for each of
    them. ``stop_after`` ends the run after that many
    quarters (to pause a long backfill). Returns the stored panel.
    """
    store = Store(store_root)
    fq = _materialize(filer_quarters(tables.filings, params))
    sq = _materialize(security_quarters(tables.stock_monthly, params))
    panel_quarters = [r[0] for r in sq.where("tso > 0").select("qdate").distinct().orderBy("qdate").collect()]
    done = set(_quarters(read_stored(spark, store, "progress", schemas.PROGRESS)))
    todo = [q for q in panel_quarters if q not in done]
    vintages = {r[0]: r[1:] for r in fq.groupBy("rdate").agg(F.min("fdate"), F.max("fdate")).collect()}
    classes = manager_classes(tables.manager_class_lines)
    last = None
    for i, q in enumerate(todo):
        if stop_after is not None and i >= stop_after:
            break
        if last is None or any(todo[i - 1] < d < q for d in done):
            last = _materialize(_last_components_before(spark, store, q))
        of_quarter = F.col("rdate") == F.lit(q)
        pos = tables.positions
        if q in vintages:
            pos = pos.where(F.col("fdate").between(*map(F.lit, vintages[q])))
        h = holdings_from(fq.where(of_quarter), pos, tables.security_names, sq, params)
        replace_quarters(h, store, "holdings", schemas.HOLDINGS, [q])
        h = read_stored(spark, store, "holdings", schemas.HOLDINGS).where(of_quarter)
        comps = _materialize(panel_components(h, classes, params))
        replace_quarters(comps, store, "components", schemas.COMPONENTS, [q])
        panel = panel_from_components(last.unionByName(comps), sq.where(F.col("qdate") == F.lit(q)), q, params)
        replace_quarters(panel, store, "panel", schemas.PANEL, [q])
        last = _materialize(_last_components(last.unionByName(comps)))
        n = read_stored(spark, store, "panel", schemas.PANEL).where(F.col("rdate") == F.lit(q)).count()
        replace_partitions(spark.createDataFrame([(q, n)], schemas.PROGRESS), store.path("progress"), "rdate")
    return read_stored(spark, store, "panel", schemas.PANEL)


# --- refresh as inputs grow ------------------------------------------------------------------

def _digest(*columns) -> F.Column:
    """An order-free digest of rows in which repeated rows count."""
    return F.coalesce(F.sum(F.xxhash64(*columns).cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)"))


def holdings_state(tables: Tables, fq: DataFrame, sq: DataFrame) -> DataFrame:
    """Per report quarter, a digest of what its holdings are made from.

    That is its filer rows, the position lines of their vintages with the
    securities their codes stand for, and the market data of those vintages. New
    quarters of market data, new securities and new codes leave the digests of
    quarters without such positions as they are.
    """
    codes = cusip_pairs(tables.security_names)
    lines = tables.positions.where(F.col("mgrno").isNotNull() & F.col("fdate").isNotNull())
    vintages = (lines.join(broadcast_if_small(codes), lines["cusip"] == codes["ncusip"], "left")
                .groupBy("mgrno", "fdate")
                .agg(_digest("cusip", "shares", "permno").alias("lines")))
    market = sq.groupBy(F.col("qdate").alias("fdate")).agg(_digest(*sq.columns).alias("market"))
    return (fq.join(vintages, ["mgrno", "fdate"], "left").join(market, "fdate", "left")
            .groupBy("rdate").agg(_digest(*fq.columns, "lines", "market").alias("digest")))


def panel_state(tables: Tables, held: DataFrame, sq: DataFrame) -> DataFrame:
    """Per quarter, a digest of its holdings' state, its own market data and its year's classifications."""
    classes = manager_classes(tables.manager_class_lines)
    by_year = classes.groupBy("year").agg(_digest(*classes.columns).alias("classes"))
    market = sq.groupBy(F.col("qdate").alias("rdate")).agg(_digest(*sq.columns).alias("market"))
    return (held.withColumnRenamed("digest", "held").join(market, "rdate", "full")
            .withColumn("year", F.year("rdate")).join(by_year, "year", "left")
            .groupBy("rdate").agg(_digest("held", "market", "classes").alias("digest")))


def changed_quarters(spark: SparkSession, store: Store, name: str, state: DataFrame) -> list[date]:
    """Quarters whose ``state`` is not the stored one, those that came or went included."""
    old = read_stored(spark, store, name, schemas.STATE)
    return _quarters(state.exceptAll(old).union(old.exceptAll(state)))


def merge_holdings(spark: SparkSession, tables: Tables, store_root: str, params: Params = DEFAULT) -> list[date]:
    """Brings the stored holdings up to date with the inputs; returns the quarters rewritten.

    Only quarters whose inputs changed are recomputed, from the positions of
    their own vintages; a rerun on unchanged inputs writes nothing.
    """
    store = Store(store_root)
    fq = _materialize(filer_quarters(tables.filings, params))
    sq = _materialize(security_quarters(tables.stock_monthly, params))
    return _merge_holdings(spark, tables, store, fq, sq, _materialize(holdings_state(tables, fq, sq)), params)


def _merge_holdings(spark: SparkSession, tables: Tables, store: Store, fq: DataFrame, sq: DataFrame,
                    state: DataFrame, params: Params) -> list[date]:
    quarters = changed_quarters(spark, store, "holdings_state", state)
    if quarters:
        target = fq.where(F.col("rdate").isin(*quarters))
        vintages = [r[0] for r in target.select("fdate").distinct().collect()]
        positions = tables.positions.where(F.col("fdate").isin(*vintages))
        h = holdings_from(target, positions, tables.security_names, sq, params)
        replace_quarters(h, store, "holdings", schemas.HOLDINGS, quarters)
        state.write.mode("overwrite").parquet(store.path("holdings_state"))
    return quarters


def refresh_panel(spark: SparkSession, tables: Tables, store_root: str, params: Params = DEFAULT) -> DataFrame:
    """Keeps the stored panel equal to the panel of the inputs as they now stand.

    Changed quarters get fresh holdings; the panel is re-derived from the
    earliest changed quarter onwards (breadth looks back), and nothing is
    written when no input changed. The panel has a state of its own, so it also
    catches up with holdings that were merged without it. Returns the stored panel.
    """
    store = Store(store_root)
    fq = _materialize(filer_quarters(tables.filings, params))
    sq = _materialize(security_quarters(tables.stock_monthly, params))
    held = _materialize(holdings_state(tables, fq, sq))
    _merge_holdings(spark, tables, store, fq, sq, held, params)
    state = _materialize(panel_state(tables, held, sq))
    quarters = changed_quarters(spark, store, "panel_state", state)
    if quarters:
        rebuild_panel_since(spark, store, tables, min(quarters), params, sq)
        state.write.mode("overwrite").parquet(store.path("panel_state"))
    return read_stored(spark, store, "panel", schemas.PANEL)


def ownership_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel built quarter by quarter into a fresh store; returns the stored panel."""
    from stakeflow.session import new_output_dir
    from stakeflow.sources.tables import load_tables

    return backfill_panel(spark, load_tables(spark, data_dir), new_output_dir(spark, "ownership_backfill"))
