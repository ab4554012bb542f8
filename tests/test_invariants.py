"""Laws the outputs obey on the given tables, and results that must not depend on layout."""

from pyspark.sql import functions as F

from compare import diff_frames
from stakeflow.plans.analytics import Built
from stakeflow.plans.core import build_panel
from stakeflow.sources.tables import load_tables


def test_panel_laws(spark, data_root):
    panel = build_panel(load_tables(spark, f"{data_root}/odd"))
    assert panel.groupBy("permno", "rdate").count().where("count > 1").count() == 0
    held = panel.where(F.col("numowners").isNotNull())
    bad_hhi = held.where((F.col("ioc_hhi") < 1 / F.col("numowners") - 1e-12) | (F.col("ioc_hhi") > 1 + 1e-12))
    assert bad_hhi.count() == 0
    assert panel.where((F.col("io_missing") == 1) != F.col("numowners").isNull()).count() == 0
    assert panel.where(F.col("tso") <= 0).count() == 0


def test_holdings_key_unique(spark, data_root):
    h = Built(spark, f"{data_root}/odd").h
    assert h.groupBy("permno", "rdate", "mgrno").count().where("count > 1").count() == 0


def test_result_independent_of_input_order_and_partitioning(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.001")
    base = build_panel(t).toPandas()
    shuffled = t.replace(positions=t.positions.repartition(7, F.rand(3)),
                         filings=t.filings.orderBy(F.rand(5)).repartition(3))
    assert diff_frames(build_panel(shuffled).toPandas(), base) is None


def test_stock_split_leaves_ratios_unchanged(spark, data_root):
    """Doubling shares outstanding and halving the share factor's inverse leaves ior and hhi alone."""
    t = load_tables(spark, f"{data_root}/sf0.001")
    base = build_panel(t).select("permno", "rdate", "ior", "ioc_hhi").toPandas()
    split = t.replace(
        stock_monthly=t.stock_monthly.withColumn("shrout", F.col("shrout") * 2)
        .withColumn("mthcumfacshr", F.col("mthcumfacshr") / 2),
        positions=t.positions.withColumn("shares", F.col("shares") * 2))
    got = build_panel(split).select("permno", "rdate", "ior", "ioc_hhi").toPandas()
    assert diff_frames(got, base, rel=1e-9) is None
