"""Stored tables kept current: backfill with a stop, refresh as inputs grow, reruns that change nothing."""

import os

import pytest
from pyspark.sql import functions as F

from compare import diff_frames
from stakeflow import schemas
from stakeflow.plans import incremental
from stakeflow.plans.core import build_holdings, build_panel
from stakeflow.sources.tables import load_tables


def test_backfill_resumes_after_stop(spark, data_root, scratch):
    t = load_tables(spark, f"{data_root}/sf0.001")
    store = f"{scratch}/store"
    partial = incremental.backfill_panel(spark, t, store, stop_after=3).toPandas()
    assert partial["rdate"].nunique() == 3
    full = incremental.backfill_panel(spark, t, store).toPandas()
    assert diff_frames(full, build_panel(t).toPandas()) is None
    again = incremental.backfill_panel(spark, t, store).toPandas()
    assert diff_frames(again, full) is None


def test_refresh_follows_growing_inputs(spark, data_root, scratch):
    t = load_tables(spark, f"{data_root}/odd")
    store = f"{scratch}/store"
    cut = F.col("fdate") <= F.lit("2024-06-30").cast("date")
    early = t.replace(filings=t.filings.where(cut), positions=t.positions.where(cut))
    first = incremental.refresh_panel(spark, early, store).toPandas()
    assert diff_frames(first, build_panel(early).toPandas()) is None
    second = incremental.refresh_panel(spark, t, store).toPandas()
    assert diff_frames(second, build_panel(t).toPandas()) is None
    stored_h = incremental.read_stored(spark, incremental.Store(store), "holdings", schemas.HOLDINGS).toPandas()
    assert diff_frames(stored_h, build_holdings(t).toPandas()) is None


def test_rerun_on_unchanged_inputs_writes_nothing(spark, data_root, scratch):
    t = load_tables(spark, f"{data_root}/sf0.001")
    store = f"{scratch}/store"
    incremental.refresh_panel(spark, t, store)
    stamp = {p: os.path.getmtime(os.path.join(store, "panel", p)) for p in os.listdir(f"{store}/panel")}
    assert incremental.merge_holdings(spark, t, store) == []
    incremental.refresh_panel(spark, t, store)
    assert {p: os.path.getmtime(os.path.join(store, "panel", p)) for p in os.listdir(f"{store}/panel")} == stamp


def _panel_equals_fresh(spark, tables, store):
    assert diff_frames(incremental.refresh_panel(spark, tables, store).toPandas(), build_panel(tables).toPandas()) is None


@pytest.mark.parametrize("writes_before_stop", [1, 2, 3])
def test_refresh_recovers_from_a_stop_between_writes(spark, data_root, scratch, monkeypatch, writes_before_stop):
    t = load_tables(spark, f"{data_root}/odd")
    store = f"{scratch}/store"
    cut = F.col("fdate") <= F.lit("2024-12-31").cast("date")
    incremental.refresh_panel(spark, t.replace(filings=t.filings.where(cut), positions=t.positions.where(cut)), store)
    real, left = incremental.replace_quarters, [writes_before_stop]

    def stopping(*args):
        if not left[0]:
            raise KeyboardInterrupt
        left[0] -= 1
        real(*args)
        if not left[0]:
            raise KeyboardInterrupt

    monkeypatch.setattr(incremental, "replace_quarters", stopping)
    with pytest.raises(KeyboardInterrupt):
        incremental.refresh_panel(spark, t, store)
    monkeypatch.setattr(incremental, "replace_quarters", real)
    _panel_equals_fresh(spark, t, store)


def test_refresh_after_a_merge_and_a_quarter_without_holders(spark, data_root, scratch):
    t = load_tables(spark, f"{data_root}/sf0.001")
    store = f"{scratch}/store"
    _panel_equals_fresh(spark, t, store)
    quarter = F.lit("2023-06-30").cast("date")
    emptied = t.replace(filings=t.filings.where(F.col("rdate") != quarter))
    assert incremental.merge_holdings(spark, emptied, store)
    _panel_equals_fresh(spark, emptied, store)
    late = F.col("fdate") < F.lit("2024-06-30").cast("date")
    _panel_equals_fresh(spark, emptied.replace(positions=t.positions.where(late)), store)


def test_new_market_quarter_rewrites_only_what_uses_it(spark, data_root, scratch):
    t = load_tables(spark, f"{data_root}/sf0.001")
    store = f"{scratch}/store"
    last = F.lit("2025-09-30").cast("date")
    before = t.replace(stock_monthly=t.stock_monthly.where(F.col("mthcaldt") <= last),
                       filings=t.filings.where(F.col("fdate") <= last), positions=t.positions.where(F.col("fdate") <= last))
    incremental.merge_holdings(spark, before, store)
    rewritten = incremental.merge_holdings(spark, t, store)
    assert rewritten and min(rewritten).year == 2025
    stored = incremental.read_stored(spark, incremental.Store(store), "holdings", schemas.HOLDINGS).toPandas()
    assert diff_frames(stored, build_holdings(t).toPandas()) is None
