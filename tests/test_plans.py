"""Physical plans: pruned and filtered scans, no Python in the core plans, no cartesian products."""

from stakeflow.plans.core import build_holdings, build_panel
from stakeflow.sources.tables import load_tables


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_core_plans_stay_in_the_jvm(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.001")
    for df in (build_holdings(t), build_panel(t)):
        plan = _plan(df)
        for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert forbidden not in plan


def test_positions_scan_is_pruned_and_filtered(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.001")
    plan = _plan(build_holdings(t))
    block = plan.split("positions.parquet]")[1].split("\n\n")[0]
    pushed = [line for line in block.splitlines() if line.startswith("PushedFilters")][0]
    read = [line for line in block.splitlines() if line.startswith("ReadSchema")][0]
    assert "GreaterThan(shares,0.0)" in pushed
    assert "GreaterThanOrEqual(fdate,2020-01-01)" in pushed
    assert read == "ReadSchema: struct<mgrno:bigint,fdate:date,cusip:string,shares:double>"


def test_no_query_funnels_through_one_partition(spark, data_root):
    """No window without a partition key and no exchange to a single partition in any query plan."""
    from stakeflow.plans import analytics, core

    d = f"{data_root}/sf0.001"
    names = ["security_quarters", "filer_quarters", "ownership_metrics", "breadth_components", "holdings_summed",
             "monthly_market_values", "market_data_checks", "split_events", "first_vintages", "dbreadth_adjacent"]
    frames = [getattr(core, n)(spark, d) for n in names]
    for n in ["top_holders", "top_held_stocks", "top5_ownership_share", "overowned_stocks", "manager_aum",
              "manager_concentration", "approx_owner_counts", "approx_ior_quantiles", "ownership_size_deciles",
              "panel_quality_summary", "ownership_change", "common_owner_pairs", "position_changes",
              "stock_trade_flows", "herding_measure", "manager_turnover", "holding_spells", "typed_holdings",
              "quarterly_type_rollup", "ownership_by_style", "unclassified_residual", "position_conflicts",
              "lost_holdings_no_market", "manager_similarity", "filer_universe_dynamics", "manager_name_variants"]:
        frames.append(getattr(analytics, n)(spark, d))
    for df in frames:
        plan = _plan(df)
        assert "SinglePartition" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
