"""Approximate answers within their stated error."""

import math

import numpy as np

from stakeflow.operators.holdings import held
from stakeflow.operators.metrics import breadth_components
from stakeflow.operators.reports import approx_ior_quantiles, approx_owner_counts, approx_position_value_quantiles
from stakeflow.plans.analytics import Built


def test_owner_counts_close_to_exact(spark, data_root):
    b = Built(spark, f"{data_root}/sf0.01")
    exact = breadth_components(b.h).select("permno", "rdate", "numowners")
    got = approx_owner_counts(b.h).join(exact, ["permno", "rdate"], "full_outer").toPandas()
    assert got["owners_approx"].notna().all() and got["numowners"].notna().all()
    err = (got["owners_approx"] - got["numowners"]).abs() / got["numowners"]
    assert (err <= 0.05).mean() >= 0.95 and (err <= 0.20).all()
    small = got["numowners"] <= 100
    assert (err[small] <= 0.02).all()


def _rank_ok(values_by_q, got, fractions, count_col):
    for _, row in got.iterrows():
        vals = np.sort(np.asarray(values_by_q[row["rdate"]], dtype=float))
        n = len(vals)
        assert row[count_col] == n
        for f, col in fractions:
            exact_rank = math.ceil(f * n)
            ranks = np.nonzero(np.isclose(vals, row[col], rtol=0, atol=0))[0] + 1
            assert ranks.size > 0
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9


def test_position_value_quantiles_within_rank_error(spark, data_root):
    b = Built(spark, f"{data_root}/sf0.01")
    pdf = held(b.h).where("p is not null").selectExpr("rdate", "shares_adj * p as v").toPandas()
    by_q = pdf.groupby("rdate")["v"].apply(list).to_dict()
    got = approx_position_value_quantiles(b.h).toPandas()
    _rank_ok(by_q, got, [(0.5, "q50"), (0.9, "q90"), (0.99, "q99")], "n_positions")


def test_ior_quantiles_within_rank_error(spark, data_root):
    b = Built(spark, f"{data_root}/sf0.01")
    pdf = b.panel.select("rdate", "ior").toPandas()
    by_q = pdf.groupby("rdate")["ior"].apply(list).to_dict()
    got = approx_ior_quantiles(b.panel).toPandas()
    _rank_ok(by_q, got, [(0.1, "q10"), (0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")], "n_stocks")
