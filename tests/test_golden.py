"""The hand-worked case: filer flags and the full panel."""

import math

from fixtures import EXPECTED_FILER_QUARTERS, EXPECTED_PANEL, PERIOD, d, golden_tables

from stakeflow.operators.filers import filer_quarters
from stakeflow.operators.holdings import holdings_from
from stakeflow.operators.market import security_quarters
from stakeflow.operators.panel import PANEL_COLUMNS, ownership_panel_from
from stakeflow.sources.class_lines import manager_classes


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)


def test_filer_quarters_flags_and_counts(spark):
    t = golden_tables(spark)
    got = sorted(tuple(r) for r in filer_quarters(t.filings, PERIOD).collect())
    want = sorted((m, d(r), d(f), a, b, n) for m, r, f, a, b, n in EXPECTED_FILER_QUARTERS)
    assert got == want


def test_panel_matches_hand_worked_values(spark):
    t = golden_tables(spark)
    sq = security_quarters(t.stock_monthly, PERIOD)
    h = holdings_from(filer_quarters(t.filings, PERIOD), t.positions, t.security_names, sq, PERIOD)
    panel = ownership_panel_from(h, sq, manager_classes(t.manager_class_lines), PERIOD)
    assert tuple(panel.columns) == PANEL_COLUMNS
    got = sorted((tuple(r) for r in panel.collect()), key=lambda r: (r[0], r[1]))
    want = sorted(((p, d(r), *rest) for p, r, *rest in EXPECTED_PANEL), key=lambda r: (r[0], r[1]))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:2] == w[:2]
        assert all(_close(x, y) for x, y in zip(g[2:], w[2:])), (g, w)


def test_holdings_keep_largest_competing_line_and_late_vintage(spark):
    t = golden_tables(spark)
    sq = security_quarters(t.stock_monthly, PERIOD)
    h = holdings_from(filer_quarters(t.filings, PERIOD), t.positions, t.security_names, sq, PERIOD)
    rows = {(r.permno, r.rdate, r.mgrno): r for r in h.collect()}
    # Two codes of security 1 in manager 10's June vintage: the larger line is kept, not summed.
    assert rows[(1, d("2020-06-30"), 10)].shares == 400
    # Manager 30 reported March under a June vintage: adjusted with the June factor.
    assert rows[(1, d("2020-03-31"), 30)].shares_adj == 500
    # The vintage after the period has no market row, so manager 40's December report is lost.
    assert (1, d("2020-12-31"), 40) not in rows
    # Security 3 in March is held (tso 0) but leaves the panel.
    assert (3, d("2020-03-31"), 20) in rows
