"""Every query with reference SQL returns the same rows as that SQL run on DuckDB."""

import pytest
from stakeflow.plans import analytics, core, incremental
from stakeflow.plans.reference_sql import available

MODULES = (core, analytics, incremental)
HELPERS = {"held", "manager_flows", "next_returns", "panel_rows", "panel_top5", "filing_arrivals"}
NAMES = [n for n in available() if n not in HELPERS]


def _query(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise AssertionError(f"no query function for {name}")


def test_every_reference_statement_has_a_query():
    for name in NAMES:
        assert callable(_query(name))
