"""Reference SQL for the queries, written as plain brute-force statements.

Each ``sql/<query>.sql`` states what one query returns, over views named after
the input tables, in a form independent of the Spark plan (correlated
subqueries instead of windows, explicit joins instead of fused aggregates).
The tests run it on DuckDB against the same tables and compare. A file may use
another with ``{{name}}``, which is replaced by that file's statement.
"""

from __future__ import annotations

import re
from functools import lru_cache
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


@lru_cache(maxsize=None)
def _text(name: str) -> str:
    raw = resources.files("stakeflow.plans").joinpath("sql", f"{name}.sql").read_text()
    body = "\n".join(line for line in raw.splitlines() if not line.lstrip().startswith("--"))
    return _INCLUDE.sub(lambda m: _text(m.group(1)), body).strip().rstrip(";")


def reference_sql(name: str) -> str:
    """The complete statement for query ``name``, with every include expanded."""
    return _text(name)


def available() -> list[str]:
    folder = resources.files("stakeflow.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
