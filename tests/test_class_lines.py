"""Parsing of classification lines (the lines are made up for the test)."""

from stakeflow.sources.class_lines import parse_class_lines, rejected_class_lines
from stakeflow.sources.tables import MANAGER_CLASS_LINES

LINES = [
    "100 1 1001 2020 IIA QIX QIX LVA LVA G&I G&I HI LO",      # plain
    "\t 200  2\t2002   2021 INV\tTRA TRA . . . . . .\r",     # tabs, runs, edges, CR
    "300 1 3001 2O22 BNK DED DED . . . . . .",                # unreadable year
    "mgr400 1 4001 2023 MIS DED DED . . . . . .",             # non-numeric manager
    "500 1 5001",                                             # truncated
    "   ",                                                    # blank
    "",                                                       # empty
    "600 1 6001 2024 IIA qix QIX . . . . . . extra",          # extra field, lower-case kept
    "100 1 1001 2020 IIA QIX QIX LVA LVA G&I G&I HI LO",      # repeat
]


def _frame(spark):
    return spark.createDataFrame([(x,) for x in LINES], MANAGER_CLASS_LINES)


def test_parse_rows_and_nulls(spark):
    rows = parse_class_lines(_frame(spark)).collect()
    assert len(rows) == 7  # blank and empty lines give no row; the repeat stays
    by_first = {}
    for r in rows:
        by_first.setdefault((r.mgrno, r.permkey), r)
    plain = by_first[(100, 1001)]
    assert (plain.year, plain.type, plain.tqi, plain.tax, plain.p_tax) == (2020, "IIA", "QIX", "HI", "LO")
    spaced = by_first[(200, 2002)]
    assert (spaced.mgrver, spaced.year, spaced.tqi, spaced.isc, spaced.p_tax) == (2, 2021, "TRA", None, None)
    assert by_first[(300, 3001)].year is None
    assert by_first[(None, 4001)].year == 2023
    short = by_first[(500, 5001)]
    assert short.year is None and short.type is None and short.p_tax is None
    assert by_first[(600, 6001)].tqi == "qix"


def test_rejected_lines_carry_reason(spark):
    rej = {r.line: r.reason for r in rejected_class_lines(_frame(spark)).collect()}
    assert set(rej) == {LINES[2], LINES[3], LINES[4], LINES[7]}
    assert rej[LINES[4]] == "expected 13 fields, found 3"
    assert rej[LINES[2]] == "unreadable integer field"
