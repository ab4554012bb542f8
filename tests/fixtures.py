"""A small hand-worked case, made up for the tests: five managers, four securities, one year.

Every row exercises one rule: a later vintage that is ignored, a manager who
skips a quarter, a report first filed late, a filer without positions, a
vintage after the period, competing position lines, an unmapped code, a
code shared by two ids, a zero price factor, zero shares outstanding, and a
manager classified twice in a year.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from stakeflow.config import Params
from stakeflow.sources.tables import FILINGS, MANAGER_CLASS_LINES, POSITIONS, SECURITY_NAMES, STOCK_MONTHLY, Tables

PERIOD = Params(start="2020-01-01", end="2020-12-31")


def d(s: str) -> date:
    return date.fromisoformat(s)


def golden_tables(spark: SparkSession) -> Tables:
    sm = [
        (1, "2020-02-28", 1, 30, 2, 2, "Y"), (1, "2020-03-31", 1, 40, 2, 2, "Y"), (1, "2020-06-30", 2, -21, 1, 1, "Y"),
        (1, "2020-09-30", 2, 22, 1, 1, "Y"), (1, "2020-12-31", 2, 25, 1, 1, "Y"),
        (2, "2020-03-31", 1, 10, 1, 1, "Y"), (2, "2020-06-30", 1, 10, 1, 1, "Y"), (2, "2020-08-31", 1, 12, 1, 1, "Y"),
        (3, "2020-03-31", 0, 5, 1, 1, "Y"), (3, "2020-06-30", 1, 5, 0, 1, "Y"),
        (4, "2020-03-31", 1, 5, 1, 1, "N"),
    ]
    stock = spark.createDataFrame(
        [(p, d(m), float(s), float(pr), float(fp), float(fs), "NS", "EQTY", "COM", us, "CORP")
         for p, m, s, pr, fp, fs, us in sm], STOCK_MONTHLY)
    fl = [
        (10, "2019-12-31", "2019-12-31", "Alder"), (10, "2020-03-31", "2020-03-31", "Alder"),
        (10, "2020-03-31", "2020-06-30", "Alder"), (10, "2020-06-30", "2020-06-30", "Alder"),
        (10, "2020-09-30", "2020-09-30", "Alder"), (10, "2020-12-31", "2020-12-31", "Alder"),
        (20, "2020-03-31", "2020-03-31", "Birch"), (20, "2020-09-30", "2020-09-30", "Birch"),
        (20, "2020-09-30", "2020-09-30", "Birch LP"), (30, "2020-03-31", "2020-06-30", "Cedar"),
        (40, "2020-06-30", "2020-06-30", "Dogwood"), (40, "2020-12-31", "2021-03-31", "Dogwood"),
        (50, "2020-03-31", "2020-03-31", "Elm"), (50, "2020-06-30", "2020-06-30", "Elm"),
        (50, "2020-09-30", "2020-09-30", "Elm"),
    ]
    filings = spark.createDataFrame([(m, d(r), d(f), n, None, "US") for m, r, f, n in fl], FILINGS)
    ps = [
        (10, "2020-03-31", "A1", 100), (10, "2020-03-31", "B1", 500), (10, "2020-06-30", "A1", 300),
        (10, "2020-06-30", "A2", 400), (10, "2020-09-30", "A1", 400), (10, "2020-09-30", "B1", 1200),
        (10, "2020-12-31", "A1", 0), (20, "2020-03-31", "A1", 150), (20, "2020-03-31", "ZZ", 999),
        (20, "2020-03-31", "C1", 10), (20, "2020-03-31", "D1", 10), (20, "2020-09-30", "A1", 600),
        (30, "2020-06-30", "A1", 500), (40, "2021-03-31", "A1", 700), (50, "2020-06-30", "A1", 100),
    ]
    positions = spark.createDataFrame([(m, d(f), c, float(s), None, None, None, None) for m, f, c, s in ps],
                                      POSITIONS)
    nm = [(1, "A1"), (1, "A1"), (1, "A2"), (2, "B1"), (2, None), (3, "C1"), (4, "D1")]
    names = spark.createDataFrame([(p, d("2000-01-01"), d("2030-12-31"), c, None, None) for p, c in nm],
                                  SECURITY_NAMES)
    lines = ["10 1 100 2020 IIA QIX QIX LVA LVA G&I G&I . .",
             "  20   1 200 2020 INV TRA TRA SGR SGR GRO GRO . .",
             "20 2 201 2020 INV TRA TRA . . . . . .",
             "",
             "30 1 300 2019 BNK DED DED . . VAL VAL . .",
             "50 1 500 2020 IIA DED QIX . . . . . ."]
    classes = spark.createDataFrame([(x,) for x in lines], MANAGER_CLASS_LINES)
    return Tables(stock, names, filings, positions, classes)


EXPECTED_FILER_QUARTERS = [
    (10, "2020-03-31", "2020-03-31", 0, 0, 4), (10, "2020-06-30", "2020-06-30", 0, 0, 3),
    (10, "2020-09-30", "2020-09-30", 0, 0, 3), (10, "2020-12-31", "2020-12-31", 0, 1, 2),
    (20, "2020-03-31", "2020-03-31", 1, 1, 4), (20, "2020-09-30", "2020-09-30", 1, 1, 3),
    (30, "2020-03-31", "2020-06-30", 1, 1, 4), (40, "2020-06-30", "2020-06-30", 1, 1, 3),
    (40, "2020-12-31", "2021-03-31", 1, 1, 2), (50, "2020-03-31", "2020-03-31", 1, 0, 4),
    (50, "2020-06-30", "2020-06-30", 0, 0, 3), (50, "2020-09-30", "2020-09-30", 0, 1, 3),
]

N = None
EXPECTED_PANEL = [
    (1, "2020-03-31", 3, 1000, 0.38, N, 2, 20, 2000, 0.04, 0, 0.5, 0, 0, 0.1, 0.3),
    (1, "2020-06-30", 2, 500, 0.68, 0.25, 1, 21, 2000, 0.042, 0, 0.25, 0, 0.05, 0.2, 0),
    (1, "2020-09-30", 2, 1000, 0.52, -1 / 3, 1, 22, 2000, 0.044, 0, 0.5, 0, 0, 0.2, 0.6),
    (1, "2020-12-31", N, N, N, N, 1, 25, 2000, 0.05, 1, 0, 0, 0, 0, 0),
    (2, "2020-03-31", 1, 500, 1, N, 1, 10, 1000, 0.01, 0, 0.5, 0, 0, 0.5, 0),
    (2, "2020-06-30", N, N, N, N, 1, 10, 1000, 0.01, 1, 0, 0, 0, 0, 0),
    (2, "2020-09-30", 1, 1200, 1, 0, 1, 12, 1000, 0.012, 0, 1.2, 1, 0, 1.2, 0),
    (3, "2020-06-30", N, N, N, N, 1, N, 1000, N, 1, 0, 0, 0, 0, 0),
]
