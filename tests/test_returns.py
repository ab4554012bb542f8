"""Regressions equal a direct least-squares fit of the same rows."""

import math

import numpy as np

TERMS = ["const", "dbreadth", "ior", "ioc_hhi", "ln_me"]


def test_voting_authority_covers_all_summed_holdings(spark):
    """Made-up lines: two of one manager that report, one that leaves an amount open, one with NaN."""
    import datetime

    from stakeflow.operators import reports

    day = datetime.date(2020, 3, 31)
    fq = spark.createDataFrame([(1, day, day, 1, 0, 2), (2, day, day, 1, 0, 2)],
                               "mgrno bigint, rdate date, fdate date, first_report int, last_report int, num_inst bigint")
    lines = [(1, day, "A", 10.0, 6.0, 3.0, 1.0), (1, day, "A", 10.0, 6.0, 3.0, 1.0), (1, day, "A", 5.0, 0.0, 5.0, 0.0),
             (2, day, "A", 4.0, None, 4.0, 0.0), (2, day, "A", 2.0, 1.0, float("nan"), 1.0)]
    positions = spark.createDataFrame(lines, "mgrno bigint, fdate date, cusip string, shares double, sole double, "
                                             "shared double, novote double")
    names = spark.createDataFrame([(7, "A")], "permno bigint, ncusip string")
    sq = spark.createDataFrame([(7, day, 2.0, 1.0, 100.0, 100.0)],
                               "permno bigint, qdate date, cfacshr double, p double, tso double, me double")
    (row,) = reports.voting_authority(fq, positions, names, sq).collect()
    assert tuple(row)[2:] == (12.0, 16.0, 2.0, 12.0, 0.28)
    assert sum(tuple(row)[2:6]) == 2 * (10 + 5 + 4 + 2)
