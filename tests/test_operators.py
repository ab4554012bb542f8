"""Operators checked against brute force on small frames built in the test."""

import itertools
import random

from pyspark.sql import functions as F

from compare import diff_frames
from stakeflow.operators.relational import top_k_per_group
from stakeflow.operators.trades import expected_abs_deviation


def test_top_k_with_salting_equals_plain_ranking(spark):
    rnd = random.Random(1)
    # One very large group and many small ones; scores with ties (made up for the test).
    rows = [(0, i, rnd.randint(0, 50)) for i in range(3000)]
    rows += [(g, i, rnd.randint(0, 5)) for g in range(1, 40) for i in range(rnd.randint(0, 12))]
    df = spark.createDataFrame(rows, "g int, id int, score int")
    order = [F.desc("score"), F.asc("id")]
    got = top_k_per_group(df, ["g"], order, 7, salt_by="id", salt_buckets=8).toPandas()
    want = []
    for g, items in itertools.groupby(sorted(rows, key=lambda r: (r[0], -r[2], r[1])), key=lambda r: r[0]):
        for rank, r in enumerate(list(items)[:7], start=1):
            want.append((*r, rank))
    import pandas as pd

    assert diff_frames(got[["g", "id", "score", "rank"]], pd.DataFrame(want, columns=["g", "id", "score", "rank"])) is None


def test_binomial_expectation_against_direct_sum(spark):
    from math import comb

    cases = [(5, 0.3), (17, 0.5), (40, 0.12), (1, 0.7), (8, 0.0), (300, 0.55)]
    df = spark.createDataFrame(cases, "n long, p double")
    got = [r[0] for r in df.select(expected_abs_deviation("n", "p")).collect()]
    for (n, p), g in zip(cases, got):
        want = sum(comb(n, k) * p ** k * (1 - p) ** (n - k) * abs(k / n - p) for k in range(n + 1))
        assert abs(g - want) < 1e-9


def test_holdings_same_without_any_broadcast(spark, data_root, monkeypatch):
    """Beyond the size bound the dimension sides are shuffle-joined; the result must not change."""
    from stakeflow.operators import relational
    from stakeflow.plans.core import build_holdings
    from stakeflow.sources.tables import load_tables

    t = load_tables(spark, f"{data_root}/odd")
    with_broadcast = build_holdings(t).toPandas()
    monkeypatch.setattr(relational, "BROADCAST_MAX_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = build_holdings(t)
        plan = shuffled.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString(
            shuffled._jdf.queryExecution(), "formatted")
        assert "BroadcastHashJoin" not in plan
        assert diff_frames(shuffled.toPandas(), with_broadcast) is None
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
