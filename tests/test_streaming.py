"""Streaming jobs fed piece by piece, with restarts between pieces, end equal to the batch results."""

from pyspark.sql import functions as F

from compare import diff_frames
from stakeflow.operators.filers import first_vintages
from stakeflow.plans.core import build_holdings, build_panel
from stakeflow.operators.quality import split_positions
from stakeflow.sources.class_lines import parse_class_lines
from stakeflow.sources.tables import load_tables
from stakeflow.streaming import jobs


def _land_in_pieces(df, landing, n):
    """Writes ``df`` as ``n`` files in a random order of rows, one landing sub-folder each."""
    tagged = df.withColumn("_piece", F.pmod(F.xxhash64(F.rand(9)), F.lit(n)))
    for i in range(n):
        tagged.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(f"{landing}/piece-{i}")
        yield i


def test_positions_clean_stream(spark, data_root, scratch):
    t = load_tables(spark, f"{data_root}/odd")
    for _ in _land_in_pieces(t.positions, f"{scratch}/land", 3):
        got = jobs.positions_stream_clean(spark, f"{scratch}/land", f"{scratch}/out", f"{scratch}/ck")
    usable, rejected = split_positions(t.positions)
    assert diff_frames(got.toPandas(), usable.toPandas()) is None
    quarantined = spark.read.parquet(f"{scratch}/out/quarantine")
    assert quarantined.count() == rejected.count()


def test_first_vintage_and_class_line_streams(spark, data_root, scratch):
    t = load_tables(spark, f"{data_root}/odd")
    for _ in _land_in_pieces(t.filings, f"{scratch}/fl", 3):
        fv = jobs.first_vintage_stream(spark, f"{scratch}/fl", f"{scratch}/fo", f"{scratch}/fc")
    assert diff_frames(fv.toPandas(), first_vintages(t.filings).toPandas()) is None
    for _ in _land_in_pieces(t.manager_class_lines, f"{scratch}/cl", 2):
        parsed = jobs.class_lines_stream(spark, f"{scratch}/cl", f"{scratch}/co", f"{scratch}/cc")
    assert diff_frames(parsed.toPandas(), parse_class_lines(t.manager_class_lines).toPandas()) is None


def test_holdings_and_panel_streams(spark, data_root, scratch):
    t = load_tables(spark, f"{data_root}/sf0.001")
    for _ in _land_in_pieces(t.positions, f"{scratch}/pl", 3):
        panel = jobs.ownership_panel_stream(spark, t, f"{scratch}/pl", f"{scratch}/po", f"{scratch}/pc")
    assert diff_frames(panel.toPandas(), build_panel(t).toPandas()) is None
    h = spark.read.parquet(f"{scratch}/po/holdings").select(*build_holdings(t).columns)
    assert diff_frames(h.toPandas(), build_holdings(t).toPandas()) is None
