"""Outputs written and read back unchanged, in few files."""

from glob import glob

from pyspark.sql import functions as F

from compare import diff_frames
from stakeflow import schemas
from stakeflow.operators.market import security_quarters
from stakeflow.sources.sinks import read_csv, replace_partitions, write_csv, write_parquet
from stakeflow.sources.tables import load_tables


def test_security_quarters_csv_round_trip(spark, data_root, scratch):
    sq = security_quarters(load_tables(spark, f"{data_root}/odd").stock_monthly)
    write_csv(sq, f"{scratch}/sq")
    text = "".join(open(p).read() for p in glob(f"{scratch}/sq/*.csv"))
    assert text.startswith("permno,qdate,cfacshr,p,tso,me") or "permno,qdate,cfacshr,p,tso,me" in text
    assert ",NA" in text  # NULL prices are written as NA
    back = read_csv(spark, f"{scratch}/sq", schemas.SECURITY_QUARTERS)
    assert diff_frames(back.toPandas(), sq.toPandas(), rel=0) is None


def test_many_tasks_write_one_file_into_each_folder(spark, scratch):
    rows = spark.range(0, 20_000, 1, 40).withColumn("day", F.col("id") % 5)
    write_parquet(rows, f"{scratch}/new", partition_by="day")
    replace_partitions(rows, f"{scratch}/replaced", "day")
    for name in ("new", "replaced"):
        assert [len(glob(f"{scratch}/{name}/day={day}/*.parquet")) for day in range(5)] == [1] * 5
        assert spark.read.parquet(f"{scratch}/{name}").count() == 20_000
