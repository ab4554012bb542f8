"""The five raw inputs, read lazily from Parquet with fixed schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STOCK_MONTHLY = T.StructType([
    T.StructField("permno", T.LongType()),
    T.StructField("mthcaldt", T.DateType()),
    T.StructField("shrout", T.DoubleType()),
    T.StructField("mthprc", T.DoubleType()),
    T.StructField("mthcumfacpr", T.DoubleType()),
    T.StructField("mthcumfacshr", T.DoubleType()),
    T.StructField("sharetype", T.StringType()),
    T.StructField("securitytype", T.StringType()),
    T.StructField("securitysubtype", T.StringType()),
    T.StructField("usincflg", T.StringType()),
    T.StructField("issuertype", T.StringType()),
])

SECURITY_NAMES = T.StructType([
    T.StructField("permno", T.LongType()),
    T.StructField("namedt", T.DateType()),
    T.StructField("nameendt", T.DateType()),
    T.StructField("ncusip", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("comnam", T.StringType()),
])

FILINGS = T.StructType([
    T.StructField("mgrno", T.LongType()),
    T.StructField("rdate", T.DateType()),
    T.StructField("fdate", T.DateType()),
    T.StructField("mgrname", T.StringType()),
    T.StructField("typecode", T.IntegerType()),
    T.StructField("country", T.StringType()),
])

POSITIONS = T.StructType([
    T.StructField("mgrno", T.LongType()),
    T.StructField("fdate", T.DateType()),
    T.StructField("cusip", T.StringType()),
    T.StructField("shares", T.DoubleType()),
    T.StructField("change", T.DoubleType()),
    T.StructField("sole", T.DoubleType()),
    T.StructField("shared", T.DoubleType()),
    T.StructField("novote", T.DoubleType()),
])

MANAGER_CLASS_LINES = T.StructType([T.StructField("line", T.StringType())])

INPUT_SCHEMAS = {
    "stock_monthly": STOCK_MONTHLY,
    "security_names": SECURITY_NAMES,
    "filings": FILINGS,
    "positions": POSITIONS,
    "manager_class_lines": MANAGER_CLASS_LINES,
}


@dataclass(frozen=True)
class Tables:
    """The raw inputs as DataFrames. Any source works: Parquet, JDBC or test frames."""

    stock_monthly: DataFrame
    security_names: DataFrame
    filings: DataFrame
    positions: DataFrame
    manager_class_lines: DataFrame

    def replace(self, **frames: DataFrame) -> "Tables":
        values = {name: getattr(self, name) for name in INPUT_SCHEMAS}
        values.update(frames)
        return Tables(**values)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table, ``<data_dir>/<name>.parquet``, with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    """All five inputs from a folder of Parquet tables. Nothing is read until an action runs."""
    return Tables(**{name: read_input(spark, data_dir, name) for name in INPUT_SCHEMAS})
