"""Writers: CSV and Parquet outputs and partition-wise replacement of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row; NULL is written as ``NA``."""
    df.write.mode("errorifexists").option("header", True).option("nullValue", "NA").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("header", True).option("nullValue", "NA").csv(path)


def one_task_per_partition(df: DataFrame, partition_by: str) -> DataFrame:
    """Brings the rows of a stored partition together, so that not every task writes a file into every folder.

    Adaptive execution splits partitions that are too large for one task.
    """
    return df.hint("rebalance", F.col(partition_by))


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None, sort_by: list[str] | None = None) -> None:
    """Parquet, optionally partitioned; ``sort_by`` orders rows within each output file."""
    if partition_by:
        df = one_task_per_partition(df, partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Replaces exactly the partitions present in ``df`` and leaves the others as they are.

    Spark's dynamic partition overwrite stages the new files and swaps each
    partition at job commit, so a failed task or a lost executor never leaves
    half a partition behind.
    """
    (one_task_per_partition(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by).parquet(path))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads Parquet with a fixed schema, columns in schema order (partition columns included)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
