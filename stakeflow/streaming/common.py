"""Pieces shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stakeflow.sources.sinks import replace_partitions


def read_landing(spark: SparkSession, landing_dir: str, schema: T.StructType,
                 max_files_per_trigger: int = 1000) -> DataFrame:
    """A stream of the Parquet files landing anywhere below ``landing_dir``, oldest first.

    Sub-folders are only a delivery layout: no partition columns are inferred from them.
    """
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .option("latestFirst", False).option("recursiveFileLookup", True).parquet(landing_dir))


def run_available(writer) -> None:
    """Starts a configured stream writer, processes everything that has arrived, and stops."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stored_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    from stakeflow.plans.incremental import _exists

    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def partition_values(df: DataFrame, col: str) -> list:
    """Distinct values of a partition column of a micro-batch (a handful of quarters)."""
    return [r[0] for r in df.select(col).distinct().collect()]


def upsert_by_key(spark: SparkSession, updates: DataFrame, path: str, keys: list[str], partition_col: str,
                  schema: T.StructType) -> list:
    """Replaces the rows of ``updates``' keys in the stored table at ``path``.

    Only the partitions the updates touch are read and rewritten. Each update
    row carries its key's complete current value, so replaying a micro-batch
    after a restart writes the same partitions again: the upsert is idempotent.
    Returns the partition values written.
    """
    updates = updates.select(*schema.fieldNames()).checkpoint(eager=True)
    parts = partition_values(updates, partition_col)
    if not parts:
        return []
    old = stored_or_empty(spark, path, schema).where(F.col(partition_col).isin(*parts))
    merged = old.join(updates.select(*keys), keys, "left_anti").unionByName(updates).checkpoint(eager=True)
    replace_partitions(merged, path, partition_col)
    return parts
