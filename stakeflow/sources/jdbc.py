"""Relational-database sources.

Filters and column choices are expressed on the DataFrame; Spark's JDBC source
turns the simple comparisons into a WHERE clause run by the database
(``PushedFilters`` in the plan) and reads in parallel slices of a numeric key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakeflow.config import DEFAULT, Params
from stakeflow.operators.market import common_stock_universe, in_period

STOCK_COLUMNS = ("permno", "mthcaldt", "shrout", "mthprc", "mthcumfacpr", "mthcumfacshr")


def jdbc_table_scan(spark: SparkSession, url: str, table: str, columns: list[str] | None = None,
                    properties: dict[str, str] | None = None, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None) -> DataFrame:
    """Chosen columns of a database table, read in ``num_partitions`` parallel slices of
    ``partition_column`` when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    df = reader.load()
    return df.select(*columns) if columns else df


def database_stock_scan(spark: SparkSession, url: str, table: str, params: Params = DEFAULT,
                        properties: dict[str, str] | None = None, **partitioning) -> DataFrame:
    """Monthly stock rows of the period and common-stock universe, filtered by the database.

    Equality, IN and range predicates on plain columns are all pushed into the
    database query; the six value columns come back unchanged.
    """
    raw = jdbc_table_scan(spark, url, table, None, properties, **partitioning)
    return in_period(common_stock_universe(raw, params), "mthcaldt", params).select(*STOCK_COLUMNS)
