"""Running totals over a distributed order, for groups that no single task could hold."""

from __future__ import annotations

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakeflow.session import new_output_dir


def running(rows: DataFrame, group: str, order: tuple[str, ...], keep: tuple[str, ...] = (),
            sums: tuple[str, ...] = (), xors: tuple[str, ...] = ()) -> DataFrame:
    """``group``, ``keep`` and ``place`` of every row, with running totals within its group in the given order.

    ``place`` counts the rows of the group from 1. The columns ``sums`` and ``xors``
    (64-bit integers without nulls, like ``group``) become their totals up to and
    including the row. Nulls in ``order`` come first; rows that are equal in it
    come in any order.

    Spark range-partitions the rows, so a group may span many tasks. Each task
    adds up its own rows, and one row per task carries the totals of a group on
    to the tasks after it. The rows are stored in the shared folder in between.
    """
    totals = ("place", *sums, *xors)
    columns = dict.fromkeys((group, *keep, *totals))
    ordered = (rows.withColumn("place", F.lit(1).cast("long"))
               .select(*dict.fromkeys((*columns, *order))).repartitionByRange(group, *order)
               .sortWithinPartitions(group, *order).select(*columns))

    def add_up(batches):
        part, at, last, carried = TaskContext.get().partitionId(), 0, None, dict.fromkeys(totals, 0)
        for batch in batches:
            if not len(batch):
                continue
            groups, index, new = batch[group].to_numpy(), np.arange(len(batch)), {}
            begins = np.concatenate([[last is None or groups[0] != last], groups[1:] != groups[:-1]])
            # Where the row's group begins in this batch; -1 if it began earlier.
            first = np.maximum.accumulate(np.where(begins, index, -1))
            for name in totals:
                add, take = (np.bitwise_xor, np.bitwise_xor) if name in xors else (np.add, np.subtract)
                total = add.accumulate(batch[name].to_numpy())
                before = np.where(first > 0, total[first - 1], 0)
                new[name] = np.where(first < 0, add(total, carried[name]), take(total, before))
                carried[name] = new[name][-1]
            last = groups[-1]
            yield batch.assign(**new, _part=part, _at=index + at)
            at += len(batch)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered.schema)
    path = new_output_dir(rows.sparkSession, "running-totals")
    ordered.mapInPandas(add_up, f"{schema}, _part int, _at bigint").write.parquet(path)
    stored = rows.sparkSession.read.parquet(path)

    # From here on, one row per task: its first group, and its last one with the totals there.
    ends = stored.groupBy("_part").agg(F.min_by(group, "_at").alias("_head"),
                                       F.max_by(F.struct(F.col(group).alias("group"), *totals), "_at").alias("tail"))
    so_far, tasks = Window.partitionBy("tail.group").orderBy("_part"), Window.orderBy("_part")
    carry = F.struct("tail.group", *[(F.bit_xor if t in xors else F.sum)(f"tail.{t}").over(so_far).alias(t) for t in totals])
    carries = (ends.withColumn("_carry", carry).withColumn("_carry", F.lag("_carry").over(tasks))
               .where(F.col("_carry.group") == F.col("_head")).select("_part", "_head", "_carry"))
    goes_on = F.coalesce(F.col(group) == F.col("_head"), F.lit(False))
    total = lambda t: F.when(goes_on, F.col(t).bitwiseXOR(F.col(f"_carry.{t}")) if t in xors
                             else F.col(t) + F.col(f"_carry.{t}")).otherwise(F.col(t)).alias(t)
    return (stored.join(F.broadcast(carries), "_part", "left")
            .select(*[total(c) if c in totals else c for c in columns]))
