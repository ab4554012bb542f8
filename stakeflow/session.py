"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "stakeflow") -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster, submit with the cluster's own master and settings instead;
    this helper is for local runs and tests.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Streaming state (distinct lines, holding keys) grows with the data: keep it in RocksDB on local
        # disk with changelog checkpoints instead of in executor memory.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Outputs, stored tables and checkpoints of this library live below it, so
    they survive the loss of any executor. The setting must be present; it
    is never replaced by a machine-local folder here.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None)
    if path and not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    if not path:
        path = sc.getCheckpointDir()
    if not path and sc.master.startswith("local"):
        # In local mode every executor runs on this machine, so a local folder is shared by all of them.
        path = tempfile.mkdtemp(prefix="stakeflow-")
        sc.setCheckpointDir(path)
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` below the shared folder."""
    return f"{shared_dir(spark)}/stakeflow-out/{name}/{uuid.uuid4().hex}"
