"""Session helpers: building a session for batch jobs and locating shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "flightmart", master: str | None = None,
                  shuffle_partitions: int = 2000, advisory_partition_bytes: str = "256m") -> SparkSession:
    """A session configured for the batch jobs: adaptive execution, UTC, no UI.

    Shuffles start with ``shuffle_partitions`` partitions, enough for tens of
    terabytes at a few hundred megabytes each; adaptive execution merges
    them down to ``advisory_partition_bytes`` per task on smaller inputs and
    splits skewed join partitions.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory_partition_bytes)
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # Streams keep their state on disk rather than in executor heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local session without either uses a folder under its warehouse; on a
    cluster, where executors may not see that folder, the setting is required.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under :func:`shared_dir` for one run's outputs."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
