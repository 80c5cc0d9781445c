"""Spark session defaults and the shared scratch folder used by jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "tallyframe", master: str | None = None, shuffle_partitions: int | None = None
) -> SparkSession:
    """Return a session with the settings the jobs are tuned for.

    Adaptive execution re-plans shuffles at run time (partition coalescing and
    skew-join splitting); times are UTC because ISD-Lite times are UTC. For
    large inputs pass ``shuffle_partitions`` of about the shuffled bytes over
    128 MB: adaptive execution starts from that many partitions and merges
    small ones, so partitions stay small enough to aggregate in memory.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions)).config(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(shuffle_partitions)
        )
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs put intermediate tables, stream checkpoints and default report
    outputs under it, so every executor can reach them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the scratch root."""
    return f"{scratch_root(spark)}/tallyframe/{label}-{uuid.uuid4().hex}"
