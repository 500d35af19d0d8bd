"""Session settings every job relies on, and the location of written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: The fewest partitions that a shuffle starts with. Up to 200, tasks write them without holding their rows in memory.
SHUFFLE_PARTITIONS = 200


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings that change results: UTC days and strict (ANSI) casts.

    Reading days are UTC days, and a value that is not a number must fail the job
    rather than turn into NULL, so both settings are fixed on every entry point.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    # The default timestamp type of Parquet files carries no statistics to skip row groups by.
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Readings take a few bytes each in a file and a few hundred in a task that sorts or groups
    # them. By default a task reads 128 MB of files and 64 MB of a shuffle, which is millions of readings.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8m")
    spark.conf.set("spark.sql.files.openCostInBytes", "1m")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m")
    # Small shuffle partitions are joined up to that size, but larger ones are not divided. With the few
    # partitions of a small cluster's session a task would hold a large part of all readings.
    first = max(SHUFFLE_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(first))
    # Listing a date-partitioned table runs one task per folder by default; a task per
    # core is enough and keeps the listing of a year of days cheap.
    if spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism", "10000") == "10000":
        spark.conf.set(
            "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(spark.sparkContext.defaultParallelism)
        )
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the cluster's ``spark.checkpoint.dir``.

    The session setting is read first, then the context's checkpoint folder. Only when
    neither is set (a local session, as in tests) is a private folder created and
    registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="gaugeworks-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_warehouse(spark: SparkSession, name: str) -> str:
    """A fresh warehouse folder under the shared root, one per job run."""
    return f"{shared_root(spark)}/warehouse/{name}-{uuid.uuid4().hex[:12]}"
