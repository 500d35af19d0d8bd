"""Reading the landed feed tables and writing warehouse tables as Parquet."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_TABLES = ("station_pages", "measure_pages", "reading_polls", "archive_lines")


def read_feed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One landed feed table, ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists (through the Hadoop file system of the path)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    s, d = jvm.org.apache.hadoop.fs.Path(src), jvm.org.apache.hadoop.fs.Path(dst)
    fs = s.getFileSystem(conf)
    if fs.exists(d):
        fs.delete(d, True)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def _laid_out(df: DataFrame, partition_by: list[str] | None, cluster_by: list[str] | None) -> DataFrame:
    """Arrange rows for a partitioned write.

    With ``cluster_by`` the rows are range-partitioned on the partition columns and then
    the cluster columns: tasks get balanced, contiguous slices, so each writes one or two
    partition folders and a busy day is split over many tasks. Without it the rows are
    only sorted inside each task, so a task keeps one file open at a time.
    """
    if not partition_by:
        return df
    if cluster_by:
        return df.repartitionByRange(*partition_by, *cluster_by)
    return df.sortWithinPartitions(*partition_by)


def replace_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, cluster_by: list[str] | None = None
) -> DataFrame:
    """Replace a whole table: write to a staging folder beside it, then swap it in.

    Writing straight over a path that the new content is read from would empty it first,
    so the new version is written completely before the old one is removed. The folders
    removed here are the table's own and the staging folder this call made.
    """
    spark = df.sparkSession
    staging = f"{path}.staging-{uuid.uuid4().hex[:8]}"
    writer = _laid_out(df, partition_by, cluster_by).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    _rename(spark, staging, path)
    return spark.read.schema(df.schema).parquet(path)  # an empty partitioned table holds no file to infer it from


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], cluster_by: list[str] | None = None) -> None:
    """Rewrite only the partitions that ``df`` has rows for (dynamic overwrite)."""
    df.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    (_laid_out(df, partition_by, cluster_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path))


def one_instant(df: DataFrame, aggregate: Column) -> Column | None:
    """A timestamp aggregate of the whole table as a constant column, or None when it is NULL.

    It leaves Spark as microseconds: a Python datetime is local to the calling process, where
    an hour of a clock change exists twice or not at all.
    """
    micros = df.agg(F.unix_micros(aggregate)).first()[0]
    return None if micros is None else F.timestamp_micros(F.lit(micros))


def clear_partition(df: DataFrame, path: str) -> None:
    """Leave one partition folder of a table without rows; ``df`` gives its other columns."""
    df.limit(0).coalesce(1).write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """A written table, or None when it does not exist yet; a table that may be empty needs its schema."""
    if not exists(spark, path):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
