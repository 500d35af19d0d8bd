"""Helpers the corpus operators share: reading tables, session settings and distributed running totals."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeworks.session import shared_root

#: A word is a longest run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

_PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Whole texts travel to Python in batches of this many rows, so that long documents stay in bounds.
TEXT_ROWS = 256
#: Narrow rows of numbers travel in larger batches.
NUMBER_ROWS = 20_000
#: A table of at most this many short rows may be sent whole to every task.
SMALL_TABLE = 50_000


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder, with the session set up for whole-text batches."""
    batch_rows(spark, TEXT_ROWS)
    shared_root(spark)
    # Python workers import this package too; without an installed copy they find it beside the caller's.
    spark.sparkContext.environment.setdefault("PYTHONPATH", _PACKAGE_ROOT)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def batch_rows(spark: SparkSession, rows: int) -> None:
    """Set how many rows each Arrow batch holds in plans made from now on."""
    spark.conf.set(_BATCH_ROWS, str(rows))


def running_total(
    df: DataFrame, group: Sequence[str], buckets: Sequence[str], order: Sequence[str], value: str, out: str
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all earlier rows of the same group.

    Rows are ordered by ``buckets``, then by ``order``. Only the sum of each bucket is brought
    together, level by level; the rows of one bucket are ordered in one task, so buckets must
    split a large group finely. ``df`` is read once per bucket column and once more, so pass
    a checkpointed or cheap input. Group and bucket columns must not be null.
    """
    keys, before, joined = list(group), F.lit(0).cast("long"), df
    for n, bucket in enumerate(buckets):
        earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
        keys = [*keys, bucket]
        sums = df.groupBy(*keys).agg(F.sum(value).alias("_sum"))
        offsets = sums.select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias(f"_before{n}"))
        joined = joined.join(offsets, keys)
        before = before + F.col(f"_before{n}")
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = before + F.coalesce(F.sum(value).over(within), F.lit(0))
    return joined.withColumn(out, total).drop(*[f"_before{n}" for n in range(len(buckets))])
