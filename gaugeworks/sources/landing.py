"""Landing the list responses and polls: one response per load, failed loads told apart.

A station or measure load is the set of pages that share ``loaded_at``; it failed when any
of its pages has NULL ``items``. A poll failed when its ``items`` is NULL. The number of
loads is small (one per scheduled fetch), so the load lists built here are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType


def load_summary(pages: DataFrame) -> DataFrame:
    """One row per load: pages, failed pages, items landed and an ok/failed status.

    ``_latest_reading_at`` is the load-time stamp of the response; ``items`` counts the
    elements of the non-NULL lists, repeats and NULL keys included.
    """
    return pages.groupBy("loaded_at").agg(
        F.col("loaded_at").alias("_latest_reading_at"),
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("items").isNull()).alias("failed_pages"),
        F.coalesce(F.sum(F.size("items").cast("long")), F.lit(0).cast("long")).alias("items"),
    ).select(
        "loaded_at", "_latest_reading_at", "pages", "failed_pages", "items",
        F.when(F.col("failed_pages") > 0, "failed").otherwise("ok").alias("status"),
    )


def good_loads(pages: DataFrame) -> DataFrame:
    """``loaded_at`` of every load none of whose pages failed."""
    return (
        pages.groupBy("loaded_at")
        .agg(F.count_if(F.col("items").isNull()).alias("failed"))
        .where("failed = 0")
        .select("loaded_at")
    )


def load_items(pages: DataFrame, loads: DataFrame | None = None) -> DataFrame:
    """Every item of the given loads (all good loads by default), with its ``loaded_at``.

    Repeated items and items with a NULL key are kept. The load list has one row per load,
    so the semi join broadcasts it and the pages are never shuffled.
    """
    loads = good_loads(pages) if loads is None else loads
    return pages.join(F.broadcast(loads), "loaded_at", "left_semi").select("loaded_at", F.inline("items"))


def latest_good_load(pages: DataFrame, at=None) -> DataFrame:
    """One row (or none): the newest good ``loaded_at``, at or before ``at`` when given."""
    loads = good_loads(pages)
    if at is not None:
        loads = loads.where(F.col("loaded_at") <= F.lit(at).cast("timestamp"))
    return loads.agg(F.max("loaded_at").alias("loaded_at")).where(F.col("loaded_at").isNotNull())


def current_items(pages: DataFrame) -> DataFrame:
    """The items of the current response: the newest load none of whose pages failed."""
    return load_items(pages, latest_good_load(pages)).drop("loaded_at")


def poll_summary(polls: DataFrame) -> DataFrame:
    """One row per poll, stamped with the newest reading time it holds."""
    return polls.select(
        "poll_id",
        "fetched_at",
        F.coalesce(F.size("items").cast("long"), F.lit(0).cast("long")).alias("items"),
        F.array_max(F.col("items.dateTime")).alias("_latest_reading_at"),
        F.when(F.col("items").isNull(), "failed").otherwise("ok").alias("status"),
    )


def read_envelopes(spark: SparkSession, paths: list[str] | str, item_schema: StructType) -> DataFrame:
    """Read JSON list responses, one row per document, with a declared item schema.

    Each document is an object whose ``items`` array holds the records; a document that
    does not parse fails the read instead of turning into NULLs.
    """
    schema = StructType([StructField("items", ArrayType(item_schema))])
    return spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST").json(paths)
