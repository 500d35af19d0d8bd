"""The stored fact with the rank each reading won by, so that late rows of any feed can still be merged.

Beside each value the store keeps whether it came from a poll and when that was fetched. A merge
takes the best rank over stored and new rows. A maximum does not depend on the order of
its inputs, so merging late, twice or again after a crash leaves the same fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.expressions import utc_date
from gaugeworks.operators.facts import KEY
from gaugeworks.sources.tables import overwrite_partitions, read_table, replace_table

STORE = "dateTime timestamp, measure string, value double, is_live boolean, fetched_at timestamp, reading_date date"
STORE_COLUMNS = ["dateTime", "measure", "value", "is_live", "fetched_at", "reading_date"]


def polled(live: DataFrame) -> DataFrame:
    """Readings of polls, with their ``fetched_at``, as rows of the store."""
    return live.select(*KEY, "value", F.lit(True).alias("is_live"), "fetched_at", utc_date("dateTime").alias("reading_date"))


def archived(archive: DataFrame) -> DataFrame:
    """Archive readings as rows of the store: not live, no fetch time."""
    never = F.lit(None).cast("timestamp").alias("fetched_at")
    return archive.select(*KEY, "value", F.lit(False).alias("is_live"), never, utc_date("dateTime").alias("reading_date"))


def _rank() -> F.Column:
    return F.struct("is_live", "fetched_at", F.col("value").isNotNull().alias("has_value"), "value")


def _best(ranked: DataFrame, *more: F.Column) -> DataFrame:
    """One row per key: the best-ranked candidate, in the shape of the store."""
    best = ranked.groupBy(*KEY).agg(F.max("rank").alias("best"), *more)
    return best.select("*", "best.value", "best.is_live", "best.fetched_at", utc_date("dateTime").alias("reading_date"))


def create_store(rows: DataFrame, path: str) -> DataFrame:
    """Write the store from scratch and read it back."""
    best = _best(rows.select(*KEY, _rank().alias("rank"))).select(*STORE_COLUMNS)
    return replace_table(best, path, ["reading_date"], ["measure", "dateTime"])


def of_days(df: DataFrame, days: DataFrame) -> DataFrame:
    """The rows whose ``reading_date`` is among ``days`` (one row per day), readings without a date included."""
    named = days.select(F.col("reading_date").alias("named_day"))
    return df.join(F.broadcast(named), df["reading_date"].eqNullSafe(F.col("named_day")), "left_semi")


def merge_into_store(rows: DataFrame, path: str) -> DataFrame:
    """Merge rows into the store and return the readings that are new or hold another value.

    The result has ``dateTime``, ``measure``, ``value``, ``change`` ('added' or 'changed') and
    ``reading_date``; it is a table beside the store, which the next merge replaces. Only days of
    the new rows are read, and only days where a new row wins are written.
    """
    spark = rows.sparkSession
    new = replace_table(rows.select(*STORE_COLUMNS), f"{path}.incoming")
    stored = of_days(read_table(spark, path, STORE), new.select("reading_date").distinct())
    both = stored.select(*KEY, _rank().alias("rank"), _rank().alias("held")).unionByName(
        new.select(*KEY, _rank().alias("rank")), allowMissingColumns=True
    )
    change = F.when(F.col("held").isNull(), "added").when(~F.col("held.value").eqNullSafe(F.col("value")), "changed")
    merged = _best(both, F.max("held").alias("held")).select(
        *STORE_COLUMNS, change.alias("change"), (~F.col("best").eqNullSafe(F.col("held"))).alias("moved")
    )
    merged = replace_table(merged, f"{path}.merged", ["reading_date"], ["measure", "dateTime"])
    won = merged.where("moved").select("reading_date").distinct()
    if not won.isEmpty():
        overwrite_partitions(of_days(merged, won).select(*STORE_COLUMNS), path, ["reading_date"])
    return merged.where("change is not null").select(*KEY, "value", "change", "reading_date")
