"""Comparing what the feeds delivered: conflicts, corrections, reconciliation, delays.

Every operator here groups or joins on the reading key ``(dateTime, measure)`` (or on a
measure and day), so a measure that reports every second spreads over all tasks, and each
group holds only the deliveries of one reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.expressions import utc_date
from gaugeworks.operators.series import median

KEY = ["dateTime", "measure"]


def _distinct_with_null(c: str) -> F.Column:
    """Distinct values of a column, NULL counting as one value of its own."""
    return F.count_distinct(F.col(c)) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))


def key_conflicts(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Keys whose candidates from both feeds hold two or more distinct non-NULL values."""
    cands = live.select(*KEY, "value", F.lit(True).alias("is_live")).unionByName(
        archive.select(*KEY, "value", F.lit(False).alias("is_live"))
    )
    return (
        cands.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("candidates"),
            F.count_distinct("value").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.max("is_live").alias("in_live"),
            F.max(~F.col("is_live")).alias("in_archive"),
        )
        .where(F.col("distinct_values") >= 2)
    )


def poll_corrections(live: DataFrame) -> DataFrame:
    """Keys that two or more polls delivered with values that are not all equal.

    ``live`` carries ``poll_id`` and ``fetched_at``. The first and last deliveries are
    picked with a ``max`` over a struct that orders by fetch time, then a non-NULL value
    before NULL, then the larger value, so they need no second pass.
    """
    has = F.col("value").isNotNull()
    first = F.struct((-F.unix_micros("fetched_at")).alias("t"), has.alias("h"), F.col("value").alias("v"))
    last = F.struct(F.unix_micros("fetched_at").alias("t"), has.alias("h"), F.col("value").alias("v"))
    g = live.groupBy(*KEY).agg(
        F.count_distinct("poll_id").alias("polls"),
        _distinct_with_null("value").alias("distinct_values"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max(first).alias("_first"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(last).alias("_last"),
    )
    return g.where((F.col("polls") >= 2) & (F.col("distinct_values") >= 2)).select(
        *KEY,
        F.col("polls").cast("long"),
        F.col("distinct_values").cast("long"),
        "first_fetched_at",
        F.col("_first.v").alias("first_value"),
        "last_fetched_at",
        F.col("_last.v").alias("last_value"),
    )


def reconcile(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Per measure and UTC day covered by both feeds: keys in one feed only, keys in both
    with a shared delivered value, and keys in both without one.

    Archive days that the live feed never covers are left out before anything is shuffled.
    Deliveries are then grouped by key and value, by key, and by day, without a join of the feeds.
    """
    days = live.select(utc_date("dateTime").alias("_day")).distinct()  # one row per day
    past = archive.join(F.broadcast(days), utc_date("dateTime") == F.col("_day"), "left_semi")
    delivered = live.select(*KEY, "value", F.lit(True).alias("live")).unionByName(
        past.select(*KEY, "value", F.lit(False).alias("live"))
    )
    values = delivered.groupBy(*KEY, "value").agg(F.max("live").alias("in_live"), F.max(~F.col("live")).alias("in_archive"))
    keys = values.groupBy(*KEY).agg(
        F.max("in_live").alias("in_live"),
        F.max("in_archive").alias("in_archive"),
        F.max(F.col("in_live") & F.col("in_archive")).alias("shared"),
    )
    in_l, in_a, eq = F.col("in_live"), F.col("in_archive"), F.col("shared")
    both = in_l & in_a
    per_day = keys.groupBy(utc_date("dateTime").alias("reading_date"), "measure").agg(
        F.count_if(in_l & ~in_a).alias("live_only"),
        F.count_if(in_a & ~in_l).alias("archive_only"),
        F.count_if(eq).alias("both_equal"),
        F.count_if(both & ~eq).alias("both_differ"),
    )
    return per_day.where(
        (F.col("live_only") + F.col("both_equal") + F.col("both_differ") > 0)
        & (F.col("archive_only") + F.col("both_equal") + F.col("both_differ") > 0)
    ).select(
        "reading_date", "measure",
        *[F.col(c).cast("long") for c in ("live_only", "archive_only", "both_equal", "both_differ")],
    )


def arrival_delay(live: DataFrame) -> DataFrame:
    """Per measure: how long its readings took to first appear in a poll, in seconds.

    The first sighting of a reading is the earliest ``fetched_at`` holding its key; the
    delay is that minus the reading time, with microseconds kept.
    """
    first_seen = live.groupBy(*KEY).agg(F.min("fetched_at").alias("first_seen"))
    delay = (F.unix_micros("first_seen") - F.unix_micros("dateTime")) / F.lit(1_000_000.0)
    delays = first_seen.select("measure", delay.alias("d"))
    ends = delays.groupBy("measure").agg(
        F.count(F.lit(1)).alias("readings"), F.min("d").alias("min_delay_s"), F.max("d").alias("max_delay_s")
    )
    middle = median(delays.where("d is not null"), "measure", "d", "median_delay_s")
    return ends.join(middle.withColumnRenamed("measure", "_key"), F.col("measure").eqNullSafe(F.col("_key")), "left").select(
        "measure", "readings", "min_delay_s", "median_delay_s", "max_delay_s"
    )
