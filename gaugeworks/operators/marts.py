"""Marts over the fact and the current dimensions: wide table, daily rollup, health.

Joins to the dimensions are plain equi-joins without broadcast hints: adaptive execution
turns them into broadcast joins when the dimension's runtime size is under the broadcast
threshold, and keeps a sort-merge join (with skew splitting of a hot measure) when it is
not. Aggregations run on the narrow fact first and pick up attributes afterwards, so the
wide rows never cross a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.expressions import utc_date
from gaugeworks.schemas import MEASURE_ATTRIBUTES, STATION_ATTRIBUTES

FRESH = "fresh (<1hr)"
STALE = "stale (<24hr)"
DEAD = "dead (>24hr)"

ROLLUP_STATS = [
    "min_value", "max_value", "median_value", "reading_ct",
    "earliest_reading_dateTime", "latest_reading_dateTime",
]


def attributes(measures: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per measure with its 10 attributes and its station's 17 (27 in all).

    Keyed by ``measure``. A measure whose station is unknown keeps ``station`` and gets
    NULL station attributes. Joining the two dimensions first means the fact is joined
    (and, for a large dimension, shuffled) once instead of twice.
    """
    m = measures.withColumnRenamed("label", "m_label").select(
        F.col("notation").alias("measure"), *MEASURE_ATTRIBUTES
    )
    s = stations.withColumnRenamed("label", "s_label").select(
        F.col("notation").alias("_station"), *STATION_ATTRIBUTES
    )
    return m.join(s, m["station"] == s["_station"], "left").select("measure", *MEASURE_ATTRIBUTES, *STATION_ATTRIBUTES)


def denormalize(fact: DataFrame, measures: DataFrame, stations: DataFrame, parts: int | None = None) -> DataFrame:
    """Every fact row with the current attributes of its measure and station (left joins).

    With ``parts`` the fact has a ``reading_date``, never NULL, and the rows come in the order of a table of
    days, each day in so many parts. The attributes of a measure are then repeated for each of its days and
    brought to them, so the wide rows need no shuffle before they are written.
    """
    wide, rows = attributes(measures, stations), fact.select("dateTime", "measure", "value")
    columns = [*rows.columns, *MEASURE_ATTRIBUTES, *STATION_ATTRIBUTES]
    if parts is None:
        return rows.join(wide, "measure", "left").select(*columns)
    placed = fact.select(*rows.columns, "reading_date", F.pmod(F.hash("measure"), F.lit(parts)).alias("part"))
    place = ["reading_date", "part"]
    daily = placed.select(*place, "measure").distinct().join(wide, "measure").repartition(*place)
    return placed.repartition(*place).join(daily, [*place, "measure"], "left").select(*columns, "reading_date")


def daily_stats(fact: DataFrame) -> DataFrame:
    """Per UTC day and measure: min, max and exact median of the values, count and time span.

    ``median`` keeps a count per distinct value and merges those counts map-side, so the
    memory of one group grows with its distinct values, not its rows.
    """
    return fact.groupBy(utc_date("dateTime").alias("reading_date"), "measure").agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.median("value").alias("median_value"),
        F.count(F.lit(1)).alias("reading_ct"),
        F.min("dateTime").alias("earliest_reading_dateTime"),
        F.max("dateTime").alias("latest_reading_dateTime"),
    )


def daily_rollup(fact: DataFrame, measures: DataFrame, stations: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The daily rollup with the attributes of each measure (all 27 by default)."""
    carry = list(MEASURE_ATTRIBUTES + STATION_ATTRIBUTES) if carry is None else list(carry)
    return daily_stats(fact).join(attributes(measures, stations).select("measure", *carry), "measure", "left").select(
        "reading_date", "measure", *ROLLUP_STATS, *carry
    )


def grade(last: F.Column, now) -> F.Column:
    """Fresh when newer than now - 1 h, stale when newer than now - 24 h, else dead."""
    t = F.lit(now).cast("timestamp")
    return (
        F.when(last > t - F.expr("INTERVAL 1 HOUR"), F.lit(FRESH))
        .when(last > t - F.expr("INTERVAL 24 HOURS"), F.lit(STALE))
        .otherwise(F.lit(DEAD))
    )


def age(last: F.Column, now) -> F.Column:
    """``now - last`` as a day-time interval."""
    return (F.lit(now).cast("timestamp") - last).cast("interval day to second")


def last_per_measure(fact: DataFrame) -> DataFrame:
    """The newest reading time of every measure (a partial-aggregated max)."""
    return fact.groupBy("measure").agg(F.max("dateTime").alias("last_reading_at"))


def station_last_reading(stations: DataFrame, measures: DataFrame, fact: DataFrame) -> DataFrame:
    """Per station, the newest reading over its measures; NULL without measures or readings."""
    per_station = (
        measures.select("notation", "station")
        .join(last_per_measure(fact), F.col("notation") == F.col("measure"), "inner")
        .groupBy("station")
        .agg(F.max("last_reading_at").alias("last_reading_at"))
    )
    return stations.select("notation", "label").join(
        per_station, F.col("notation") == F.col("station"), "left"
    ).select("notation", "label", "last_reading_at")


def freshness(stations: DataFrame, measures: DataFrame, fact: DataFrame, now) -> DataFrame:
    """Station health at ``now``: last reading, its age and a fresh/stale/dead grade."""
    last = station_last_reading(stations, measures, fact)
    return last.select(
        "notation", "label", "last_reading_at",
        age(F.col("last_reading_at"), now).alias("time_since_last_reading"),
        grade(F.col("last_reading_at"), now).alias("freshness_status"),
    )


def measure_freshness(measures: DataFrame, fact: DataFrame, now) -> DataFrame:
    """Measure health at ``now``, graded as stations are."""
    last = measures.select("notation", "station").join(
        last_per_measure(fact), F.col("notation") == F.col("measure"), "left"
    )
    return last.select(
        "notation", "station", "last_reading_at",
        age(F.col("last_reading_at"), now).alias("time_since_last_reading"),
        grade(F.col("last_reading_at"), now).alias("freshness_status"),
    )
