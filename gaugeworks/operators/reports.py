"""Reports over the fact and the dimensions: status board, series, records, coverage,
gaps, silent keys and health summaries.

Aggregates run on the narrow fact and join attributes afterwards. Per-measure "row with
the largest X" picks are a ``max`` over a struct (partial aggregation, no window), and
series gaps are found per measure and day, so one measure that reports every second
never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.functions.expressions import utc_date
from gaugeworks.operators.marts import attributes


def latest_readings(fact: DataFrame, measures: DataFrame, stations: DataFrame) -> DataFrame:
    """Per measure, its newest reading (even a NULL value) with units and station."""
    newest = fact.groupBy("measure").agg(F.max(F.struct("dateTime", "value")).alias("r"))
    attrs = attributes(measures, stations).select("measure", "unitName", "parameter", "station", "s_label")
    return newest.join(attrs, "measure", "left").select(
        "measure", F.col("r.dateTime").alias("dateTime"), F.col("r.value").alias("value"),
        "unitName", "parameter", "station", "s_label",
    )


def station_series(fact: DataFrame, measures: DataFrame, station: str, start, end) -> DataFrame:
    """Readings of every measure of one station in ``[start, end)``, with parameter and unit.

    The time bounds also bound the UTC reading date, so a fact partitioned by date is read
    only for the days of the range.
    """
    s, e = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    m = measures.where(F.col("station") == F.lit(station)).select(
        F.col("notation").alias("measure"), "parameter", "unitName"
    )
    rows = fact.where((F.col("dateTime") >= s) & (F.col("dateTime") < e))
    if "reading_date" in fact.columns:
        rows = rows.where((F.col("reading_date") >= F.to_date(s)) & (F.col("reading_date") <= F.to_date(e)))
    return rows.join(m, "measure").select("dateTime", "measure", "value", "parameter", "unitName")


def record_values(fact: DataFrame) -> DataFrame:
    """Per measure, the highest and lowest value and the earliest time each occurred."""
    known = F.col("value").isNotNull()
    hi = F.max(F.when(known, F.struct(F.col("value").alias("v"), (-F.unix_micros("dateTime")).alias("t"))))
    lo = F.min(F.when(known, F.struct(F.col("value").alias("v"), F.unix_micros("dateTime").alias("t"))))
    g = fact.groupBy("measure").agg(F.count(F.lit(1)).alias("readings"), hi.alias("hi"), lo.alias("lo"))
    return g.select(
        "measure",
        F.col("readings").cast("long"),
        F.col("hi.v").alias("max_value"),
        F.timestamp_micros(-F.col("hi.t")).alias("max_at"),
        F.col("lo.v").alias("min_value"),
        F.timestamp_micros(F.col("lo.t")).alias("min_at"),
    )


def freshness_by_catchment(health: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations counted by catchment text and freshness status."""
    return (
        health.select("notation", "freshness_status")
        .join(stations.select("notation", "catchmentName"), "notation", "left")
        .groupBy("catchmentName", "freshness_status")
        .agg(F.count(F.lit(1)).alias("stations"))
    )


def station_daily_activity(fact: DataFrame, measures: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station and UTC day: measures reporting, readings and NULL values.

    Readings are first counted per measure and day (a partial aggregate on the fact),
    then rolled up to the station, so a station's busy measure is counted in many tasks.
    """
    per_measure = fact.groupBy(utc_date("dateTime").alias("reading_date"), "measure").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("value").isNull()).alias("nulls")
    )
    m = measures.where(F.col("station").isNotNull()).select(F.col("notation").alias("measure"), "station")
    per_station = per_measure.join(m, "measure").groupBy("reading_date", "station").agg(
        F.count(F.lit(1)).alias("measures_reporting"),
        F.sum("n").alias("readings"),
        F.sum("nulls").alias("null_values"),
    )
    s = stations.select(F.col("notation").alias("station"), F.col("label").alias("s_label"))
    return per_station.join(s, "station", "left").select(
        "reading_date", "station", "s_label",
        F.col("measures_reporting").cast("long"), F.col("readings").cast("long"), F.col("null_values").cast("long"),
    )


def catchment_activity(fact: DataFrame, measures: DataFrame, stations: DataFrame) -> DataFrame:
    """Per UTC day, catchment and parameter: readings, and the stations and measures that sent them.

    Readings of unknown measures or stations stay in, under a NULL catchment or parameter.
    They are counted per measure and day before the attributes are joined.
    """
    per_measure = fact.groupBy(utc_date("dateTime").alias("reading_date"), "measure").agg(F.count(F.lit(1)).alias("n"))
    attrs = attributes(measures, stations).select("measure", "station", "parameter", "catchmentName")
    return per_measure.join(attrs, "measure", "left").groupBy("reading_date", "catchmentName", "parameter").agg(
        F.sum("n").alias("readings"),
        F.count_distinct("station").alias("stations_reporting"),
        F.count("measure").alias("measures_reporting"),
    )


def daily_coverage(fact: DataFrame, measures: DataFrame) -> DataFrame:
    """Per measure and UTC day: readings against the count its sampling period implies."""
    counts = fact.groupBy(utc_date("dateTime").alias("reading_date"), "measure").agg(
        F.count(F.lit(1)).alias("reading_ct")
    )
    m = measures.select(F.col("notation").alias("measure"), "period")
    expected = F.when(F.col("period") > 0, F.lit(86400.0) / F.col("period"))
    return counts.join(m, "measure", "left").select(
        "reading_date", "measure", F.col("reading_ct").cast("long"), "period",
        expected.alias("expected_ct"),
        (F.col("reading_ct") / expected).alias("coverage"),
    )


def silent_measures(measures: DataFrame, fact: DataFrame) -> DataFrame:
    """Current measures that never delivered a reading."""
    reported = fact.select(F.col("measure").alias("notation")).distinct()
    return measures.join(reported, "notation", "left_anti").select("notation", "station", "parameter", "period")


def stations_without_measures(stations: DataFrame, measures: DataFrame) -> DataFrame:
    """Current stations that no current measure names."""
    named = measures.where(F.col("station").isNotNull()).select(F.col("station").alias("notation")).distinct()
    return stations.join(named, "notation", "left_anti").select("notation", "label")


def outages(fact: DataFrame, measures: DataFrame, factor: float = 4) -> DataFrame:
    """Gaps between consecutive reading times of a measure longer than ``factor * period``.

    Consecutive times inside one UTC day come from a window over the measure and day; the
    gap into a day comes from the previous reporting day's last time, a window over the
    measure's daily bounds (one row per day). No window ever spans a measure's whole series.
    """
    m = measures.where(F.col("period") > 0).select(F.col("notation").alias("measure"), "period")
    times = fact.select("measure", "dateTime").join(m.select("measure"), "measure", "left_semi")
    times = times.withColumn("reading_date", utc_date("dateTime"))
    within = Window.partitionBy("measure", "reading_date").orderBy("dateTime")
    inside = times.select(
        "measure", F.lag("dateTime").over(within).alias("gap_start"), F.col("dateTime").alias("gap_end")
    ).where(F.col("gap_start").isNotNull())
    bounds = times.groupBy("measure", "reading_date").agg(
        F.min("dateTime").alias("first_t"), F.max("dateTime").alias("last_t")
    )
    across = bounds.select(
        "measure",
        F.lag("last_t").over(Window.partitionBy("measure").orderBy("reading_date")).alias("gap_start"),
        F.col("first_t").alias("gap_end"),
    ).where(F.col("gap_start").isNotNull())
    gaps = inside.unionByName(across).join(m, "measure")
    micros = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    secs = F.floor(micros / F.lit(1_000_000)).cast("long")
    return (
        gaps.select("measure", "gap_start", "gap_end", secs.alias("gap_seconds"), "period", micros.alias("_us"))
        .where(F.col("_us") > F.lit(factor) * F.col("period") * F.lit(1_000_000))
        .select(
            "measure", "gap_start", "gap_end", "gap_seconds",
            (F.floor(F.col("gap_seconds") / F.col("period")) - 1).cast("long").alias("missing_ct"),
        )
    )
