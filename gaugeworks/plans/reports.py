"""Jobs that inspect the feeds and report on the built warehouse.

Each job takes a session and the folder holding the landed feed tables, builds what it
needs through a :class:`Warehouse` and returns its report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.operators import archive, facts, feeds, marts, nearby, reports, screening, series, timeline
from gaugeworks.plans.warehouse import DEFAULT_NOW, Warehouse, write_fact
from gaugeworks.sources.tables import replace_table

# SQL stating the same result (DuckDB dialect, session time zone UTC) over the landed feed tables
# registered as views under their own names; tests compare the jobs with it.

ARCHIVE_FILE_PROFILE_SQL = """
WITH lines AS (
  SELECT file_name, dateTime, measure, value,
         strptime(substr(file_name, 10, 10), '%Y-%m-%d')::DATE AS file_date,
         strptime(dateTime, '%Y-%m-%dT%H:%M:%SZ')::DATE AS reading_date
  FROM archive_lines
)
SELECT file_name, any_value(file_date) AS file_date, count(*) AS lines,
       count(DISTINCT measure) AS distinct_measures,
       count(*) FILTER (WHERE value IS NULL OR trim(value) = '') AS empty_values,
       count(*) FILTER (WHERE strpos(value, '|') > 0) AS pipe_values,
       count(*) FILTER (WHERE reading_date IS DISTINCT FROM file_date) AS misfiled_lines,
       count(*) - count(DISTINCT (dateTime, measure, value)) AS repeated_lines
FROM lines GROUP BY file_name
"""

SERIES_STATION = "W0000001"
SERIES_FROM = "2026-02-27 00:00:00"
SERIES_TO = "2026-02-28 00:00:00"


def _wh(spark: SparkSession, base: str, now=DEFAULT_NOW) -> Warehouse:
    return Warehouse(spark, base, now=now)


# Feed comparisons ---------------------------------------------------------------------


def feed_key_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Reading keys whose delivered values disagree across polls, files or feeds."""
    wh = _wh(spark, base)
    return feeds.key_conflicts(wh.live_readings(keep_poll=False), wh.archive_readings())


def poll_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Readings the live feed revised between polls, first and last delivered value."""
    return feeds.poll_corrections(_wh(spark, base).live_readings())


def feed_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Live against archive keys per measure and day where both feeds cover the day."""
    wh = _wh(spark, base)
    return feeds.reconcile(wh.live_readings(keep_poll=False), wh.archive_readings())


def reading_arrival_delay(spark: SparkSession, base: str) -> DataFrame:
    """Per measure, seconds from reading time to first appearance in a poll."""
    return feeds.arrival_delay(_wh(spark, base).live_readings())


# Archive profiles ---------------------------------------------------------------------


def archive_multi_values(spark: SparkSession, base: str) -> DataFrame:
    """Archive lines holding several pipe-joined numbers, each number parsed."""
    return archive.multi_values(_wh(spark, base).feed("archive_lines"))


def archive_misfiled_lines(spark: SparkSession, base: str) -> DataFrame:
    """Archive lines filed under a day other than their reading's UTC date."""
    return archive.misfiled_lines(_wh(spark, base).feed("archive_lines"))


def archive_file_profile(spark: SparkSession, base: str) -> DataFrame:
    """One profile row per daily archive file."""
    return archive.file_profile(_wh(spark, base).feed("archive_lines"))


# Reports over the fact and dimensions -------------------------------------------------


def daily_reading_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Readings per measure and day against the count its sampling period implies."""
    wh = _wh(spark, base)
    return reports.daily_coverage(wh.readings(), wh.measures)


def silent_measures(spark: SparkSession, base: str) -> DataFrame:
    """Current measures that never delivered a reading."""
    wh = _wh(spark, base)
    return reports.silent_measures(wh.measures, wh.newest_readings())


def stations_without_measures(spark: SparkSession, base: str) -> DataFrame:
    """Current stations no current measure belongs to."""
    wh = _wh(spark, base)
    return reports.stations_without_measures(wh.stations, wh.measures)


def measure_outages(spark: SparkSession, base: str, factor: float = 4) -> DataFrame:
    """Gaps in each measure's series longer than ``factor`` sampling periods."""
    wh = _wh(spark, base)
    wh.prefetch("measures", "fact")
    return reports.outages(wh.fact, wh.measures, factor)


def latest_readings(spark: SparkSession, base: str) -> DataFrame:
    """The newest reading of every measure with units and station."""
    wh = _wh(spark, base)
    wh.prefetch("stations", "measures")
    return reports.latest_readings(wh.readings(), wh.measures, wh.stations)


def station_series(
    spark: SparkSession, base: str, station: str = SERIES_STATION, start: str = SERIES_FROM, end: str = SERIES_TO
) -> DataFrame:
    """Readings of every measure of one station in ``[start, end)``; other readings are left out before any shuffle."""
    wh = _wh(spark, base)
    return reports.station_series(wh.readings(), wh.measures, station, start, end)


def measure_record_values(spark: SparkSession, base: str) -> DataFrame:
    """Highest and lowest value per measure and when each first occurred."""
    return reports.record_values(_wh(spark, base).readings())


def catchment_freshness_summary(spark: SparkSession, base: str, now=DEFAULT_NOW) -> DataFrame:
    """Stations counted by catchment and freshness status at ``now``."""
    wh = _wh(spark, base, now)
    return reports.freshness_by_catchment(wh.health(), wh.stations)


def station_daily_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per station and day: measures reporting, readings and NULL values."""
    wh = _wh(spark, base)
    wh.prefetch("stations", "measures")
    return reports.station_daily_activity(wh.readings(), wh.measures, wh.stations)


def station_catchment_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Readings, stations and measures reporting per day, catchment and parameter."""
    wh = _wh(spark, base).prefetch("stations", "measures")
    return reports.catchment_activity(wh.readings(), wh.measures, wh.stations)


# Storms, floods and stand-ins ---------------------------------------------------------


def rainfall_peak_24h(spark: SparkSession, base: str) -> DataFrame:
    """Per rain gauge that reports amounts, the most rain within any 24 hours, and when."""
    wh = _wh(spark, base)
    gauges = wh.measures.where("parameter = 'rainfall' and valueType = 'total'")
    peaks = series.rain_peaks(series.numbers_of(wh.readings(), gauges))
    named = gauges.select(F.col("notation").alias("measure"), "station")
    return peaks.join(named, "measure").select("measure", "station", "peak_total", "peak_at", "readings")


def high_level_episodes(spark: SparkSession, base: str, pct: float = 95) -> DataFrame:
    """Every episode in which a water level stood above its own ``pct`` percentile, with its peak."""
    wh = _wh(spark, base)
    wh.prefetch("measures", "fact")
    return series.high_episodes(series.numbers_of(wh.fact, wh.measures.where("parameter = 'level'")), pct)


def _sampled_readings(wh: Warehouse) -> DataFrame:
    """The finite readings of all measures that report a value at a point in time."""
    wh.prefetch("measures", "fact")
    return screening.finite(series.numbers_of(wh.fact, wh.measures.where("valueType = 'instantaneous'")))


def hourly_series(spark: SparkSession, base: str, max_gap: float = 6) -> DataFrame:
    """All point-in-time measures on one hourly time axis; gaps of up to ``max_gap`` hours are filled."""
    return screening.hourly(_sampled_readings(_wh(spark, base)), max_gap)


def screen_readings(spark: SparkSession, base: str, factor: float = 5, stuck_hours: float = 24) -> DataFrame:
    """Set spikes and stuck values apart: a table of the faulty readings, and a screened fact without them.

    The stored fact stays as it is. Returns the faulty readings.
    """
    wh = _wh(spark, base)
    stepped = replace_table(screening.steps(_sampled_readings(wh)), wh.path("reading_steps"))
    faulty = replace_table(screening.faults(stepped, factor, stuck_hours), wh.path("faulty_readings"))
    write_fact(wh.fact.join(faulty.select(*facts.KEY), facts.KEY, "left_anti").select(*wh.fact.columns), wh.path("fct_readings_screened"))
    return faulty


def dead_station_substitutes(spark: SparkSession, base: str, now=DEFAULT_NOW) -> DataFrame:
    """For each dead station and parameter it measured, the nearest station still reporting that parameter."""
    wh = _wh(spark, base, now)
    wh.prefetch("stations", "measures")
    newest = replace_table(wh.newest_readings(), wh.path("newest_readings"))
    kinds = wh.measures.where("parameter is not null").select("notation", F.col("station").alias("at"), F.col("parameter").alias("kind"))
    places = wh.stations.select(F.col("notation").alias("at"), F.col("easting").alias("x"), F.col("northing").alias("y"))
    dead = marts.freshness(wh.stations, wh.measures, newest, now).where(F.col("freshness_status") == marts.DEAD)
    fresh = marts.measure_freshness(wh.measures, newest, now).where(F.col("freshness_status") == marts.FRESH)

    asked = kinds.join(dead.select(F.col("notation").alias("at")), "at", "left_semi").select("at", "kind").distinct()
    reporting = kinds.join(fresh.select("notation"), "notation", "left_semi").select("at", "kind").distinct()
    found = nearby.nearest(
        asked.join(places, "at").withColumnRenamed("at", "id"), reporting.join(places, "at").withColumnRenamed("at", "place")
    )
    return found.select(
        F.col("id").alias("notation"), F.col("kind").alias("parameter"), F.col("place").alias("substitute"),
        F.col("distance").alias("distance_m"),
    )


# Point-in-time views ------------------------------------------------------------------


def obt_readings_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Readings with the measure and station versions valid at each reading's time."""
    wh = _wh(spark, base)
    wh.prefetch("station_history", "measure_history", "fact")
    return timeline.readings_as_of(wh.fact, wh.measure_history, wh.station_history)


def freshness_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Stations fresh, stale and dead at each good poll, judged at its fetch time."""
    wh = _wh(spark, base)
    polls = wh.feed("reading_polls").where(F.col("items").isNotNull()).select("poll_id", "fetched_at")
    return timeline.health_timeline(
        polls, wh.live_readings(), wh.archive_readings(), wh.station_history, wh.measure_history
    )
