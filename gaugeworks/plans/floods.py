"""Jobs for flood review and warning; each takes a session and the folder holding the landed feed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.operators import floods, screening, series
from gaugeworks.plans.warehouse import Warehouse
from gaugeworks.sources.tables import replace_table

FORECAST_START = dt.datetime(2026, 2, 28)


def _placed(wh: Warehouse, measures: DataFrame) -> DataFrame:
    """``measures`` with their station's coordinates, NULL where unknown."""
    places = wh.stations.select(F.col("notation").alias("station"), F.col("easting").alias("x"), F.col("northing").alias("y"))
    return measures.select(F.col("notation").alias("measure"), "station").join(places, "station", "left")


def flood_events(spark: SparkSession, base: str, max_km: float = 40, max_wait: float = 3) -> DataFrame:
    """High water at neighbouring stations joined into events, with the stations each one reached."""
    wh = Warehouse(spark, base).prefetch("stations", "measures", "fact")
    levels = wh.measures.where("parameter = 'level'")
    episodes = series.high_episodes(series.numbers_of(wh.fact, levels))
    return floods.flood_events(episodes.join(_placed(wh, levels), "measure"), max_km, max_wait)


def rain_response_lag(
    spark: SparkSession, base: str, max_km: float = 100, max_lag: int = 24, min_hours: int = 48
) -> DataFrame:
    """For each water level, how many hours after rain at the nearest suitable gauge it rises most."""
    wh = Warehouse(spark, base).prefetch("stations", "measures")
    levels = wh.measures.where("parameter = 'level'")
    gauges = wh.measures.where("parameter = 'rainfall' and valueType = 'total' and period <= 3600")
    rows = screening.finite(series.numbers_of(wh.readings(), levels.unionAll(gauges)))
    hours = replace_table(floods.hourly_sums(rows), wh.path("hourly_sums"))
    return floods.rain_response(hours, _placed(wh, levels), _placed(wh, gauges), max_km, max_lag, min_hours)


def level_forecast(spark: SparkSession, base: str, start: dt.datetime = FORECAST_START) -> DataFrame:
    """The water levels expected in the 24 hours from ``start`` (UTC), beside what was then measured."""
    wh = Warehouse(spark, base).prefetch("measures")
    span = F.col("dateTime").between(start - dt.timedelta(days=floods.HISTORY_DAYS), start + dt.timedelta(days=1))
    rows = screening.finite(series.numbers_of(wh.readings().where(span), wh.measures.where("parameter = 'level'")))
    return floods.forecast_levels(rows, start)
