"""Staging: flatten landed responses into one row per item and clean the keys and values.

Pages and archive lines are staged where they already sit (no shuffle), and only the needed item
fields are read from Parquet. Polls are few rows with long lists, often in one file, so they
are dealt out to the tasks before their lists are flattened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.expressions import (
    MEASURE_PREFIX,
    STATION_PREFIX,
    archive_value,
    live_value,
    strip_first,
    utc_instant,
)
from gaugeworks.schemas import MEASURE_FIELDS, STATION_FIELDS
from gaugeworks.sources.landing import current_items, load_items


def stage_station_items(items: DataFrame) -> DataFrame:
    """Station items with their 18 fields in staged order, text exactly as delivered."""
    extra = [c for c in ("loaded_at",) if c in items.columns]
    return items.select(*extra, *STATION_FIELDS)


def stage_measure_items(items: DataFrame, prefix: str = STATION_PREFIX) -> DataFrame:
    """Measure items with the station URL reduced to its bare key and moved last."""
    extra = [c for c in ("loaded_at",) if c in items.columns]
    cols = [F.col(c) for c in MEASURE_FIELDS if c != "station"]
    return items.select(*extra, *cols, strip_first("station", prefix).alias("station"))


def stage_stations(station_pages: DataFrame) -> DataFrame:
    """The current station response, one row per item; repeats and NULL keys kept."""
    return stage_station_items(current_items(station_pages))


def stage_measures(measure_pages: DataFrame, prefix: str = STATION_PREFIX) -> DataFrame:
    """The current measure response, one row per item, station as a bare key."""
    return stage_measure_items(current_items(measure_pages), prefix)


def station_load_items(station_pages: DataFrame) -> DataFrame:
    """Every item of every good station load, staged, with its ``loaded_at``."""
    return stage_station_items(load_items(station_pages))


def measure_load_items(measure_pages: DataFrame, prefix: str = STATION_PREFIX) -> DataFrame:
    """Every item of every good measure load, staged, with its ``loaded_at``."""
    return stage_measure_items(load_items(measure_pages), prefix)


def stage_readings(polls: DataFrame, prefix: str = MEASURE_PREFIX, keep_poll: bool = False) -> DataFrame:
    """Live readings: one row per item of every landed poll, repeats kept.

    ``measure`` loses its URL prefix and ``value`` is the first element of an array or the
    scalar, read as a number. With ``keep_poll`` the poll's ``poll_id`` and ``fetched_at``
    are kept, for choosing among repeats.
    """
    extra = ["poll_id", "fetched_at"] if keep_poll else []
    flat = polls.where(F.col("items").isNotNull()).repartition("poll_id").select(*extra, F.inline("items"))
    return flat.select(
        *extra,
        "dateTime",
        strip_first("measure", prefix).alias("measure"),
        live_value("value").alias("value"),
    )


def stage_archive(lines: DataFrame, prefix: str = MEASURE_PREFIX, keep_file: bool = False) -> DataFrame:
    """Archive readings: the time as a UTC instant, a bare measure key, the first number."""
    extra = ["file_name"] if keep_file else []
    return lines.select(
        *extra,
        utc_instant("dateTime").alias("dateTime"),
        strip_first("measure", prefix).alias("measure"),
        archive_value("value").alias("value"),
    )
