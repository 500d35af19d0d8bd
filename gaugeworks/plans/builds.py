"""Jobs that build and check the warehouse tables from a folder of landed feeds.

Each job takes a session and the folder holding ``station_pages``, ``measure_pages``,
``reading_polls`` and ``archive_lines`` and returns the table it builds. Jobs that persist
a table write it under a fresh warehouse folder (see :class:`Warehouse`) and return what
was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.operators import calendar, dimensions, facts, history, marts, quality, replay, staging
from gaugeworks.plans.warehouse import DEFAULT_NOW, Warehouse, build_history, load_times, touched_dates, write_fact
from gaugeworks.schemas import MEASURE_FIELDS, STATION_ARRAY_FIELDS, STATION_DIMENSION, STATION_FIELDS
from gaugeworks.sources import landing
from gaugeworks.sources.tables import one_instant, overwrite_partitions, read_table, replace_table

INCREMENT_CUT = "2026-02-28 00:00:00"

# SQL stating the same result (DuckDB dialect, session time zone UTC) over the landed feed tables
# registered as views under their own names; tests compare the jobs with it.

STG_READINGS_ARCHIVE_SQL = """
SELECT strptime(dateTime, '%Y-%m-%dT%H:%M:%SZ')::TIMESTAMP AS dateTime,
       CASE WHEN strpos(measure, 'http://gauges.example.invalid/monitoring/id/measures/') > 0
            THEN substr(measure, 1, strpos(measure, 'http://gauges.example.invalid/monitoring/id/measures/') - 1)
                 || substr(measure, strpos(measure, 'http://gauges.example.invalid/monitoring/id/measures/') + 53)
            ELSE measure END AS measure,
       CAST(NULLIF(trim(split_part(value, '|', 1)), '') AS DOUBLE) AS value
FROM archive_lines
"""

FCT_READINGS_SQL = """
WITH live AS (
  SELECT p.fetched_at::TIMESTAMP AS fetched_at, i.item.dateTime::TIMESTAMP AS dateTime,
         i.item.measure AS measure, i.item.value AS raw
  FROM reading_polls p, UNNEST(p.items) AS i(item)
  WHERE p.items IS NOT NULL
), live_values AS (
  SELECT fetched_at, dateTime,
         CASE WHEN strpos(measure, 'http://gauges.example.invalid/monitoring/id/measures/') > 0
              THEN substr(measure, 1, strpos(measure, 'http://gauges.example.invalid/monitoring/id/measures/') - 1)
                   || substr(measure, strpos(measure, 'http://gauges.example.invalid/monitoring/id/measures/') + 53)
              ELSE measure END AS measure,
         CAST(NULLIF(trim(CASE WHEN trim(raw) LIKE '[%]' THEN json_extract_string(trim(raw), '$[0]') ELSE raw END), '')
              AS DOUBLE) AS value
  FROM live
), candidates AS (
  SELECT dateTime, measure, value, 1 AS is_live, fetched_at FROM live_values
  UNION ALL
  SELECT dateTime, measure, value, 0 AS is_live, NULL AS fetched_at FROM (""" + STG_READINGS_ARCHIVE_SQL + """)
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY dateTime, measure
    ORDER BY is_live DESC, fetched_at DESC NULLS LAST, value IS NULL, value DESC) AS rn
  FROM candidates
)
SELECT dateTime, measure, value FROM ranked WHERE rn = 1
"""


def _wh(spark: SparkSession, base: str, now=DEFAULT_NOW) -> Warehouse:
    return Warehouse(spark, base, now=now)


# Staging ------------------------------------------------------------------------------


def stg_stations(spark: SparkSession, base: str) -> DataFrame:
    """The current station response flattened, one row per item, text as delivered."""
    return staging.stage_stations(_wh(spark, base).feed("station_pages"))


def stg_measures(spark: SparkSession, base: str) -> DataFrame:
    """The current measure response flattened, with the station URL as a bare key."""
    return staging.stage_measures(_wh(spark, base).feed("measure_pages"))


def stg_readings(spark: SparkSession, base: str) -> DataFrame:
    """Every item of every landed poll as a reading with a bare key and a number."""
    return staging.stage_readings(_wh(spark, base).feed("reading_polls"))


def stg_readings_archive(spark: SparkSession, base: str) -> DataFrame:
    """Every archive line as a reading with a bare key and its first number."""
    return staging.stage_archive(_wh(spark, base).feed("archive_lines"))


# Histories and dimensions -------------------------------------------------------------


def snap_stations(spark: SparkSession, base: str) -> DataFrame:
    """Type-2 station history over the good loads, written as a table."""
    wh = _wh(spark, base)
    pages = wh.feed("station_pages")
    return build_history(
        staging.station_load_items(pages), wh.path("snap_stations"), "notation",
        STATION_FIELDS, tuple(STATION_ARRAY_FIELDS), load_times(pages),
    )


def snap_measures(spark: SparkSession, base: str) -> DataFrame:
    """Type-2 measure history over the good loads, written as a table."""
    wh = _wh(spark, base)
    pages = wh.feed("measure_pages")
    return build_history(
        staging.measure_load_items(pages), wh.path("snap_measures"), "notation", MEASURE_FIELDS, (), load_times(pages)
    )


def dim_stations(spark: SparkSession, base: str) -> DataFrame:
    """The published station dimension, checked against its contract before writing."""
    return _wh(spark, base).stations


def dim_measures(spark: SparkSession, base: str) -> DataFrame:
    """The measure dimension: open measure versions, 12 columns."""
    return _wh(spark, base).measures


def _changes(hist: DataFrame, fields: list[str], json_fields: tuple[str, ...]) -> DataFrame:
    from gaugeworks.functions.expressions import value_text

    doubles = tuple(f.name for f in hist.schema.fields if f.dataType.typeName() == "double")
    rendered = hist.select(
        *[value_text(f).alias(f) if f in doubles else F.col(f).cast("string").alias(f) for f in fields],
        *history.VALIDITY,
    )
    texts = history.field_changes(rendered, "notation", fields, json_fields)
    return texts.select("notation", "changed_at", "field", "old_value", "new_value")


def station_changes(spark: SparkSession, base: str) -> DataFrame:
    """Every field change between consecutive versions of each station."""
    return _changes(_wh(spark, base).station_history, STATION_FIELDS, tuple(STATION_ARRAY_FIELDS))


def measure_changes(spark: SparkSession, base: str) -> DataFrame:
    """Every field change between consecutive versions of each measure."""
    return _changes(_wh(spark, base).measure_history, MEASURE_FIELDS, ())


def station_as_of(spark: SparkSession, base: str, at: str = "2025-10-01 00:00:00") -> DataFrame:
    """The station dimension as it stood at ``at``, with each version's ``valid_from``."""
    versions = history.as_of(_wh(spark, base).station_history, at)
    return versions.select(*dimensions.station_attributes(versions), "valid_from")


def vanished_stations(spark: SparkSession, base: str) -> DataFrame:
    """Open station versions that the latest good load no longer lists, with last sighting."""
    wh = _wh(spark, base)
    pages = wh.feed("station_pages")
    items = staging.station_load_items(pages).where(F.col("notation").isNotNull())
    latest = landing.latest_good_load(pages)
    in_latest = items.join(latest, "loaded_at", "left_semi").select("notation").distinct()
    last_seen = items.groupBy("notation").agg(F.max("loaded_at").alias("last_seen_at"))
    open_ = history.open_versions(wh.station_history).select("notation", "label", "valid_from")
    return open_.join(in_latest, "notation", "left_anti").join(last_seen, "notation", "left").select(
        "notation", "label", "valid_from", "last_seen_at"
    )


# Fact ---------------------------------------------------------------------------------


def fct_readings_union(spark: SparkSession, base: str) -> DataFrame:
    """Live and archive readings as one multiset, every repeat kept."""
    wh = _wh(spark, base)
    return facts.union_readings(wh.live_readings(keep_poll=False), wh.archive_readings())


def fct_readings(spark: SparkSession, base: str) -> DataFrame:
    """The readings fact, one row per reading time and measure, written by UTC date."""
    return _wh(spark, base).fact


def _split_feeds(wh: Warehouse, cut: str):
    """Live and archive readings before and from ``cut`` (fetch time for polls)."""
    t = F.lit(cut).cast("timestamp")
    live = wh.live_readings()
    archive = wh.archive_readings()
    return (
        live.where(F.col("fetched_at") < t),
        archive.where(F.col("dateTime") < t),
        live.where(F.col("fetched_at") >= t),
        archive,
    )


def load_increment(stored_path: str, stored: DataFrame | None, live: DataFrame, archive: DataFrame) -> DataFrame:
    """Upsert one batch into the stored fact, rewriting only the dates the batch touches.

    The batch counts every live row and the archive rows past the stored high-water mark.
    Stored rows of the touched dates whose key the batch lacks are kept.
    """
    spark = live.sparkSession
    mark = None if stored is None else newest_reading(spark, stored_path)
    batch = facts.build_facts(live, facts.after_high_water(archive, mark))
    if stored is None:
        return write_fact(batch, stored_path)
    batch = replace_table(facts.with_reading_date(batch), f"{stored_path}.batch")
    days = touched_dates(batch)
    rows, days = stored_rows(spark, stored_path), days.withColumnRenamed("reading_date", "touched")
    kept = rows.join(F.broadcast(days), rows["reading_date"].eqNullSafe(F.col("touched")), "left_semi")
    merged = facts.upsert(kept, batch, ["dateTime", "measure"])
    overwrite_partitions(
        merged.select("dateTime", "measure", "value", "reading_date"), stored_path, ["reading_date"], ["measure", "dateTime"]
    )
    return stored_rows(spark, stored_path).drop("reading_date")


def stored_rows(spark: SparkSession, path: str) -> DataFrame:
    schema = "dateTime timestamp, measure string, value double, reading_date date"
    return read_table(spark, path, schema).select(*facts.KEY, "value", "reading_date")


def newest_reading(spark: SparkSession, path: str):
    """The latest reading time of the stored fact; only its newest day is read. None when it holds none."""
    rows = stored_rows(spark, path)
    day = rows.agg(F.max("reading_date")).first()[0]
    return None if day is None else one_instant(rows.where(F.col("reading_date") == F.lit(day)), F.max("dateTime"))


def fct_readings_incremental(spark: SparkSession, base: str, cut: str = INCREMENT_CUT) -> DataFrame:
    """One incremental load of the fact: the state before ``cut``, then the batch after it."""
    wh = _wh(spark, base)
    live0, archive0, live1, archive1 = _split_feeds(wh, cut)
    path = wh.path("fct_readings")
    stored = write_fact(facts.build_facts(live0, archive0), path)
    return load_increment(path, stored, live1, archive1)


def dim_date_span(spark: SparkSession, base: str) -> DataFrame:
    """The calendar from the day of the fact's first reading to that of its last."""
    wh = _wh(spark, base)
    day = F.to_date("dateTime")
    span = facts.union_readings(wh.live_readings(keep_poll=False), wh.archive_readings()).agg(
        F.min(day).alias("first"), F.date_add(F.max(day), 1).alias("end")
    )
    first, end = span.first()
    return calendar.calendar(spark, first or calendar.CALENDAR_START, end or calendar.CALENDAR_START)


def obt_readings(spark: SparkSession, base: str) -> DataFrame:
    """Each reading with the current attributes of its measure and station."""
    return _wh(spark, base).obt()


def agg_daily_readings(spark: SparkSession, base: str) -> DataFrame:
    """Daily per-measure statistics with attributes, written keyed by date and measure."""
    return _wh(spark, base).daily


def update_daily(
    spark: SparkSession, path: str, fact: DataFrame, measures: DataFrame, stations: DataFrame, carry=None
) -> DataFrame:
    """Recompute the newest stored day and every later day of the rollup; keep the rest.

    ``fact`` carries ``reading_date``, so only the recomputed days are read; only they are
    rewritten (dynamic partition overwrite).
    """
    stored = read_table(spark, path, "reading_date date")
    mark = None if stored is None else stored.agg(F.max("reading_date")).first()[0]
    recent = fact if mark is None else fact.where(F.col("reading_date") >= F.lit(mark))
    rollup = marts.daily_rollup(recent, measures, stations, carry)
    if stored is None:
        return replace_table(rollup, path, ["reading_date"], ["measure"]).select(*rollup.columns)
    overwrite_partitions(rollup, path, ["reading_date"], ["measure"])
    return read_table(spark, path, rollup.schema).select(*rollup.columns)


ROLLUP_CARRY = ["m_label", "station", "s_label"]


def agg_daily_incremental(spark: SparkSession, base: str, cut: str = INCREMENT_CUT) -> DataFrame:
    """One incremental update of the rollup after one incremental load of the fact."""
    wh = _wh(spark, base)
    live0, archive0, live1, archive1 = _split_feeds(wh, cut)
    fpath, rpath = wh.path("fct_readings"), wh.path("agg_daily_readings")
    stored = write_fact(facts.build_facts(live0, archive0), fpath)
    update_daily(spark, rpath, stored_rows(spark, fpath), wh.measures, wh.stations, ROLLUP_CARRY)
    load_increment(fpath, stored, live1, archive1)
    return update_daily(spark, rpath, stored_rows(spark, fpath), wh.measures, wh.stations, ROLLUP_CARRY)


def rollup_replay_incremental(spark: SparkSession, base: str) -> DataFrame:
    """The daily rollup as one scheduled refresh per good poll leaves it.

    Each refresh recomputes only the newest stored day onward, so late readings for older
    days are missed exactly as they are in production; see :mod:`gaugeworks.operators.replay`.
    """
    wh = _wh(spark, base)
    polls = wh.feed("reading_polls").where(F.col("items").isNotNull()).select("fetched_at")
    return replay.replayed_rollup(polls, wh.live_readings(), wh.archive_readings())


def station_freshness(spark: SparkSession, base: str, now=DEFAULT_NOW) -> DataFrame:
    """Station health at ``now``, written as a table."""
    wh = _wh(spark, base, now)
    return replace_table(wh.health(), wh.path("station_freshness"))


def measure_freshness(spark: SparkSession, base: str, now=DEFAULT_NOW) -> DataFrame:
    """Measure health at ``now``."""
    wh = _wh(spark, base, now)
    return marts.measure_freshness(wh.measures, wh.newest_readings(), now)


def agg_daily_median_approx(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Daily per-measure statistics with an approximate median of bounded memory per group.

    ``percentile_approx`` keeps a fixed-size sketch per group, merged map-side, so a day of
    a measure reporting every second costs no more memory than any other. Its rank error
    is at most ``1 / accuracy`` of the group's count.
    """
    from gaugeworks.functions.expressions import utc_date

    fact = _wh(spark, base).readings()
    return fact.groupBy(utc_date("dateTime").alias("reading_date"), "measure").agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.percentile_approx("value", 0.5, accuracy).alias("approx_median"),
        F.count(F.lit(1)).alias("reading_ct"),
    )


# Checks -------------------------------------------------------------------------------


def check_station_keys(spark: SparkSession, base: str) -> DataFrame:
    """NOT NULL and uniqueness of the station dimension's key."""
    dim = dimensions.station_dimension(_wh(spark, base).station_history)
    return quality.key_checks(dim, ["notation"], ["notation"])


def check_measure_keys(spark: SparkSession, base: str) -> DataFrame:
    """NOT NULL and uniqueness of the measure key, NOT NULL of its station."""
    dim = _wh(spark, base).measures
    out = quality.key_checks(dim, ["notation", "station"], ["notation"])
    order = F.when(F.col("check_name") == "not_null_station", 2).when(F.col("check_name") == "unique_notation", 1).otherwise(0)
    return out.orderBy(order)


def check_fact_keys(spark: SparkSession, base: str) -> DataFrame:
    """NOT NULL of the fact's reading time and measure."""
    return quality.key_checks(_wh(spark, base).readings(), ["dateTime", "measure"], [])


def check_fact_measure_relationship(spark: SparkSession, base: str) -> DataFrame:
    """Readings whose measure the measure dimension lacks."""
    wh = _wh(spark, base)
    return quality.orphans(wh.readings(), "measure", wh.measures, "notation")


def check_measure_station_relationship(spark: SparkSession, base: str) -> DataFrame:
    """Current measures whose station the station dimension lacks."""
    wh = _wh(spark, base)
    return quality.orphans(wh.measures, "station", wh.stations, "notation").select("notation", "station", "label")


def check_measure_station_orphans(spark: SparkSession, base: str, error_pct: float = 5.0) -> DataFrame:
    """The share of measures without a known station, graded pass, warn or error."""
    wh = _wh(spark, base)
    return quality.orphan_rate(wh.measures, "station", wh.stations, "notation", error_pct)


DEAD_THRESHOLD_PCT = 10


def check_dead_station_pct(spark: SparkSession, base: str, now=DEFAULT_NOW) -> DataFrame:
    """One row when more than 10% of stations are dead at ``now``, else none."""
    health = _wh(spark, base, now).health()
    return quality.max_pct_failing(health, "freshness_status", marts.DEAD, DEAD_THRESHOLD_PCT).select(
        "total", "failing", "failing_pct", F.col("threshold_pct").cast("long"), "failure_reason"
    )


def check_station_contract(spark: SparkSession, base: str) -> DataFrame:
    """Violations of the station dimension's contract, computed on the dimension as built."""
    dim = dimensions.station_dimension(_wh(spark, base).station_history)
    return quality.contract_violations(dim, STATION_DIMENSION, "notation")


SOURCE_LIMITS = {"raw_stations": (24, 48), "raw_measures": (24, 48), "raw_readings": (1, 6)}


def check_source_freshness(spark: SparkSession, base: str, now=DEFAULT_NOW) -> DataFrame:
    """Age of each landed feed's newest stamp at ``now``, graded against its limits."""
    wh = _wh(spark, base, now)

    def newest(pages: DataFrame, name: str) -> DataFrame:
        return landing.good_loads(pages).agg(F.max("loaded_at").alias("max_loaded_at")).select(
            F.lit(name).alias("source"), "max_loaded_at"
        )

    polls = wh.feed("reading_polls").where(F.col("items").isNotNull())
    readings = polls.agg(F.max(F.array_max("items.dateTime")).alias("max_loaded_at")).select(
        F.lit("raw_readings").alias("source"), "max_loaded_at"
    )
    latest = newest(wh.feed("station_pages"), "raw_stations").unionByName(
        newest(wh.feed("measure_pages"), "raw_measures")
    ).unionByName(readings)
    return quality.source_freshness(latest, now, SOURCE_LIMITS)
