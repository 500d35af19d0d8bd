"""Landing, archive reloads, data tests and the refresh jobs that tie the warehouse together.

Landed feeds are written as tables partitioned by their load (one folder per load or per
poll day), so landing a year of loads is one write and the current response is a
partition-pruned read. The raw archive is partitioned by UTC reading date, so reloading a
range rewrites only the days it touches.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.expressions import MEASURE_PREFIX, archive_value, strip_first, utc_date
from gaugeworks.operators import archive, dimensions, facts, history, marts, quality, replay
from gaugeworks.plans.builds import load_increment, stored_rows
from gaugeworks.plans.warehouse import DEFAULT_NOW, Warehouse, write_fact
from gaugeworks.session import new_warehouse, prepare
from gaugeworks.sources import landing
from gaugeworks.sources.tables import (
    clear_partition,
    one_instant,
    overwrite_partitions,
    read_feed,
    read_table,
    replace_table,
)

ARCHIVE_FIRST_DAY = "2025-03-01"
ARCHIVE_LAST_DAY = "2026-02-27"
RELOAD_FIRST_DAY = "2025-06-01"
RELOAD_LAST_DAY = "2025-06-30"
ORPHAN_ERROR_PCT = 5.0
DEAD_THRESHOLD_PCT = 10
#: Readings of one day that a task of the wide table gets at most, give or take; a busier day has several parts.
PART_ROWS = 500_000
RAW_ARCHIVE = "dateTime timestamp, measure string, value string, reading_date date"


class FeedFailedError(RuntimeError):
    """The required readings feed failed; the refresh must stop."""


# Landing ------------------------------------------------------------------------------


def land_loads(pages: DataFrame, path: str) -> DataFrame:
    """Write the pages of every good load to ``path``, one partition per load.

    Failed loads are never written, so the newest partition is always the last good
    response. Returns one summary row per load (pages, failed pages, items, status).
    """
    good = pages.join(F.broadcast(landing.good_loads(pages)), "loaded_at", "left_semi")
    stamped = good.withColumn("load_stamp", F.date_format("loaded_at", "yyyyMMdd'T'HHmmss"))
    overwrite_partitions(stamped, path, ["load_stamp"])
    return landing.load_summary(pages)


def land_station_loads(spark: SparkSession, base: str) -> DataFrame:
    """Land every good station-list load and report every load, failed ones included."""
    prepare(spark)
    root = new_warehouse(spark, "landing")
    return land_loads(read_feed(spark, base, "station_pages"), f"{root}/raw_stations")


def land_measure_loads(spark: SparkSession, base: str) -> DataFrame:
    """Land every good measure-list load and report every load, failed ones included."""
    prepare(spark)
    root = new_warehouse(spark, "landing")
    return land_loads(read_feed(spark, base, "measure_pages"), f"{root}/raw_measures")


def land_polls(polls: DataFrame, path: str) -> DataFrame:
    """Write every good poll to ``path`` partitioned by fetch day; report every poll."""
    good = polls.where(F.col("items").isNotNull()).withColumns(
        {"_latest_reading_at": F.array_max("items.dateTime"), "fetch_date": utc_date("fetched_at")}
    )
    overwrite_partitions(good, path, ["fetch_date"])
    return landing.poll_summary(polls)


def land_reading_polls(spark: SparkSession, base: str) -> DataFrame:
    """Land every good poll and report each poll with its newest reading time."""
    prepare(spark)
    root = new_warehouse(spark, "landing")
    return land_polls(read_feed(spark, base, "reading_polls"), f"{root}/raw_readings")


def ingest_feeds(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Land the newest attempt of each feed and report what is in use.

    A failed station or measure attempt leaves the previous good response in use
    (``stale``); a failed newest poll raises :class:`FeedFailedError`, as readings are
    required. Each raw table is replaced by the response in use, and the seconds spent per
    feed are appended to ``feed_runs`` beside them.
    """
    prepare(spark)
    root = root or new_warehouse(spark, "ingest")
    rows, runs = [], []
    for feed, table in (("raw_stations", "station_pages"), ("raw_measures", "measure_pages")):
        t0 = time.time()
        pages = read_feed(spark, base, table)
        summary = landing.load_summary(pages)
        newest = summary.agg(F.max(F.struct("loaded_at", "status")).alias("n")).first()["n"]
        good = summary.where(F.col("status") == "ok").agg(F.max(F.struct("loaded_at", "items")).alias("g")).first()["g"]
        if good is not None:
            items = landing.load_items(pages, landing.latest_good_load(pages)).drop("loaded_at")
            replace_table(items, f"{root}/{feed}")
        status = None if newest is None else ("ok" if newest["status"] == "ok" else "stale")
        rows.append((
            feed,
            None if newest is None else newest["loaded_at"],
            status,
            None if good is None else good["loaded_at"],
            0 if good is None else int(good["items"]),
        ))
        runs.append((feed, time.time() - t0))
    t0 = time.time()
    polls = read_feed(spark, base, "reading_polls")
    newest = polls.agg(F.max(F.struct("fetched_at", F.col("items").isNull().alias("failed"), "poll_id")).alias("n")).first()["n"]
    if newest is None or newest["failed"]:
        raise FeedFailedError("the newest readings poll failed; readings are required")
    latest = polls.where(F.col("poll_id") == F.lit(newest["poll_id"]))
    landed = replace_table(latest.select("poll_id", "fetched_at", F.inline("items")), f"{root}/raw_readings")
    rows.append(("raw_readings", newest["fetched_at"], "ok", newest["fetched_at"], landed.count()))
    runs.append(("raw_readings", time.time() - t0))
    spark.createDataFrame(runs, "feed string, seconds double").withColumn(
        "run_at", F.current_timestamp()
    ).write.mode("append").parquet(f"{root}/feed_runs")
    return spark.createDataFrame(
        rows, "feed string, attempted_at timestamp, status string, current_at timestamp, rows bigint"
    )


# The raw archive ----------------------------------------------------------------------


def csv_archive_scan(spark: SparkSession, base: str, start=ARCHIVE_FIRST_DAY, end=ARCHIVE_LAST_DAY) -> DataFrame:
    """The lines of the archive files of an inclusive date range, fixed three-column schema."""
    prepare(spark)
    return archive.scan_lines(read_feed(spark, base, "archive_lines"), start, end)


def _with_day(scanned: DataFrame) -> DataFrame:
    return scanned.withColumn("reading_date", utc_date("dateTime"))


def fill_raw_archive(lines: DataFrame, path: str) -> DataFrame:
    """Create the raw archive table from every line of every file, by UTC reading date."""
    scanned = lines.select(
        F.to_timestamp("dateTime", "yyyy-MM-dd'T'HH:mm:ssX").alias("dateTime"),
        "measure",
        archive.empty_as_null("value").alias("value"),
    )
    return replace_table(_with_day(scanned), path, ["reading_date"], ["measure", "dateTime"])


def reload_range(lines: DataFrame, path: str, start, end) -> DataFrame:
    """Clear the stored rows of an inclusive date range, then insert the range's files.

    The range and its files are checked before anything is written. Only the days whose
    content changes are rewritten: the range's days and the days of the inserted lines
    (a line misfiled under the next day's file lands in the day before the range). The new
    content of those days is written to a staging folder first, then swapped in by dynamic
    partition overwrite, so the table is never read and overwritten by one job.
    """
    spark = lines.sparkSession
    days = archive.range_days(start, end)
    inserted = _with_day(archive.scan_lines(lines, start, end))
    stored = read_table(spark, path, inserted.schema)
    if stored is None:
        return replace_table(inserted, path, ["reading_date"]).select("dateTime", "measure", "value")
    in_range = F.col("reading_date").between(F.lit(days[0]), F.lit(days[-1]))
    touched = inserted.select("reading_date").distinct()
    kept = stored.where(~in_range).join(F.broadcast(touched), "reading_date", "left_semi")
    staged = replace_table(kept.unionByName(inserted), f"{path}.reload", ["reading_date"])
    # Days of the range that get no line are emptied; an overwrite leaves them as they are.
    emptied = stored.where(in_range).select("reading_date").distinct().join(F.broadcast(touched), "reading_date", "left_anti")
    cleared = [str(r[0]) for r in emptied.select(F.col("reading_date").cast("string")).collect()]
    overwrite_partitions(staged, path, ["reading_date"])
    for day in cleared:
        clear_partition(inserted.drop("reading_date"), f"{path}/reading_date={day}")
    return read_table(spark, path, inserted.schema).select("dateTime", "measure", "value")


def backfill_range(spark: SparkSession, base: str, start=RELOAD_FIRST_DAY, end=RELOAD_LAST_DAY) -> DataFrame:
    """Fill the raw archive from every file, then reload one date range of it."""
    prepare(spark)
    archive.range_days(start, end)
    lines = read_feed(spark, base, "archive_lines")
    path = f"{new_warehouse(spark, 'archive')}/raw_archive"
    fill_raw_archive(lines, path)
    return reload_range(lines, path, start, end)


def stage_raw_archive(raw: DataFrame, prefix: str = MEASURE_PREFIX) -> DataFrame:
    """Readings from the raw archive table: bare measure key, first number, blanks as NULL."""
    return raw.select("dateTime", strip_first("measure", prefix).alias("measure"), archive_value("value").alias("value"))


# Data tests ---------------------------------------------------------------------------


def _test_row(table: str, column: str, test: str, failures, status) -> DataFrame:
    return failures.select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(test).alias("test"),
        F.col("failures").cast("long").alias("failures"), status.alias("status"),
    )


def upstream_tests(wh: Warehouse) -> DataFrame:
    """The nine data tests of the dimensions and the fact, one row per test.

    Each table is scanned once for its NULL counts; uniqueness is a grouped count;
    relationships are anti joins on the key.
    """
    wh.built()
    stations, measures, fact = wh.stations, wh.measures, wh.fact
    parts = []

    def err():
        return F.when(F.col("failures") == 0, "pass").otherwise("error")

    def nulls(df, table, cols):
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        for c in cols:
            parts.append(_test_row(table, c, "not_null", counts.select(F.col(c).alias("failures")), err()))

    nulls(stations, "dim_stations", ["notation"])
    nulls(measures, "dim_measures", ["notation", "station"])
    nulls(fact, "fct_readings", ["dateTime", "measure"])
    for df, table in ((stations, "dim_stations"), (measures, "dim_measures")):
        dup = quality.unique(df, "notation").agg(F.count(F.lit(1)).alias("failures"))
        parts.append(_test_row(table, "notation", "unique", dup, err()))
    orphan_facts = quality.orphans(fact, "measure", measures, "notation").agg(F.count(F.lit(1)).alias("failures"))
    parts.append(_test_row("fct_readings", "measure", "relationships", orphan_facts, err()))
    rate = quality.orphan_rate(measures, "station", stations, "notation", ORPHAN_ERROR_PCT)
    parts.append(_test_row("dim_measures", "station", "relationships", rate.select(F.col("orphans").alias("failures"), "status"), F.col("status")))
    return reduce(DataFrame.unionByName, parts)


def health_test(health: DataFrame) -> DataFrame:
    """The data test of station health: too many dead stations are a warning."""
    breach = quality.max_pct_failing(health, "freshness_status", marts.DEAD, DEAD_THRESHOLD_PCT).agg(
        F.count(F.lit(1)).alias("failures")
    )
    warn = F.when(F.col("failures") == 0, "pass").otherwise("warn")
    return _test_row("station_freshness", "freshness_status", "max_pct_failing", breach, warn)


def dq_report(wh: Warehouse) -> DataFrame:
    """The ten declared data tests over a built warehouse, counted whether or not a write was stopped."""
    return upstream_tests(wh).unionByName(health_test(wh.health()))


def dq_report_job(spark: SparkSession, base: str, now=DEFAULT_NOW) -> DataFrame:
    """Build the warehouse from the landed feeds and run the ten data tests at ``now``."""
    return build_and_test(Warehouse(spark, base, now=now))


def build_and_test(wh: Warehouse) -> DataFrame:
    """Test each table after it is built; an error stops the writing of station health, which is built from them all."""
    upstream = replace_table(upstream_tests(wh), wh.path("upstream_tests"))
    health = wh.health()
    if upstream.where(F.col("status") == "error").isEmpty():
        health = replace_table(health, wh.path("station_freshness"))
    return upstream.unionByName(health_test(health))


# Full rebuilds and the scheduled refresh ----------------------------------------------


def write_wide(fact: DataFrame, measures: DataFrame, stations: DataFrame, path: str) -> None:
    """Write the wide table of a stored fact, day by day; a busy day is written by several tasks.

    Readings without a time have no day by which attributes could reach them, so they are written on their own.
    """
    conf, all_keys = fact.sparkSession.conf, "spark.sql.requireAllClusterKeysForCoPartition"
    busiest = fact.groupBy("reading_date").count().agg(F.max("count")).first()[0] or 0
    dated = fact.where(F.col("reading_date").isNotNull())
    usual = conf.get(all_keys)
    conf.set(all_keys, "false")  # else the join deals each day out by measure, and every task writes a file for every day
    try:
        replace_table(marts.denormalize(dated, measures, stations, 1 + busiest // PART_ROWS), path, ["reading_date"])
    finally:
        conf.set(all_keys, usual)
    undated = marts.denormalize(fact.where(F.col("reading_date").isNull()), measures, stations)
    overwrite_partitions(facts.with_reading_date(undated), path, ["reading_date"])


def full_refresh(wh: Warehouse, archive_readings: DataFrame | None = None) -> DataFrame:
    """Rebuild the fact from every landed poll and the archive, then every mart from it.

    The snapshots are read, never rewritten. The fact, the wide table, the daily rollup
    and station health are replaced whole, so running it twice leaves the same tables.
    """
    arch = wh.archive_readings() if archive_readings is None else archive_readings
    wh.station_history, wh.measure_history
    fact = write_fact(facts.build_facts(wh.live_readings(), arch, by_day=True), wh.path("fct_readings"))
    wh.__dict__["fact"] = fact
    write_wide(stored_rows(wh.spark, wh.path("fct_readings")), wh.measures, wh.stations, wh.path("obt_readings"))
    wh.__dict__.pop("daily", None)
    wh.daily
    replace_table(wh.health(), wh.path("station_freshness"))
    return fact


def full_refresh_rebuild(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild the fact and its descendants from all polls and the archive; keep histories."""
    return full_refresh(Warehouse(spark, base))


def historical_backfill(spark: SparkSession, base: str, start=ARCHIVE_FIRST_DAY, end=ARCHIVE_LAST_DAY) -> DataFrame:
    """Load the archive files of a range into an empty raw archive, then rebuild in full."""
    prepare(spark)
    archive.range_days(start, end)
    wh = Warehouse(spark, base)
    raw = reload_range(wh.feed("archive_lines"), wh.path("raw_archive"), start, end)
    return full_refresh(wh, stage_raw_archive(raw))


def publish_marts(wh: Warehouse, polls: DataFrame, live: DataFrame, archived: DataFrame) -> None:
    """Write the marts as the refreshes leave them: each refresh whose tests pass writes them anew.

    The wide table and station health are those of the last such refresh, the rollup's days each
    those of the last one that recomputed them. Without such a refresh there are no marts.
    """
    tried = replay.refreshes(polls, live, archived, wh.measure_history, wh.station_history, ORPHAN_ERROR_PCT)
    tried = replace_table(tried, wh.path("refreshes"))
    last = one_instant(tried, F.max("refreshed_at"))
    if last is None:
        return
    stations = dimensions.station_dimension(history.reopened(wh.station_history, last))
    measures = dimensions.measure_dimension(history.reopened(wh.measure_history, last))
    fact = facts.build_facts(live.where(F.col("fetched_at") <= last), archived)
    wide = facts.with_reading_date(marts.denormalize(fact, measures, stations))
    replace_table(wide, wh.path("obt_readings"), ["reading_date"], ["measure", "dateTime"])
    replace_table(marts.freshness(stations, measures, fact, last), wh.path("station_freshness"))
    rollup, cutoffs = replay.replayed_rollup(tried, live, archived), replay.day_cutoffs(tried, live, archived)
    rollup = replay.attributes_then(rollup, cutoffs, wh.measure_history, wh.station_history)
    replace_table(rollup, wh.path("agg_daily_readings"), ["reading_date"], ["measure"])


def refresh_warehouse(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Replay the scheduled refresh over the landed feeds; return the data tests of the last good one.

    The feeds are landed first; a failed load leaves the response before it in use, and loads
    after the newest good poll wait for a later refresh. Then the first good poll builds the fact,
    and the polls after it are upserted together: a later fetch always wins a key, so this gives
    the fact that one refresh per poll gives. A test that ends in an error stops the tables built
    from the dimensions and the fact, so those are written as the refreshes without an error leave
    them (see :func:`publish_marts`). Rows and seconds per feed go to ``feed_runs``.
    Without a good poll no refresh succeeds: nothing is written and there are no rows.
    """
    prepare(spark)
    polls = read_feed(spark, base, "reading_polls")
    good = polls.where(F.col("items").isNotNull())
    first_fetch, last_fetch = one_instant(good, F.min("fetched_at")), one_instant(good, F.max("fetched_at"))
    if last_fetch is None:
        return spark.createDataFrame([], "table_name string, column_name string, test string, failures bigint, status string")
    wh = Warehouse(spark, base, root, now=last_fetch, until=last_fetch)

    def raw_archive() -> DataFrame:
        return fill_raw_archive(wh.feed("archive_lines"), wh.path("raw_archive")).select(F.lit(1).alias("items"))

    landings = {
        "raw_stations": lambda: land_loads(wh.feed("station_pages"), wh.path("raw_stations")).where("status = 'ok'"),
        "raw_measures": lambda: land_loads(wh.feed("measure_pages"), wh.path("raw_measures")).where("status = 'ok'"),
        "raw_readings": lambda: land_polls(polls, wh.path("raw_readings")),
        "raw_archive": raw_archive,
    }
    runs = []
    for feed, land in landings.items():
        began = time.time()
        rows = land().agg(F.coalesce(F.sum("items"), F.lit(0))).first()[0]
        runs.append((feed, int(rows), time.time() - began))
    spark.createDataFrame(runs, "feed string, rows bigint, seconds double").write.mode("append").parquet(wh.path("feed_runs"))

    archived = stage_raw_archive(read_table(spark, wh.path("raw_archive"), RAW_ARCHIVE))
    live, path = wh.live_readings(), wh.path("fct_readings")
    stored = write_fact(facts.build_facts(live.where(F.col("fetched_at") == first_fetch), archived), path)
    wh.__dict__["fact"] = load_increment(path, stored, live.where(F.col("fetched_at") > first_fetch), archived)
    publish_marts(wh, good.select("fetched_at"), live, archived)
    return replace_table(dq_report(wh), wh.path("dq_report"))
