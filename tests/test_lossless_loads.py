"""Loads keep every row at their edges: empty tables, NULL keys, days without lines, clock changes."""

from __future__ import annotations

import datetime as dt
import os
import re
import time

import pytest
from pyspark.sql import functions as F

from gaugeworks.functions.expressions import parse_number
from gaugeworks.operators import facts, marts
from gaugeworks.plans import builds, loads, warehouse

READINGS = "dateTime timestamp, measure string, value double, is_live boolean, fetched_at timestamp"


def _live(spark, rows):
    data = spark.createDataFrame(rows, "at string, measure string, value double, fetched string")
    return data.select(
        F.col("at").cast("timestamp").alias("dateTime"),
        "measure",
        "value",
        F.col("fetched").cast("timestamp").alias("fetched_at"),
    )


def test_empty_fact_takes_a_batch_and_a_repeat_changes_nothing(spark, scratch_dir):
    batch = _live(
        spark,
        [
            ("2025-03-01 00:00:00", "a", 1.0, "2025-03-01 00:01:00"),
            ("2025-03-01 00:15:00", None, 2.0, "2025-03-01 00:16:00"),
            (None, "b", 3.0, "2025-03-01 00:16:00"),
        ],
    )
    archive = batch.select("dateTime", "measure", "value").limit(0)
    path = f"{scratch_dir}/fact"
    stored = warehouse.write_fact(archive, path)
    first = builds.load_increment(path, stored, batch, archive).collect()
    again = builds.load_increment(path, builds.stored_rows(spark, path), batch, archive).collect()
    assert len(first) == 3
    assert sorted(map(str, first)) == sorted(map(str, again))


def test_reload_empties_a_day_whose_file_has_no_line_for_it(spark, scratch_dir):
    columns = "file_name string, dateTime string, measure string, value string"
    line = ("readings-2025-03-02.csv", "2025-03-02T00:00:00Z", "a", "1.0")
    path = f"{scratch_dir}/archive"
    loads.fill_raw_archive(spark.createDataFrame([line], columns), path)
    moved = spark.createDataFrame([(line[0], "2025-03-01T23:00:00Z", "a", "2.0")], columns)
    rows = loads.reload_range(moved, path, "2025-03-02", "2025-03-02").collect()
    assert [(str(r["dateTime"]), r["value"]) for r in rows] == [("2025-03-01 23:00:00", "2.0")]


def test_load_in_the_repeated_hour_of_a_clock_change_is_kept(spark, monkeypatch):
    monkeypatch.setenv("TZ", "Europe/London")
    time.tzset()
    try:
        pages = spark.sql("select 1L page_id, timestamp'2025-10-26 00:30:00' loaded_at, array(struct('a' notation)) items")
        times = warehouse.load_times(pages)
        assert pages.where(F.col("loaded_at") == times[0]).count() == 1
    finally:
        monkeypatch.undo()
        os.environ.setdefault("TZ", "UTC")
        time.tzset()


def test_only_decimal_numbers_are_read(spark):
    good = spark.createDataFrame([(" 1.5 ",), ("1e-5",), ("-3",), (".5",), ("",), (None,)], "t string")
    assert [r[0] for r in good.select(parse_number("t")).collect()] == [1.5, 1e-5, -3.0, 0.5, None, None]
    for text in ("2.5d", "1f", "0x10p0", "word"):
        with pytest.raises(Exception, match="not a number"):
            spark.createDataFrame([(text,)], "t string").select(parse_number("t")).collect()


def test_refresh_lands_every_feed(spark, small_dir, scratch_dir):
    assert loads.refresh_warehouse(spark, small_dir, scratch_dir).count() == 10
    runs = {r["feed"]: r["rows"] for r in spark.read.parquet(f"{scratch_dir}/feed_runs").collect()}
    assert runs["raw_archive"] == spark.read.parquet(f"{small_dir}/archive_lines.parquet").count()
    assert set(runs) == {"raw_stations", "raw_measures", "raw_readings", "raw_archive"} and all(runs.values())


@pytest.mark.parametrize("part_rows", [1, 500_000])
def test_the_wide_table_keeps_every_reading_and_is_not_shuffled_when_wide(spark, small_dir, scratch_dir, monkeypatch, part_rows):
    """Made-up readings of known, unknown and missing measures, one pair without a time."""
    monkeypatch.setattr(loads, "PART_ROWS", part_rows)
    wh = warehouse.Warehouse(spark, small_dir)
    known = [r[0] for r in wh.measures.select("notation").limit(3).collect()]
    days = [dt.datetime(2026, 1, d, h) for d in (1, 2) for h in (0, 23)]
    rows = [(t, m, 1.5) for t in [*days, None] for m in [*known, "unknown", None]] + [(days[0], known[0], 1.5)]
    fact = spark.createDataFrame(rows, "dateTime timestamp, measure string, value double")
    path = f"{scratch_dir}/wide-{part_rows}"
    loads.write_wide(facts.with_reading_date(fact), wh.measures, wh.stations, path)
    want = facts.with_reading_date(marts.denormalize(fact, wh.measures, wh.stations))
    stored = spark.read.schema(want.schema).parquet(path)
    assert stored.count() == len(rows) and stored.exceptAll(want).isEmpty()
    assert stored.where("dateTime is null and m_label is not null").count() == len(known)

    monkeypatch.setattr(loads, "replace_table", lambda df, *_: plans.append(df._jdf.queryExecution().executedPlan().toString()))
    plans, usual = [], spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    loads.write_wide(facts.with_reading_date(fact), wh.measures, wh.stations, path)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    first = next(x for x in plans[0].splitlines() if "Exchange" in x)
    assert plans[0].index("Join") < plans[0].index("Exchange")
    assert re.search(r"hashpartitioning\(reading_date#\d+, part#\d+, \d+\)", first)  # a day's rows stay together


def test_the_wide_table_of_an_empty_fact(spark, small_dir, scratch_dir):
    wh = warehouse.Warehouse(spark, small_dir)
    none = spark.createDataFrame([], "dateTime timestamp, measure string, value double, reading_date date")
    loads.write_wide(none, wh.measures, wh.stations, f"{scratch_dir}/wide-empty")
    assert spark.read.schema(none.schema).parquet(f"{scratch_dir}/wide-empty").count() == 0
