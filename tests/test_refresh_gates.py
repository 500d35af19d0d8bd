"""Refreshes whose data tests fail now and then, against a plain loop over the polls."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gaugeworks.operators import dimensions, facts, history, marts, quality
from gaugeworks.operators.staging import measure_load_items, station_load_items
from gaugeworks.plans.loads import ORPHAN_ERROR_PCT, build_and_test, refresh_warehouse
from gaugeworks.plans.warehouse import Warehouse
from gaugeworks.schemas import MEASURE_FIELDS, STATION_ARRAY_FIELDS, STATION_FIELDS
from gaugeworks.sources.tables import exists

D = dt.datetime
STATION = "struct<" + ", ".join(f"`{f}`: {'double' if f == 'datumOffset' else 'string'}" for f in STATION_FIELDS) + ">"
MEASURE = "struct<" + ", ".join(f"`{f}`: {'long' if f == 'period' else 'string'}" for f in MEASURE_FIELDS) + ">"
READING = "struct<dateTime: timestamp, measure: string, value: string>"


def _item(fields, **given):
    return tuple(given.get(f) for f in fields)


def _feeds(spark, folder, measure_loads, polls, archive):
    """Write made-up feeds. Loads and polls are (time, items or None)."""
    stations = [(1, D(2026, 1, 1), [_item(STATION_FIELDS, notation="S", label="Mill")])]
    named = [
        (n, at, [_item(MEASURE_FIELDS, notation=m, station=s, label=label) for m, s, label in items])
        for n, (at, items) in enumerate(measure_loads)
    ]
    spark.createDataFrame(stations, f"page_id long, loaded_at timestamp, items array<{STATION}>").write.parquet(f"{folder}/station_pages.parquet")
    spark.createDataFrame(named, f"page_id long, loaded_at timestamp, items array<{MEASURE}>").write.parquet(f"{folder}/measure_pages.parquet")
    rows = [(n, at, items) for n, (at, items) in enumerate(polls)]
    spark.createDataFrame(rows, f"poll_id long, fetched_at timestamp, items array<{READING}>").write.parquet(f"{folder}/reading_polls.parquet")
    lines = [(f"readings-{t[:10]}.csv", t, m, v) for t, m, v in archive]
    spark.createDataFrame(lines, "file_name string, dateTime string, measure string, value string").write.parquet(f"{folder}/archive_lines.parquet")


def _rows(df):
    return sorted(map(str, df.collect()))


def _plain_loop(spark, folder):
    """One refresh after another: the marts that the last ones without an error leave."""
    wh = Warehouse(spark, folder)
    live, archive = wh.live_readings(), wh.archive_readings()
    stations = history.history_from_loads(station_load_items(wh.feed("station_pages")), "notation", STATION_FIELDS, tuple(STATION_ARRAY_FIELDS)).checkpoint()
    measures = history.history_from_loads(measure_load_items(wh.feed("measure_pages")), "notation", MEASURE_FIELDS).checkpoint()
    live, archive = live.checkpoint(), archive.checkpoint()
    fetched = [r[0] for r in wh.feed("reading_polls").where("items is not null").select("fetched_at").orderBy("fetched_at").collect()]
    marts_left, rollup = None, {}
    for at in fetched:
        s = dimensions.station_dimension(history.reopened(stations, at))
        m = dimensions.measure_dimension(history.reopened(measures, at))
        fact = facts.build_facts(live.where(F.col("fetched_at") <= F.lit(at)), archive)
        failures = fact.where("dateTime is null or measure is null").count() + m.where("station is null").count()
        failures += quality.orphans(fact, "measure", m, "notation").count()
        if failures or quality.orphan_rate(m, "station", s, "notation", ORPHAN_ERROR_PCT).first()["status"] == "error":
            continue
        mark = max((day for day, _ in rollup), default=dt.date.min)
        for row in marts.daily_rollup(fact, m, s).collect():
            if row["reading_date"] >= mark:
                rollup[row["reading_date"], row["measure"]] = str(row)
        marts_left = _rows(marts.denormalize(fact, m, s)), _rows(marts.freshness(s, m, fact, at))
    return marts_left, sorted(rollup.values())


ARCHIVE = [("2026-02-25T10:00:00Z", "a", "1.0"), ("2026-02-26T10:00:00Z", "a", "2.0")]
FIRST = (D(2026, 2, 1), [("a", "S", "old")])
BOTH = (D(2026, 2, 27, 12), [("a", "S", "new"), ("b", "S", None)])
LATE = (D(2026, 2, 25, 11), "a", "9.0")  # for a day that most refreshes no longer recompute
POLLS = [
    (D(2026, 2, 26, 12), [(D(2026, 2, 26, 12), "a", "3.0"), (D(2026, 2, 26, 12), "b", "1.0")]),
    (D(2026, 2, 27, 1), [(D(2026, 2, 27, 1), "a", "4.0"), LATE]),
    (D(2026, 2, 27, 2), None),
    (D(2026, 2, 27, 13), [(D(2026, 2, 26, 13), "a", "5.0"), (D(2026, 2, 27, 13), "b", "2.0")]),
    (D(2026, 2, 28, 1), [(D(2026, 2, 28, 1), "a", "6.0"), (D(2026, 2, 26, 14), "b", "7.0")]),
    (D(2026, 2, 28, 2), [(D(2026, 2, 27, 14), "a", "8.0"), (D(2026, 2, 28, 2), "b", None)]),
]
STRANGER = (D(2026, 2, 28, 3), [(D(2026, 2, 28, 3), "c", "1.0"), (D(2026, 2, 28, 3), "a", "1.0")])


@pytest.mark.parametrize(
    "loads, polls",
    [([FIRST, BOTH], POLLS), ([FIRST, BOTH], [*POLLS, STRANGER]), ([(D(2026, 2, 1), BOTH[1])], POLLS), ([FIRST], POLLS)],
    ids=["fails first, then recovers", "fails at the end", "never fails", "always fails"],
)
def test_refreshes_leave_what_a_plain_loop_leaves(spark, scratch_dir, loads, polls):
    _feeds(spark, f"{scratch_dir}/feeds", loads, polls, ARCHIVE)
    report = refresh_warehouse(spark, f"{scratch_dir}/feeds", f"{scratch_dir}/out")
    assert report.count() == 10
    left, rollup = _plain_loop(spark, f"{scratch_dir}/feeds")
    out = Warehouse(spark, f"{scratch_dir}/feeds", f"{scratch_dir}/out")
    if left is None:
        assert not exists(spark, out.path("obt_readings"))
        return
    wide = spark.read.parquet(out.path("obt_readings")).drop("reading_date")
    assert _rows(wide) == left[0]
    assert _rows(spark.read.parquet(out.path("station_freshness"))) == left[1]
    stored = spark.read.parquet(out.path("agg_daily_readings"))
    first = ["reading_date", "measure"]
    assert _rows(stored.select(*first, *[c for c in stored.columns if c not in first])) == rollup


def test_an_error_stops_station_health(spark, scratch_dir):
    for name, loads in (("good", [BOTH]), ("bad", [FIRST])):
        _feeds(spark, f"{scratch_dir}/{name}", loads, POLLS, ARCHIVE)
        wh = Warehouse(spark, f"{scratch_dir}/{name}", f"{scratch_dir}/{name}-out")
        report = {(r["table_name"], r["test"]): r["status"] for r in build_and_test(wh).where("failures > 0").collect()}
        assert (("fct_readings", "relationships") in report) == (name == "bad")
        assert exists(spark, wh.path("station_freshness")) == (name == "good")
