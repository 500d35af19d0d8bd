"""Series gaps and feed reconciliation against brute-force Python on built rows."""

from __future__ import annotations

import datetime as dt

from gaugeworks.operators import feeds, reports
from gaugeworks.schemas import MEASURE_FIELDS, STATION_DIMENSION

D = dt.datetime


def test_outages_match_consecutive_pairs(spark):
    # Made-up series: gaps inside a day, across midnight, across an empty day, and a
    # measure without a period that must be left out.
    times = {
        "A": [D(2026, 1, 1, 0, 0), D(2026, 1, 1, 0, 15), D(2026, 1, 1, 2, 0), D(2026, 1, 1, 23, 50),
              D(2026, 1, 2, 0, 5), D(2026, 1, 4, 0, 0, 30)],
        "B": [D(2026, 1, 1, 0, 0), D(2026, 1, 1, 0, 1)],
        "C": [D(2026, 1, 1, 0, 0), D(2026, 1, 3, 0, 0)],
    }
    periods = {"A": 900, "B": 60, "C": None}
    fact = spark.createDataFrame(
        [(t, m, None) for m, ts in times.items() for t in ts], "dateTime timestamp, measure string, value double"
    )
    measures = spark.createDataFrame([(m, p) for m, p in periods.items()], "notation string, period bigint")
    want = set()
    for m, ts in times.items():
        p = periods[m]
        if not p:
            continue
        ts = sorted(ts)
        for a, b in zip(ts, ts[1:]):
            secs = (b - a).total_seconds()
            if secs > 4 * p:
                want.add((m, a, b, int(secs), int(secs // p) - 1))
    got = {tuple(r) for r in reports.outages(fact, measures, 4).collect()}
    assert got == want


def test_reconcile_counts_keys_per_day(spark):
    # Made-up deliveries: equal, differing, NULL on both sides, and keys in one feed only.
    t1, t2, t3, t4 = D(2026, 2, 27, 1), D(2026, 2, 27, 2), D(2026, 2, 27, 3), D(2026, 2, 27, 4)
    live = [(t1, "A", 1.0), (t1, "A", 1.5), (t2, "A", 2.0), (t3, "A", None), (t4, "A", 4.0), (D(2026, 2, 28, 1), "A", 9.0)]
    archive = [(t1, "A", 1.5), (t2, "A", 2.5), (t3, "A", None), (D(2026, 2, 27, 5), "A", 5.0), (D(2026, 2, 26, 1), "A", 3.0)]
    schema = "dateTime timestamp, measure string, value double"
    got = [tuple(r) for r in feeds.reconcile(spark.createDataFrame(live, schema), spark.createDataFrame(archive, schema)).collect()]
    assert got == [(dt.date(2026, 2, 27), "A", 1, 1, 2, 1)]


def test_catchment_activity_keeps_readings_of_unknown_measures(spark):
    t = D(2026, 2, 27, 1)
    fact = spark.createDataFrame([(t, "a", 1.0), (D(2026, 2, 27, 2), "a", None), (t, "b", 2.0), (t, "x", 3.0)], "dateTime timestamp, measure string, value double")
    station = {f.name: None for f in STATION_DIMENSION.fields} | {"notation": "S", "catchmentName": "Upper"}
    measures = spark.createDataFrame(
        [tuple({"notation": m, "station": "S", "parameter": "level"}.get(c) for c in MEASURE_FIELDS) for m in "ab"],
        ", ".join(f"`{c}` {'long' if c == 'period' else 'string'}" for c in MEASURE_FIELDS),
    )
    stations = spark.createDataFrame([tuple(station.values())], STATION_DIMENSION)
    rows = {tuple(r) for r in reports.catchment_activity(fact, measures, stations).collect()}
    assert rows == {(t.date(), "Upper", "level", 3, 1, 2), (t.date(), None, None, 1, 0, 1)}
