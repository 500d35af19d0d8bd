"""Percentiles, rain within 24 hours, episodes and nearest places against plain loops over made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest

from gaugeworks.operators.nearby import nearest
from gaugeworks.operators.series import high_episodes, median, numbers_of, percentile, rain_peaks

D = dt.datetime
ROWS = "measure string, dateTime timestamp, value double"


@pytest.fixture(scope="module")
def readings():
    """Two measures at odd times over a week, one of them with a long quiet spell, and one that never changes."""
    draw, out = random.Random(3), []
    for measure in "ab":
        at = D(2026, 1, 1, 22)
        while at < D(2026, 1, 8):
            quiet = measure == "b" and D(2026, 1, 3) < at < D(2026, 1, 6)
            if not quiet:
                out.append((measure, at, draw.choice([0.0, 0.2, 0.2, 1.4, 3.125, 7.5])))
            at += dt.timedelta(minutes=draw.choice([15, 60, 180, 720]))
    return out + [("flat", D(2026, 1, 1), 2.0), ("flat", D(2026, 1, 2), 2.0)]


def _series(rows):
    out = {}
    for measure, at, value in sorted(rows):
        out.setdefault(measure, []).append((at, value))
    return out


def test_percentiles_and_medians_are_exact(spark):
    draw = random.Random(1)
    values = {str(n): [round(draw.expovariate(1), 2) for _ in range(n)] for n in (1, 2, 3, 4, 20, 100, 999, 30_000)}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v double")
    got = {r["k"]: r["m"] for r in median(rows, "k", "v", "m").collect()}
    assert got == {k: statistics.median(vs) for k, vs in values.items()}
    for pct in (95, 12.5, 100):
        got = {r["k"]: r["p"] for r in percentile(rows, "k", "v", pct, "p").collect()}
        assert got == {k: sorted(vs)[max(math.ceil(len(vs) * pct / 100), 1) - 1] for k, vs in values.items()}


def test_rain_within_24_hours(spark, readings):
    edge = [("edge", D(2026, 1, 2, 6), 5.0), ("edge", D(2026, 1, 3, 6), 1.0), ("edge", D(2026, 1, 4, 5, 59), 1.0)]
    want = {}
    for measure, rows in _series(readings + edge).items():
        sums = []
        for at, _ in rows:
            window = [v for t, v in rows if at - dt.timedelta(hours=24) < t <= at]
            sums.append((-round(sum(window), 3), at, len(window)))
        total, at, count = min(sums)
        want[measure] = (-total, at, count)
    got = {r[0]: tuple(r)[1:] for r in rain_peaks(spark.createDataFrame(readings + edge, ROWS)).collect()}
    assert got == want


@pytest.mark.parametrize("pct", [50, 95])
def test_episodes_are_unbroken_runs(spark, readings, pct):
    want = set()
    for measure, rows in _series(readings).items():
        values = sorted(v for _, v in rows)
        limit = values[math.ceil(len(values) * pct / 100) - 1]
        run = []
        for at, value in [*rows, (None, -math.inf)]:
            if value > limit:
                run.append((at, value))
            elif run:
                peak = max(v for _, v in run)
                want.add((measure, run[0][0], run[-1][0], len(run), limit, peak, min(t for t, v in run if v == peak)))
                run = []
    got = {tuple(r) for r in high_episodes(spark.createDataFrame(readings, ROWS), pct).collect()}
    assert got == want and (pct == 95 or any(r[1].date() < r[2].date() for r in want))


def test_episodes_of_odd_rows(spark):
    """A run from the first reading on, one over days without a lower reading, repeated rows, and rows without a measure or time."""
    at = lambda day, hour=0: D(2026, 1, day, hour)
    high = [("a", at(1), 9.0), ("a", at(1, 1), 8.0), ("a", at(2, 5), 8.0), ("a", at(4), 9.0), ("a", at(4), 9.0), ("a", at(6), 7.0)]
    low = [("a", at(1, 2), 1.0), ("a", at(6, 1), 1.0), ("a", at(6, 1), 1.0), ("a", at(7), 1.0), ("a", at(7, 1), 1.0), ("a", at(8), 1.0)]
    rows = spark.createDataFrame(high + low + [(None, at(1), 5.0), (None, at(2), 6.0), ("b", None, 5.0)], ROWS)
    assert {tuple(r) for r in high_episodes(rows, 50).collect()} == {
        ("a", at(1), at(1, 1), 2, 1.0, 9.0, at(1)), ("a", at(2, 5), at(6), 4, 1.0, 9.0, at(4))
    }
    assert high_episodes(rows.limit(0)).collect() == []


def test_readings_are_brought_together_by_day_once_for_episodes(spark, readings, tmp_path):
    spark.createDataFrame(readings, ROWS).write.parquet(f"{tmp_path}/readings")
    got = high_episodes(spark.read.parquet(f"{tmp_path}/readings").where("dateTime is not null"), 50)
    assert got.collect()
    final = got._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert sum("REPARTITION_BY_COL" in x and "ReusedExchange" not in x for x in final.splitlines()) == 1


def test_only_timed_numbers_of_the_measures_count(spark):
    t = D(2026, 1, 1)
    fact = spark.createDataFrame([("a", t, 1.0), ("a", None, 2.0), ("a", t, None), ("a", t, math.nan), ("x", t, 3.0), (None, t, 4.0)], ROWS)
    measures = spark.createDataFrame([("a",), ("a",), (None,)], "notation string")
    assert [tuple(r) for r in numbers_of(fact, measures).collect()] == [("a", t, 1.0)]


@pytest.mark.parametrize("spread", [30, 3000])
def test_nearest_place_equals_a_full_search(spark, spread):
    draw = random.Random(spread)
    spot = lambda: (draw.randrange(-spread, spread), draw.randrange(-spread, spread))
    places = [(f"p{n}", draw.choice("uv"), *spot()) for n in range(60)] + [("q", "w", None, 3), ("far", "y", 10**6, 0)]
    asked = [(f"i{n}", draw.choice("uv"), *spot()) for n in range(40)]
    asked += [("none", "u", None, None), ("no place", "w", 1, 1), ("no kind", "z", 1, 1), ("far off", "y", 0, 0)]
    want = {}
    for i, kind, x, y in asked:
        found = [(math.hypot(x - px, y - py), p) for p, k, px, py in places if k == kind and px is not None and x is not None]
        want[i] = min(found) if found else (None, None)
    got = nearest(
        spark.createDataFrame(asked, "id string, kind string, x int, y int"),
        spark.createDataFrame(places, "place string, kind string, x int, y int"),
        first_cell=20.0,
    ).collect()
    assert len(got) == len(asked)
    for row in got:
        distance, place = want[row["id"]]
        assert row["place"] == place and (distance is None or math.isclose(row["distance"], distance))
    assert nearest(spark.createDataFrame([], "id string, kind string, x int, y int"), spark.createDataFrame([], "place string, kind string, x int, y int")).count() == 0
