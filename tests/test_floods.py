"""Flood events, the delay after rain and forecasts against plain loops over made-up series."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest

from gaugeworks.operators.floods import flood_events, forecast_levels, hourly_sums, rain_response

D, HOUR = dt.datetime, dt.timedelta(hours=1)
ROWS = "measure string, dateTime timestamp, value double"


def _events(episodes, max_km, wait):
    """Join linked episodes by comparing all of them."""
    groups = []
    for e in (e for e in episodes if e[2] is not None and e[3] is not None):
        near = lambda o: math.hypot(e[2] - o[2], e[3] - o[3]) <= 1000 * max_km and max(e[4], o[4]) - min(e[5], o[5]) <= wait
        met = [g for g in groups if any(map(near, g))]
        groups = [g for g in groups if g not in met] + [[e, *(o for g in met for o in g)]]
    for g in groups:
        start, first = min((e[4], e[0]) for e in g)
        yield first, start, max(e[5] for e in g), len(g), len({e[0] for e in g}), len({e[1] for e in g})


@pytest.mark.parametrize("spread", [30_000, 150_000])
def test_events_equal_a_full_comparison(spark, spread):
    draw = random.Random(spread)
    stations = [(f"s{n}", draw.randrange(-spread, spread), draw.randrange(-spread, spread)) for n in range(12)]
    stations += [("beside", *stations[0][1:]), ("nowhere", None, 5)]
    episodes = []
    for station, x, y in stations:
        for measure in (f"{station}-a", f"{station}-b"):
            at = D(2026, 1, 1)
            for _ in range(12):
                at += dt.timedelta(minutes=draw.choice([15, 180, 181, 2000, 9000]))
                end = at + dt.timedelta(minutes=draw.choice([0, 45, 300, 4000]))
                episodes.append((measure, station, x, y, at, end))
                at = end
    table = spark.createDataFrame(episodes, "measure string, station string, x int, y int, start_at timestamp, end_at timestamp")
    got = [tuple(r) for r in flood_events(table).collect()]
    assert sorted(got) == sorted(_events(episodes, 40, 3 * HOUR)) and len(got) > 1
    assert flood_events(table.limit(0)).count() == 0


def test_rain_response_equals_a_plain_loop(spark):
    draw, rows = random.Random(8), []
    start, rain = D(2026, 1, 1, 20), {}
    for gauge, share in (("g near", 0.2), ("g good", 0.97), ("g twin", 0.97), ("g far", 1.0)):
        rain[gauge] = {start + n * HOUR: draw.choice([0, 0, 0, 1.5, 4.0]) for n in range(200) if draw.random() < share}
        rows += [(gauge, at + dt.timedelta(minutes=m), v / 2) for at, v in rain[gauge].items() for m in (0, 45)]
    levels = {"l follows": {}, "l flat": {}, "l alone": {}}
    level = 1.0
    for n in range(230):
        at = start + n * HOUR
        level += 0.1 * rain["g good"].get(at - 5 * HOUR, 0) - 0.05
        for name, value in (("l follows", level), ("l flat", 2.0), ("l alone", level)):
            if draw.random() < 0.97:
                levels[name][at] = value
    rows += [(name, at, v) for name, series in levels.items() for at, v in series.items()]
    places = "measure string, x int, y int"
    asked = spark.createDataFrame([("l follows", 0, 0), ("l flat", 0, 0), ("l alone", None, None), ("l silent", 0, 0)], places)
    gauges = {"g near": (0, 10), "g good": (3000, 4000), "g twin": (4000, 3000), "g far": (100_001, 0)}
    hours = hourly_sums(spark.createDataFrame(rows, ROWS)).checkpoint()
    got = {r[0]: tuple(r)[1:] for r in rain_response(hours, asked, spark.createDataFrame([(g, *at) for g, at in gauges.items()], places)).collect()}

    rise = {at: round(v - levels["l follows"][at - HOUR], 9) for at, v in levels["l follows"].items() if at - HOUR in levels["l follows"]}
    best = []
    for lag in range(25):
        pairs = [(v, rise[at + lag * HOUR]) for at, v in rain["g good"].items() if at + lag * HOUR in rise]
        best.append((round(statistics.correlation(*zip(*pairs)), 6), -lag))
    strength, lag = max(best)
    assert got["l follows"] == ("g good", 5000.0, -lag, pytest.approx(strength, abs=2e-6)) and lag == -5
    assert got["l flat"] == ("g good", 5000.0, None, None)
    assert got["l alone"] == got["l silent"] == (None, None, None, None)


def test_a_gauge_needs_enough_hours_at_every_lag(spark):
    start = D(2026, 1, 1, 7)
    rows = [(m, start + n * HOUR, float(n * n % 7)) for m in "gl" for n in range(60)]
    hours = hourly_sums(spark.createDataFrame(rows, ROWS)).checkpoint()
    place = lambda m: spark.createDataFrame([(m, 0, 0)], "measure string, x int, y int")
    # 60 hours of rain and 59 rises: at a lag of 24 hours, 36 pairs are left.
    found = lambda least: rain_response(hours, place("l"), place("g"), min_hours=least).first()["gauge"]
    assert (found(36), found(37)) == ("g", None)


def test_forecast_follows_the_daily_rhythm(spark):
    draw, start, rows = random.Random(3), D(2026, 2, 28), []
    tide = lambda at: math.sin((at.hour + at.minute / 60) / 24 * 2 * math.pi)
    shapes = {"wave": lambda at: 40 + 1.5 * tide(at), "pump": lambda at: 3.0 + (8 <= at.hour < 17), "rising": lambda at: tide(at) + (at - start) / (40 * HOUR)}
    for name, shape in shapes.items():
        at = start - dt.timedelta(days=9)
        while at < start + 26 * HOUR:
            if draw.random() < 0.5 or at >= start:
                rows.append((name, at, shape(at) + draw.gauss(0, 0.02)))
            at += dt.timedelta(minutes=15)
    rows += [("once", start - HOUR, 7.0), ("stopped", start - 24 * HOUR - dt.timedelta(seconds=1), 1.0), ("new", start, 1.0)]
    got = forecast_levels(spark.createDataFrame(rows, ROWS), start).collect()
    assert len(got) == 4 * 24 and {r["forecast_at"] for r in got} == {start + n * HOUR for n in range(24)}
    measured = {(m, at): v for m, at, v in rows}
    assert all(r["actual"] == measured.get((r["measure"], r["forecast_at"])) for r in got)
    assert all(r["forecast"] == pytest.approx(7.0) for r in got if r["measure"] == "once")
    for name in shapes:
        last = max((at, v) for m, at, v in rows if m == name and at < start)[1]
        mine = [r for r in got if r["measure"] == name]
        assert sum(abs(r["forecast"] - r["actual"]) for r in mine) < 0.5 * sum(abs(last - r["actual"]) for r in mine)

    # What happens from the start on has no influence.
    changed = [(m, at, v if at < start else -99.0) for m, at, v in rows]
    again = {(r["measure"], r["forecast_at"]): r["forecast"] for r in forecast_levels(spark.createDataFrame(changed, ROWS), start).collect()}
    assert all(again[r["measure"], r["forecast_at"]] == pytest.approx(r["forecast"]) for r in got)
