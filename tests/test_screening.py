"""The hourly axis and the search for sensor faults against plain loops over made-up readings."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from gaugeworks.operators.screening import faults, finite, hourly, steps

D, HOUR = dt.datetime, dt.timedelta(hours=1)
ROWS = "measure string, dateTime timestamp, value double"


@pytest.fixture(scope="module")
def series():
    """Readings at odd times over nine days, with gaps, single spikes and values stuck for more than a day."""
    draw, out = random.Random(4), {}
    for measure in "abc":
        at, value, rows = D(2026, 1, 1, 21, 30), 5.0, []
        while at < D(2026, 1, 10):
            stuck = measure != "a" and D(2026, 1, 4, 7) < at < D(2026, 1, 6, 2)
            value = value if stuck else round(value + draw.choice([0, 0, 0.01, -0.01, 0.02, -0.02]), 3)
            rows.append((at, round(value + (draw.choice([3, -3]) if not stuck and draw.random() < 0.04 else 0), 3)))
            at += dt.timedelta(minutes=draw.choice([15, 30, 60, 60, 390 if measure == "b" else 45]))
        out[measure] = rows
    out["edge"] = [(D(2026, 1, 1, 9, 45), 1.0), (D(2026, 1, 1, 10, 15), 2.0), (D(2026, 1, 1, 16, 15), 3.0), (D(2026, 1, 1, 22, 16), 4.0)]
    out["no full hour"] = [(D(2026, 1, 1, 9, 5), 1.0), (D(2026, 1, 1, 9, 50), 2.0)]
    out["still"] = [(D(2026, 1, 1), 2.0), (D(2026, 1, 2), 2.0)]
    return out


def _table(spark, series):
    return spark.createDataFrame([(m, at, v) for m, rows in series.items() for at, v in rows], ROWS)


def test_hourly_axis(spark, series):
    want = {}
    for measure, rows in series.items():
        at = rows[0][0].replace(minute=0)
        while at <= rows[-1][0]:
            exact = [v for t, v in rows if t == at]
            if exact:
                want[measure, at] = (exact[0], "read")
            elif at > rows[0][0]:
                (t0, v0), (t1, v1) = max(r for r in rows if r[0] < at), min(r for r in rows if r[0] > at)
                near = t1 - t0 <= 6 * HOUR
                want[measure, at] = (v0 + (v1 - v0) * ((at - t0) / (t1 - t0)), "filled") if near else (None, "missing")
            at += HOUR
    got = {(r["measure"], r["hour_at"]): (r["value"], r["source"]) for r in hourly(_table(spark, series)).collect()}
    assert {k: s for k, (_, s) in got.items()} == {k: s for k, (_, s) in want.items()}
    assert all(v == pytest.approx(want[k][0], abs=2e-9) for k, (v, _) in got.items())
    assert got["edge", D(2026, 1, 1, 10)] == (1.5, "filled") and {s for _, s in want.values()} == {"read", "filled", "missing"}


def test_faults(spark, series):
    want = set()
    for measure, rows in series.items():
        values = [v for _, v in rows]
        moves = [round(b - a, 6) for a, b in zip(values, values[1:])]
        sizes = [abs(m) for m in moves if m]
        limit = round(5 * statistics.median(sizes), 6) if sizes else None
        for n in range(1, len(rows) - 1):
            if limit and min(moves[n - 1], -moves[n]) > limit or limit and max(moves[n - 1], -moves[n]) < -limit:
                want.add((measure, rows[n][0], values[n], "spike"))
        start = 0
        for n in range(1, len(rows) + 1):
            if n == len(rows) or values[n] != values[start]:
                if rows[n - 1][0] - rows[start][0] >= 24 * HOUR:
                    want |= {(measure, t, v, "stuck") for t, v in rows[start:n]}
                start = n
    got = faults(steps(_table(spark, series)).checkpoint()).select("measure", "dateTime", "value", "fault").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert {fault for *_, fault in want} == {"spike", "stuck"} and ("still", D(2026, 1, 2), 2.0, "stuck") in want


def test_only_finite_numbers_are_judged(spark):
    rows = [("a", D(2026, 1, 1), v) for v in (1.0, None, float("nan"), float("inf"), float("-inf"))]
    assert [r["value"] for r in finite(spark.createDataFrame(rows, ROWS)).collect()] == [1.0]
