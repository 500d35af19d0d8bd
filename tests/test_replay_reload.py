"""The one-pass refresh replay against a poll-by-poll loop, and archive range reloads."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import functions as F

from gaugeworks.operators import archive
from gaugeworks.operators.replay import replayed_rollup
from gaugeworks.plans.loads import reload_range

D = dt.datetime


def _choose(rows):
    """rows: (dateTime, measure, value, rank) -> {key: value} with the highest rank."""
    best = {}
    for t, m, v, rank in rows:
        r = rank + (v is not None, -math.inf if v is None else v)
        if (t, m) not in best or r > best[(t, m)][0]:
            best[(t, m)] = (r, v)
    return {k: v for k, (r, v) in best.items()}


def _stats(fact):
    groups = {}
    for (t, m), v in fact.items():
        groups.setdefault((t.date(), m), []).append((t, v))
    out = {}
    for k, rows in groups.items():
        vals = [v for _, v in rows if v is not None]
        out[k] = (
            min(vals) if vals else None, max(vals) if vals else None,
            statistics.median(vals) if vals else None, len(rows),
            min(t for t, _ in rows), max(t for t, _ in rows),
        )
    return out


def _loop(polls, archive_rows):
    """The scheduled refreshes, one per poll, written as plainly as possible."""
    polls = sorted(polls, key=lambda p: p[0])
    base = [(t, m, v, (0, D.min)) for t, m, v in archive_rows]
    first_fetch, first_items = polls[0]
    fact = _choose(base + [(t, m, v, (1, first_fetch)) for t, m, v in first_items])
    rollup = _stats(fact)
    for fetched, items in polls[1:]:
        for k, v in _choose([(t, m, v, (1, fetched)) for t, m, v in items]).items():
            fact[k] = v
        mark = max(d for d, _ in rollup) if rollup else dt.date.min
        for k, s in _stats(fact).items():
            if k[0] >= mark:
                rollup[k] = s
    return rollup


def test_replay_matches_refresh_loop(spark):
    # Made-up polls: a late reading for an old day, a correction, a repeat within a poll,
    # an empty poll and readings past the archive.
    archive_rows = [(D(2026, 2, 25, 10), "A", 1.0), (D(2026, 2, 26, 10), "A", 2.0), (D(2026, 2, 26, 11), "B", 5.0)]
    polls = [
        (D(2026, 2, 26, 12, 0, 40), [(D(2026, 2, 26, 11), "B", 6.0), (D(2026, 2, 26, 12), "A", 3.0)]),
        (D(2026, 2, 27, 0, 0, 40), [(D(2026, 2, 27, 0), "A", 4.0), (D(2026, 2, 25, 11), "A", 9.0)]),
        (D(2026, 2, 27, 0, 15, 40), []),
        (D(2026, 2, 27, 0, 30, 40), [(D(2026, 2, 26, 12), "A", 3.5), (D(2026, 2, 27, 0, 30), "B", None),
                                     (D(2026, 2, 27, 0, 30), "B", 7.0), (D(2026, 2, 26, 20), "C", 1.0)]),
        (D(2026, 2, 28, 0, 0, 40), [(D(2026, 2, 28, 0), "A", 8.0), (D(2026, 2, 27, 1), "C", 2.0)]),
    ]
    want = _loop(polls, archive_rows)
    live = spark.createDataFrame(
        [(t, m, v, f) for f, items in polls for t, m, v in items],
        "dateTime timestamp, measure string, value double, fetched_at timestamp",
    )
    poll_df = spark.createDataFrame([(f,) for f, _ in polls], "fetched_at timestamp")
    arch = spark.createDataFrame(archive_rows, "dateTime timestamp, measure string, value double")
    got = {
        (r["reading_date"], r["measure"]): (
            r["min_value"], r["max_value"], r["median_value"], r["reading_ct"],
            r["earliest_reading_dateTime"], r["latest_reading_dateTime"],
        )
        for r in replayed_rollup(poll_df, live, arch).collect()
    }
    assert got == want


LINES = "file_name string, dateTime string, measure string, value string"


def _lines(spark):
    # Made-up archive lines: one misfiled into the next day's file, a repeat, an empty value.
    rows = [
        ("readings-2025-06-01.csv", "2025-06-01T10:00:00Z", "m1", "1.000"),
        ("readings-2025-06-01.csv", "2025-06-01T10:00:00Z", "m1", "1.000"),
        ("readings-2025-06-02.csv", "2025-06-02T10:00:00Z", "m1", ""),
        ("readings-2025-06-02.csv", "2025-06-01T23:59:00Z", "m1", "2.000"),
        ("readings-2025-06-03.csv", "2025-06-03T10:00:00Z", "m1", "3.000|3.5"),
    ]
    return spark.createDataFrame(rows, LINES)


def _stored(df):
    return sorted((r["dateTime"], r["measure"], r["value"]) for r in df.collect())


def test_reload_clears_range_then_inserts_its_files(spark, scratch_dir):
    lines = _lines(spark)
    path = f"{scratch_dir}/raw"
    full = reload_range(lines, path, "2025-06-01", "2025-06-03")
    assert len(_stored(full)) == 5
    after = _stored(reload_range(lines, path, "2025-06-02", "2025-06-02"))
    # Day 06-01 is outside the range: its misfiled line from 06-02's file is inserted again.
    assert sum(1 for r in after if r[0] == D(2025, 6, 1, 23, 59)) == 2
    assert sum(1 for r in after if r[0] == D(2025, 6, 2, 10)) == 1
    assert any(r[2] == "3.000|3.5" for r in after)


def test_reload_rejects_reversed_bounds_and_missing_files(spark, scratch_dir):
    lines = _lines(spark)
    path = f"{scratch_dir}/raw"
    reload_range(lines, path, "2025-06-01", "2025-06-03")
    before = _stored(spark.read.parquet(path))
    with pytest.raises(archive.DateRangeError):
        reload_range(lines, path, "2025-06-03", "2025-06-01")
    with pytest.raises(archive.DateRangeError):
        reload_range(lines, path, "2025-06-01", "2025-06-04")
    assert _stored(spark.read.parquet(path)) == before


def test_scan_reads_one_day_with_equal_bounds(spark):
    got = archive.scan_lines(_lines(spark), "2025-06-02", "2025-06-02")
    assert got.count() == 2
    assert got.where(F.col("value").isNull()).count() == 1
