"""Late archive files and stale rollup rows: afterwards the stored tables equal full rebuilds."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gaugeworks.operators import archive, facts, marts, staging
from gaugeworks.plans.mends import merge_late_file, polled_days_rollup, repair_rollup
from gaugeworks.plans.warehouse import Warehouse
from gaugeworks.sources.store import archived, create_store, merge_into_store, polled
from gaugeworks.sources.tables import replace_table

D = dt.datetime


def _rows(df):
    return sorted(map(str, df.collect()))


def _files(path):
    return {os.path.join(folder, f) for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_late_file_leaves_what_a_rebuild_gives(spark, odd_dir, scratch_dir):
    wh = Warehouse(spark, odd_dir)
    lines, live = wh.feed("archive_lines"), wh.live_readings()
    late = "2026-02-27"
    others = staging.stage_archive(lines.where(F.col("file_name") != archive.file_name(dt.date(2026, 2, 27))))
    fact_path, rollup_path = f"{scratch_dir}/fact", f"{scratch_dir}/rollup"
    before = create_store(polled(live).unionByName(archived(others)), fact_path)
    old = {(r["dateTime"], r["measure"]): r["value"] for r in before.collect()}
    replace_table(marts.daily_rollup(before, wh.measures, wh.stations), rollup_path, ["reading_date"])

    with pytest.raises(archive.DateRangeError):
        merge_late_file(lines, "2030-01-01", fact_path, rollup_path, wh.measures, wh.stations)
    files = _files(rollup_path)
    changes = merge_late_file(lines, late, fact_path, rollup_path, wh.measures, wh.stations).collect()

    whole = facts.build_facts(live, wh.archive_readings())
    new = {(r["dateTime"], r["measure"]): r["value"] for r in whole.collect()}
    assert _rows(spark.read.parquet(fact_path).select("dateTime", "measure", "value")) == _rows(whole)
    want = {(*k, v, "changed" if k in old else "added") for k, v in new.items() if k not in old or str(old[k]) != str(v)}
    assert {tuple(r) for r in changes} == want and want
    rollup = marts.daily_rollup(whole, wh.measures, wh.stations)
    assert _rows(spark.read.parquet(rollup_path).select(*rollup.columns)) == _rows(rollup)
    kept = files & _files(rollup_path)
    assert kept and not any(f"reading_date={late}" in f for f in kept)

    files = _files(fact_path) | _files(rollup_path)
    assert merge_late_file(lines, late, fact_path, rollup_path, wh.measures, wh.stations).count() == 0
    assert files == _files(fact_path) | _files(rollup_path)


def test_merge_prefers_polls_and_later_fetches(spark, scratch_dir):
    t, columns = D(2026, 1, 1), "dateTime timestamp, measure string, value double, fetched_at timestamp"
    rows = lambda *given: spark.createDataFrame(given, columns)
    path = f"{scratch_dir}/store"
    create_store(polled(rows((t, "a", 1.0, D(2026, 1, 2)), (t, None, 5.0, D(2026, 1, 2)), (None, "a", 6.0, D(2026, 1, 2)))), path)

    def merged(df):
        return {(r["measure"], r["value"], r["change"]) for r in merge_into_store(df, path).collect()}

    assert merged(archived(rows((t, "a", 9.0, None), (t, "b", 2.0, None)))) == {("b", 2.0, "added")}
    assert merged(polled(rows((t, "a", 1.0, D(2026, 1, 4)), (None, "a", None, D(2026, 1, 3))))) == {("a", None, "changed")}
    assert merged(polled(rows((t, "a", 7.0, D(2026, 1, 3)), (t, "b", None, D(2026, 1, 1))))) == {("b", None, "changed")}
    assert spark.read.parquet(path).count() == 4


def test_repair_mends_only_stale_rows(spark, scratch_dir):
    columns = "dateTime timestamp, measure string, value double"
    live = spark.createDataFrame(
        [(D(2026, 1, 2, 1), "a", 4.0, D(2026, 1, 2, 2)), (D(2026, 1, 1, 5), "b", 3.0, D(2026, 1, 3)), (D(2026, 1, 3), None, float("nan"), D(2026, 1, 3))],
        f"{columns}, fetched_at timestamp",
    )
    old = spark.createDataFrame([(D(2026, 1, 1, 1), "a", 1.0), (D(2025, 12, 1), "a", 2.0), (D(2026, 1, 2), "a", None)], columns)
    right = marts.daily_stats(facts.build_facts(live, old)).select("reading_date", "measure", *marts.ROLLUP_STATS)
    path = f"{scratch_dir}/rollup"
    stale = right.where("measure <> 'b' or measure is null").withColumn(
        "max_value", F.when(F.col("reading_date") == "2026-01-02", 99.0).otherwise(F.col("max_value"))
    )
    replace_table(stale, path, ["reading_date"])
    files = _files(path)
    found = {tuple(r)[1:] for r in repair_rollup(polled_days_rollup(live, old), path).collect()}
    assert found == {("b", None, None, None, None, 3.0, 3.0, 3.0, 1), ("a", 4.0, 99.0, 4.0, 2, 4.0, 4.0, 4.0, 2)}
    assert _rows(spark.read.parquet(path).select(*right.columns)) == _rows(right)
    assert {f.split("reading_date=")[1][:10] for f in files & _files(path)} == {"2025-12-01", "2026-01-03"}
    assert repair_rollup(polled_days_rollup(live, old), path).count() == 0
