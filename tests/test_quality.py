"""Data-quality checks on hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest

from gaugeworks.operators import marts, quality
from gaugeworks.schemas import STATION_DIMENSION


def test_max_pct_failing_reports_one_row_on_breach(spark):
    df = spark.createDataFrame([(marts.DEAD,), (marts.FRESH,), (marts.FRESH,), (None,)], "s string")
    rows = quality.max_pct_failing(df, "s", marts.DEAD, 10).collect()
    assert len(rows) == 1
    assert (rows[0]["total"], rows[0]["failing"], rows[0]["failing_pct"]) == (4, 1, 25.0)
    assert rows[0]["failure_reason"] == "Failing pct 25.0% exceeds threshold 10%"


def test_max_pct_failing_rounds_before_the_strict_test(spark):
    # 1 of 9 is 11.11%; 1 of 10 is exactly 10%, which does not exceed 10%.
    nine = spark.createDataFrame([(marts.DEAD,)] + [(marts.FRESH,)] * 8, "s string")
    ten = spark.createDataFrame([(marts.DEAD,)] + [(marts.FRESH,)] * 9, "s string")
    assert quality.max_pct_failing(nine, "s", marts.DEAD, 10).first()["failing_pct"] == 11.11
    assert quality.max_pct_failing(ten, "s", marts.DEAD, 10).count() == 0
    assert quality.max_pct_failing(spark.createDataFrame([], "s string"), "s", marts.DEAD, 10).count() == 0


def test_key_checks_count_nulls_and_repeated_values(spark):
    df = spark.createDataFrame([("a", "x"), ("a", None), (None, "y"), ("b", "y")], "notation string, station string")
    got = {r["check_name"]: (r["failures"], r["status"]) for r in quality.key_checks(df, ["notation", "station"], ["notation"]).collect()}
    assert got == {"not_null_notation": (1, "error"), "not_null_station": (1, "error"), "unique_notation": (1, "error")}


def test_orphan_rate_grades_warn_and_error(spark):
    parent = spark.createDataFrame([("S1",), ("S2",)], "notation string")
    few = spark.createDataFrame([("S1",)] * 30 + [("S9",)], "station string")
    many = spark.createDataFrame([("S1",), ("S9",)], "station string")
    assert quality.orphan_rate(few, "station", parent, "notation").first()["status"] == "warn"
    assert quality.orphan_rate(many, "station", parent, "notation").first()["status"] == "error"


def test_contract_violations_name_the_broken_rules(spark):
    good_row = tuple([None] * len(STATION_DIMENSION.fields))
    df = spark.createDataFrame([("S1",) + good_row[1:], ("S1",) + good_row[1:], good_row], STATION_DIMENSION)
    kinds = sorted(r["kind"] for r in quality.contract_violations(df, STATION_DIMENSION, "notation").collect())
    assert kinds == ["duplicate_key", "null_key"]
    with pytest.raises(quality.ContractError):
        quality.enforce_contract(df.drop("town"), STATION_DIMENSION, "notation")


def test_source_freshness_limits(spark):
    now = dt.datetime(2026, 3, 1)
    latest = spark.createDataFrame(
        [("raw_stations", now - dt.timedelta(hours=30)), ("raw_measures", None), ("raw_readings", now - dt.timedelta(minutes=59))],
        "source string, max_loaded_at timestamp",
    )
    limits = {"raw_stations": (24, 48), "raw_measures": (24, 48), "raw_readings": (1, 6)}
    got = {r["source"]: r["status"] for r in quality.source_freshness(latest, now, limits).collect()}
    assert got == {"raw_stations": "warn", "raw_measures": "error", "raw_readings": "pass"}
