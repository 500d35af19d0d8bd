"""Cleaning expressions on hand-built rows, odd values included."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from gaugeworks.functions.expressions import (
    MEASURE_PREFIX,
    archive_value,
    compact_or_scalar,
    first_or_scalar,
    live_value,
    strip_first,
    utc_instant,
    value_text,
)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        (MEASURE_PREFIX + "A-1", "A-1"),
        ("https://gauges.example.invalid/monitoring/id/measures/A-1", "https://gauges.example.invalid/monitoring/id/measures/A-1"),
        ("A-1", "A-1"),
        ("x" + MEASURE_PREFIX + "A" + MEASURE_PREFIX, "xA" + MEASURE_PREFIX),
        (None, None),
    ],
)
def test_strip_first_removes_only_the_first_exact_prefix(spark, text, expected):
    assert _one(spark, lambda c: strip_first(c, MEASURE_PREFIX), text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("51.2", 51.2),
        (" 51.2", 51.2),
        ("[51.2,51.3]", 51.2),
        ("[51.2, 51.3]", 51.2),
        ("[]", None),
        ("[null, 4.0]", None),
        ("", None),
        (None, None),
    ],
)
def test_live_value_takes_first_element_or_scalar(spark, text, expected):
    assert _one(spark, live_value, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("1.250", 1.25), ("1.250|1.300", 1.25), (" 2.000 ", 2.0), ("", None), ("|3.0", None), (None, None)],
)
def test_archive_value_takes_text_before_first_pipe(spark, text, expected):
    assert _one(spark, archive_value, text) == expected


def test_live_value_rejects_text_that_is_not_a_number(spark):
    with pytest.raises(Exception):
        _one(spark, live_value, "n/a")


def test_nan_reads_as_nan(spark):
    assert math.isnan(_one(spark, live_value, "NaN"))


@pytest.mark.parametrize(
    "text, first, compact",
    [
        ('["A", "B"]', "A", '["A","B"]'),
        ('["A","B"]', "A", '["A","B"]'),
        ("Weir Lane", "Weir Lane", "Weir Lane"),
        ("[51.2, 51.3]", "51.2", "[51.2,51.3]"),
        ('["Foo, Bar"]', "Foo, Bar", '["Foo, Bar"]'),
        ("[not json", "[not json", "[not json"),
        (None, None, None),
    ],
)
def test_array_or_scalar_fields(spark, text, first, compact):
    assert _one(spark, first_or_scalar, text) == first
    assert _one(spark, compact_or_scalar, text) == compact


def test_utc_instant_parses_archive_times(spark):
    got = spark.createDataFrame([("2025-06-01T23:59:59Z",)], "v string").select(
        F.date_format(utc_instant("v"), "yyyy-MM-dd HH:mm:ss").alias("r")
    ).first()["r"]
    assert got == "2025-06-01 23:59:59"


@pytest.mark.parametrize("value, text", [(46.635, "46.635"), (1e-07, "0.0000001"), (25.0, "25.0"), (1.5e10, "15000000000.0")])
def test_value_text_never_uses_exponents(spark, value, text):
    assert _one(spark, value_text, value, "v double") == text
