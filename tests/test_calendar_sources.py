"""The date dimension and the JSON response reader."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql.types import StringType, StructField, StructType

from gaugeworks.operators.calendar import calendar, date_spine
from gaugeworks.sources.landing import read_envelopes


def test_spine_end_is_exclusive(spark):
    assert date_spine(spark).count() == 4018
    assert date_spine(spark, "2024-02-28", "2024-03-01").count() == 2


def test_calendar_attributes(spark):
    rows = {r["date_day"]: r for r in calendar(spark, "2024-12-29", "2025-01-02").collect()}
    sun = rows[dt.date(2024, 12, 29)]
    assert (sun["date_dayofweek"], sun["date_is_weekend"], sun["date_dayname"]) == (0, True, "Sunday")
    new_year = rows[dt.date(2025, 1, 1)]
    assert new_year["date_weekofyear"] == 1 and new_year["date_quarter"] == 1
    assert rows[dt.date(2024, 12, 31)]["date_dayofyear"] == 366
    assert rows[dt.date(2024, 12, 30)]["date_monthname"] == "December"


def test_read_envelopes_reads_items_with_declared_schema(spark, scratch_dir):
    # A made-up list response in the shape the feeds deliver.
    doc = {"meta": {"version": "1"}, "items": [{"notation": "W1", "label": "Weir Lane"}, {"notation": "W2"}]}
    path = f"{scratch_dir}/stations.json"
    with open(path, "w") as f:
        json.dump(doc, f, indent=2)
    item = StructType([StructField("notation", StringType()), StructField("label", StringType())])
    rows = read_envelopes(spark, path, item).collect()
    assert len(rows) == 1
    assert [(i["notation"], i["label"]) for i in rows[0]["items"]] == [("W1", "Weir Lane"), ("W2", None)]
