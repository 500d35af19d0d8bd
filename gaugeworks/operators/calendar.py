"""The date dimension: one row per day with its calendar attributes.

The spine is ``spark.range`` over the day count, so the days are generated in parallel
on the executors; nothing is built on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CALENDAR_START = "2020-01-01"
CALENDAR_END = "2031-01-01"


def date_spine(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` up to, not including, ``end`` (column ``date_day``)."""
    s, e = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    days = max((e - s).days, 0)
    return spark.range(days).select(F.date_add(F.lit(s), F.col("id").cast("int")).alias("date_day"))


def calendar(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """The spine with ten calendar attributes; day of week counts Sunday as 0."""
    d = F.col("date_day")
    dow = F.dayofweek(d) - 1
    return date_spine(spark, start, end).select(
        d,
        F.year(d).cast("long").alias("date_year"),
        F.month(d).cast("long").alias("date_month"),
        F.date_format(d, "MMMM").alias("date_monthname"),
        F.dayofmonth(d).cast("long").alias("date_dayofmonth"),
        dow.cast("long").alias("date_dayofweek"),
        dow.isin(0, 6).alias("date_is_weekend"),
        F.date_format(d, "EEEE").alias("date_dayname"),
        F.dayofyear(d).cast("long").alias("date_dayofyear"),
        F.weekofyear(d).cast("long").alias("date_weekofyear"),
        F.quarter(d).cast("long").alias("date_quarter"),
    )
