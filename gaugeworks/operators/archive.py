"""The daily archive files: scanning a date range and profiling lines before loading.

An archive file is ``readings-YYYY-MM-DD.csv`` with the columns ``dateTime``, ``measure``
and ``value`` (text). Lines can be repeated, misfiled under the next day, hold several
numbers joined by ``|`` or an empty value; the profiles here find those lines without
changing them. All work is narrow or grouped by file/key, so a year of files spreads over
the cluster by file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.expressions import (
    MEASURE_PREFIX,
    PIPE,
    file_date,
    parse_number,
    strip_first,
    utc_date,
    utc_instant,
)


class DateRangeError(ValueError):
    """A reversed date range, or a day of the range without an archive file."""


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def range_days(start, end) -> list[dt.date]:
    """Every day of the inclusive range; reversed bounds raise before anything is read."""
    s, e = _as_date(start), _as_date(end)
    if s > e:
        raise DateRangeError(f"start {s} is after end {e}")
    return [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]


def file_name(day: dt.date) -> str:
    return f"readings-{day.isoformat()}.csv"


def empty_as_null(c) -> F.Column:
    """Text with an empty string read as NULL, as a CSV reader reads an empty field."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def scan_lines(lines: DataFrame, start, end) -> DataFrame:
    """The lines of the range's files as the declared three-column schema reads them.

    ``lines`` holds one row per landed line with its ``file_name``. The file list of the
    range is known up front (one name per day), so the filter is a literal ``IN`` list that
    reaches the scan. A day without a file fails the job; the check groups by file name,
    so it costs one small aggregate over the range.
    """
    names = [file_name(d) for d in range_days(start, end)]
    picked = lines.where(F.col("file_name").isin(names))
    found = {r[0] for r in picked.select("file_name").distinct().collect()}
    missing = [n for n in names if n not in found]
    if missing:
        raise DateRangeError(f"no archive file for {len(missing)} day(s), first {missing[0]}")
    return picked.select(
        utc_instant("dateTime").alias("dateTime"),
        F.col("measure"),
        empty_as_null("value").alias("value"),
    )


def _all_numbers(c: F.Column) -> F.Column:
    return F.transform(F.split(c, r"\|"), lambda p: parse_number(p))


def multi_values(lines: DataFrame, prefix: str = MEASURE_PREFIX) -> DataFrame:
    """Lines whose value holds several ``|``-joined numbers, each number parsed."""
    multi = lines.where(F.col("value").contains(PIPE))
    parsed = multi.select(
        "file_name",
        utc_instant("dateTime").alias("dateTime"),
        strip_first("measure", prefix).alias("measure"),
        F.col("value").alias("value_text"),
        _all_numbers(F.col("value")).alias("all_values"),
    )
    return parsed.select(
        "file_name", "dateTime", "measure", "value_text",
        F.col("all_values")[0].alias("first_value"), "all_values",
    )


def misfiled_lines(lines: DataFrame, prefix: str = MEASURE_PREFIX) -> DataFrame:
    """Lines filed under a day other than their reading's UTC date."""
    t = utc_instant("dateTime")
    return lines.select(
        "file_name",
        file_date("file_name").alias("file_date"),
        utc_date(t).alias("reading_date"),
        t.alias("dateTime"),
        strip_first("measure", prefix).alias("measure"),
        empty_as_null("value").alias("value"),
    ).where(~F.col("file_date").eqNullSafe(F.col("reading_date")))


def file_profile(lines: DataFrame) -> DataFrame:
    """One row per archive file: lines, measures, empty, multi-valued, misfiled and repeats.

    Repeats are counted by grouping on the whole line first (one shuffle on the line), then
    the per-line counts roll up to file and measure, then to the file; a file's lines never meet in one task unless
    they are equal lines.
    """
    per_line = lines.groupBy("file_name", "dateTime", "measure", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    empty = v.isNull() | (F.trim(v) == "")
    fd = file_date("file_name")
    misfiled = ~utc_date(utc_instant("dateTime")).eqNullSafe(fd)
    counts = {
        "lines": F.col("n"),
        "empty_values": F.when(empty, F.col("n")).otherwise(0),
        "pipe_values": F.when(v.contains(PIPE), F.col("n")).otherwise(0),
        "misfiled_lines": F.when(misfiled, F.col("n")).otherwise(0),
        "repeated_lines": F.col("n") - 1,
    }
    by_measure = per_line.groupBy("file_name", "measure").agg(*[F.sum(c).alias(k) for k, c in counts.items()])
    by_file = by_measure.groupBy("file_name").agg(
        F.count("measure").alias("distinct_measures"), *[F.sum(k).alias(k) for k in counts]
    )
    return by_file.select(
        "file_name",
        file_date("file_name").alias("file_date"),
        F.col("lines").cast("long"),
        F.col("distinct_measures").cast("long"),
        F.col("empty_values").cast("long"),
        F.col("pipe_values").cast("long"),
        F.col("misfiled_lines").cast("long"),
        F.col("repeated_lines").cast("long"),
    )
