"""Jobs compared with SQL stating the same result, run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, TimestampType

from gaugeworks.plans import builds, reports

FEEDS = ("station_pages", "measure_pages", "reading_polls", "archive_lines")


def _spark_rows(df):
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, TimestampType):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        elif isinstance(f.dataType, DateType):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return sorted((tuple(_norm(v) for v in r) for r in df.select(*cols).collect()), key=repr)


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    return v


def _duck_rows(folder, sql, columns, types):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    select = ", ".join(
        f"strftime({c}, '%Y-%m-%d %H:%M:%S.%f')" if isinstance(t, TimestampType)
        else f"CAST({c} AS VARCHAR)" if isinstance(t, DateType) else c
        for c, t in zip(columns, types)
    )
    rows = con.execute(f"SELECT {select} FROM ({sql})").fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


CASES = [
    ("stg_readings_archive", builds.stg_readings_archive, builds.STG_READINGS_ARCHIVE_SQL),
    ("fct_readings", builds.fct_readings, builds.FCT_READINGS_SQL),
    ("archive_file_profile", reports.archive_file_profile, reports.ARCHIVE_FILE_PROFILE_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name, job, sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_its_sql(spark, data_root, folder, name, job, sql):
    base = os.path.join(data_root, folder)
    df = job(spark, base)
    want = _duck_rows(base, sql, df.columns, [f.dataType for f in df.schema.fields])
    got = _spark_rows(df)
    assert len(got) == len(want)
    assert got == want


def test_value_columns_are_doubles(spark, small_dir):
    df = builds.stg_readings(spark, small_dir)
    assert isinstance(df.schema["value"].dataType, DoubleType)
