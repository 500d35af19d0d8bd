"""No task holds more of a large table than a share of it: files, polls and the series of one busy measure are split."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gaugeworks.operators import screening, series
from gaugeworks.operators.staging import stage_readings
from gaugeworks.schemas import POLL_SCHEMA


@pytest.fixture
def settings(spark):
    """Set session settings for one test."""
    before = {}

    def put(key, value):
        before[key] = spark.conf.get(key, None)
        spark.conf.set(key, value)

    yield put
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_a_large_file_is_read_by_several_tasks(spark, settings, scratch_dir):
    path = f"{scratch_dir}/numbers"
    spark.range(4_000_000).select(F.xxhash64("id").alias("n")).coalesce(1).write.option("parquet.block.size", 2 << 20).parquet(path)
    settings("spark.sql.files.minPartitionNum", "1")
    assert spark.read.parquet(path).rdd.getNumPartitions() >= 4


def test_polls_of_one_file_are_flattened_by_several_tasks(spark, settings):
    t = dt.datetime(2026, 2, 27)
    polls = spark.createDataFrame([(i, t, [(t, f"m{i}", "1.5")]) for i in range(40)], POLL_SCHEMA).coalesce(1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    got = stage_readings(polls, keep_poll=True)
    assert got.select(F.spark_partition_id()).distinct().count() > 1
    assert {(r["poll_id"], r["measure"], r["value"]) for r in got.collect()} == {(i, f"m{i}", 1.5) for i in range(40)}


def test_a_large_shuffle_is_divided_even_if_the_session_has_few_partitions(spark, settings):
    settings("spark.sql.shuffle.partitions", "2")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    settings("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
    rows = spark.range(200_000).groupBy(F.xxhash64("id").alias("n")).count()
    assert rows.select(F.spark_partition_id()).distinct().count() > 8


@pytest.mark.parametrize(
    "judge, part", [(series.high_episodes, "day"), (series.rain_peaks, "day"), (screening.steps, "day"), (screening.hourly, "hour")]
)
def test_a_busy_measure_is_dealt_out_by_time(spark, settings, judge, part):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = spark.createDataFrame([], "measure string, dateTime timestamp, value double")
    joined = rows.join(spark.createDataFrame([], "measure string"), "measure", "left_semi")
    plan = judge(joined)._jdf.queryExecution().executedPlan().toString()
    assert any("hashpartitioning(measure#" in x and f", {part}#" in x and "REPARTITION_BY_COL" in x for x in plan.splitlines())


def test_a_join_on_the_measure_keeps_a_busy_one_in_several_tasks(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    fact = spark.range(1000).selectExpr("timestamp_seconds(id) AS dateTime", "if(id = 0, 'idle', 'busy') AS measure", "double(id) AS value")
    got = series.numbers_of(fact, spark.createDataFrame([("busy",), ("idle",)], "notation string"))
    assert got.count() == 1000 and got.select(F.spark_partition_id()).distinct().count() > 1
