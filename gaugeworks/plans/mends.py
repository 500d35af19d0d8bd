"""Jobs that mend stored tables: late archive files, and rollup rows that refreshes left stale.

A scheduled refresh skips archive readings older than the newest stored one and recomputes only the
newest days of the rollup. These jobs put right what that misses, without a full rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.operators import archive, facts, marts, replay, staging
from gaugeworks.plans.loads import stage_raw_archive
from gaugeworks.plans.warehouse import Warehouse
from gaugeworks.sources.store import STORE, archived, create_store, merge_into_store, of_days, polled
from gaugeworks.sources.tables import overwrite_partitions, read_table, replace_table

LATE_FILE = "2026-02-27"
COMPARED = ["min_value", "max_value", "median_value", "reading_ct"]


def redo_days(path: str, fact: DataFrame, days: DataFrame, measures: DataFrame, stations: DataFrame) -> None:
    """Recompute the stored rollup for ``days`` from a fact with ``reading_date``; other days keep their files."""
    rollup = marts.daily_rollup(of_days(fact, days), measures, stations)
    overwrite_partitions(rollup, path, ["reading_date"], ["measure"])


def merge_late_file(
    lines: DataFrame, day: str, fact_path: str, rollup_path: str, measures: DataFrame, stations: DataFrame
) -> DataFrame:
    """Merge the archive file of ``day`` into the stored fact and rollup; return the readings that changed.

    A missing file raises before anything is written. Merging a file again changes nothing.
    """
    late = stage_raw_archive(archive.scan_lines(lines, day, day))
    changes = merge_into_store(archived(late), fact_path)
    days = changes.select("reading_date").distinct()
    if not days.isEmpty():
        redo_days(rollup_path, read_table(lines.sparkSession, fact_path, STORE), days, measures, stations)
    return changes.select("dateTime", "measure", "value", "change")


def late_archive_merge(spark: SparkSession, base: str, file_date: str = LATE_FILE) -> DataFrame:
    """Build fact and rollup without the archive file of ``file_date``, then merge that file as it arrives late."""
    wh = Warehouse(spark, base)
    wh.prefetch("stations", "measures")
    lines = wh.feed("archive_lines")
    others = staging.stage_archive(lines.where(F.col("file_name") != archive.file_name(archive.range_days(file_date, file_date)[0])))
    fact_path, rollup_path = wh.path("fct_readings"), wh.path("agg_daily_readings")
    fact = create_store(polled(wh.live_readings()).unionByName(archived(others)), fact_path)
    replace_table(marts.daily_rollup(fact, wh.measures, wh.stations), rollup_path, ["reading_date"], ["measure"])
    return merge_late_file(lines, file_date, fact_path, rollup_path, wh.measures, wh.stations)


def repair_rollup(right: DataFrame, path: str) -> DataFrame:
    """Compare the rollup stored at ``path`` with the ``right`` rows, mend those that differ and return them.

    ``right`` holds the columns of the stored rollup for the days to check. The result has both
    sides of the four statistics; a row that was missing has NULLs for its stored ones. A day
    without a wrong row keeps its files. The result is a table beside the rollup, which the next
    repair replaces.
    """
    spark, keys = right.sparkSession, ["reading_date", "measure"]
    stored = read_table(spark, path, right.schema)
    held = stored.select(*[F.col(c).alias(f"held_{c}") for c in keys], F.struct(*COMPARED).alias("held"))
    same_key = [right[c].eqNullSafe(F.col(f"held_{c}")) for c in keys]
    wrong = right.join(held, same_key, "left").where(~F.struct(*COMPARED).eqNullSafe(F.col("held")))
    wrong = replace_table(wrong.select(*right.columns, "held"), f"{path}.mended")

    days = wrong.select("reading_date").distinct()
    if not days.isEmpty():
        mended = wrong.select(*[F.col(c).alias(f"new_{c}") for c in keys])
        kept = of_days(stored, days).join(mended, [stored[c].eqNullSafe(F.col(f"new_{c}")) for c in keys], "left_anti")
        whole = replace_table(kept.unionByName(wrong.drop("held")), f"{path}.repair", ["reading_date"], ["measure"])
        overwrite_partitions(whole, path, ["reading_date"])
    return wrong.select(*keys, *[F.col(f"held.{c}").alias(f"stored_{c}") for c in COMPARED], *COMPARED)


def polled_days_rollup(live: DataFrame, archive_readings: DataFrame) -> DataFrame:
    """The right daily statistics of every day that a poll brought readings for: no other day can be stale."""
    dated = facts.with_reading_date(archive_readings)
    days = facts.with_reading_date(live).select("reading_date").distinct()
    return marts.daily_stats(facts.build_facts(live, of_days(dated, days)))


def rollup_repair(spark: SparkSession, base: str) -> DataFrame:
    """Write the rollup as the scheduled refreshes leave it, then find and mend its stale rows."""
    wh = Warehouse(spark, base)
    path = wh.path("agg_daily_readings")
    live, old = wh.live_readings(), wh.archive_readings()
    polls = wh.feed("reading_polls").where(F.col("items").isNotNull()).select("fetched_at")
    replace_table(replay.replayed_rollup(polls, live, old), path, ["reading_date"], ["measure"])
    return repair_rollup(polled_days_rollup(live, old), path)
