"""Station health over time against a direct rebuild at a few polls."""

from __future__ import annotations

from pyspark.sql import functions as F

from gaugeworks.operators import dimensions, facts, history, marts, timeline
from gaugeworks.plans.warehouse import Warehouse


def _direct(wh, at):
    """Grade every station at ``at`` from the dimensions and fact as they stood then."""
    stations = dimensions.station_dimension(history.as_of(wh.station_history, at).withColumn("valid_to", F.lit(None).cast("timestamp")))
    measures = history.as_of(wh.measure_history, at).select("notation", "station")
    live = wh.live_readings().where(F.col("fetched_at") <= F.lit(at))
    fact = facts.build_facts(live, wh.archive_readings())
    graded = marts.freshness(stations, measures, fact, at)
    counts = {r["freshness_status"]: r["count"] for r in graded.groupBy("freshness_status").count().collect()}
    total = sum(counts.values())
    return (total, counts.get(marts.FRESH, 0), counts.get(marts.STALE, 0), counts.get(marts.DEAD, 0))


def test_timeline_matches_direct_rebuild(spark, odd_dir):
    wh = Warehouse(spark, odd_dir)
    polls = wh.feed("reading_polls").where(F.col("items").isNotNull()).select("poll_id", "fetched_at")
    got = {
        r["poll_id"]: (r["stations"], r["fresh"], r["stale"], r["dead"])
        for r in timeline.health_timeline(
            polls, wh.live_readings(), wh.archive_readings(), wh.station_history, wh.measure_history
        ).collect()
    }
    ordered = sorted(polls.collect(), key=lambda r: r["fetched_at"])
    assert len(got) == len(ordered)
    for r in (ordered[0], ordered[len(ordered) // 2], ordered[-1]):
        assert got[r["poll_id"]] == _direct(wh, r["fetched_at"])
