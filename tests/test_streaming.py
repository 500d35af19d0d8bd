"""The poll stream: any batch boundaries, a stop and a restart leave the batch results."""

from __future__ import annotations

from pyspark.sql import functions as F

from gaugeworks.operators import facts, marts
from gaugeworks.plans.warehouse import Warehouse
from gaugeworks.streaming.polls import ReadingStream


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_with_restart_equals_batch_build(spark, small_dir, scratch_dir):
    wh = Warehouse(spark, small_dir)
    polls = wh.feed("reading_polls")
    inbox = f"{scratch_dir}/inbox"
    ids = sorted(r[0] for r in polls.select("poll_id").collect())
    cut1, cut2 = ids[len(ids) // 3], ids[2 * len(ids) // 3]
    part = [polls.where(F.col("poll_id") < cut1), polls.where((F.col("poll_id") >= cut1) & (F.col("poll_id") < cut2)),
            polls.where(F.col("poll_id") >= cut2)]

    stream = ReadingStream(wh)
    stream.start_from(wh.archive_readings())
    # The newest polls land first, so the stream also sees them out of fetch order.
    part[2].coalesce(1).write.mode("append").parquet(inbox)
    part[0].coalesce(1).write.mode("append").parquet(inbox)
    stream.run(inbox, files_per_batch=1)

    part[1].coalesce(1).write.mode("append").parquet(inbox)
    restarted = ReadingStream(wh)
    restarted.run(inbox, files_per_batch=1)
    restarted.run(inbox, files_per_batch=1)

    batch_fact = facts.build_facts(wh.live_readings(), wh.archive_readings())
    assert _rows(restarted.fact()) == _rows(batch_fact)

    rollup = marts.daily_rollup(batch_fact, wh.measures, wh.stations)
    assert _rows(restarted.daily().select(*rollup.columns)) == _rows(rollup)

    now = polls.where(F.col("items").isNotNull()).agg(F.max("fetched_at")).first()[0]
    health = marts.freshness(wh.stations, wh.measures, batch_fact, now)
    assert _rows(restarted.station_health()) == _rows(health)
    skipped = polls.where(F.col("items").isNull()).count()
    assert restarted.skipped_polls().count() == skipped
