"""Structured Streaming over landed reading polls: keep the fact, rollup and health current.

The stream reads poll files with a declared schema and processes each micro-batch with
``foreachBatch``:

1. failed polls (NULL ``items``) are logged and skipped;
2. the batch's readings are merged into the stored fact for the days they touch (see
   :mod:`gaugeworks.sources.store`), so any batch boundaries, a replayed batch after a crash, or
   polls arriving out of fetch order all leave the same fact;
3. the daily rollup is recomputed for the days with a changed reading (late readings reach
   their own older day);
4. the newest reading time of each measure is kept as a small table of its own. Station health
   comes from that table, at the newest fetch time of a good poll seen so far.

Progress lives in the stream's checkpoint folder on the shared file system, so a stopped
stream resumes from the first unprocessed file without loss or double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeworks.operators import facts, marts
from gaugeworks.operators.staging import stage_readings
from gaugeworks.plans.mends import redo_days
from gaugeworks.plans.warehouse import Warehouse
from gaugeworks.schemas import POLL_SCHEMA
from gaugeworks.sources import landing
from gaugeworks.sources.store import STORE, archived, create_store, merge_into_store, polled
from gaugeworks.sources.tables import one_instant, overwrite_partitions, read_table, replace_table

POLL_LOG = "poll_id long, fetched_at timestamp, items long, _latest_reading_at timestamp, status string, batch_id long"
NEWEST = "measure string, dateTime timestamp"


class ReadingStream:
    """The tables one poll stream keeps current, under ``wh.path('stream')``."""

    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.spark = wh.spark
        self.root = wh.path("stream")
        self.store = f"{self.root}/fact"
        self.rollup = f"{self.root}/agg_daily_readings"
        self.health = f"{self.root}/station_freshness"
        self.newest = f"{self.root}/newest_readings"
        self.polls = f"{self.root}/polls"
        self.checkpoint = f"{self.root}/checkpoint"

    # Tables ---------------------------------------------------------------------------

    def fact(self) -> DataFrame:
        return read_table(self.spark, self.store, STORE).select(*facts.KEY, "value")

    def daily(self) -> DataFrame:
        columns = marts.daily_rollup(self.fact(), self.wh.measures, self.wh.stations).schema
        return read_table(self.spark, self.rollup, columns).select(*columns.names)

    def station_health(self) -> DataFrame:
        return read_table(self.spark, self.health)

    def skipped_polls(self) -> DataFrame:
        """Failed polls the stream saw and skipped."""
        return read_table(self.spark, self.polls, POLL_LOG).where(F.col("status") == "failed").select("poll_id", "fetched_at")

    # Start ----------------------------------------------------------------------------

    def start_from(self, archive: DataFrame) -> None:
        """Build the store from the archive alone, and the rollup and health over it."""
        fact = create_store(archived(archive), self.store)
        rollup = marts.daily_rollup(fact, self.wh.measures, self.wh.stations)
        replace_table(rollup, self.rollup, ["reading_date"], ["measure"])
        self._see(fact, self.wh.now)

    def _see(self, readings: DataFrame, now) -> None:
        """Take the readings into the newest time of each measure, and judge station health at ``now``."""
        seen = readings.select("measure", "dateTime")
        before = read_table(self.spark, self.newest, NEWEST)
        seen = seen if before is None else seen.unionByName(before)
        newest = replace_table(seen.groupBy("measure").agg(F.max("dateTime").alias("dateTime")), self.newest)
        replace_table(marts.freshness(self.wh.stations, self.wh.measures, newest, now), self.health)

    # One micro-batch ------------------------------------------------------------------

    def process(self, polls: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of polls into the store, rollup and health."""
        summary = landing.poll_summary(polls).withColumn("batch_id", F.lit(batch_id))
        overwrite_partitions(summary, self.polls, ["batch_id"])
        live = stage_readings(polls, keep_poll=True)
        days = merge_into_store(polled(live), self.store).select("reading_date").distinct()
        if not days.isEmpty():
            redo_days(self.rollup, read_table(self.spark, self.store, STORE), days, self.wh.measures, self.wh.stations)
        seen = read_table(self.spark, self.polls, POLL_LOG).where(F.col("status") == "ok")
        now = one_instant(seen, F.max("fetched_at"))
        self._see(live, self.wh.now if now is None else now)

    def run(self, source: str, files_per_batch: int | None = None) -> StreamingQuery:
        """Consume every poll file under ``source`` not yet processed, then stop.

        ``availableNow`` processes what has landed in as many micro-batches as the file
        limit gives and ends; run it again (same checkpoint) when more polls land.
        """
        reader = self.spark.readStream.schema(POLL_SCHEMA)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        stream = reader.parquet(source)
        query = (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return query


def land_inbox(polls: DataFrame, path: str) -> str:
    """Land polls, failed ones included, as files a stream can pick up, in order of their fetch time.

    The files split the polls evenly, however many were fetched on one day.
    """
    polls.repartitionByRange("fetched_at").write.mode("overwrite").parquet(path)
    return path


def streamed(spark: SparkSession, base: str, source: str | None = None, files_per_batch: int | None = None) -> ReadingStream:
    """Build the store from the archive of ``base``, then stream the polls under ``source``.

    ``source`` is a folder of poll files; by default the polls of ``base`` are landed into
    a fresh inbox folder of the warehouse first.
    """
    wh = Warehouse(spark, base)
    stream = ReadingStream(wh)
    stream.start_from(wh.archive_readings())
    if source is None:
        source = land_inbox(wh.feed("reading_polls"), wh.path("poll_inbox"))
    stream.run(source, files_per_batch)
    return stream


def stream_readings(spark: SparkSession, base: str) -> DataFrame:
    """The fact as the poll stream leaves it after every landed poll."""
    return streamed(spark, base).fact()


def stream_daily_rollup(spark: SparkSession, base: str) -> DataFrame:
    """The daily rollup as the poll stream leaves it, with measure and station labels."""
    daily = streamed(spark, base).daily()
    return daily.select("reading_date", "measure", *marts.ROLLUP_STATS, "m_label", "station", "s_label")


def stream_station_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Station health at the newest good poll's fetch time, as the stream leaves it."""
    return streamed(spark, base).station_health()
