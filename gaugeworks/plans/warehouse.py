"""Building the warehouse tables from the landed feeds.

A :class:`Warehouse` reads the four landed feed tables from one folder and writes what it
builds under its own folder (by default a fresh one under the cluster's shared checkpoint
folder). Every built table is written and read back, so later steps start from files and
a lost executor never replays the whole lineage.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType, TimestampType

from gaugeworks.functions.expressions import utc_date
from gaugeworks.operators import dimensions, facts, history, marts, quality, staging
from gaugeworks.schemas import MEASURE_FIELDS, STATION_ARRAY_FIELDS, STATION_DIMENSION, STATION_FIELDS
from gaugeworks.session import new_warehouse, prepare
from gaugeworks.sources import landing
from gaugeworks.sources.tables import read_feed, replace_table

DEFAULT_NOW = "2026-03-01 00:00:00"


def _instants(loads: DataFrame) -> list:
    """The distinct ``loaded_at`` in time order, as constant columns (see ``one_instant``)."""
    rows = loads.select(F.unix_micros("loaded_at").alias("at")).distinct().orderBy("at").collect()
    return [F.timestamp_micros(F.lit(r["at"])) for r in rows]


def load_times(pages: DataFrame) -> list:
    """``loaded_at`` of the good loads in time order (one small row per load)."""
    return _instants(landing.good_loads(pages))


def build_history(
    items: DataFrame,
    path: str,
    key: str,
    fields: list[str],
    json_fields: tuple[str, ...] = (),
    times: list | None = None,
) -> DataFrame:
    """Apply loads to a history in time order, writing the history after each load.

    ``items`` holds the staged items of the loads with their ``loaded_at``. They are
    written once, partitioned by load, so each load reads only its own partition; a load
    with two different items under one key fails the job before the history is written.

    Each load adds one folder to the history, with the versions it closed and those open after
    it; no earlier folder is read again, but for the open versions of the last load, or
    rewritten. :func:`stored_history` puts the history together.
    """
    spark = items.sparkSession
    stamp = F.date_format("loaded_at", "yyyyMMdd'T'HHmmss.SSSSSS")
    staged = replace_table(items.withColumn("load_stamp", stamp), f"{path}.items", ["load_stamp"])
    history.check_unique_items(staged.drop("load_stamp"), key, fields)
    validity = [StructField(c, TimestampType()) for c in history.VALIDITY]
    schema = StructType([*items.select(*fields).schema.fields, *validity])
    marked = StructType([*schema.fields, StructField("open", BooleanType())])
    open_ = None
    for number, t in enumerate(_instants(staged) if times is None else times):
        one = staged.where(F.col("load_stamp") == F.date_format(F.lit(t).cast("timestamp"), "yyyyMMdd'T'HHmmss.SSSSSS"))
        versions = history.load_versions(open_, one.select(*fields), t, key, fields, json_fields)
        folder = f"{path}/load={number}"
        versions.withColumn("open", F.col("valid_to").isNull()).write.mode("overwrite").partitionBy("open").parquet(folder)
        open_ = spark.read.schema(marked).parquet(folder).where("open").drop("open")
    return spark.createDataFrame([], schema) if open_ is None else stored_history(spark, path, schema, number)


def stored_history(spark: SparkSession, path: str, schema: StructType, load: int) -> DataFrame:
    """The history that :func:`build_history` wrote, as it stood after load number ``load`` (from 0).

    Versions closed by any load so far, and those open after this one; other folders are not read.
    A version that a later load closed appears as open, as it was then.
    """
    columns = StructType([*schema.fields, StructField("load", IntegerType()), StructField("open", BooleanType())])
    stored = spark.read.schema(columns).parquet(path)
    return stored.where((F.col("load") <= load) & (~F.col("open") | (F.col("load") == load))).select(*schema.names)


def rebuild_history(
    items: DataFrame, path: str, key: str, fields: list[str], json_fields: tuple[str, ...] = ()
) -> DataFrame:
    """The history of all loads at once (see :func:`history.history_from_loads`), written."""
    history.check_unique_items(items, key, fields)
    return replace_table(history.history_from_loads(items, key, fields, json_fields), path)


class Warehouse:
    """The landed feeds of one folder and the tables built from them."""

    def __init__(self, spark: SparkSession, feeds: str, root: str | None = None, now=DEFAULT_NOW, until=None):
        self.spark = prepare(spark)
        self.feeds = feeds.rstrip("/")
        self.root = (root or new_warehouse(spark, "build")).rstrip("/")
        self.now = now
        self.until = until  # dimension loads after this instant are left out

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def prefetch(self, *tables: str) -> "Warehouse":
        """Build independent tables at once, each from its own thread.

        The histories and the fact depend on nothing but the feeds, and each build is a
        chain of small jobs, so running them side by side keeps the cluster busy. Spark
        schedules jobs from several threads concurrently.
        """
        pending = [t for t in tables if t not in self.__dict__]
        if len(pending) > 1:
            with ThreadPoolExecutor(len(pending)) as pool:
                list(pool.map(lambda t: getattr(self, t), pending))
        for t in pending:
            getattr(self, t)
        return self

    def built(self) -> "Warehouse":
        """The histories and the fact side by side, then the two dimensions side by side."""
        self.prefetch("station_history", "measure_history", "fact")
        return self.prefetch("stations", "measures")

    def feed(self, name: str) -> DataFrame:
        table = read_feed(self.spark, self.feeds, name)
        dated = self.until is not None and "loaded_at" in table.columns
        return table.where(F.col("loaded_at") <= self.until) if dated else table

    # Staged feeds -------------------------------------------------------------------

    def live_readings(self, keep_poll: bool = True) -> DataFrame:
        return staging.stage_readings(self.feed("reading_polls"), keep_poll=keep_poll)

    def archive_readings(self) -> DataFrame:
        return staging.stage_archive(self.feed("archive_lines"))

    # Histories and dimensions -------------------------------------------------------

    @cached_property
    def station_history(self) -> DataFrame:
        items = staging.station_load_items(self.feed("station_pages"))
        return rebuild_history(items, self.path("snap_stations"), "notation", STATION_FIELDS, tuple(STATION_ARRAY_FIELDS))

    @cached_property
    def measure_history(self) -> DataFrame:
        items = staging.measure_load_items(self.feed("measure_pages"))
        return rebuild_history(items, self.path("snap_measures"), "notation", MEASURE_FIELDS)

    @cached_property
    def stations(self) -> DataFrame:
        dim = dimensions.station_dimension(self.station_history)
        quality.enforce_contract(dim, STATION_DIMENSION, "notation")
        return replace_table(dim, self.path("dim_stations"))

    @cached_property
    def measures(self) -> DataFrame:
        return replace_table(dimensions.measure_dimension(self.measure_history), self.path("dim_measures"))

    # Fact and marts -----------------------------------------------------------------

    @cached_property
    def fact(self) -> DataFrame:
        built = facts.build_facts(self.live_readings(), self.archive_readings(), by_day=True)
        return write_fact(built, self.path("fct_readings"))

    def readings(self) -> DataFrame:
        """The fact for one look: the stored one if it is built, else computed from the feeds as it is read."""
        if "fact" in self.__dict__:
            return self.fact
        return facts.build_facts(self.live_readings(), self.archive_readings())

    def newest_readings(self) -> DataFrame:
        """``measure`` and its newest ``dateTime``; repeats do not matter here, so the feeds need no choice among them."""
        if "fact" in self.__dict__:
            rows = self.fact
        else:
            rows = facts.union_readings(self.live_readings(keep_poll=False), self.archive_readings())
        return rows.groupBy("measure").agg(F.max("dateTime").alias("dateTime"))

    def obt(self) -> DataFrame:
        self.built()
        return marts.denormalize(self.fact, self.measures, self.stations)

    @cached_property
    def daily(self) -> DataFrame:
        self.built()
        rollup = marts.daily_rollup(self.fact, self.measures, self.stations)
        return replace_table(rollup, self.path("agg_daily_readings"), ["reading_date"], ["measure"]).select(*rollup.columns)

    def health(self, now=None) -> DataFrame:
        self.prefetch("stations", "measures")
        return marts.freshness(self.stations, self.measures, self.newest_readings(), self.now if now is None else now)


def write_fact(fact: DataFrame, path: str) -> DataFrame:
    """Write the fact partitioned by UTC reading date and read it back (3 columns).

    A fact that has its ``reading_date`` was built by day and is written in the order it comes in.
    """
    if "reading_date" in fact.columns:
        stored = replace_table(fact.select(*facts.KEY, "value", "reading_date"), path, ["reading_date"])
    else:
        stored = replace_table(facts.with_reading_date(fact), path, ["reading_date"], ["measure", "dateTime"])
    return stored.select(*facts.KEY, "value")


def touched_dates(batch: DataFrame) -> DataFrame:
    """The distinct UTC reading dates of a batch (one row per day)."""
    return batch.select(utc_date("dateTime").alias("reading_date")).distinct()
