"""The daily rollup as a sequence of scheduled refreshes leaves it, computed in one pass.

The refreshes work like this: the fact starts as the archive plus the first good poll and
the rollup is computed over it; each later poll ``k`` is upserted into the fact, and every
group dated on or after ``d_k`` (the newest day in the stored rollup) is recomputed. Groups
of older days keep the statistics of their last recomputation.

Replaying that loop poll by poll costs one job per poll. It has a closed form instead:

* The newest stored day before refresh ``k`` is the newest reading day of the fact after
  poll ``k - 1`` (the refresh before recomputed every day from its mark on, including
  the newest), so ``d_k`` is a running maximum over the polls.
* ``d_k`` never decreases, so day ``D`` was last recomputed at the last refresh ``k`` with
  ``d_k <= D`` (or at the start), from the fact as it stood after poll ``k``: the archive
  plus the polls fetched up to poll ``k``.

So day ``D`` has a fetch-time cutoff: the first fetch that brings a reading of a later day (the
last fetch if none does, the first one if the archive already holds a later day). The live rows
of a day are kept up to its cutoff, and the fact's usual choice and the daily statistics run once
over the result. Only one row per day passes through a global window; the readings themselves
are grouped on their key as in the fact build.

A refresh whose data tests end in an error leaves the rollup alone. What it missed is made up for by
the next refresh without one, so a day's cutoff moves on to that refresh. Which refreshes those
are follows from when each key was first seen and first known (:func:`refreshes`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.functions.expressions import utc_date
from gaugeworks.operators import facts, marts
from gaugeworks.operators.dimensions import station_attributes
from gaugeworks.operators.timeline import steps_of, totals_at
from gaugeworks.schemas import MEASURE_ATTRIBUTES, STATION_ATTRIBUTES
from gaugeworks.sources.tables import one_instant


#: Stands for the time of the archive, which is there before the first refresh.
START = "0001-01-01 00:00:00"


def _next_passed(polls: DataFrame) -> DataFrame:
    """Add ``refreshed_at``: the first fetch at or after a poll's own whose refresh ``passed``; NULL without one."""
    dated = polls.withColumn("_day", utc_date("fetched_at"))
    good = F.when(F.col("passed"), F.col("fetched_at"))
    days = dated.groupBy("_day").agg(F.min(good).alias("first"))
    later = Window.orderBy("_day").rowsBetween(1, Window.unboundedFollowing)
    days = days.select("_day", F.min("first").over(later).alias("_later"))
    onward = Window.partitionBy("_day").orderBy("fetched_at").rangeBetween(0, Window.unboundedFollowing)
    onward = F.min(good).over(onward)
    return dated.withColumn("_same", onward).join(days, "_day").select(
        *polls.columns, F.coalesce("_same", "_later").alias("refreshed_at")
    )


def refreshes(
    polls: DataFrame, live: DataFrame, archive: DataFrame, measure_history: DataFrame, station_history: DataFrame, error_pct: float
) -> DataFrame:
    """One row per good poll: did its refresh's data tests pass without an error (``passed``), and ``refreshed_at``.

    A reading without a time or measure fails every refresh from its first delivery on. A measure
    fails them from its first reading until the measure dimension knows it; a measure without a
    station fails them while that version is valid. Unknown stations fail a refresh if more than ``error_pct`` percent of
    the measures name one. Each of these is a span of time, so one pass over the polls counts them all.
    """
    start = F.lit(START).cast("timestamp")
    readings = live.select(*facts.KEY, "fetched_at").unionByName(archive.select(*facts.KEY, start.alias("fetched_at")))
    unusable = F.col("dateTime").isNull() | F.col("measure").isNull()
    seen = readings.groupBy("measure").agg(
        F.min("fetched_at").alias("seen"), F.min(F.when(unusable, F.col("fetched_at"))).alias("unusable")
    )

    def known(history: DataFrame) -> DataFrame:
        return history.groupBy(F.col("notation").alias("_key")).agg(F.min("valid_from").alias("known"))

    strangers = seen.where("measure is not null").join(known(measure_history), F.col("measure") == F.col("_key"), "left")
    versions = measure_history.join(known(station_history), F.col("station") == F.col("_key"), "left").select(
        "station", "valid_from", "valid_to", F.least("valid_to", "known").alias("unknown_to")
    )
    one, never = F.lit(1), F.lit(None).cast("timestamp")
    named = versions.where("station is not null")
    steps = {
        "unusable": steps_of(seen.withColumn("stop", never), "unusable", "stop", unusable=one),
        "strangers": steps_of(strangers, "seen", "known", strangers=one),
        "measures": steps_of(versions, "valid_from", "valid_to", measures=one),
        "homeless": steps_of(versions.where("station is null"), "valid_from", "valid_to", homeless=one),
        "orphans": steps_of(named, "valid_from", "unknown_to", orphans=one),
    }
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), steps.values()).fillna(0)
    totals = totals_at(polls.select(F.col("fetched_at").alias("at")).distinct(), every, list(steps))
    errors = F.col("unusable") + F.col("strangers") + F.col("homeless")
    passed = (errors == 0) & (F.col("orphans") * 100.0 <= F.lit(error_pct) * F.col("measures"))
    return _next_passed(totals.select(F.col("at").alias("fetched_at"), passed.alias("passed")))


def day_cutoffs(polls: DataFrame, live: DataFrame, archive: DataFrame) -> DataFrame:
    """Per day of a reading, the fetch time of the last poll whose refresh recomputed it.

    ``polls`` holds ``fetched_at`` of every good poll (an empty poll is still a refresh) and, where
    some refreshes failed, ``refreshed_at`` as :func:`refreshes` gives it; ``live`` holds their
    readings with ``fetched_at``. Returns ``reading_date`` and ``cutoff``.
    """
    if "refreshed_at" not in polls.columns:
        polls = polls.withColumn("refreshed_at", F.col("fetched_at"))
    ends = [one_instant(polls, end("refreshed_at")) for end in (F.min, F.max)]
    first_refresh, last_refresh = [F.lit(None).cast("timestamp") if end is None else end for end in ends]
    archive_days = archive.select(utc_date("dateTime").alias("reading_date")).distinct()
    archive_day = F.lit(archive_days.agg(F.max("reading_date")).first()[0]).cast("date")
    days = live.groupBy(utc_date("dateTime").alias("reading_date")).agg(F.min("fetched_at").alias("first_seen"))
    days = days.unionByName(archive_days, allowMissingColumns=True).groupBy("reading_date").agg(F.min("first_seen").alias("first_seen"))
    later = Window.orderBy(F.desc("reading_date")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("reading_date", F.min("first_seen").over(later).alias("ended"))
    made_up = polls.select(F.col("fetched_at").alias("ended"), "refreshed_at").distinct()
    last = F.coalesce("refreshed_at", last_refresh)
    return days.join(made_up, "ended", "left").select(
        "reading_date", F.when(F.col("reading_date") < archive_day, first_refresh).otherwise(last).alias("cutoff")
    )


def replayed_rollup(polls: DataFrame, live: DataFrame, archive: DataFrame) -> DataFrame:
    """The rollup the refresh sequence leaves: each day over the fact at its cutoff.

    Live rows fetched after their day's cutoff are dropped; the cutoff table has one row
    per day and is joined on the day, which adaptive execution broadcasts.
    """
    cutoffs = day_cutoffs(polls, live, archive)
    kept = live.withColumn("reading_date", utc_date("dateTime")).join(cutoffs, "reading_date").where(
        F.col("fetched_at") <= F.col("cutoff")
    )
    fact = facts.build_facts(kept.select(*facts.KEY, "value", "fetched_at"), archive)
    return marts.daily_stats(fact).select("reading_date", "measure", *marts.ROLLUP_STATS)


def attributes_then(rollup: DataFrame, cutoffs: DataFrame, measure_history: DataFrame, station_history: DataFrame) -> DataFrame:
    """Add to each rollup row the attributes of its measure and station as of its day's last recomputation."""
    at = F.col("cutoff")
    valid = lambda start, stop: (F.col(start) <= at) & (F.col(stop).isNull() | (at < F.col(stop)))
    measures = measure_history.select(
        F.col("notation").alias("_measure"), *[F.col("label" if c == "m_label" else c).alias(c) for c in MEASURE_ATTRIBUTES],
        F.col("valid_from").alias("_m_from"), F.col("valid_to").alias("_m_to"),
    )
    typed = station_history.select(*station_attributes(station_history), F.col("valid_from").alias("_s_from"), F.col("valid_to").alias("_s_to"))
    stations = typed.select(
        F.col("notation").alias("_station"), *[F.col("label" if c == "s_label" else c).alias(c) for c in STATION_ATTRIBUTES],
        "_s_from", "_s_to",
    )
    dated = rollup.join(F.broadcast(cutoffs), "reading_date")
    with_measure = dated.join(measures, (F.col("measure") == F.col("_measure")) & valid("_m_from", "_m_to"), "left")
    whole = with_measure.join(stations, (F.col("station") == F.col("_station")) & valid("_s_from", "_s_to"), "left")
    return whole.select(*rollup.columns, *MEASURE_ATTRIBUTES, *STATION_ATTRIBUTES)
