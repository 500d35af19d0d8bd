"""Point-in-time views: attributes valid at each reading's time, and station health as it
stood at every poll.

Both rest on the type-2 histories. A version is valid at ``t`` when
``valid_from <= t < valid_to`` (an open version has no end).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.functions.expressions import compact_or_scalar, first_or_scalar, utc_date


def readings_as_of(fact: DataFrame, measure_history: DataFrame, station_history: DataFrame) -> DataFrame:
    """Each reading with the measure and station versions valid at its own time.

    The joins are equi-joins on the key with the validity test as an extra condition; a
    key has few versions, so the history side stays small and is broadcast by adaptive
    execution when its measured size allows, with a sort-merge join otherwise.
    """
    mh = measure_history.select(
        F.col("notation").alias("m_key"), F.col("label").alias("m_label"), "unitName", "station",
        F.col("valid_from").alias("m_from"), F.col("valid_to").alias("m_to"),
    ).alias("m")
    sh = station_history.select(
        F.col("notation").alias("s_key"),
        compact_or_scalar("label").alias("s_label"),
        F.trim(first_or_scalar("lat")).cast("double").alias("latitude"),
        F.trim(first_or_scalar("long")).cast("double").alias("longitude"),
        compact_or_scalar("status").alias("status"),
        F.col("valid_from").alias("s_from"), F.col("valid_to").alias("s_to"),
    ).alias("s")
    f = fact.select("dateTime", "measure", "value").alias("f")
    t = F.col("f.dateTime")
    m_ok = (F.col("m.m_from") <= t) & (F.col("m.m_to").isNull() | (t < F.col("m.m_to")))
    s_ok = (F.col("s.s_from") <= t) & (F.col("s.s_to").isNull() | (t < F.col("s.s_to")))
    with_m = f.join(mh, (F.col("f.measure") == F.col("m.m_key")) & m_ok, "left")
    with_s = with_m.join(sh, (F.col("m.station") == F.col("s.s_key")) & s_ok, "left")
    return with_s.select(
        "f.dateTime", "f.measure", "f.value", "m.m_label", "m.unitName", "m.station",
        "s.s_label", "s.latitude", "s.longitude", "s.status",
    )


def merged_spans(spans: DataFrame, group: list[str]) -> DataFrame:
    """Each group's spans ``[start, stop)`` with those that overlap or touch joined into one."""
    longest = spans.groupBy(*group, "start").agg(F.max("stop").alias("stop"))
    line = Window.partitionBy(*group).orderBy("start")
    reached = F.max("stop").over(line.rowsBetween(Window.unboundedPreceding, -1))
    opened = longest.withColumn("_opens", F.when(reached >= F.col("start"), 0).otherwise(1))
    numbered = opened.withColumn("_nth", F.sum("_opens").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*group, "_nth").agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop("_nth")


def reporting_spans(live: DataFrame, archive: DataFrame, measure_history: DataFrame) -> DataFrame:
    """When each station was ``fresh`` (newest reading under 1 hour old) and ``alive`` (under 24 hours).

    A reading counts from its fetch (archive readings from the start) until it is too old, while
    its measure belongs to the station. Spans are joined within each hour first, so a measure
    that every region delivers does not bring all its polls into one task.
    """
    archived = archive.groupBy("measure").agg(F.max("dateTime").alias("last"))
    archived = archived.withColumn("fetched_at", F.lit("0001-01-01").cast("timestamp"))
    newest = live.groupBy("measure", "fetched_at").agg(F.max("dateTime").alias("last")).unionByName(archived)
    owners = measure_history.where(F.col("station").isNotNull()).select(
        F.col("notation").alias("measure"), "station", "valid_from", "valid_to"
    )
    limits = F.array(*[
        F.struct(F.lit(state).alias("state"), (F.col("last") + F.expr(f"INTERVAL {hours} HOURS")).alias("ends"))
        for state, hours in (("fresh", 1), ("alive", 24))
    ])
    spans = newest.where(F.col("last").isNotNull()).join(owners, "measure").select(
        "station", "fetched_at", "valid_from", "valid_to", F.inline(limits)
    )
    spans = spans.select(
        "station", "state", F.greatest("fetched_at", "valid_from").alias("start"), F.least("ends", "valid_to").alias("stop")
    ).where("start < stop")
    hourly = merged_spans(spans.withColumn("hour", F.date_trunc("hour", "start")), ["station", "state", "hour"])
    return merged_spans(hourly, ["station", "state"])


def steps_of(spans: DataFrame, start: str, stop: str, **counts: F.Column) -> DataFrame:
    """Spans as steps: each of ``counts`` is added at ``start`` and taken away at ``stop`` (NULL: never)."""
    ends = [
        F.struct(F.col(at).alias("at"), *[(by * c).cast("long").alias(name) for name, c in counts.items()])
        for at, by in ((start, 1), (stop, -1))
    ]
    valid = F.col(start).isNotNull() & (F.col(stop).isNull() | (F.col(start) < F.col(stop)))
    steps = spans.where(valid).select(F.inline(F.array(*ends))).where("at is not null")
    return steps.groupBy("at").agg(*[F.sum(name).alias(name) for name in counts])


def totals_at(asked: DataFrame, steps: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add to ``asked`` (with ``at``) the sums of the named steps at or before each instant.

    Totals run within a day, on top of one row per earlier day, so instants and steps are never paired.
    """
    marked = asked.withColumns({"_asked": F.lit(True)} | {n: F.lit(0).cast("long") for n in names})
    events = marked.unionByName(steps, allowMissingColumns=True).withColumn("_day", utc_date("at"))
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = events.groupBy("_day").agg(*[F.sum(n).alias(n) for n in names]).select(
        "_day", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_{n}") for n in names]
    )
    upto = Window.partitionBy("_day").orderBy("at", F.col("_asked").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    running = events.withColumns({n: F.sum(n).over(upto) for n in names}).where("_asked").join(before, "_day")
    return running.select(*asked.columns, *[(F.col(n) + F.col(f"_{n}")).alias(n) for n in names])


def health_timeline(
    polls: DataFrame,
    live: DataFrame,
    archive: DataFrame,
    station_history: DataFrame,
    measure_history: DataFrame,
) -> DataFrame:
    """Per good poll: stations fresh, stale and dead at its fetch time.

    ``polls`` holds ``poll_id`` and ``fetched_at`` of the good polls; ``live`` their
    readings with ``fetched_at``; ``archive`` the archive readings. A station is known from its
    first version on. Every span of a station adds one where it starts and takes one away where
    it ends; the running totals at a poll are its counts.
    """
    known = station_history.groupBy(F.col("notation").alias("station")).agg(
        F.min("valid_from").alias("since"),
        F.max(F.coalesce("valid_to", F.lit("9999-01-01").cast("timestamp"))).alias("till"),
    )
    spans = reporting_spans(live, archive, measure_history).join(known, "station").select(
        "state", F.greatest("start", "since").alias("start"), F.least("stop", "till").alias("stop")
    ).where("start < stop")
    spans = spans.unionByName(known.select(F.lit("known").alias("state"), F.col("since").alias("start"), F.col("till").alias("stop")))

    states = ("known", "alive", "fresh")
    steps = steps_of(spans, "start", "stop", **{s: (F.col("state") == s).cast("int") for s in states})
    totals = totals_at(polls.select("poll_id", F.col("fetched_at").alias("at")), steps, states)
    return totals.select(
        "poll_id", F.col("at"), F.col("known").alias("stations"), "fresh",
        (F.col("alive") - F.col("fresh")).alias("stale"), (F.col("known") - F.col("alive")).alias("dead"),
    )
