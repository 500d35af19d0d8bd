"""Flood review and warning: events over many stations, the delay after rain, the level expected next.

Series are summed up per hour or per day before anything is ordered or paired, so no task
holds a measure's whole series of readings.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.functions.expressions import utc_date
from gaugeworks.operators.components import components
from gaugeworks.operators.nearby import within

#: Days of history that a forecast learns from, and the age in days at which a reading counts 1/e.
HISTORY_DAYS, MEMORY_DAYS = 28, 3.0
#: Share of the rise from one day to the next that a forecast expects to go on.
TREND = 0.7


def _seconds(hours: float) -> Column:
    return F.make_dt_interval(secs=F.lit(hours * 3600))


# Events -------------------------------------------------------------------------------


def _numbered_spells(spans: DataFrame, by: list[str], wait: Column, out: str) -> DataFrame:
    """Number the spells of each group: spans (``start_at``, ``end_at``) no more than ``wait`` apart share one."""
    by_time = Window.partitionBy(*by).orderBy("start_at", "end_at")
    ended = F.max("end_at").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((F.col("start_at") > ended + wait).cast("int"), F.lit(1))
    number = F.sum("_opens").over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    return spans.withColumn("_opens", opens).withColumn(out, number).drop("_opens")


def flood_events(episodes: DataFrame, max_km: float = 40, max_wait: float = 3) -> DataFrame:
    """Join episodes of high water that are near each other in place and time into events.

    ``episodes`` has ``measure``, ``station``, ``x``, ``y`` (metres), ``start_at`` and ``end_at``; those without
    coordinates are left out. Two are linked if at most ``max_km`` apart and if their spans overlap or lie at most
    ``max_wait`` hours apart; chains of links make an event.

    Episodes at one place are joined first, within each day and then over days. The spells that
    remain at a place are further than ``max_wait`` apart, so two places share no more links than
    they have spells. A spell's inner gaps are short enough that whatever meets the spell also
    meets one of its episodes.
    """
    wait = _seconds(max_wait)
    place = F.struct(F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y"))
    placed = episodes.where("x is not null and y is not null").withColumns({"place": place, "day": utc_date("start_at")})
    placed = _numbered_spells(placed, ["place", "day"], wait, "part").checkpoint()
    span = F.min("start_at").alias("start_at"), F.max("end_at").alias("end_at")
    parts = _numbered_spells(placed.groupBy("place", "day", "part").agg(*span), ["place"], wait, "spell").checkpoint()
    spells = parts.groupBy(F.struct("place", "spell").alias("spell")).agg(*span)

    places = placed.select("place").distinct()
    spots = places.select("place", "place.x", "place.y")
    near = within(spots.withColumnRenamed("place", "id"), spots, 1000 * max_km).where("id < place").select("id", "place")
    # Spans drawn out by the wait overlap where the later one starts, so that day alone brings them together.
    days = F.explode(F.sequence(utc_date("start_at"), utc_date(F.col("end_at") + wait))).alias("day")
    drawn = spells.select("spell", "start_at", (F.col("end_at") + wait).alias("until"), days)
    first = drawn.select(F.col("spell.place").alias("id"), F.col("spell").alias("a"), F.col("start_at").alias("a_start"), F.col("until").alias("a_until"), "day")
    second = drawn.withColumn("place", F.col("spell.place"))
    meet = (F.col("start_at") <= F.col("a_until")) & (F.col("a_start") <= F.col("until"))
    links = first.join(near, "id").join(second, ["place", "day"]).where(
        meet & (F.col("day") == utc_date(F.greatest("start_at", "a_start")))
    ).select("a", F.col("spell").alias("b"))

    joined = placed.join(parts.select("place", "day", "part", F.struct("place", "spell").alias("node")), ["place", "day", "part"])
    roots = components(links)
    return joined.join(roots, "node", "left").groupBy(F.coalesce("root", "node").alias("event")).agg(
        F.min(F.struct("start_at", "measure")).alias("first"),
        F.max("end_at").alias("end_at"),
        F.count(F.lit(1)).alias("episodes"),
        F.count_distinct("measure").alias("measures"),
        F.count_distinct("station").alias("stations"),
    ).select(F.col("first.measure").alias("first_measure"), "first.start_at", "end_at", "episodes", "measures", "stations")


# Rain and rise ------------------------------------------------------------------------


def hourly_sums(rows: DataFrame) -> DataFrame:
    """``total`` and ``mean`` of each measure's readings per UTC hour."""
    hour = F.date_trunc("hour", "dateTime").alias("hour")
    return rows.groupBy("measure", hour).agg(F.sum("value").alias("total"), F.avg("value").alias("mean"))


def rain_response(
    hours: DataFrame, levels: DataFrame, gauges: DataFrame, max_km: float = 100, max_lag: int = 24, min_hours: int = 48
) -> DataFrame:
    """For each level, the lag in hours at which its rise follows the rain at the nearest suitable gauge best.

    ``hours`` are :func:`hourly_sums`, read several times; ``levels`` and ``gauges`` have ``measure``, ``x`` and ``y``
    (metres). A gauge within ``max_km`` suits a level if, for every lag from 0 to ``max_lag`` (at most 24),
    at least ``min_hours`` hours have both rain and the rise that many hours later. Columns that
    have no value are NULL: without a suitable gauge, or where rain or rise never vary.

    Each day's hours are bits of one number, so gauges are judged with one row per day.
    """
    if not 0 <= max_lag <= 24:
        raise ValueError("max_lag must lie between 0 and 24 hours")
    day = F.date_trunc("day", "hour")
    slot = (F.unix_seconds("hour") - F.unix_seconds("day")).cast("long") / 3600
    rain = hours.join(gauges.select("measure").distinct(), "measure", "left_semi").withColumn("day", day)
    rain = rain.select(F.col("measure").alias("gauge"), "day", slot.cast("int").alias("rain_slot"), F.round("total", 9).alias("rain"))

    by_hour = Window.partitionBy("measure").orderBy("hour")
    before = hours.join(levels.select("measure").distinct(), "measure", "left_semi").withColumns(
        {"hour_before": F.lag("hour").over(by_hour), "mean_before": F.lag("mean").over(by_hour)}
    )
    rises = before.where("hour_before = hour - INTERVAL 1 HOUR").select("measure", "hour", F.round(F.col("mean") - F.col("mean_before"), 9).alias("rise"))
    # A rise may answer rain of its own day or of the day before.
    days = F.explode(F.array(day, day - F.expr("INTERVAL 24 HOURS"))).alias("day")
    rises = rises.select("measure", "hour", "rise", days).select("measure", "day", slot.cast("int").alias("rise_slot"), "rise")

    bits = lambda c: F.bit_or(F.expr(f"shiftleft(1L, {c})"))
    rain_days = rain.groupBy("gauge", "day").agg(bits("rain_slot").alias("rained"))
    rise_days = rises.groupBy("measure", "day").agg(bits("rise_slot").alias("rose"))
    near = within(levels.withColumnRenamed("measure", "id"), gauges.withColumnRenamed("measure", "place"), 1000 * max_km)
    near = near.select(F.col("id").alias("measure"), F.col("place").alias("gauge"), "distance")
    pairs = [F.sum(F.bit_count(F.col("rained").bitwiseAND(F.shiftright("rose", lag)))) for lag in range(max_lag + 1)]
    fewest = F.least(*pairs) if max_lag else pairs[0]
    suitable = near.join(rain_days, "gauge").join(rise_days, ["measure", "day"]).groupBy("measure", "gauge", "distance").agg(fewest.alias("fewest"))
    chosen = suitable.where(F.col("fewest") >= min_hours).groupBy("measure").agg(F.min(F.struct("distance", "gauge")).alias("near"))
    chosen = chosen.select("measure", "near.gauge", F.col("near.distance").alias("distance_m")).checkpoint()

    lag = F.col("rise_slot") - F.col("rain_slot")
    paired = chosen.join(rain, "gauge").join(rises, ["measure", "day"]).where(lag.between(0, max_lag))
    varies = (F.min("rain") < F.max("rain")) & (F.min("rise") < F.max("rise"))
    strength = F.try_divide(F.covar_pop("rain", "rise"), F.stddev_pop("rain") * F.stddev_pop("rise"))
    lags = paired.groupBy("measure", lag.alias("lag")).agg(F.round(F.when(varies, strength), 6).alias("correlation"))
    best = lags.where("correlation is not null").groupBy("measure").agg(F.max(F.struct("correlation", (-F.col("lag")).alias("sooner"))).alias("best"))
    return levels.select("measure").join(chosen, "measure", "left").join(best, "measure", "left").select(
        "measure", "gauge", "distance_m", (-F.col("best.sooner")).cast("long").alias("lag_hours"), F.col("best.correlation").alias("correlation")
    )


# Forecast -----------------------------------------------------------------------------


def forecast_levels(rows: DataFrame, start: dt.datetime) -> DataFrame:
    """The level expected at ``start`` and each of the 23 hours after it, beside the reading of exactly that time.

    ``rows`` are finite readings; measures without one in the 24 hours before ``start`` are left out.
    The forecast learns from the ``HISTORY_DAYS`` before ``start``, recent readings counting most. It is a
    daily wave fitted by least squares, plus what readings around that hour of the day usually
    add to it, plus how far the last day lay above it and most of its rise over the day before.
    All of it follows from sums per measure and hour of the day, made in one pass. With little
    history it tends to the mean.
    """
    begin = F.lit(start.isoformat(sep=" ")).cast("timestamp")
    past = rows.where((F.col("dateTime") < begin) & (F.col("dateTime") >= begin - F.make_dt_interval(days=F.lit(HISTORY_DAYS))))
    age = (F.unix_micros(begin) - F.unix_micros("dateTime")) / 86_400e6
    turn = lambda at: F.pmod(F.unix_seconds(at), F.lit(86_400)) * (2 * math.pi / 86_400)
    known = past.select(
        "measure", "value", F.exp(-age / MEMORY_DAYS).alias("w"), F.ceil(age).alias("day"),
        F.hour(F.col("dateTime") + F.expr("INTERVAL 30 MINUTES")).alias("hour"), F.cos(turn("dateTime")).alias("c"), F.sin(turn("dateTime")).alias("s"),
    )
    terms = {"n": "1D", "v": "value", "c": "c", "s": "s", "cc": "c * c", "ss": "s * s", "cs": "c * s", "cv": "c * value", "sv": "s * value"}
    hourly = known.groupBy("measure", "hour").agg(
        *[F.sum(F.expr(f"w * {term}")).alias(name) for name, term in terms.items()],
        *[F.sum(F.expr(f"if(day = {day}, {terms[name]}, 0D)")).alias(f"{name}{day}") for day in (1, 2) for name in ("n", "v", "c", "s")],
    )
    names = [c for c in hourly.columns if c not in ("measure", "hour")]
    extra = F.map_from_entries(F.collect_list(F.struct("hour", F.struct("n", "v", "c", "s")))).alias("hours")
    total = hourly.groupBy("measure").agg(*[F.sum(c).alias(c) for c in names], extra).where("n1 > 0")

    # Least squares on centred terms; the first term keeps the wave small while there is little history.
    spread = lambda a, b, ab: F.col(ab) / F.col("n") - F.col(a) * F.col(b) / (F.col("n") * F.col("n"))
    little = 0.05 / F.col("n")
    cc, ss, cs = little + spread("c", "c", "cc"), little + spread("s", "s", "ss"), spread("c", "s", "cs")
    cv, sv = spread("c", "v", "cv"), spread("s", "v", "sv")
    fitted = total.withColumns({"a": (cv * ss - sv * cs) / (cc * ss - cs * cs), "b": (sv * cc - cv * cs) / (cc * ss - cs * cs)})
    fitted = fitted.withColumn("base", F.expr("(v - a * c - b * s) / n"))
    above = {day: f"try_divide(v{day} - base * n{day} - a * c{day} - b * s{day}, n{day})" for day in (1, 2)}
    fitted = fitted.withColumns({"lately": F.expr(f"{above[1]} * n1 / (n1 + 1)"), "fewer": F.least("n1", "n2")})
    fitted = fitted.withColumn("trend", F.expr(f"coalesce({TREND}D * ({above[1]} - {above[2]}) * fewer / (fewer + 4), 0D)"))

    ahead = fitted.withColumn("forecast_at", F.explode(F.sequence(begin, begin + F.expr("INTERVAL 23 HOURS"), F.expr("INTERVAL 1 HOUR"))))
    ahead = ahead.withColumn("usual", F.try_element_at("hours", F.hour(F.col("forecast_at") + F.expr("INTERVAL 30 MINUTES"))))
    by_hour = F.expr("coalesce((usual.v - base * usual.n - a * usual.c - b * usual.s) / (usual.n + 1), 0D)")
    wave = F.col("base") + F.col("a") * F.cos(turn("forecast_at")) + F.col("b") * F.sin(turn("forecast_at"))
    days = 0.5 + (F.unix_seconds("forecast_at") - F.unix_seconds(begin)) / 86_400  # since the middle of the last day
    expected = ahead.select("measure", "forecast_at", (wave + by_hour + F.col("lately") + F.col("trend") * days).alias("forecast"))
    measured = rows.where((F.col("dateTime") >= begin) & (F.col("dateTime") < begin + F.expr("INTERVAL 24 HOURS")))
    return expected.join(measured.select("measure", F.col("dateTime").alias("forecast_at"), F.col("value").alias("actual")), ["measure", "forecast_at"], "left")
