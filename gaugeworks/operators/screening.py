"""Preparing series for analysis: one hourly time axis for all measures, and readings that a faulty sensor sent.

As in :mod:`gaugeworks.operators.series`, no step orders a measure's whole series in one task: readings are
dealt out and ordered by day or hour, and only one row per day or hour of a measure is ordered beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.functions.expressions import utc_date
from gaugeworks.operators.series import median

_UP_TO_NOW = (Window.unboundedPreceding, 0)


def finite(rows: DataFrame) -> DataFrame:
    """Rows whose ``value`` is a finite number."""
    return rows.where(F.abs("value") < float("inf"))


def hourly(rows: DataFrame, max_gap: float = 6) -> DataFrame:
    """One row per ``measure`` and full UTC hour from its first reading to its last.

    ``source`` is ``read`` where a reading has exactly that time, ``filled`` where the readings around the
    hour are at most ``max_gap`` hours apart and the value lies on the line between them, else ``missing``.
    """
    reading = F.struct(F.unix_micros("dateTime").alias("at"), "value")
    dealt = rows.withColumn("hour", F.date_trunc("hour", "dateTime")).repartition("measure", "hour")
    hours = dealt.groupBy("measure", "hour").agg(
        F.min(reading).alias("next"), F.max(reading).alias("last")
    )
    earlier = Window.partitionBy("measure").orderBy("hour")
    start = F.coalesce(F.lag("hour").over(earlier) + F.expr("INTERVAL 1 HOUR"), F.col("hour"))
    spans = hours.select("measure", "hour", "next", start.alias("start"), F.lag("last").over(earlier).alias("before"))
    # The hours after the last reading of one hour, up to the first reading of the next that has any.
    each = spans.select("measure", "next", "before", F.explode(F.expr("sequence(start, hour, INTERVAL 1 HOUR)")).alias("hour_at"))
    at, gap = F.unix_micros("hour_at"), F.col("next.at") - F.col("before.at")
    line = F.col("before.value") + (F.col("next.value") - F.col("before.value")) * ((at - F.col("before.at")) / gap)
    source = F.when(F.col("next.at") == at, "read").when(gap <= int(max_gap * 3_600_000_000), "filled").otherwise("missing")
    value = F.when(F.col("source") == "read", F.col("next.value")).when(F.col("source") == "filled", F.round(line, 9))
    known = each.withColumn("source", source).where("source = 'read' OR before IS NOT NULL")
    return known.select("measure", "hour_at", value.alias("value"), "source")


def steps(rows: DataFrame) -> DataFrame:
    """Add to each reading the steps from the one before (``rise``) and to the one after (``onward``), and its ``run``.

    Consecutive readings of equal value share a ``run``, also over days. Steps are rounded to 6 decimals.
    """
    by_time = Window.partitionBy("measure", "day").orderBy("dateTime")
    near = rows.withColumn("day", utc_date("dateTime")).repartition("measure", "day").withColumns(
        {"before": F.lag("value").over(by_time), "after": F.lead("value").over(by_time)}
    )
    changed = F.coalesce((F.col("value") != F.col("before")).cast("int"), F.lit(0))
    near = near.withColumn("changes", F.sum(changed).over(by_time.rowsBetween(*_UP_TO_NOW)))

    by_day = Window.partitionBy("measure").orderBy("day")
    days = near.groupBy("measure", "day").agg(
        F.min_by("value", "dateTime").alias("first"), F.max_by("value", "dateTime").alias("last"), F.max("changes").alias("within")
    )
    days = days.withColumns({"day_before": F.lag("last").over(by_day), "day_after": F.lead("first").over(by_day)})
    # A day's own first run is a new one unless the day before ended on the same value.
    new = F.coalesce((F.col("day_before") != F.col("first")).cast("int"), F.lit(1))
    opened = F.sum(new + F.col("within")).over(by_day.rowsBetween(*_UP_TO_NOW)) - F.col("within")
    joined = near.join(days.select("measure", "day", "day_before", "day_after", opened.alias("opened")), ["measure", "day"])
    return joined.select(
        "dateTime", "measure", "value",
        F.round(F.col("value") - F.coalesce("before", "day_before"), 6).alias("rise"),
        F.round(F.coalesce("after", "day_after") - F.col("value"), 6).alias("onward"),
        (F.col("opened") + F.col("changes")).alias("run"),
    )


def faults(stepped: DataFrame, factor: float = 5, stuck_hours: float = 24) -> DataFrame:
    """The faulty readings among those with :func:`steps`, with their ``fault``.

    A ``spike`` stands out from both neighbours, to the same side, by more than ``factor`` times the median
    size of the measure's steps other than zero. A ``stuck`` reading is one of a run of equal values whose
    first and last are at least ``stuck_hours`` apart. ``stepped`` is read several times.
    """
    sizes = stepped.where("rise <> 0").select("measure", F.abs("rise").alias("size"))
    limits = median(sizes, "measure", "size", "usual").select("measure", F.round(F.col("usual") * factor, 6).alias("limit"))
    span = F.unix_micros(F.max("dateTime")) - F.unix_micros(F.min("dateTime"))
    stuck = stepped.groupBy("measure", "run").agg(span.alias("span")).where(F.col("span") >= int(stuck_hours * 3_600_000_000))

    rise, onward, limit = F.col("rise"), F.col("onward"), F.col("limit")
    spiked = ((rise > limit) & (onward < -limit)) | ((rise < -limit) & (onward > limit))
    columns = ["dateTime", "measure", "value"]
    spikes = stepped.where("rise * onward < 0").join(limits, "measure").where(spiked).select(*columns, F.lit("spike").alias("fault"))
    return spikes.unionAll(stepped.join(stuck, ["measure", "run"], "left_semi").select(*columns, F.lit("stuck").alias("fault")))
