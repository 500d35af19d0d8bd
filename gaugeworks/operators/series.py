"""Judging whole series: exact percentiles, rain within 24 hours, episodes of high water.

A gauge may report every second for years, so no step orders a measure's whole series in one
task. Order matters only within a day; what earlier days contribute is carried over as a sum.
A plain join on the measure would bring all its readings into one task, so they are dealt out to several for
it, and by measure and day before they are ordered.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.functions.expressions import utc_date
from gaugeworks.operators.hot_keys import join_dealt

#: The sketch that narrows a percentile down is at most one in so many ranks off.
SKETCH_ACCURACY = 10_000
_UP_TO_NOW = (Window.unboundedPreceding, 0)


def numbers_of(fact: DataFrame, measures: DataFrame) -> DataFrame:
    """The readings of the given ``measures`` (column ``notation``) that have a time and a number."""
    usable = fact.where(F.col("dateTime").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value"))
    keys = measures.select(F.col("notation").alias("measure")).distinct()
    return join_dealt(usable.select("measure", "dateTime", "value"), keys, "measure", "left_semi")


def values_at_ranks(
    rows: DataFrame, key: str, value: str, share: float, ranks: dict[str, Callable[[Column], Column]]
) -> DataFrame:
    """Per ``key``, the exact values at some ranks near ``share`` of its rows, and ``rows``, their number.

    ``ranks`` names each wanted value and gives its rank (from 1) for a number of rows. A sketch of fixed
    size brackets the ranks; only distinct values within that bracket are then ordered, so no
    task holds all values of a key. ``value`` must not be NULL or NaN.
    """
    margin = 2 / SKETCH_ACCURACY
    around = F.percentile_approx(value, [max(share - margin, 0.0), min(share + margin, 1.0)], SKETCH_ACCURACY)
    brackets = rows.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), around.alias("bracket"))
    near = join_dealt(rows, brackets, key).where(F.col(value) <= F.col("bracket")[1])
    # All values below the bracket are counted as one, under NULL, which comes first.
    at = F.when(F.col(value) >= F.col("bracket")[0], F.col(value)).alias("at")
    counts = near.groupBy(key, "rows", at).agg(F.count(F.lit(1)).alias("n"))
    reached = F.sum("n").over(Window.partitionBy(key).orderBy(F.asc_nulls_first("at")).rowsBetween(*_UP_TO_NOW))
    first = {name: F.min(F.when(F.col("reached") >= rank(F.col("rows")), F.struct("at"))) for name, rank in ranks.items()}
    found = counts.withColumn("reached", reached).groupBy(key, "rows").agg(*[c.alias(name) for name, c in first.items()])
    missed = F.raise_error(F.lit("a rank lies outside its bracket")).cast("double")
    return found.select(key, "rows", *[F.coalesce(F.col(name)["at"], missed).alias(name) for name in ranks])


def percentile(rows: DataFrame, key: str, value: str, pct: float, out: str) -> DataFrame:
    """Per ``key``, the smallest value that at least ``pct`` percent of its rows do not exceed."""
    rank = lambda n: F.greatest(F.ceil(n * F.lit(Decimal(str(pct))) / 100), F.lit(1))
    return values_at_ranks(rows, key, value, pct / 100, {out: rank}).select(key, out)


def median(rows: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Per ``key``, the exact median; of an even number of rows the mean of the middle two."""
    middle = {"lower": lambda n: F.floor((n + 1) / 2), "upper": lambda n: F.floor(n / 2) + 1}
    found = values_at_ranks(rows, key, value, 0.5, middle)
    return found.select(key, ((F.col("lower") + F.col("upper")) / 2).alias(out))


def rain_peaks(rows: DataFrame) -> DataFrame:
    """Per measure, the largest sum of values within 24 hours, when it was first reached, and its readings.

    The 24 hours before a reading are its own day so far and the end of the day before. Each day is
    summed up from its start and, for the readings of the day after it, from its end.
    """
    dated = rows.withColumn("day", utc_date("dateTime")).repartition("measure", "day")
    so_far = Window.partitionBy("measure", "day").orderBy("dateTime").rowsBetween(*_UP_TO_NOW)
    today = dated.select(
        "measure",
        F.date_sub("day", 1).alias("day"),
        (F.col("dateTime") - F.expr("INTERVAL 24 HOURS")).alias("at"),
        F.col("dateTime").alias("asked"),
        F.sum("value").over(so_far).alias("total"),
        F.count("value").over(so_far).alias("readings"),
    )
    events = today.unionByName(dated.select("measure", "day", F.col("dateTime").alias("at"), "value"), allowMissingColumns=True)
    # A reading of exactly 24 hours ago no longer counts, so at equal times the question comes first.
    after = Window.partitionBy("measure", "day").orderBy(F.desc("at"), F.col("asked").isNull()).rowsBetween(*_UP_TO_NOW)
    sums = events.select(
        "measure", "asked",
        F.round(F.col("total") + F.coalesce(F.sum("value").over(after), F.lit(0.0)), 3).alias("total"),
        (F.col("readings") + F.count("value").over(after)).alias("readings"),
    ).where(F.col("asked").isNotNull())
    best = F.max(F.struct("total", (-F.unix_micros("asked")).alias("earlier"), "readings")).alias("best")
    return sums.groupBy("measure").agg(best).select(
        "measure",
        F.col("best.total").alias("peak_total"),
        F.timestamp_micros(-F.col("best.earlier")).alias("peak_at"),
        F.col("best.readings").alias("readings"),
    )


def high_episodes(rows: DataFrame, pct: float = 95) -> DataFrame:
    """Every unbroken run of readings above the measure's own ``pct`` percentile, with its peak.

    Readings of one run have the same last lower reading before them. A run that was under way at
    midnight takes it from an earlier day, so runs over many days need no stitching. The threshold is repeated
    for every day of its measure, so that one shuffle by measure and day serves both its join and the order.
    """
    dated = rows.withColumn("day", utc_date("dateTime"))
    limits = percentile(rows, "measure", "value", pct, "threshold")
    # One row per measure and day fits beside their readings; a merge join would sort those once more.
    daily_limits = dated.select("measure", "day").distinct().join(limits, "measure").hint("shuffle_hash")
    judged = dated.repartition("measure", "day").join(daily_limits, ["measure", "day"]).withColumn(
        "low_at", F.when(F.col("value") <= F.col("threshold"), F.col("dateTime"))
    )
    earlier = Window.partitionBy("measure").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = judged.groupBy("measure", "day").agg(F.max("low_at").alias("last_low")).select(
        "measure", "day", F.max("last_low").over(earlier).alias("before")
    )
    so_far = Window.partitionBy("measure", "day").orderBy("dateTime").rowsBetween(*_UP_TO_NOW)
    high = judged.withColumn("within", F.max("low_at").over(so_far)).where("low_at is null")
    runs = high.join(days, ["measure", "day"]).withColumn("run", F.coalesce("within", "before"))
    peak = F.max(F.struct("value", (-F.unix_micros("dateTime")).alias("earlier"))).alias("peak")
    return runs.groupBy("measure", "threshold", "run").agg(
        F.min("dateTime").alias("start_at"), F.max("dateTime").alias("end_at"), F.count(F.lit(1)).alias("readings"), peak
    ).select(
        "measure", "start_at", "end_at", "readings", "threshold",
        F.col("peak.value").alias("peak_value"),
        F.timestamp_micros(-F.col("peak.earlier")).alias("peak_at"),
    )
