"""Finding the nearest place of a kind on a map of metres."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Width of the grid's cells in the first search, in metres.
FIRST_CELL = 4000.0


def nearest(asked: DataFrame, places: DataFrame, first_cell: float = FIRST_CELL) -> DataFrame:
    """For each row of ``asked`` (``id``, ``kind``, ``x``, ``y``) the nearest of ``places`` of its kind.

    Returns ``id``, ``kind``, ``place`` and ``distance``; at equal distance the smallest ``place``
    wins. Both are NULL without coordinates or without a place of that kind. ``places`` has
    ``place``, ``kind``, ``x`` and ``y``; those without coordinates are left out.

    Each search meets only places in a row's own grid cell and the eight around it. A place found
    no farther away than a cell is wide is the nearest of all; the other rows search again in
    cells twice as wide.
    """
    placed = places.where("x is not null and y is not null").select(
        "kind", "place", F.col("x").cast("double").alias("px"), F.col("y").cast("double").alias("py")
    ).distinct().checkpoint()
    asked = asked.select("id", "kind", F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y"))
    known = placed.select("kind").distinct()
    waiting = asked.where("x is not null and y is not null").join(known, "kind", "left_semi").checkpoint()
    corners = placed.select("px", "py").unionAll(waiting.select("x", "y"))
    left, right, low, high = corners.agg(F.min("px"), F.max("px"), F.min("py"), F.max("py")).first()
    width = 0.0 if left is None else max(right - left, high - low)

    cell, found = first_cell, []
    around = F.expr("sequence(-1, 1)")
    while not waiting.isEmpty():
        def number(c: str) -> F.Column:
            return F.floor(F.col(c) / cell)

        looking = waiting.withColumn("dx", F.explode(around)).withColumn("dy", F.explode(around))
        looking = looking.select("id", "kind", "x", "y", (number("x") + F.col("dx")).alias("cx"), (number("y") + F.col("dy")).alias("cy"))
        met = looking.join(placed.withColumns({"cx": number("px"), "cy": number("py")}), ["kind", "cx", "cy"])
        distance = F.sqrt((F.col("x") - F.col("px")) ** 2 + (F.col("y") - F.col("py")) ** 2)
        best = met.groupBy("id", "kind").agg(F.min(F.struct(distance.alias("distance"), "place")).alias("best"))
        tried = waiting.join(best, ["id", "kind"], "left").checkpoint()
        sure = F.coalesce(F.col("best.distance") <= cell, F.lit(False)) | F.lit(cell > width)
        found.append(tried.where(sure).select("id", "kind", "best.place", "best.distance"))
        waiting = tried.where(~sure).drop("best")
        cell *= 2
    if not found:
        return asked.select("id", "kind", F.lit(None).cast(placed.schema["place"].dataType).alias("place"), F.lit(None).cast("double").alias("distance"))
    return asked.select("id", "kind").join(reduce(DataFrame.unionByName, found), ["id", "kind"], "left")


def within(asked: DataFrame, places: DataFrame, most: float) -> DataFrame:
    """Every row of ``asked`` (``id``, ``x``, ``y``) with each of ``places`` (``place``, ``x``, ``y``) at most ``most`` metres away.

    Returns ``id``, ``place`` and ``distance``; rows without coordinates meet none. Only places in a row's
    own cell of a grid and the eight around it are measured.
    """
    cell = float(most) or 1.0
    number = lambda c, step: F.floor(F.col(c).cast("double") / cell) + step
    around = F.expr("sequence(-1, 1)")
    looking = asked.withColumn("dx", F.explode(around)).withColumn("dy", F.explode(around))
    looking = looking.select("id", "x", "y", number("x", F.col("dx")).alias("cx"), number("y", F.col("dy")).alias("cy"))
    zero = F.lit(0)
    filed = places.select("place", F.col("x").alias("px"), F.col("y").alias("py"), number("x", zero).alias("cx"), number("y", zero).alias("cy"))
    away = [F.col(a).cast("double") - F.col(b).cast("double") for a, b in (("x", "px"), ("y", "py"))]
    met = looking.join(filed, ["cx", "cy"]).withColumn("distance", F.sqrt(away[0] * away[0] + away[1] * away[1]))
    return met.where(F.col("distance") <= most).select("id", "place", "distance")
