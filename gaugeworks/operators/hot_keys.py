"""Joining a table in which a few keys hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than one in this many rows is hot; so there are never more hot keys than that.
HOT_SHARE = 1000
#: Parts that the rows of every key are dealt out to by ``join_dealt``.
PARTS = 32


def join_hot(rows: DataFrame, values: DataFrame, key: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``values``, which has one row per ``key`` and how many rows that key has (``n``).

    ``total`` is the sum of all ``n``. The values of hot keys are sent to every task, so that their rows are
    never brought together; all other keys are joined as usual. Both tables are read twice.
    """
    hot = F.col("n") > total // HOT_SHARE
    few = F.broadcast(values.where(hot).drop("n"))
    others = rows.join(few.select(key), key, "left_anti").join(values.where(~hot).drop("n"), key)
    return rows.join(few, key).unionAll(others)


def join_dealt(rows: DataFrame, values: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join of ``rows`` with ``values``, which has one row per ``key``, where no task gets all rows of a busy key.

    The rows of each key are dealt out by their content and the values repeated for every part. This needs no
    count of rows beforehand and reads both tables once, so it suits small ``values``. ``how`` is
    'inner' or 'left_semi'.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(PARTS)))
    repeated = values.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))
    return dealt.join(repeated, [key, "_part"], how).drop("_part")
