"""The readings fact: union of the two feeds, choice among repeated keys, upserts.

A reading is keyed by ``(dateTime, measure)``. The feeds deliver the same key many times:
slow measures repeat in every poll, the archive repeats lines and overlaps the polls. The
fact keeps one row per key, choosing the preferred candidate:

1. a live reading before an archive one;
2. among live readings, the one of the latest poll;
3. then the larger value, a NULL value after any number (NaN ranks above every number).

The choice is a ``max`` over a struct, so it is an ordinary hash aggregate with map-side
partial aggregation; the shuffle is on the full key, so a measure that reports every second
spreads over all tasks instead of landing in one. For a table of days the same shuffle also puts
the rows in the order of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.expressions import utc_date

KEY = ["dateTime", "measure"]
#: The order of a fact that is stored by UTC date. It holds the whole key, so equal keys lie together.
DAY_ORDER = ["reading_date", "measure", "dateTime"]


def union_readings(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Live and archive readings together, every repeat kept (a multiset union)."""
    cols = ["dateTime", "measure", "value"]
    return live.select(*cols).unionByName(archive.select(*cols))


def candidates(live: DataFrame, archive: DataFrame | None = None) -> DataFrame:
    """Readings with a preference rank: ``(is_live, fetched_at, has_value, value)``.

    ``live`` carries ``fetched_at``; archive rows have none.
    """
    parts = [
        live.select(
            *KEY,
            "value",
            F.struct(
                F.lit(True).alias("is_live"),
                F.col("fetched_at"),
                F.col("value").isNotNull().alias("has_value"),
                F.col("value"),
            ).alias("rank"),
        )
    ]
    if archive is not None:
        parts.append(
            archive.select(
                *KEY,
                "value",
                F.struct(
                    F.lit(False).alias("is_live"),
                    F.lit(None).cast("timestamp").alias("fetched_at"),
                    F.col("value").isNotNull().alias("has_value"),
                    F.col("value"),
                ).alias("rank"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def choose(cands: DataFrame, key: list[str] = KEY) -> DataFrame:
    """One row per key with the preferred candidate's value (see the module docstring)."""
    return cands.groupBy(*key).agg(F.max("rank").alias("best")).select(
        *key, F.col("best.value").alias("value")
    )


def build_facts(live: DataFrame, archive: DataFrame | None = None, by_day: bool = False) -> DataFrame:
    """The fact from scratch: one row per ``(dateTime, measure)`` of the candidates.

    With ``by_day`` it also has its ``reading_date`` and comes in the order it is stored in. The
    candidates are put in that order before the choice, so writing them takes no second shuffle.
    """
    cands = candidates(live, archive)
    if not by_day:
        return choose(cands)
    return choose(with_reading_date(cands).repartitionByRange(*DAY_ORDER), DAY_ORDER)


def with_reading_date(df: DataFrame) -> DataFrame:
    """Add the UTC ``reading_date`` the fact is partitioned by."""
    return df.withColumn("reading_date", utc_date("dateTime"))


def after_high_water(df: DataFrame, mark, column: str = "dateTime", inclusive: bool = False) -> DataFrame:
    """Rows beyond the mark (``>``, or ``>=`` when inclusive); all rows without a mark."""
    if mark is None:
        return df
    c = F.col(column)
    return df.where(c >= F.lit(mark) if inclusive else c > F.lit(mark))


def upsert(existing: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows whose key the batch lacks, plus every batch row (batch rows win); NULL equals NULL."""
    other = batch.select(*[F.col(k).alias(f"batch_{k}") for k in keys]).distinct()
    same = [existing[k].eqNullSafe(F.col(f"batch_{k}")) for k in keys]
    keep = existing.join(other, same, "left_anti")
    return keep.unionByName(batch.select(*existing.columns))
