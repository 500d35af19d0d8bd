"""Type-2 history of the dimensions and the views derived from it.

A history table holds one row per version of a key: the fields of the item that opened
the version, ``valid_from`` and ``valid_to`` (NULL while open). Applying a load joins the
open versions to the load's items on the key (one shuffle on the key); versions closed
earlier are neither read nor written, so the work per load grows with the number of keys,
not with the length of the history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.functions.expressions import compact_or_scalar

VALIDITY = ["valid_from", "valid_to"]


class DuplicateKeyError(ValueError):
    """One load holds two different items with the same key."""


def _compared(c: str, is_json: bool) -> Column:
    """The value a field is compared by: array text in compact form, other text as is."""
    return compact_or_scalar(c) if is_json else F.col(c)


def distinct_items(items: DataFrame, key: str) -> DataFrame:
    """A load's items with a key, exact repeats counted once."""
    return items.where(F.col(key).isNotNull()).dropDuplicates()


def conflicting_keys(items: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Keys held by more than one distinct item within one load."""
    group = ["loaded_at", key] if "loaded_at" in items.columns else [key]
    return (
        distinct_items(items.select(*group, *[f for f in fields if f != key]), key)
        .groupBy(*group)
        .count()
        .where("count > 1")
    )


def check_unique_items(items: DataFrame, key: str, fields: list[str]) -> None:
    """Fail when a load holds two different items with one key."""
    bad = conflicting_keys(items, key, fields).limit(5).collect()
    if bad:
        raise DuplicateKeyError(f"different items share a {key} within one load: {[r[key] for r in bad]}")


def same_fields(fields: list[str], json_fields: tuple[str, ...], left: str, right: str) -> Column:
    """NULL-safe equality of every field between two aliased sides."""
    conds = [
        _compared(f"{left}.{f}", f in json_fields).eqNullSafe(_compared(f"{right}.{f}", f in json_fields))
        for f in fields
    ]
    return reduce(lambda x, y: x & y, conds)


def load_versions(
    open_: DataFrame | None,
    items: DataFrame,
    loaded_at,
    key: str,
    fields: list[str],
    json_fields: tuple[str, ...] = (),
) -> DataFrame:
    """The versions a load leaves open, and those it closes, from the versions open before it.

    A new key opens a version at ``loaded_at``; a key whose fields differ from its open
    version closes that version at ``loaded_at`` and opens a new one; unchanged keys and
    keys absent from the load stay as they are. ``items`` must hold distinct items with
    distinct keys (see :func:`check_unique_items`). ``open_`` is None before the first load.
    """
    at = F.lit(loaded_at).cast("timestamp")
    incoming = distinct_items(items.select(*fields), key)
    if open_ is None:
        return incoming.select(*fields, at.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"))

    j = open_.alias("o").join(incoming.alias("i"), F.col(f"o.{key}") == F.col(f"i.{key}"), "full_outer")
    has_o = F.col(f"o.{key}").isNotNull()
    has_i = F.col(f"i.{key}").isNotNull()
    changed = has_o & has_i & ~same_fields([f for f in fields if f != key], json_fields, "o", "i")

    old_version = F.struct(
        *[F.col(f"o.{f}").alias(f) for f in fields],
        F.col("o.valid_from").alias("valid_from"),
        F.when(changed, at).otherwise(F.lit(None).cast("timestamp")).alias("valid_to"),
    )
    new_version = F.struct(
        *[F.col(f"i.{f}").alias(f) for f in fields],
        at.alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
    )
    versions = F.filter(
        F.array(
            F.when(has_o, old_version),
            F.when(~has_o | changed, new_version),
        ),
        lambda v: v.isNotNull(),
    )
    return j.select(F.inline(versions))


def open_versions(history: DataFrame) -> DataFrame:
    """The current row of every key: its open version."""
    return history.where(F.col("valid_to").isNull())


def reopened(history: DataFrame, instant) -> DataFrame:
    """The history as it stood at ``instant``: later versions are left out, those closed later are open."""
    t = F.lit(instant).cast("timestamp")
    return history.where(F.col("valid_from") <= t).withColumn("valid_to", F.when(F.col("valid_to") <= t, F.col("valid_to")))


def as_of(history: DataFrame, instant) -> DataFrame:
    """The version of every key valid at ``instant``: ``valid_from <= t < valid_to``."""
    t = F.lit(instant).cast("timestamp")
    return history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))


def field_changes(
    history: DataFrame, key: str, fields: list[str], json_fields: tuple[str, ...] = ()
) -> DataFrame:
    """Every field that differs between consecutive versions of a key.

    Consecutive versions meet where one's ``valid_to`` equals the next one's ``valid_from``,
    so this is an equi-join on ``(key, time)`` rather than a window over a key's versions;
    a key with a very long history is split over tasks like any other.
    """
    prev = history.where(F.col("valid_to").isNotNull()).alias("p")
    nxt = history.alias("n")
    j = prev.join(
        nxt,
        (F.col(f"p.{key}") == F.col(f"n.{key}")) & (F.col("p.valid_to") == F.col("n.valid_from")),
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col(f"p.{f}").cast("string").alias("old_value"),
                F.col(f"n.{f}").cast("string").alias("new_value"),
                _compared(f"p.{f}", f in json_fields)
                .eqNullSafe(_compared(f"n.{f}", f in json_fields))
                .alias("same"),
            )
            for f in fields
            if f != key
        ]
    )
    return j.select(
        F.col(f"n.{key}").alias(key),
        F.col("n.valid_from").alias("changed_at"),
        F.inline(F.filter(entries, lambda e: ~e["same"])),
    ).drop("same")


def history_from_loads(
    items: DataFrame, key: str, fields: list[str], json_fields: tuple[str, ...] = ()
) -> DataFrame:
    """The history that applying every load in ``loaded_at`` order would leave, in one pass.

    Each key's appearances are ordered by load time; an appearance opens a version when it
    is the key's first or its fields differ from the previous appearance, and a version
    ends where the next one opens. The window runs per key over that key's appearances
    (at most one per load), so a partition never holds more than the load count per key.
    Equal to applying the loads one by one with :func:`load_versions`.
    """
    distinct = distinct_items(items.select("loaded_at", *fields), key)
    by_key = Window.partitionBy(key).orderBy("loaded_at")
    prev = [F.lag(_compared(f, f in json_fields)).over(by_key) for f in fields if f != key]
    cur = [_compared(f, f in json_fields) for f in fields if f != key]
    first = F.lag("loaded_at").over(by_key).isNull()
    same = reduce(lambda x, y: x & y, [c.eqNullSafe(p) for c, p in zip(cur, prev)])
    opened = distinct.withColumn("_opens", first | ~same).where("_opens")
    return opened.select(
        *fields,
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(Window.partitionBy(key).orderBy("loaded_at")).alias("valid_to"),
    )
