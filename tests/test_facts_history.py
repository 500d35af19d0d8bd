"""The fact's choice among repeated keys and the type-2 histories, on hand-built rows."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from gaugeworks.operators import facts, history
from gaugeworks.plans import warehouse

T0 = dt.datetime(2026, 2, 27, 0, 0)
F1 = dt.datetime(2026, 2, 27, 0, 0, 40)
F2 = dt.datetime(2026, 2, 27, 0, 15, 35)

LIVE = "dateTime timestamp, measure string, value double, fetched_at timestamp"
ARCH = "dateTime timestamp, measure string, value double"


def _brute_choice(live, archive):
    """Pick per key: live first, latest fetch, a number before NULL, larger (NaN largest)."""
    best = {}

    def rank(row, is_live):
        v = row[2]
        return (is_live, row[3] if is_live else dt.datetime.min, v is not None,
                (math.inf if (v is not None and math.isnan(v)) else v) if v is not None else -math.inf)

    for rows, is_live in ((live, True), (archive, False)):
        for r in rows:
            k = (r[0], r[1])
            cand = (rank(r, is_live), r[2])
            if k not in best or cand[0] > best[k][0]:
                best[k] = cand
    return {k: v[1] for k, v in best.items()}


def test_choice_prefers_live_then_latest_poll_then_larger_value(spark):
    # Made-up readings covering each tie-break, with a NULL, a NaN and an archive repeat.
    live = [
        (T0, "A", 1.0, F1), (T0, "A", 2.0, F2),
        (T0, "B", None, F2), (T0, "B", 5.0, F2),
        (T0, "C", 3.0, F1), (T0, "C", float("nan"), F1),
        (T0, "D", None, F1),
    ]
    archive = [(T0, "A", 9.0), (T0, "E", 4.0), (T0, "E", 4.0), (T0, "E", 7.0), (T0, "D", 8.0)]
    got = facts.build_facts(spark.createDataFrame(live, LIVE), spark.createDataFrame(archive, ARCH)).collect()
    got = {(r["dateTime"], r["measure"]): r["value"] for r in got}
    want = _brute_choice(live, archive)
    assert got.keys() == want.keys()
    for k in want:
        a, b = got[k], want[k]
        assert (a is None and b is None) or (a is not None and b is not None and (a == b or (math.isnan(a) and math.isnan(b))))
    assert got[(T0, "A")] == 2.0 and got[(T0, "B")] == 5.0 and math.isnan(got[(T0, "C")])
    assert got[(T0, "D")] is None and got[(T0, "E")] == 7.0


def test_a_fact_built_by_day_has_the_same_rows_and_is_stored_without_another_shuffle(spark, scratch_dir):
    # Made-up readings with repeats, a NULL value and NULLs in either part of the key.
    live = [(T0, "A", 1.0, F1), (T0, "A", 2.0, F2), (None, "A", 3.0, F1), (None, "A", 3.5, F2), (None, None, 4.0, F1), (T0, None, 6.0, F1)]
    archive = [(T0, "A", 9.0), (T0, "E", 4.0), (T0, "E", 4.0), (T0, None, 5.0), (T0 + dt.timedelta(days=1), "E", None)]
    live, archive = spark.createDataFrame(live, LIVE), spark.createDataFrame(archive, ARCH)
    by_day = facts.build_facts(live, archive, by_day=True)
    stored = warehouse.write_fact(by_day, f"{scratch_dir}/by_day")
    want = collections.Counter(map(tuple, facts.build_facts(live, archive).collect()))
    assert collections.Counter(map(tuple, stored.collect())) == want and len(want) == 6
    assert by_day._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    empty = facts.build_facts(live.limit(0), archive.limit(0), by_day=True)
    assert warehouse.write_fact(empty, f"{scratch_dir}/empty").count() == 0


def test_upsert_keeps_stored_rows_of_other_keys(spark):
    stored = spark.createDataFrame([(T0, "A", 1.0), (T0, "B", 2.0)], ARCH)
    batch = spark.createDataFrame([(T0, "B", 3.0), (T0, "C", 4.0)], ARCH)
    got = sorted((r["measure"], r["value"]) for r in facts.upsert(stored, batch, facts.KEY).collect())
    assert got == [("A", 1.0), ("B", 3.0), ("C", 4.0)]


FIELDS = ["notation", "label", "lat"]
L1, L2, L3, L4 = (dt.datetime(2025, m, 1, 5) for m in (3, 5, 7, 9))


def _items(spark, rows):
    return spark.createDataFrame(rows, "loaded_at timestamp, notation string, label string, lat string")


LOADS = [
    # Made-up station items: a blank-only change inside an array, a real change, a key that
    # skips a load, an exact repeat and a NULL key.
    (L1, "S1", '["A", "B"]', "51.0"), (L1, "S2", "Weir", "52.0"), (L1, "S2", "Weir", "52.0"), (L1, None, "x", "1"),
    (L2, "S1", '["A","B"]', "51.0"), (L2, "S2", "weir", "52.0"),
    (L3, "S1", '["A","B"]', None), (L3, "S3", "New", "53.0"),
    (L4, "S1", '["A", "B"]', None), (L4, "S2", "weir", "52.0"), (L4, "S3", "New", "53.0"),
]


def _fold(spark, rows):
    items = _items(spark, rows)
    current = None
    for t in sorted({r[0] for r in rows}):
        batch = items.where(F.col("loaded_at") == F.lit(t)).select(*FIELDS)
        before = [] if current is None else current.where("valid_to IS NOT NULL").collect()
        open_ = None if current is None else history.open_versions(current)
        versions = history.load_versions(open_, batch, t, "notation", FIELDS, ("label", "lat"))
        current = spark.createDataFrame(before + versions.collect(), versions.schema)
    return current


def _rows(df):
    return sorted(tuple(r) for r in df.select(*FIELDS, "valid_from", "valid_to").collect())


def test_history_versions_follow_field_changes(spark):
    got = _rows(_fold(spark, LOADS))
    assert got == sorted([
        ("S1", '["A", "B"]', "51.0", L1, L3),
        ("S1", '["A","B"]', None, L3, None),
        ("S2", "Weir", "52.0", L1, L2),
        ("S2", "weir", "52.0", L2, None),
        ("S3", "New", "53.0", L3, None),
    ])


def test_one_pass_history_equals_applying_loads_in_order(spark):
    one_pass = history.history_from_loads(_items(spark, LOADS), "notation", FIELDS, ("label", "lat"))
    assert _rows(one_pass) == _rows(_fold(spark, LOADS))


def test_history_laws_one_open_version_and_no_overlap(spark):
    rows = _rows(_fold(spark, LOADS))
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for versions in by_key.values():
        assert sum(1 for v in versions if v[4] is None) == 1
        versions.sort(key=lambda v: v[3])
        for a, b in zip(versions, versions[1:]):
            assert a[4] == b[3]


def test_two_items_with_one_key_in_one_load_fail(spark):
    items = _items(spark, [(L1, "S1", "A", "1"), (L1, "S1", "B", "1")])
    with pytest.raises(history.DuplicateKeyError):
        history.check_unique_items(items, "notation", FIELDS)


def test_field_changes_list_each_changed_field(spark):
    h = _fold(spark, LOADS)
    got = sorted(
        (r["notation"], r["field"], r["old_value"], r["new_value"])
        for r in history.field_changes(h, "notation", FIELDS, ("label", "lat")).collect()
    )
    assert got == [("S1", "lat", "51.0", None), ("S2", "label", "Weir", "weir")]


def test_as_of_picks_the_version_valid_at_an_instant(spark):
    h = _fold(spark, LOADS)
    at = sorted((r["notation"], r["label"]) for r in history.as_of(h, dt.datetime(2025, 6, 1)).collect())
    assert at == [("S1", '["A", "B"]'), ("S2", "weir")]


def test_stored_history_appends_closed_versions(spark, scratch_dir):
    """The written history equals the one-pass history, also as of an earlier load, and no load rewrites files."""
    path = f"{scratch_dir}/history"
    stored = warehouse.build_history(_items(spark, LOADS), path, "notation", FIELDS, ("label", "lat"))
    assert _rows(stored) == _rows(history.history_from_loads(_items(spark, LOADS), "notation", FIELDS, ("label", "lat")))
    earlier = [row for row in LOADS if row[0] in (L1, L2)]
    assert _rows(warehouse.stored_history(spark, path, stored.schema, 1)) == _rows(_fold(spark, earlier))
    closed = spark.read.parquet(path).where("NOT open").groupBy("load").count().collect()
    assert {r["load"]: r["count"] for r in closed} == {1: 1, 2: 1}
    assert warehouse.build_history(_items(spark, LOADS).limit(0), f"{path}-empty", "notation", FIELDS).count() == 0
