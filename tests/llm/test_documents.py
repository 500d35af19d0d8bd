"""Copies, shards, mixes, quality, languages and secrets on small made-up documents."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gaugeworks.llm import curve_shards, golay, language_id, near_copies, quality_outliers, secret_scan, source_mix
from gaugeworks.operators.components import components

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size string"


def _text(seed: int, words: int = 80) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(words))


@pytest.fixture
def documents(spark):
    rows = [(n, _text(n), "en", f"s{n % 3}", 0, "x") for n in range(40)]
    rows += [(100 + n, _text(n), None, None, None, None) for n in range(3)] + [(5, _text(5), "en", "s2", 0, "x")]
    rows += [(200, None, None, None, None, None), (201, "", "en", "s0", 0, "x"), (None, _text(99), "en", "s1", 0, "x")]
    return spark.createDataFrame(rows, COLUMNS)


def test_golay_keys_meet_within_two_bits():
    words = np.random.default_rng(1).integers(0, 1 << 23, 5000)
    for a, b in ((0, 0), (3, 3), (0, 22), (7, 15)):
        other = words ^ (1 << a) ^ (1 << b if a != b else 0)
        assert (golay.keys(words)[:, :, None] == golay.keys(other)[:, None, :]).any(axis=(1, 2)).all()


@pytest.mark.parametrize("block", [8, 1024])
def test_copies_equal_a_brute_force_search(spark, block):
    draw = random.Random(3)
    texts = [_text(n, 60) for n in range(30)]
    for n in range(90):  # chains of small edits
        words = texts[draw.choice((0, 1, n))].split()
        words[draw.randrange(len(words))] = "edit"
        texts.append(" ".join(words))
    rows = near_copies.near_copies(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), block=block).collect()
    prints = {r["doc_id"]: r["fingerprint"] & (1 << 64) - 1 for r in rows}
    group = {d: d for d in prints}
    for _ in prints:
        group = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4) for a in prints}
    assert {r["doc_id"]: r["component_id"] for r in rows} == group
    assert len(set(group.values())) < len(texts)


@pytest.mark.parametrize("sizes", [(16, 3), (16, 8), (24, 16, 1), (5, 11, 8, 2)])
def test_an_overfull_key_is_deferred_whole_over_batches(sizes):
    rows = np.arange(sum(sizes))
    parts = [pa.record_batch({"key": np.full(len(x), 4), "fingerprint": x}) for x in np.split(rows, np.cumsum(sizes)[:-1])]
    found = [row for part in near_copies._matcher(4, 8)(iter(parts)) for row in part.to_pylist()]
    assert [(r["a"], r["b"], r["block"]) for r in found] == [(n, None, n // 8) for n in rows]


def test_one_document_of_each_group_stays(documents):
    kept = near_copies.without_near_copies(documents)
    assert kept.columns == documents.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == [*range(40), 200] and ids.count(None) == 1
    assert near_copies.without_near_copies(documents.limit(0)).count() == 0
    clashing = near_copies.without_near_copies(documents.selectExpr("*", "'kept' as _one", "'kept' as _row", "1 as _nth"))
    assert {(r["_one"], r["_row"], r["_nth"]) for r in clashing.collect()} == {("kept", "kept", 1)}


def test_fractions_and_powers_are_no_letters():
    assert not any(map(language_id._has_letter, ("", "½", "²", "12 ٣!", "_")))
    assert language_id._has_letter("½ ß") and language_id._has_letter("漢")


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(n + 1, n) for n in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r["node"]: r["root"] for r in components(links).collect()} == {**dict.fromkeys(range(1, 61), 0), 101: 100}


def test_curve_visits_neighbours(spark):
    cells = spark.range(512).select(*[(F.shiftright("id", 3 * k) % 8).cast("int").alias(c) for k, c in enumerate("abc")])
    rows = cells.withColumn("at", curve_shards.curve_index([F.col(c) for c in "abc"], 3)).orderBy("at").collect()
    assert [r["at"] for r in rows] == list(range(512))
    assert all(sum(abs(x[c] - y[c]) for c in "abc") == 1 for x, y in zip(rows, rows[1:]))


def test_shards_hold_equal_runs(documents):
    dimensions = {"lang": F.col("lang"), "id": F.col("doc_id")}
    rows = curve_shards.curve_shards(documents, dimensions, 8, ["doc_id", "text"]).collect()
    places = sorted((r["shard"], r["slot"]) for r in rows)
    counts = [sum(s == shard for s, _ in places) for shard in range(8)]
    assert sum(counts) == documents.count() and max(counts) - min(counts) <= 1
    assert places == [(shard, slot) for shard, n in enumerate(counts) for slot in range(n)]
    assert curve_shards.curve_shards(documents.limit(0), dimensions, 8, ["doc_id"]).count() == 0


def test_texts_with_a_common_start_are_told_apart(spark):
    names = [None, "http", "https://www.example.org/a", "https://www.example.org/b", "é"]
    rows = spark.createDataFrame([(n,) for n in names[::-1] * 2], "source string")
    assert curve_shards.text_limits(rows) == names[1:]
    assert curve_shards.text_limits(rows, 2) == [names[2], names[4]]
    assert curve_shards.text_limits(rows.limit(0)) == []


def test_shards_equal_a_plain_sort_along_the_curve(spark, monkeypatch):
    """Each document once, its own size and checksum, slots without gaps, and shards in curve order."""
    monkeypatch.setattr(curve_shards, "RUNS", 64)
    rows = [(n, "same" if n % 3 else f"ü{n}", "en" if n % 2 else None, f"s{n % 5}", n, "x", 7) for n in range(300)]
    df = spark.createDataFrame(rows, COLUMNS.replace("size", "_file") + ", slot int")
    dimensions = {"lang": F.col("lang"), "source": F.col("source"), "arrival": F.col("doc_id")}
    sharded = curve_shards.curve_shards(df, dimensions, 7, ["doc_id"]).withColumn("shard", F.col("shard").cast("int"))
    found = sorted(sharded.collect(), key=lambda r: (r["shard"], r["slot"]))
    assert sorted(r["doc_id"] for r in found) == list(range(300))
    assert [r["slot"] for r in found] == [n for s in range(7) for n in range(-(-300 * (s + 1) // 7) - -(-300 * s // 7))]
    runs = [r["curve"] * 64 // 2**21 for r in found]
    assert runs == sorted(runs)
    for r in curve_shards.described(sharded).collect():
        text = rows[r["doc_id"]][1].encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))


def test_shards_of_odd_tables(spark, documents, scratch_dir, monkeypatch):
    clashing = documents.selectExpr("*", "1 as shard", "2 as slot", "3 as curve", "4 as _file", "5 as run")
    for name, df in (("clashing", clashing), ("empty", documents.limit(0))):
        df.write.parquet(f"{scratch_dir}/{name}/documents.parquet")
        monkeypatch.setattr(curve_shards, "new_warehouse", lambda *_: f"{scratch_dir}/{name}/shards")
        assert curve_shards.document_shards(spark, f"{scratch_dir}/{name}").count() == df.count()


def test_shards_hold_the_whole_documents(spark, documents, scratch_dir, monkeypatch):
    documents.write.parquet(f"{scratch_dir}/documents.parquet")
    monkeypatch.setattr(curve_shards, "new_warehouse", lambda *_: f"{scratch_dir}/shards")
    rows = curve_shards.document_shards(spark, scratch_dir).collect()
    stored = spark.read.parquet(f"{scratch_dir}/shards")
    assert stored.select(*documents.columns).exceptAll(documents).count() == 0
    assert len(rows) == stored.count() == documents.count()
    assert {r["shard"] for r in rows} == set(range(8))


def test_blocks_go_to_the_highest_quotients(spark):
    wanted = {"a": 530.0, "b": 240.0, "c": 230.0, "d": 3.0, "e": 0.0}
    got = source_mix.apportion(spark.createDataFrame(wanted.items(), "source string, target double"), 41, 3).collect()
    for shard in range(3):
        seats = dict.fromkeys(wanted, 0)
        for _ in range(41 * (shard + 1) // 3):
            seats[max(wanted, key=lambda s: (wanted[s] / (2 * seats[s] + 1), -ord(s)))] += 1
        assert {r["source"]: r["ends"][shard] for r in got} == seats


def test_mix_meets_targets_and_repeats_at_most_three_times(documents):
    sized = documents.withColumn("size", source_mix.word_count(F.col("text")))
    rows = source_mix.mix(sized, source_mix.standard_weight(), ["doc_id"]).collect()
    assert len(rows) == documents.count() and all(r["taken"] <= 3 * r["size"] for r in rows)
    for source in ("s0", "s1", "s2", None):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= source_mix.BLOCK_WORDS
    mixed = source_mix.mixed_documents(documents)
    assert mixed.columns == documents.columns
    whole = [(r["doc_id"], r["text"]) for r in rows if r["taken"] for _ in range((2 * r["taken"] + r["size"]) // (2 * r["size"]))]
    assert Counter(map(tuple, mixed.select("doc_id", "text").collect())) == Counter(whole)
    assert source_mix.mixed_documents(documents.limit(0)).count() == 0


def test_counts_of_one_text():
    text = "a b c a b c d\nx #1\nx #1\n \n"
    n_words, chars, symbols, lines, repeated, _ = quality_outliers._counts(text)
    assert (n_words, chars, symbols, lines, repeated) == (11, 13, 2, 1, 6)
    assert quality_outliers._counts(None)[0] == quality_outliers._counts(" \n ")[0] == 0


def test_outliers_go_and_usual_documents_stay(spark, documents):
    junk = " ".join(w + "###$$$" for w in _text(7, 90).split())
    more = documents.union(spark.createDataFrame([(300, junk, "en", "s0", 0, "x"), (301, "too short", "en", "s0", 0, "x")], COLUMNS))
    kept = quality_outliers.good_documents(more)
    assert kept.columns == more.columns
    assert {r["doc_id"] for r in kept.collect()} == {*range(40), 100, 101, 102, None}
    assert quality_outliers.good_documents(documents.limit(0)).count() == 0


def test_one_extreme_statistic_is_enough(spark, documents):
    # Both texts are made up: a third of the words hold a symbol; nearly all lines repeat.
    symbols = " ".join("#" + w[1:] if n % 3 == 0 else w for n, w in enumerate(_text(8, 90).split()))
    lines = _text(9, 2000) + "\nabcde" * 100
    more = documents.union(spark.createDataFrame([(300, symbols, "en", "s0", 0, "x"), (301, lines, "en", "s0", 0, "x")], COLUMNS))
    assert {r["doc_id"] for r in quality_outliers.good_documents(more).collect()} == {*range(40), 100, 101, 102, None}


def test_languages_of_held_out_documents(spark, small_dir):
    rows = language_id.document_languages(spark, small_dir).alias("p")
    truth = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang")
    held_out = rows.join(truth, "doc_id").where("held_out and lang is not null").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in held_out]) >= 0.9
    assert language_id.train([], []).predict(["text", None, "12"])[0] == ["und"] * 3


def test_secrets_are_found_and_masked(spark):
    # Tokens and numbers below are made up for this test.
    draw = random.Random(5)
    secret = ["".join(draw.choices("0123456789abcdef", k=40)) for _ in range(60)]
    rows = [(n, f'{_text(n, 9)} token = "{s}" and {_text(n, 3)}', "app") for n, s in enumerate(secret)]
    rows += [(100 + n, f"order {draw.randrange(10**16, 10**17)} {'ab' * 12}", "app") for n in range(60)] + [(200, None, None), (201, "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n_chars", F.lit(0))
    found = secret_scan.with_secrets(docs, secret_scan.learn(docs)).where(F.size("secrets") > 0).collect()
    assert {r["doc_id"]: r["secrets"][0]["value"] for r in found} == dict(enumerate(secret))
    masked = {r["doc_id"]: r["text"] for r in secret_scan.masked_documents(docs).collect()}
    assert len(masked) == len(rows) and masked[0] == rows[0][1].replace(secret[0], secret_scan.MASK) and masked[100] == rows[60][1]


def test_rare_secrets_reach_the_forest(spark):
    # The tokens are made up for this test.
    secret = {7: "9f8e7d6c5b4a39281706f5e4d3c2b1a0", 90_001: "a1b2c3d4e5f60718293a4b5c6d7e8f90"}
    text = F.concat(F.lit("order "), F.col("doc_id") + 10**16)
    for n, value in secret.items():
        text = F.when(F.col("doc_id") == n, F.lit(f"token = {value}")).otherwise(text)
    docs = spark.range(200_000).withColumnRenamed("id", "doc_id").withColumns({"text": text, "source": F.lit("app")})
    forest = secret_scan.learn(docs)
    assert forest.words == ("order", "token")
    found = secret_scan.with_secrets(docs, forest).where(F.size("secrets") > 0).collect()
    assert {r["doc_id"]: r["secrets"][0]["value"] for r in found} == secret


def test_forest_on_held_out_findings(spark):
    """Precision and recall over examples that the forest has not seen, also for secrets without a telling name."""
    words = ("the", "tion")
    examples = secret_scan.labelled_examples(spark, 12_000)
    forest = secret_scan.train(secret_scan.findings_in(examples.where("id % 4 <> 2"), words).checkpoint(), words)
    held_out = secret_scan.with_secrets(examples.where("id % 4 = 2"), forest, path="path").withColumn("found", F.size("secrets") > 0)
    unnamed = ~F.lower("text").rlike("^(token|pass|api_key|secret|auth|access|bearer)")
    rows = held_out.groupBy("found", "label", unnamed.alias("unnamed")).count().collect()
    count = lambda **want: sum(r["count"] for r in rows if all(r[k] == v for k, v in want.items()))
    assert count(found=True, label=1) / count(found=True) > 0.97
    assert count(found=True, label=1) / count(label=1) > 0.97
    assert count(found=True, label=1, unnamed=True) / count(label=1, unnamed=True) > 0.95
