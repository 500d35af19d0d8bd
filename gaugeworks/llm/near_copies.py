"""Near-copy detection: SimHash fingerprints matched through Golay-code keys.

A 64-bit fingerprint is cut into three segments of at most 23 bits. When two fingerprints
differ in at most four bits, at most one segment has three or more of them, so two segments
have at most two wrong bits each and share a codeword index (see ``golay``). Each
fingerprint is filed under every pair of indices of every two segments; those that meet
under a key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeworks.llm import golay
from gaugeworks.llm.corpus import NUMBER_ROWS, TEXT_ROWS, batch_rows, corpus_table
from gaugeworks.operators.components import components
from gaugeworks.operators.hot_keys import join_hot

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Fingerprints compared in one go under one key; fuller keys are compared block against block.
BLOCK = 1024
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text; zero without a word."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    total = np.zeros(64, dtype=np.int64)
    for start in range(0, count, 65_536):
        some = range(start, min(count, start + 65_536))
        shingles = (b" ".join(words[n : n + shingle_words]) for n in some)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), dtype=">u8", count=len(some))
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(total * 2 > count).tobytes(), "big", signed=True)


def fingerprints(df: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The other columns of ``df`` and ``fingerprint``: the 64-bit SimHash (long) of the whole text.

    A-Z are lower-cased; shingles of ``shingle_words`` words are hashed, repeats included, and a
    bit is set when it is set in over half of them. A shorter text is one shingle; a null or
    blank text has fingerprint zero.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = pa.array([_fingerprint(t, shingle_words) for t in part.column(text).to_pylist()], pa.int64())
            yield part.drop_columns([text]).append_column("fingerprint", found)

    kept = df.drop("fingerprint")
    return kept.mapInArrow(batches, kept.drop(text).withColumn("fingerprint", F.lit(0).cast("long")).schema)


def _file_under_keys(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every (key, fingerprint) of a batch of fingerprints."""
    for part in parts:
        prints = part.column("fingerprint").to_numpy()
        cut = [golay.keys(prints >> start & (1 << size) - 1) for start, size in _SEGMENTS]
        for which, (a, b) in enumerate(((0, 1), (0, 2), (1, 2))):
            pairs = (which << 24) + (cut[a][:, :, None] << 12) + cut[b][:, None, :]
            keys = np.sort(pairs.reshape(len(prints), 36), axis=1)
            first = np.ones(keys.shape, dtype=bool)
            first[:, 1:] = keys[:, 1:] != keys[:, :-1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[first]), pa.array(np.repeat(prints, first.sum(axis=1)))], names=["key", "fingerprint"]
            )


def _bits_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bits differ; counted unsigned, as numpy counts the bits of a negative number's size."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _roots(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For fingerprints under one key, the position of the first one that each is linked to, directly or not."""
    slices = [prints[n : n + 128, None] for n in range(0, len(prints), 128)]  # differences take eight times the answer's memory
    near = np.concatenate([_bits_apart(some, prints[None, :]) <= max_bits for some in slices])
    root = np.arange(len(prints), dtype=np.int32)
    while True:
        lower = np.where(near, root, len(prints)).min(axis=1)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _compare(keys: np.ndarray, prints: np.ndarray, sizes: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Links (2 columns) that connect all near fingerprints under the same key; ``keys`` is sorted."""
    found = [np.zeros((0, 2), dtype=np.int64)]
    few = sizes <= 8
    for lag in range(1, 8):
        at = np.flatnonzero((keys[lag:] == keys[:-lag]) & few[lag:])
        at = at[_bits_apart(prints[at], prints[at + lag]) <= max_bits]
        found.append(np.stack([prints[at], prints[at + lag]], axis=1))
    starts = np.flatnonzero(~few & np.concatenate([[True], keys[1:] != keys[:-1]]))
    for start in starts.tolist():
        own = prints[start : start + sizes[start]]
        root = _roots(own, max_bits)
        linked = root != np.arange(len(own))
        found.append(np.stack([own[linked], own[root[linked]]], axis=1))
    return found


def _matcher(max_bits: int, block: int | None):
    """A function over (key, fingerprint) rows sorted by key that gives links, and defers overfull keys.

    A link is a row (a, b). With ``block`` set, a key with more fingerprints than that is not
    compared here: its rows come back as (a, null, key, number of the block), and only one block
    is held in memory.
    """

    def result(links: list[np.ndarray], later: list[tuple]) -> pa.RecordBatch:
        pairs = np.unique(np.concatenate(links), axis=0)
        a, key, part = (np.concatenate(x) for x in zip(*later)) if later else (np.zeros(0, dtype=np.int64),) * 3
        none = pa.nulls(len(pairs), pa.int64())
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([pairs[:, 0], a])),
                pa.concat_arrays([pa.array(pairs[:, 1]), pa.nulls(len(a), pa.int64())]),
                pa.concat_arrays([none, pa.array(key)]),
                pa.concat_arrays([none, pa.array(part)]),
            ],
            names=["a", "b", "key", "block"],
        )

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = prints = np.zeros(0, dtype=np.int64)
        passed = 0  # rows of the first key that were deferred before
        for part in chain(parts, [None]):
            if part is not None:
                keys = np.concatenate([keys, part.column("key").to_numpy()])
                prints = np.concatenate([prints, part.column("fingerprint").to_numpy()])
            if not len(keys):
                continue
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            done = len(keys) if part is None else starts[-1]
            if block and len(keys) - done > block:
                # The last key is overfull already: defer its whole blocks now, but keep a row, as more may follow.
                done += (len(keys) - done - 1) // block * block
            sizes = np.diff(np.append(starts, len(keys)))
            place = np.arange(len(keys)) - np.repeat(starts, sizes)
            place[: sizes[0]] += passed
            full = np.repeat(sizes, sizes)
            full[: sizes[0]] += passed
            over = full > block if block else np.zeros(len(keys), dtype=bool)
            now, later = np.flatnonzero(~over[:done]), np.flatnonzero(over[:done])
            yield result(
                _compare(keys[now], prints[now], full[now], max_bits),
                [(prints[later], keys[later], place[later] // block)] if len(later) else [],
            )
            passed = int(place[done]) if done < len(keys) else 0
            keys, prints = keys[done:], prints[done:]

    return batches


def _links(prints: DataFrame, max_bits: int, block: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all those within ``max_bits`` bits."""
    filed = prints.mapInArrow(_file_under_keys, "key long, fingerprint long")
    schema = "a long, b long, key long, block long"

    def compared(rows: DataFrame, most: int | None) -> DataFrame:
        return rows.repartition("key").sortWithinPartitions("key").mapInArrow(_matcher(max_bits, most), schema)

    found = compared(filed, block).checkpoint()
    # Overfull keys: every two of a key's blocks meet under a key of their own.
    rest = found.where("b is null")
    last = rest.groupBy("key").agg(F.max("block").alias("last"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), "last"))
    pairs = rest.join(last, "key").select("a", "key", "block", other.alias("other"))
    meeting = F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other"))
    rest = compared(pairs.select(meeting.alias("key"), F.col("a").alias("fingerprint")), None)
    return found.where("b is not null").unionAll(rest).select("a", "b")


def near_copies(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    block: int = BLOCK,
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` (0 to 4) bits.

    Returns one row per input row: ``key``, ``fingerprint`` (long) and ``component_id``, the
    smallest ``key`` in its group. Blank texts share fingerprint zero and so form a group like
    any other. A null key takes part but is never a group's smallest unless all are null.
    Equal fingerprints are collapsed before any comparison, and within a dense group only the
    links that hold it together are kept, so neither exact nor near copies multiply.
    """
    spark = df.sparkSession
    prints = fingerprints(df.select(key, text), text, shingle_words).checkpoint()
    batch_rows(spark, NUMBER_ROWS)
    first = prints.groupBy("fingerprint").agg(F.min(key).alias("first"), F.count("*").alias("n"))
    members = components(_links(first.select("fingerprint"), max_bits, block))
    batch_rows(spark, TEXT_ROWS)

    members = members.unionAll(members.select(F.col("root").alias("node"), "root").distinct())
    members = members.withColumnRenamed("node", "fingerprint")
    linked = members.join(first.drop("n"), "fingerprint")
    smallest = linked.groupBy("root").agg(F.min("first").alias("smallest"), F.count("*").alias("n")).checkpoint()
    linked = join_hot(members, smallest, "root", members.count()).drop("root")
    named = first.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest", "first").alias("component_id"), "n"
    ).checkpoint()
    return join_hot(prints, named, "fingerprint", prints.count()).select(key, "fingerprint", "component_id")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, with all its columns: that with the smallest doc_id.

    A missing doc_id counts as larger than any other. Of rows with equal doc_id and text one stays.
    """
    content = (F.xxhash64("doc_id", "text"), F.xxhash64("text", "doc_id"))
    marked = docs.select(F.struct("*").alias("document"), content[0].alias("_one"), content[1].alias("_two"))
    identity = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), "document.doc_id", "_one", "_two")
    groups = near_copies(marked.select(identity.alias("_row"), "document.text"), "_row")
    kept = groups.select("component_id._one", "component_id._two").distinct()
    nth = F.row_number().over(Window.partitionBy("_one", "_two").orderBy("_one"))
    chosen = marked.join(kept, ["_one", "_two"]).withColumn("_nth", nth).where("_nth = 1")
    return chosen.select("document.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document; ``fingerprint`` as 16 hexadecimal digits."""
    groups = near_copies(corpus_table(spark, folder, "documents").select("doc_id", "text"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")
