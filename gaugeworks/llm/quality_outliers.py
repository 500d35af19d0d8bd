"""Quality rules: minimum lengths and repeats first, then robust multivariate outliers.

Each document's counts become a vector of four transformed statistics. For every language and
source the minimum-covariance-determinant method finds the centre and scatter of the most
concentrated three quarters of the documents, undisturbed by junk. The scatter of all documents
near that core then decides: those too far away in Mahalanobis distance are rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gaugeworks.llm.corpus import SMALL_TABLE, corpus_table

LEAST_WORDS = 50
#: Largest percentage of words in repeated three-word windows.
MOST_REPEATED = 50
#: Share of a group's documents that the estimates rest on, and refinement steps.
CORE, STEPS = 0.75, 4
#: Groups with fewer documents than this are estimated together, first by language.
LEAST_DOCUMENTS = 200
#: Chance that a document of the usual kind is rejected, were the statistics normal.
FALSE_ALARMS = 1e-5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "_lines")
_STATISTICS = StructType([StructField(name, LongType()) for name in COUNTS])
#: Standard deviations of the transformed statistics by which the core is searched for. Most documents
#: have no symbols or repeats, so the core alone says nothing about how much of them is usual.
_SEARCH_SPREAD = (0.12, 0.7, 2.0, 2.0)
#: Added to the final scatter, which has no inverse where no document of a group has symbols or repeats.
_FLOOR = (0.01, 0.1, 0.1, 0.1)
_SIZE = len(_FLOOR)


def _counts(text: str | None) -> tuple[int, ...]:
    """The counts of one text, in the order of ``COUNTS``."""
    data = (text or "").encode()
    words = data.split()  # ASCII white space only
    n = len(words)
    lines = data.split(b"\n")
    if not n:
        return 0, 0, 0, 0, 0, len(lines)
    blanks = len(data) - sum(map(len, words))
    n_symbols = len(data) - len(data.translate(None, b"#*$%&|<>"))
    filled = [line for line in lines if line.strip()]
    repeated = 0
    if n > 3:
        first: dict[bytes, int] = {}
        ids = np.fromiter(map(first.setdefault, words, range(n)), dtype=np.int64, count=n)
        pairs = ids[:-2] * n + ids[1:-1]
        if n > 2_000_000:  # keep the next product within 64 bits
            pairs = np.unique(pairs, return_inverse=True)[1]
        _, window, found = np.unique(pairs * n + ids[2:], return_inverse=True, return_counts=True)
        again = np.zeros(n + 2, dtype=bool)
        again[2:n] = found[window] > 1
        repeated = int((again[:-2] | again[1:-1] | again[2:]).sum())
    return n, len(text) - blanks, n_symbols, len(filled) - len(set(filled)), repeated, len(lines)


def with_counts(df: DataFrame, text: str = "text", out: str = "_counts") -> DataFrame:
    """Add ``out``, a struct of the counts in ``COUNTS`` over the whole text; null and blank texts count zero words."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = np.array([_counts(t) for t in part.column(text).to_pylist()], dtype=np.int64).reshape(-1, len(COUNTS))
            counts = pa.StructArray.from_arrays([pa.array(column) for column in rows.T], names=list(COUNTS))
            yield part.append_column(out, counts)

    return df.mapInArrow(batches, StructType([*df.schema.fields, StructField(out, _STATISTICS)]))


def base_failed(counts: Column) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (counts.n_words < LEAST_WORDS) | (100 * counts.n_repeat_words > MOST_REPEATED * counts.n_words)


def _vector(counts: Column) -> list[Column]:
    """Word length and the shares of symbols, repeated lines and repeated words, on log scales.

    The factors of the repeats bring small and middling shares close together, so that the few
    documents that have any set a spread which the largest shares still exceed.
    """
    words = F.greatest(counts.n_words, F.lit(1))
    return [
        F.log(F.greatest(counts.word_chars, F.lit(1)) / words),
        F.log1p(100 * counts.n_symbols / words),
        F.log1p(10_000 * counts.n_dup_lines / counts._lines),
        F.log1p(1000 * counts.n_repeat_words / words),
    ]


def _chi_square(x: float, half: int) -> float:
    """Distribution function of chi-square with ``2 * half`` degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(half))


def _chi_square_limit(share: float, half: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi_square(middle, half) < share else (low, middle)
    return high


_FARTHEST = _chi_square_limit(1 - FALSE_ALARMS, _SIZE // 2)
#: The core's scatter, scaled up by this, estimates that of all usual documents.
_CORE_SCALE = CORE / _chi_square(_chi_square_limit(CORE, _SIZE // 2), _SIZE // 2 + 1)


def _distance(point: list[Column]) -> Column:
    """Squared Mahalanobis distance from ``centre`` under ``precision`` (row by row)."""
    away = [x - F.col("centre")[k] for k, x in enumerate(point)]
    return sum(away[i] * away[j] * F.col("precision")[i * _SIZE + j] for i in range(_SIZE) for j in range(_SIZE))


def _shapes(scale: float, least: tuple[float, ...]):
    """A function that gives the centre and inverse scatter of each pool from the sums over its documents."""

    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        floor = np.diag(np.square(least))
        for part in parts:
            out = []
            for pool, n, sums, products in zip(part["pool"], part["n"], part["sums"], part["products"]):
                centre = np.array(sums) / n
                scatter = np.array(products).reshape(_SIZE, _SIZE) / n - np.outer(centre, centre)
                out.append((pool, centre.tolist(), np.linalg.inv(scatter * scale + floor).ravel().tolist()))
            yield pd.DataFrame(out, columns=["pool", "centre", "precision"])

    return batches


def _joined(df: DataFrame, small: DataFrame, keys: list[str]) -> DataFrame:
    """Left join with a table of groups, sent whole to every task only while it is small."""
    return df.join(F.broadcast(small) if small.count() <= SMALL_TABLE else small, keys, "left")


def _group(df: DataFrame) -> DataFrame:
    names = {f"_{c}": F.concat(F.lit("+"), F.col(c)) for c in ("lang", "source")}
    return df.withColumns({k: F.coalesce(v, F.lit("-")) for k, v in names.items()})


def usual_documents(counted: DataFrame) -> DataFrame:
    """The centre and inverse scatter of usual documents for each language and source.

    ``counted`` has ``lang``, ``source`` and ``_counts`` and is read several times. Documents that
    fail the base rules have no influence. The search starts from medians and refines the core in
    ``STEPS`` passes of partial sums over all documents; a last pass takes the scatter of all those
    near the core. No group is brought together.
    """
    rows = _group(counted).where(~base_failed(F.col("_counts")))
    rows = rows.select("_lang", "_source", *[x.alias(f"x{k}") for k, x in enumerate(_vector(F.col("_counts")))])
    point = [F.col(f"x{k}") for k in range(_SIZE)]

    sizes = rows.groupBy("_lang", "_source").count()
    pool = F.when(F.col("count") >= LEAST_DOCUMENTS, F.concat_ws("\n", "_lang", "_source")).otherwise(F.col("_lang"))
    pools = sizes.withColumn("pool", pool).checkpoint()
    few = pools.groupBy("pool").agg((F.sum("count") < LEAST_DOCUMENTS).alias("few"))
    pools = pools.join(few, "pool").withColumn("pool", F.when(F.col("few"), "").otherwise(F.col("pool")))
    pools = pools.select("_lang", "_source", "pool").checkpoint()
    rows = _joined(rows, pools, ["_lang", "_source"]).select("pool", *point).checkpoint()

    medians = rows.groupBy("pool").agg(F.array(*[F.percentile_approx(x, 0.5, 1000) for x in point]).alias("centre"))
    start = np.diag(1 / np.square(_SEARCH_SPREAD)).ravel().tolist()
    shapes = medians.withColumn("precision", F.array(*map(F.lit, start)))
    for step in range(STEPS + 1):
        placed = _joined(rows, shapes.checkpoint(), ["pool"]).withColumn("distance", _distance(point))
        if step < STEPS:
            limits = placed.groupBy("pool").agg(F.percentile_approx("distance", CORE, 1000).alias("limit")).checkpoint()
            near, shape = _joined(placed, limits, ["pool"]).where("distance <= limit"), _shapes(_CORE_SCALE, _SEARCH_SPREAD)
        else:
            near, shape = placed.where(F.col("distance") <= _FARTHEST), _shapes(1.0, _FLOOR)
        sums = near.groupBy("pool").agg(
            F.count("*").alias("n"),
            F.array(*map(F.sum, point)).alias("sums"),
            F.array(*[F.sum(a * b) for a in point for b in point]).alias("products"),
        )
        shapes = sums.mapInPandas(shape, "pool string, centre array<double>, precision array<double>")
    return pools.join(shapes, "pool").checkpoint()


def judged(counted: DataFrame, usual: DataFrame) -> DataFrame:
    """Add ``distance`` (squared Mahalanobis) and ``kept`` to documents with counts.

    A document is kept if it passes the base rules and is no outlier of its language and source.
    """
    placed = _joined(_group(counted), usual, ["_lang", "_source"]).withColumn("distance", _distance(_vector(F.col("_counts"))))
    near = F.coalesce(F.col("distance") <= _FARTHEST, F.lit(True))
    kept = placed.withColumn("kept", ~base_failed(F.col("_counts")) & near)
    return kept.drop("_lang", "_source", "pool", "centre", "precision")


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_document"), "lang", "source", "text")
    usual = usual_documents(with_counts(docs.select("lang", "source", "text")).drop("text").checkpoint())
    return judged(with_counts(packed), usual).where("kept").select("_document.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    documents = corpus_table(spark, folder, "documents").select("doc_id", "lang", "source", "text")
    counted = with_counts(documents).drop("text").checkpoint()
    return judged(counted, usual_documents(counted)).select(
        "doc_id",
        *[F.col("_counts")[name].alias(name) for name in COUNTS[:5]],
        base_failed(F.col("_counts")).alias("base_failed"),
        "kept",
        "distance",
    )
