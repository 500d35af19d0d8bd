"""Nearest-vector search with a permutation index.

A vector is represented by its nearest pivots in order of nearness. Near vectors see the pivots
in nearly the same order, so candidates are ranked by the footrule distance: the sum, over
the query's pivots, of how far each has moved in the candidate's order. Inverted files hold, per
pivot, at which place each vector lists it. Vectors list half of the pivots: with shorter lists, a
query would meet fewer vectors but miss too many of its neighbours. So every vector of a block
is ranked, and the best candidates are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeworks.llm.corpus import corpus_table

#: Pivots are this many orthonormal bases of the space, each axis in both directions.
BASES = 2
#: Share of a block's vectors that is compared exactly with each query.
RERANKED = 0.12
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 2048


def usable(df: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector has components, all finite, and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.where(F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a list column as rows of doubles."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled by powers of two, which is exact, so that no square over- or underflows.
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _pivots(sample: np.ndarray, bases: int) -> np.ndarray:
    """Orthonormal bases spanned by sampled vectors, and their opposites."""
    size = sample.shape[1]
    noise = np.random.default_rng(7).normal(scale=1e-3, size=(bases * size, size))  # if there are too few vectors
    noise[: len(sample)] += sample[: bases * size]
    axes = np.concatenate([np.linalg.qr(part.T)[0].T for part in np.split(noise, bases)])
    return np.concatenate([axes, -axes])


def _nearest_pivots(unit: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The numbers of each vector's nearer half of the pivots, nearest first."""
    return np.argsort(-(unit @ pivots.T), axis=1, kind="stable")[:, : len(pivots) // 2]


def _search_block(
    ids: np.ndarray, unit: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, k: int, share: float
) -> pa.Table:
    """The ``k`` nearest of a block's vectors for each query, by the index, then by cosine."""
    order = _nearest_pivots(unit, pivots)
    places = order.shape[1]
    # One file per pivot: at which place each vector lists it, or just behind the end.
    files = np.full((len(ids), len(pivots)), places, dtype=np.int16)
    np.put_along_axis(files, order, np.arange(places, dtype=np.int16)[None, :], axis=1)
    files = np.ascontiguousarray(files.T)
    most = min(len(ids), max(60 * k, int(len(ids) * share)) + 1)
    at = np.arange(places, dtype=np.int16)[:, None]
    found = []
    for own, query, seen in zip(query_ids, queries, _nearest_pivots(queries, pivots)):
        footrule = np.abs(files[seen] - at).sum(axis=0, dtype=np.int64)
        best = np.lexsort((ids, footrule))[:most]
        best = best[ids[best] != own]
        score = (unit[best] * query).sum(axis=1)
        first = np.lexsort((ids[best], -score))[:k]
        found.append((np.full(len(first), own), ids[best][first], score[first]))
    columns = [np.concatenate(x) for x in zip(*found)]
    return pa.table(columns, names=["query_id", "vec_id", "score"])


def nearest_vectors(
    df: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding", share: float = RERANKED
) -> DataFrame:
    """The ``k`` nearest rows of ``df`` for each row of ``queries`` by cosine, the query's own key left out.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact cosine in double
    precision; ties go to the smaller key. Keys are integers. Vectors that are null, zero or of
    another length than most, or that hold a null or non-finite component, take no part, nor do
    null keys; exact repeats of a row count once. Vectors are indexed in blocks by hash, so that
    equal vectors spread out, and blocks of queries visit every block. Of each block, ``share``
    of the vectors is compared exactly.
    """
    df, queries = (usable(x.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector")), "vector") for x in (df, queries))
    sizes = df.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    size, rows = sizes[0] if sizes else (1, 0)
    df, queries = (x.where(F.size("vector") == size) for x in (df, queries))
    sample = df.orderBy(F.xxhash64("key"), "key").limit(4 * BASES * size).select("vector").toArrow()["vector"]
    unit = _unit(np.unique(_matrix(sample), axis=0)) if len(sample) else np.zeros((0, size))
    pivots = _pivots(np.random.default_rng(7).permutation(unit), BASES)

    blocks, rounds = -(-rows // BLOCK_VECTORS) or 1, -(-queries.count() // BLOCK_QUERIES) or 1

    def dealt(table: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)))
        return table.withColumns({own: F.pmod(F.xxhash64("key"), F.lit(own_count)).cast("int"), other: every})

    def search(vectors: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(vectors) or not len(asked):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        own, other = (_unit(_matrix(x["vector"])) for x in (vectors, asked))
        return _search_block(vectors["key"].to_numpy(), own, asked["key"].to_numpy(), other, pivots, k, share)

    left = dealt(df, "block", blocks, "round", rounds).groupBy("block", "round")
    right = dealt(queries, "round", rounds, "block", blocks).groupBy("block", "round")
    found = left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one (vec_id divisible by 50)."""
    vectors = corpus_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), 5)
