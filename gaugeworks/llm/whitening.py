"""Whitening of embeddings: uncorrelated components of equal variance, by distributed block matrices.

Vectors are put on a grid of whole numbers first, so that sums are exact and do not depend on the
order of the rows. The transform is learnt from each distinct vector once: many copies of one
item do not bend it. Its scatter matrix is a product of block matrices; only that small square
matrix comes to the driver to be decomposed. All rows are then projected block by block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.llm.corpus import corpus_table

STEPS = 64
OFFSET = 1_000_000
#: Entries beyond this size count as not finite: they leave the range of exact sums.
LARGEST = 2.0**30
COMPONENTS = 16
BLOCK_ROWS = 8192
#: Components with a smaller share of the variance are rounding errors, not directions of the data.
LEAST_SHARE = 1e-11


def on_grid(df: DataFrame, vector: str = "embedding", out: str = "point") -> DataFrame:
    """Add ``out``: the vector as whole numbers, ``floor(64 * entry) + 1000000``.

    Rows are left out whose vector is null, empty, holds a null, non-finite or huge entry, or has
    another length than most vectors (of equally many, the longest).
    """
    good = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) <= LARGEST))
    usable = df.where(F.coalesce(good, F.lit(False)) & (F.size(vector) > 0))
    lengths = usable.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    usable = usable.where(F.size(vector) == (lengths["length"] if lengths else 0))
    return usable.withColumn(out, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + OFFSET))


@dataclass(frozen=True)
class Whitening:
    """What whitening learnt: ``rows`` distinct points and their ``sums`` per dimension; then per
    component its direction (a column of ``directions``), ``variance`` and share of all variance
    (``explained``). ``identity_error`` tells how far the whitened points are from unit covariance."""

    rows: int
    sums: list[int]
    directions: np.ndarray
    variance: np.ndarray
    explained: np.ndarray
    identity_error: float


def _offsets(points: DataFrame, sums: list[int], rows: int) -> Column:
    """``rows`` times the distance from the mean, per dimension: exact whole numbers."""
    return F.zip_with("point", F.lit(sums), lambda x, s: x * F.lit(rows).cast("long") - s)


def _numbered(df: DataFrame, out: str) -> DataFrame:
    """Add gapless row numbers without sorting: a row's place in its partition plus the rows before that."""
    placed = df.withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_place", 33)
    counts = placed.groupBy(part.alias("_part")).count().orderBy("_part").collect()  # one row per task
    before = np.cumsum([0, *[c["count"] for c in counts]])
    starts = placed.sparkSession.createDataFrame(
        [(c["_part"], int(b)) for c, b in zip(counts, before)], "_part long, _before long"
    )
    numbered = placed.join(F.broadcast(starts), part == F.col("_part"))
    return numbered.withColumn(out, F.col("_before") + F.col("_place").bitwiseAND(2**33 - 1)).drop("_place", "_part", "_before")


def _blocks(numbered: DataFrame, centred: Column, rows: int, width: int) -> BlockMatrix:
    """The centred rows as blocks of ``BLOCK_ROWS`` rows."""
    vectors = numbered.select("row", array_to_vector(centred).alias("vector"))
    vectors = MLUtils.convertVectorColumnsFromML(vectors, "vector")
    return IndexedRowMatrix(vectors, rows, width).toBlockMatrix(BLOCK_ROWS, width)


def _square(matrix: BlockMatrix, rows: int) -> np.ndarray:
    """The matrix, transposed, times itself. Each task multiplies a few blocks and sends on one small sum."""
    left, right = matrix.transpose()._java_matrix_wrapper._java_model, matrix._java_matrix_wrapper._java_model
    splits = -(-rows // BLOCK_ROWS)
    product = BlockMatrix(left.multiply(right, splits), matrix.colsPerBlock, matrix.colsPerBlock)
    return product.toLocalMatrix().toArray()


def _times(spark: SparkSession, matrix: BlockMatrix, small: np.ndarray) -> BlockMatrix:
    """The matrix times a small local one."""
    block = DenseMatrix(*small.shape, small.ravel(order="F"))
    other = BlockMatrix(spark.sparkContext.parallelize([((0, 0), block)], 1), *small.shape)
    return matrix.multiply(other)


def whiten(df: DataFrame, components: int = COMPONENTS) -> tuple[DataFrame, Whitening | None]:
    """Add ``whitened`` (array of double, one entry per component) and ``deviation`` to the rows of ``on_grid``.

    Components are numbered by falling variance; those without variance are left out, so fewer than
    ``components`` may come back, and none for a single distinct point. ``deviation`` is the sum
    over dimensions of the squared distance from the mean, times the squared number of distinct points: an exact whole number, null
    where it leaves the range of a long. Repeated rows are projected each. Existing columns of the
    added names, and one named ``row``, are replaced. An empty input gives no rows and no model.
    """
    spark = df.sparkSession
    points = _numbered(df.drop("whitened", "deviation", "row"), "row").checkpoint()
    distinct = _numbered(points.select("point").distinct(), "row").checkpoint()
    totals = distinct.select(F.posexplode("point").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("sum"), F.count("*").alias("rows"))
    totals = totals.orderBy("at").collect()  # one row per dimension
    if not totals:
        return points.drop("row").withColumns({"whitened": F.array().cast("array<double>"), "deviation": F.lit(0).cast("long")}), None
    rows, sums, width = totals[0]["rows"], [t["sum"] for t in totals], len(totals)

    offsets = _offsets(points, sums, rows)
    centred = F.transform(offsets, lambda d: d / F.lit(float(rows)))
    fit = _blocks(distinct, centred, rows, width)
    covariance = _square(fit, rows) / rows
    values, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    total = np.trace(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > total * LEAST_SHARE]
    variance, directions = values[order], vectors[:, order]
    if not len(order):
        model = Whitening(rows, sums, directions, variance, variance, 0.0)
        return points.drop("row").withColumns({"whitened": F.array().cast("array<double>"), "deviation": F.lit(0).cast("long")}), model

    project = directions / np.sqrt(variance)
    error = np.abs(_square(_times(spark, fit, project), rows) / rows - np.eye(len(order))).max()
    model = Whitening(rows, sums, directions, variance, variance / total, float(error))

    count = points.count()
    whitened = _times(spark, _blocks(points, centred, count, width), project).toIndexedRowMatrix()
    found = callMLlibFunc("getIndexedRows", whitened._java_matrix_wrapper._java_model).toDF("row", "vector")
    found = found.select("row", vector_to_array("vector").alias("whitened"))
    squares = F.aggregate(offsets, F.lit(0.0), lambda s, d: s + d.cast("double") * d.cast("double"))
    exact = F.aggregate(offsets, F.lit(0).cast("long"), lambda s, d: s + d * d)
    return points.withColumn("deviation", F.when(squares < 9e18, exact)).join(found, "row").drop("row"), model


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all embeddings; one row per vector and component, with what the component explains."""
    points = on_grid(corpus_table(spark, folder, "embeddings").select("vec_id", "embedding")).select("vec_id", "point")
    whitened, model = whiten(points)
    explained = [float(e) for e in model.explained] if model else []
    rows = whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.rows if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(explained).cast("array<double>"), "at").alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )
