"""Whitening against numpy, with copies, odd vectors and degenerate inputs."""

from __future__ import annotations

import numpy as np

from gaugeworks.llm import whitening


def _frame(spark, vectors):
    return spark.createDataFrame([(n, v, "x") for n, v in enumerate(vectors)], "vec_id long, embedding array<float>, row string")


def test_equals_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)  # several blocks
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(90, 6)) * [5, 4, 3, 2, 1, 0.5]).astype(np.float32).tolist()
    vectors += [vectors[0]] * 40 + [None, [], [1.0] * 5, [None] * 6, [float("nan")] * 6, [float("inf"), *[0.0] * 5], [1e30] * 6]
    whitened, model = whitening.whiten(whitening.on_grid(_frame(spark, vectors)), components=4)
    rows = whitened.orderBy("vec_id").collect()
    assert [r["vec_id"] for r in rows] == list(range(130))

    points = np.floor(np.array(vectors[:130], dtype=np.float32).astype(float) * 64).astype(int) + 1_000_000
    distinct = np.unique(points, axis=0)
    sums, n = distinct.sum(axis=0), len(distinct)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    assert model.rows == n and model.identity_error < 1e-9
    assert np.allclose(model.explained, values[:4] / values.sum(), rtol=1e-9)
    expected = (points - sums / n) @ (directions[:, :4] / np.sqrt(values[:4]))
    assert np.allclose(np.abs(expected), np.abs([r["whitened"] for r in rows]), atol=1e-7)
    assert [r["deviation"] for r in rows] == ((n * points - sums) ** 2).sum(axis=1).tolist()


def test_directions_without_variance_are_left_out(spark):
    flat = [[float(n), 2.0 * n, 7.0] for n in range(10)]
    whitened, model = whitening.whiten(whitening.on_grid(_frame(spark, flat)))
    assert len(model.variance) == 1 and abs(model.explained[0] - 1) < 1e-9
    assert whitened.count() == 10
    single, model = whitening.whiten(whitening.on_grid(_frame(spark, [[1.0, 2.0]] * 3)))
    assert model.rows == 1 and [r["whitened"] for r in single.collect()] == [[], [], []]


def test_without_usable_vectors(spark):
    for vectors in ([], [None, []]):
        whitened, model = whitening.whiten(whitening.on_grid(_frame(spark, vectors)))
        assert model is None and whitened.count() == 0
