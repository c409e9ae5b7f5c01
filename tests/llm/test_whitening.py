"""Whitening against numpy's eigenvectors of the whole covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from annexa.llm import whitening as W


def whole(vectors: np.ndarray) -> np.ndarray:
    return np.floor(1024 * vectors) + 100_000


def by_numpy(vectors: np.ndarray, count: int = 8):
    x = whole(vectors)
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1][:count], axes[:, ::-1][:, :count]
    return centred @ axes / np.sqrt(values), values / (centred ** 2).sum() * len(x)


def collected(df):
    rows = sorted(df.collect(), key=lambda r: (r["vec_id"], r["component"]))
    return rows, np.array([r["whitened"] for r in rows])


@pytest.mark.parametrize("size,n", [(12, 300), (150, 400)])
def test_whitened_values_match_numpy(spark, size, n):
    rng = np.random.default_rng(size)
    vectors = (rng.standard_normal((n, size)) * np.linspace(1, 0.2, size) + 3).astype(np.float32).astype(float)
    odd = [(n, None), (n + 1, [None] * size), (n + 2, [float("nan")] * size), (n + 3, [float("inf")] * size),
           (n + 4, [1.0]), (n + 5, []), (n + 6, [1e30] * size)]
    frame = spark.createDataFrame([*enumerate(vectors.tolist()), *odd], "vec_id long, embedding array<double>")
    rows, got = collected(W.whitened_vectors(frame.withColumn("component", F.lit("x"))))
    want, shares = by_numpy(vectors)
    got = got.reshape(n, 8)
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9
    assert np.allclose([r["explained"] for r in rows[:8]], shares, rtol=1e-9)
    assert {r["identity_error"] for r in rows} == {rows[0]["identity_error"]} and rows[0]["identity_error"] < 1e-9
    exact = whole(vectors).astype(int).astype(object)
    assert [int(r["deviation"]) for r in rows[::8]] == ((n * exact - exact.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_components_without_variance_are_left_out(spark):
    line = spark.createDataFrame([(i, [float(i % 7), 0.5, 0.25]) for i in range(50)], "vec_id long, embedding array<float>")
    rows, got = collected(W.whitened_vectors(line))
    assert [r["component"] for r in rows] == [1] * 50 and abs(got.mean()) < 1e-12 and abs(got.std() - 1) < 1e-12
    assert W.whitened_vectors(line.where("vec_id = 3")).count() == 0
    assert W.whitened_vectors(line.limit(0)).count() == 0


def test_eigenvectors_of_a_large_matrix_with_close_values():
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.standard_normal((400, 400)))[0]
    matrix = (turn * np.concatenate([[5, 5 - 1e-6, 4.9, 4.9, 4.8], np.linspace(4, 0, 395)])) @ turn.T
    values, axes = W.leading_eigenvectors(lambda v: matrix @ v, 400)
    assert np.abs(values - np.linalg.eigvalsh(matrix)[::-1][:8]).max() < 1e-12
    assert np.abs(matrix @ axes - axes * values).max() < 1e-12
