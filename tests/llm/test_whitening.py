"""Whitened embeddings against a direct eigendecomposition."""

import numpy as np
import pytest

from vaultline.llm.whitening import bidiagonalise, whiten_embeddings

SCHEMA = "vec_id long, embedding array<float>, id string, x int, component int"


def table(spark, vectors, first=0):
    return spark.createDataFrame([(i, v, "a", 1, 2) for i, v in enumerate(vectors, first)], SCHEMA)


def whole(vectors):
    return np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(np.int64) + 1_000_000


@pytest.mark.parametrize("components", [3, 32])
def test_equals_eigendecomposition(spark, components):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 8)) * [9, 7, 5, 4, 3, 2, 1, 0.5] + 3).tolist()
    vectors[7] = vectors[8]
    rows = whiten_embeddings(table(spark, vectors).repartition(5), components=components).orderBy("vec_id", "component").collect()
    x, n = whole(vectors), len(vectors)
    centred = (n * x - x.sum(0)) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    width = min(components, 8)
    wanted = (centred @ directions / np.sqrt(values))[:, ::-1][:, :width]
    got = np.array([r.whitened for r in rows]).reshape(n, width)
    signs = np.sign((wanted * got).sum(0))
    assert np.abs(got - wanted * signs).max() < 1e-9
    deviation = ((n * x - x.sum(0)) ** 2).sum(1)
    assert [r.deviation for r in rows[::width]] == deviation.tolist()
    assert np.allclose([r.explained for r in rows[:width]], values[::-1][:width] / values.sum())
    assert {r.n for r in rows} == {n} and rows[0].identity_error < 1e-9


def test_equal_deviations_are_all_found():
    x = np.vstack([np.eye(6), -np.eye(6)]) * 3
    right, b = bidiagonalise(lambda z: ((x @ z) @ (x @ z), x.T @ (x @ z)), 6)
    assert np.allclose(np.linalg.svd(b)[1], np.linalg.svd(x)[1]) and np.allclose(right.T @ right, np.eye(6))


def test_unusable_vectors_are_left_out(spark):
    good = [[1.0, 2.0, 3.0], [3.0, 1.0, 5.0], [0.0, 0.0, 7.0], [0.0, 0.0, 7.0]]
    bad = [None, [], [1.0, None, 2.0], [1.0, float("nan"), 2.0], [float("inf"), 1.0, 2.0], [1.0, 2.0]]
    rows = whiten_embeddings(table(spark, good + bad)).collect()
    assert {r.vec_id for r in rows} == {0, 1, 2, 3} and {r.n for r in rows} == {4}
    # Three different points lie in a plane.
    assert {r.component for r in rows} == {1, 2}


def test_no_rows_or_no_variance_give_no_rows(spark):
    assert whiten_embeddings(table(spark, [[1.0, 2.0]]).limit(0)).count() == 0
    assert whiten_embeddings(table(spark, [[1.0, 2.0]] * 3)).count() == 0
