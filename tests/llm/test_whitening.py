"""Whitening, against a dense eigenvalue solver and exact arithmetic."""

from __future__ import annotations

import numpy as np
import pytest

from wayfarer.llm.whitening import bidiagonal, right_directions, squared_singular_values, whiten, whitening

VECTORS = "vec_id long, embedding array<float>, n long, x string"


def test_components_of_a_small_table(spark):
    random = np.random.default_rng(3)
    vectors = (random.normal(size=(300, 6)) * [9, 5, 3, 2, 1, 1]).astype(np.float32)
    odd = [None, [1.0, None] * 3, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0], []]
    rows = [(k, v.tolist(), 1, "") for k, v in enumerate(vectors)] + [(900 + k, v, 1, "") for k, v in enumerate(odd)]
    found = {row.vec_id: row for row in whiten(spark.createDataFrame(rows, VECTORS).repartition(7), components=4).collect()}

    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    apart = len(x) * x - x.sum(axis=0)
    centred = apart / len(x)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ directions[:, :-5:-1] / np.sqrt(values[:-5:-1])
    own = np.array([found[k].whitened for k in range(300)])
    assert set(found) == set(range(300))
    assert [int(found[k].deviation) for k in range(300)] == (apart**2).sum(axis=1).tolist()
    assert np.allclose(own * np.sign((own * expected).sum(axis=0)), expected, atol=1e-10)
    assert np.allclose(found[0].explained, values[:-5:-1] / values.sum(), rtol=1e-12)
    assert found[0].identity_error < 1e-10 and found[0].n == 300


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0, 3.0]), (1, [2.0, 3.0]), (None, [2.0, 3.0])]])
def test_nothing_varies(spark, rows):
    found = whiten(spark.createDataFrame([(*r, 1, "") for r in rows], VECTORS)).collect()
    assert [(list(r.whitened), int(r.deviation)) for r in found] == [([], 0) for r in rows if r[1]]


def matrices() -> dict[str, np.ndarray]:
    random = np.random.default_rng(8)
    graded = np.triu(random.normal(size=(40, 40))) * np.logspace(0, -7, 40)
    return {
        "random": random.normal(size=(60, 60)),
        "of low rank": random.normal(size=(30, 4)) @ random.normal(size=(4, 30)),
        "with equal values": np.linalg.qr(random.normal(size=(24, 24)))[0] * 3,
        "diagonal with ties": np.diag([5.0, 5.0, 5.0, 2.0, 0.0, 0.0]),
        "graded": graded,
        "zero": np.zeros((5, 5)),
        "one": np.array([[-4.0]]),
    }


@pytest.mark.parametrize("name", matrices())
def test_solver(name):
    matrix = matrices()[name]
    diagonal, upper, right = bidiagonal(matrix)
    both = np.diag(diagonal) + np.diag(upper, 1)
    assert np.allclose(right @ both.T @ both @ right.T, matrix.T @ matrix, atol=1e-9)
    values = squared_singular_values(diagonal, upper)
    expected = np.linalg.svd(both, compute_uv=False)
    assert np.allclose(np.sqrt(np.maximum(values, 0)), expected, rtol=1e-10, atol=1e-13 * max(expected[0], 1e-300))
    strong = values[values > 1e-20 * max(values[0], 1e-300)][:12]
    directions = right_directions(diagonal, upper, strong)
    assert np.allclose(directions.T @ directions, np.eye(len(strong)), atol=1e-8)
    assert np.allclose(both.T @ (both @ directions), directions * strong, atol=1e-8 * max(values[0], 1e-300))
    weights, explained = whitening(matrix, 1)
    assert weights.shape[1] == len(explained) == min(32, np.linalg.matrix_rank(matrix))
