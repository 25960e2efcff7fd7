"""Whitened embeddings against numpy's eigenvectors and exact whole numbers. All vectors are made up for the tests."""

from math import floor

import numpy as np
import pytest

from moderata.llm import whitening

COLUMNS = "vec_id long, embedding array<float>, x string, task string"


def matrices():
    rng = np.random.default_rng(0)
    nearly_equal = np.diag(np.abs(np.arange(-10.0, 11))) + np.diag(np.ones(20), 1) + np.diag(np.ones(20), -1) + 2 * np.eye(21)
    yield "random", rng.standard_normal((64, 64))
    yield "from large to tiny", np.linalg.qr(rng.standard_normal((90, 40)) * np.logspace(0, -9, 40), mode="r")
    yield "equal values", np.diag([5.0] * 8 + [1.0] * 40) @ np.linalg.qr(rng.standard_normal((48, 48)))[0]
    yield "nearly equal values", np.linalg.cholesky(nearly_equal).T
    yield "low rank", rng.standard_normal((30, 12)) @ rng.standard_normal((12, 30))
    yield "identity", np.eye(9)
    yield "one number", np.array([[3.0]])


@pytest.mark.parametrize("m", [pytest.param(m, id=name) for name, m in matrices()])
def test_singular_values_and_vectors(m):
    a, b, v = whitening.bidiagonal(m)
    squares = whitening.squared_singular_values(a, b)
    want = np.linalg.svd(m, compute_uv=False)
    assert np.allclose(np.sqrt(squares), want, rtol=1e-13, atol=1e-13 * want[0])
    z = v @ whitening.right_vectors(a, b, squares[:8])
    assert np.allclose(z.T @ z, np.eye(z.shape[1]), atol=1e-12)
    assert np.allclose(m.T @ (m @ z), z * squares[:8], atol=1e-13 * squares[0] * len(m))


def test_small_singular_values_keep_their_digits():
    # The determinant of a bidiagonal matrix is the product of its diagonal.
    a, b = np.logspace(0, -12, 13), np.logspace(-1, -13, 12)
    squares = whitening.squared_singular_values(a, b)
    assert squares[-1] < 1e-20 * squares[0]
    assert np.isclose(np.log(squares).sum() / 2, np.log(a).sum(), rtol=1e-14)


def test_whitened_rows(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((700, 10)) @ rng.standard_normal((10, 24)) * 0.3 + rng.standard_normal((700, 24)) * 0.01 + 2).astype(np.float32)
    rows = [(i, v.tolist(), "a", "b") for i, v in enumerate(vectors)]
    rows += [(700, None, "a", "b"), (701, [None] + [1.0] * 23, "a", "b"), (702, [float("nan")] * 24, "a", "b"),
             (703, [float("-inf")] * 24, "a", "b"), (704, vectors[0].tolist(), "a", "b"), (704, vectors[0].tolist(), "a", "b")]
    got = whitening.whiten(spark.createDataFrame(rows, COLUMNS).repartition(20)).collect()
    kept = [r for r in rows if r[0] not in (700, 701, 702, 703)]
    x = [[floor(1024 * c) + 100_000 for c in v] for _, v, _, _ in kept]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    centred = np.array([[n * c - s for c, s in zip(v, sums)] for v in x]) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:8], directions[:, ::-1][:, :8]
    want = centred @ directions / np.sqrt(values)

    assert len(got) == 8 * n and {r.n for r in got} == {n}
    table = {(r.vec_id, r.component): r for r in got}
    mine = np.array([[table[i, k].whitened for k in range(1, 9)] for i, *_ in kept])
    signs = np.sign((mine * want).sum(0))
    assert np.allclose(mine * signs, want, atol=1e-9)
    for (i, *_), v in zip(kept, x):
        assert table[i, 1].deviation == sum((n * c - s) ** 2 for c, s in zip(v, sums))
    assert np.allclose([table[0, k].explained for k in range(1, 9)], values / np.trace(centred.T @ centred / n), rtol=1e-10)
    assert {r.identity_error for r in got} == {got[0].identity_error} and got[0].identity_error < 1e-10


@pytest.mark.parametrize("vectors, components", [
    ([], 0), ([None], 0), ([[1.0, 2.0]] * 3, 0), ([[]], 0), ([[1.0], [], [2.0, 5.0]], 2), ([[3e38, 1.0], [-3e38, 1.0]], 1)])
def test_odd_tables(spark, vectors, components):
    rows = [(None, v, "a", "b") for v in vectors]
    got = whitening.whiten(spark.createDataFrame(rows, COLUMNS)).collect()
    assert len(got) == components * len(vectors)
    if components == 1:  # beyond a long
        assert {r.deviation for r in got} == {None}
