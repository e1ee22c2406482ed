"""Whitened embeddings against a plain eigendecomposition of the same vectors."""

import math

import numpy as np
import pytest

from textcurrent.llm.spectral import leading_eigenvectors
from textcurrent.llm.whitening import whiten

ROWS = "vec_id long, embedding array<double>, vector string, n string"


def table(spark, vectors):
    """Embeddings with extra columns whose names the operator also uses."""
    return spark.createDataFrame([(i, v, "x", None) for i, v in enumerate(vectors)], ROWS)


@pytest.mark.parametrize("values", [
    [5.0], [3.0, 3.0, 3.0], [0.0, 0.0], [9.0, 4.0, 4.0, 1.0, 0.0], [2.0 ** -k for k in range(30)],
    list(range(41)), [1e9] + [1.0] * 20])
def test_leading_eigenvectors(values):
    draw = np.random.default_rng(3)
    turn = np.linalg.qr(draw.standard_normal((len(values), len(values))))[0]
    for basis in (turn, np.eye(len(values))):
        matrix = (basis * values) @ basis.T
        found, vectors = leading_eigenvectors(matrix, 4)
        scale = max(max(values), 1.0)
        assert np.allclose(found, sorted(values, reverse=True)[:4], atol=1e-13 * scale, rtol=0)
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13 * scale, rtol=0)
        assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-13)


def test_whitened_rows(spark):
    draw = np.random.default_rng(5)
    usual = (draw.standard_normal((300, 6)) * [9, 5, 3, 2, 1, 0.5] @ draw.standard_normal((6, 6))).tolist()
    odd = [None, [], [1.0, None] + [0.0] * 4, [math.nan] * 6, [math.inf] * 6, [1.0, 2.0]]
    given = usual + [usual[0]] * 200 + odd  # copies must not move the mean
    rows = {(r.vec_id, r.component): r for r in whiten(table(spark, given)).collect()}
    assert set(rows) == {(i, k) for i in range(500) for k in (1, 2, 3, 4)}

    x = np.floor(256 * np.array(usual)).astype(int)
    n, total = len(x), x.sum(0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - total / n) @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    for k in range(4):
        got = np.array([rows[i, k + 1].whitened for i in range(300)])
        assert np.allclose(got * np.sign(got @ expected[:, k]), expected[:, k], atol=1e-9)
        assert math.isclose(rows[0, k + 1].explained, values[-1 - k] / values.sum(), rel_tol=1e-9)
    assert all(int(r.deviation) == ((n * x[i % 300 if i < 300 else 0] - total) ** 2).sum() and r.n == n
               for (i, _), r in rows.items())
    assert {r.identity_error < 1e-9 for r in rows.values()} == {True}


def test_deviation_stays_exact_beyond_a_long(spark):
    rows = whiten(table(spark, [[3e9, 0.0], [0.0, 1.0], [0.0, 2.0]])).where("component = 1").collect()
    x = [[256 * 3 * 10 ** 9, 0], [0, 256], [0, 512]]
    total = [sum(v) for v in zip(*x)]
    assert {r.vec_id: int(r.deviation) for r in rows} == {
        i: sum((3 * c - t) ** 2 for c, t in zip(v, total)) for i, v in enumerate(x)}


def test_without_variance(spark):
    assert whiten(table(spark, [])).collect() == []
    assert whiten(table(spark, [None])).collect() == []
    same = whiten(table(spark, [[1.0, 2.0]] * 3)).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in same] == [
        (1, 0, None, None, None)] * 6
    line = whiten(table(spark, [[1.0, 2.0], [2.0, 2.0]])).orderBy("component", "vec_id").collect()
    assert [abs(r.whitened) for r in line[:2]] == [1.0, 1.0] and [r.whitened for r in line[2:]] == [None, None]
