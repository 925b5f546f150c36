"""Whitened vectors against a direct eigendecomposition on small invented vectors."""

import math

import numpy as np
import pytest

from wxspark.llm import whitening


def invented_vectors(n, size, seed=2):
    """Made-up vectors of uneven spread, some of them copies."""
    rng = np.random.default_rng(seed)
    vectors = rng.standard_normal((n, size)) * np.linspace(5, 1, size) @ rng.standard_normal((size, size))
    return np.concatenate([vectors, vectors[: n // 4]]).tolist()


def directly(vectors, k):
    """Distinct vectors, deviations, whitened values up to their sign, and explained shares, all at once."""
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for v in vectors], np.int64)
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    centred = (n * distinct - total) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:k], directions[:, ::-1][:, :k]
    away = n * x - total
    return n, (away**2).sum(axis=1), away / n @ directions / np.sqrt(values), values / centred.var(axis=0).sum()


@pytest.mark.parametrize("size", [1, 5, 24])
def test_matches_eigendecomposition(spark, size):
    vectors = invented_vectors(120, size)
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, x string")
    gridded = whitening.on_grid(table)
    model = whitening.fit(gridded)
    k = min(16, size)
    n, deviation, whitened, explained = directly(vectors, k)
    rows = model.apply(gridded).collect()
    assert len(rows) == len(vectors) * k
    signs = {}
    for r in rows:
        want = whitened[r.vec_id, r.component - 1]
        if abs(want) > 1e-6:
            signs.setdefault(r.component, set()).add(np.sign(want * r.whitened))
        assert abs(abs(r.whitened) - abs(want)) < 1e-7
        assert int(r.deviation) == deviation[r.vec_id]
        assert r.explained == pytest.approx(explained[r.component - 1], rel=1e-9)
        assert r.n == n and r.identity_error < 1e-9
    assert all(len(s) == 1 for s in signs.values())


def test_flat_and_equal_spectra(spark):
    """Equal variances in all directions, and fewer directions than dimensions."""
    corners = [[float(s * (i == j)) for j in range(6)] + [1.0, 1.0] for i in range(6) for s in (-4, 4)]
    gridded = whitening.on_grid(spark.createDataFrame(list(enumerate(corners)), "vec_id long, embedding array<float>"))
    model = whitening.fit(gridded)
    assert len(model.explained) == 6
    assert model.explained == pytest.approx([1 / 6] * 6)
    assert model.identity_error < 1e-9


def test_deviations_beyond_long_stay_exact(spark):
    rows = [(0, [2.0**30, 0.0]), (1, [0.0, 0.0]), (2, [1.0, 5.0])]
    gridded = whitening.on_grid(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = {r.vec_id: int(r.deviation) for r in whitening.fit(gridded).apply(gridded).collect()}
    x = [[math.floor(64 * c) for c in v] for _, v in rows]
    total = [sum(column) for column in zip(*x)]
    assert got == {i: sum((3 * c - t) ** 2 for c, t in zip(v, total)) for i, v in enumerate(x)}


def test_odd_vectors_are_left_out(spark):
    rows = [(1, None), (2, [1.0, None]), (3, [1.0, float("nan")]), (4, [float("inf"), 1.0]), (5, [1.0, 2.0]), (5, [3.0, 5.0])]
    gridded = whitening.on_grid(spark.createDataFrame(rows, "vec_id int, embedding array<double>"))
    assert [(r.vec_id, r.component, r.n) for r in whitening.fit(gridded).apply(gridded).collect()] == [(5, 1, 2), (5, 1, 2)]


def test_equal_vectors_and_empty_tables(spark):
    for rows in ([(1, [1.0, 2.0]), (2, [1.0, 2.0])], []):
        gridded = whitening.on_grid(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
        assert whitening.fit(gridded).apply(gridded).count() == 0
