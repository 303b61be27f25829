"""Embedding whitening against numpy over the whole table."""

from __future__ import annotations

import numpy as np
import pytest

from meteoflow.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, label int, whitened string"  # the last clashes with a result column


@pytest.mark.parametrize("values", [[5, 5 - 1e-9, 5 - 2e-9, 3, 1, 1, 0.5, 0.1], [2] * 6 + [1, 1], [1e6, 1e3, 1, 1e-3, 0, 0, 0, 0], [0] * 8])
def test_eigenvectors_of_clustered_matrices(values):
    turned = np.linalg.qr(np.random.default_rng(0).normal(size=(8, 8)))[0]
    matrix = (turned * values) @ turned.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.eigen(matrix)
    scale = max(1e-300, *values)
    assert np.allclose(found / scale, np.array(values) / scale, atol=1e-14)
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-14 * scale
    assert np.abs(vectors.T @ vectors - np.eye(8)).max() < 1e-10


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(5)
    own = (rng.normal(size=(300, 6)) * [3, 2.5, 1, 0.5, 0.2, 0.1]).tolist()
    odd = [None, [], [None] * 6, [float("nan")] + [0.0] * 5, [float("inf")] + [0.0] * 5, [1.0, 2.0], [1e300] * 6]
    rows = [(i, v, None, "x") for i, v in enumerate(own + own[:100])] + [(None, own[0], 1, None)] + [(1000 + i, v, 1, "x") for i, v in enumerate(odd)]
    out, found = whitening.whiten(spark.createDataFrame(rows, SCHEMA), components=3)
    got = out.collect()
    assert sorted(r.vec_id for r in got if r.vec_id is not None) == list(range(400)) and len(got) == 401
    steps = np.floor(256 * np.array(own)).astype(int)
    distinct = np.unique(steps, axis=0)
    size, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / size
    values, axes = np.linalg.eigh(centred.T @ centred / size)
    values, axes = values[::-1][:3], axes[:, ::-1][:, :3]
    white = (steps - sums / size) @ axes / np.sqrt(values)
    signs = np.sign([r for r in got if r.vec_id == 0][0].whitened / white[0])
    for r in got:
        place = (r.vec_id or 0) % 300
        assert np.allclose(r.whitened, white[place] * signs, atol=1e-11)
        assert r.deviation == sum(int(v) ** 2 for v in size * steps[place] - sums)
    assert found.size == size and found.error < 1e-12 and np.allclose(found.values, values)


def test_tables_without_spread(spark):
    out, found = whitening.whiten(spark.createDataFrame([], SCHEMA))
    assert out.collect() == [] and found is None
    out, found = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], 0, ""), (2, [1.0, 2.0], 0, "")], SCHEMA))
    assert [(r.deviation, r.whitened) for r in out.collect()] == [(0, []), (0, [])] and found.size == 1
    # On a line there is one component to scale.
    out, found = whitening.whiten(spark.createDataFrame([(i, [i / 4, i / 2], 0, "") for i in range(9)], SCHEMA))
    assert {len(r.whitened) for r in out.collect()} == {1}


def test_deviations_past_63_bits_are_null():
    assert whitening.deviations(np.array([[2**35, 0], [3, 1]]), 2**20, np.array([0, 0])) == [None, 10 * 2**40]
