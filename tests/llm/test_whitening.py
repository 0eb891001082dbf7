"""Whitening against numpy's eigenvectors, and its components on hard matrices."""

from __future__ import annotations

import numpy as np
import pytest

from lakeforge.llm.whitening import strongest_components, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


def test_whitened_vectors_equal_a_plain_version(spark):
    random = np.random.default_rng(3)
    vectors = (random.standard_normal((500, 8)) * [9, 5, 4, 3, 1, 1, 1, .5] + random.standard_normal(8)).astype("float32")
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(1000 + i, vectors[0].tolist(), "x") for i in range(200)]
    odd = [(-1, None, "x"), (-2, [], "x"), (-3, [None] * 8, "x"), (-4, [float("nan")] * 8, "x"), (-5, [float("inf")] * 8, "x"),
           (-6, [1.0, 2.0], "x"), (None, vectors[1].tolist(), "x")]
    got = whiten(spark.createDataFrame(rows + odd, SCHEMA), components=4).collect()
    x = np.floor(256 * vectors.astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    values, columns = np.linalg.eigh(centred.T @ centred / n)
    by_row = {(r.vec_id, r.component): r for r in got}
    assert len(got) == len(by_row) == 4 * 701
    for i, _, _ in rows:
        own = x[i] if i < 500 else x[0]
        for c in range(1, 5):
            r = by_row[i, c]
            want = (own - sums / n) @ columns[:, -c] / np.sqrt(values[-c])
            assert abs(r.whitened) == pytest.approx(abs(want), abs=1e-9)
            assert r.n == n and r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(own, sums))
            assert r.explained == pytest.approx(values[-c] / values.sum(), rel=1e-12) and r.identity_error < 1e-9


def test_nothing_to_whiten(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    same = whiten(spark.createDataFrame([(i, [1.0, 2.0], "x") for i in range(3)], SCHEMA))
    assert same.collect() == [] and same.columns[:3] == ["vec_id", "component", "n"]


@pytest.mark.parametrize("values", [[5, 3, 2, 1], [4, 4, 4, 1, 1], [1, 0, 0, 0], [3, 2, 1], [1e8, 1, 1e-4, 0], list(range(64)),
                                    [2 ** -k for k in range(40)], [7], [2, 2]])
def test_components_of_hard_spectra(values):
    random = np.random.default_rng(len(values))
    turn = np.linalg.qr(random.standard_normal((len(values), len(values))))[0]
    a = turn @ np.diag(np.array(values, float)) @ turn.T
    a = (a + a.T) / 2
    for most in (1, 4, len(values)):
        found = strongest_components(a, most)
        want = sorted(values, reverse=True)[:most]
        assert np.allclose(found.T @ found, np.eye(len(want)), atol=1e-13)
        assert np.allclose(found.T @ a @ found, np.diag(want), atol=1e-13 * max(values) * len(values))
