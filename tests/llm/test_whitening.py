"""Whitened embeddings against exact integers and a full eigendecomposition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from barlens.llm import whitening

NAN = float("nan")
KIND = "vec_id long, embedding array<double>, n long, component int"


def taking_part(rows):
    width = max((len(v) for _, v in rows if v), default=0)
    good = [(i, v) for i, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    return [(i, [math.floor(64 * c) + 1_000_000 for c in v] + [1_000_000] * (width - len(v))) for i, v in good]


def check(spark, rows, components=32):
    """Compare with whole numbers of any size and with NumPy's eigenvectors; returns the result's rows."""
    frame = spark.createDataFrame([(i, v, 7, 7) for i, v in rows], KIND).repartition(3)
    got = whitening.whiten(frame, components).collect()
    good = taking_part(rows)
    n, width = len(good), len(good[0][1])
    sums = [sum(x[k] for _, x in good) for k in range(width)]
    far = [(i, [n * c - s for c, s in zip(x, sums, strict=True)]) for i, x in good]
    key = lambda x: (x[0] is None, x[0] or 0, x[1])
    assert sorted([(r["vec_id"], int(r["deviation"])) for r in got], key=key) == sorted([(i, sum(c * c for c in x)) for i, x in far], key=key)
    points = np.array([[c / n for c in x] for _, x in far])
    spread = points.T @ points / n
    values = np.linalg.eigvalsh(spread)[::-1][:components]
    for r in got:
        assert r["n"] == n and len(r["whitened"]) == len(r["explained"] or values) == len(values)
        if np.trace(spread):
            assert np.allclose(r["explained"], np.maximum(values, 0) / np.trace(spread), rtol=1e-9, atol=1e-12)
            assert r["identity_error"] < 1e-9
    white = np.array([r["whitened"] for r in got], float)
    varied = ~np.isnan(white).all(0)
    assert np.allclose(white[:, varied].T @ white[:, varied] / n, np.eye(varied.sum()), atol=1e-9)
    return got


def test_whitened_vectors_match_exact_sums(spark):
    # Vectors made up for this test: one direction dominates, some rows are damaged, some repeat.
    rng = np.random.default_rng(5)
    rows = [(i, (rng.standard_normal(12) * [40, *range(1, 12)]).tolist()) for i in range(300)]
    rows += [rows[0], rows[0], (None, rows[1][1]), (400, None), (401, [NAN] * 12), (402, [1.0, None]), (403, [math.inf]), (404, [3.5, -2.0]), (405, [])]
    got = check(spark, rows)
    assert len(got) == 305
    assert len(check(spark, rows, components=5)[0]["whitened"]) == 5


def test_values_lie_along_falling_components(spark):
    rows = [(i, [10.0 * x, float(y), 0.0]) for i, (x, y) in enumerate([(-1, -1), (-1, 1), (1, -1), (1, 1)])]
    for r in check(spark, rows):
        x, y, _ = rows[r["vec_id"]][1]
        first, second, third = r["whitened"]
        assert (abs(first), abs(second), third) == (pytest.approx(1), pytest.approx(1), None)
        assert r["explained"] == pytest.approx([100 / 101, 1 / 101, 0])


def test_equal_large_and_missing_vectors(spark):
    same = check(spark, [(1, [2.0, 3.0]), (2, [2.0, 3.0])])
    assert [(r["whitened"], r["explained"], r["identity_error"], int(r["deviation"])) for r in same] == [([None, None], None, None, 0)] * 2
    check(spark, [(i, [1e14 * i, 3.0 * (i % 2)]) for i in range(40)])  # sums beyond a long
    huge = whitening.whiten(spark.createDataFrame([(i, [1e300 * i], 7, 7) for i in range(3)], KIND)).collect()
    assert [r["deviation"] for r in sorted(huge)] == [(2 * 2**62) ** 2, (2**62) ** 2, (2**62) ** 2]
    for rows in ([], [(1, None), (2, [NAN])], [(1, []), (2, [])]):
        empty = whitening.whiten(spark.createDataFrame([(i, v, 7, 7) for i, v in rows], KIND))
        assert empty.collect() == [] and empty.columns == ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"]


@pytest.mark.parametrize("values", [[1] * 9, [5, 5, 5, 1, 1, 1, 0, 0, 0], 2.0 ** -np.arange(40), [1e9, *[1] * 20], np.linspace(1, 2, 100), [0] * 3])
def test_principal_components(values):
    rng = np.random.default_rng(3)
    axes = np.linalg.qr(rng.standard_normal((len(values), len(values))))[0]
    a = (axes * values) @ axes.T
    a = (a + a.T) / 2
    found, vectors = whitening.principal_components(a)
    size = max(values) or 1
    assert np.allclose(found, sorted(values, reverse=True), rtol=0, atol=1e-13 * size)
    assert np.linalg.norm(a @ vectors - vectors * found) < 1e-13 * size * len(a)
    assert np.allclose(vectors.T @ vectors, np.eye(len(a)), atol=1e-13)
