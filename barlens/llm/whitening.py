"""Whitening of embeddings: rotated to their principal components, each scaled to variance one.

Two passes sum up the centred vectors' products, task by task, into a covariance matrix, whose size depends on the
vectors' dimensions alone. It is split by spectral divide and conquer: the polar factor of the shifted
matrix, from dynamically weighted Halley iterations (QDWH), tells the components above the shift from those
below it. Both subspaces are split again until the matrix is diagonal. The projection is small and goes to every task.

Entries are first put on a grid (``floor(GRID * entry)``), so that the sums are exact integers, and so is every
vector's distance from the mean.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlens.llm.common import table

GRID = 64
COMPONENTS = 32
#: Entries stay within this on the grid, so that they fit a long.
LARGEST = 2.0**62

_EPS = np.finfo(float).eps


def _integers(x: np.ndarray) -> np.ndarray:
    return np.frompyfunc(int, 1, 1)(x)


def _grid(column: pa.Array, width: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The rows that take part, and their entries on the grid; shorter vectors end in zeros.

    Whole numbers, as floats. Vectors that are null or hold a null or non-finite entry take no part.
    """
    parent = pc.list_parent_indices(column).to_numpy(zero_copy_only=False)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    place = np.arange(len(parent)) - np.searchsorted(parent, parent)
    out = np.zeros((len(column), max(width, place.max(initial=-1) + 1)))
    out[parent, place] = values
    taken = column.is_valid().to_numpy(zero_copy_only=False)
    taken &= np.isfinite(out).all(1)
    return np.flatnonzero(taken), np.clip(np.floor(GRID * out[taken]), -LARGEST, LARGEST)


def _whole(x: np.ndarray, factor: int) -> np.ndarray:
    """Whole numbers as longs, or as Python's if a product with ``factor`` might not fit."""
    return x.astype(np.int64) if np.abs(x).max(initial=0) * factor < 2**61 else _integers(x)


def totals(vectors: DataFrame) -> tuple[int, list[int]]:
    """How many vectors take part, and the exact sum of each dimension on the grid."""

    def add(batches):
        n, sums = 0, np.zeros(0, object)
        for batch in batches:
            rows, x = _grid(batch.column("embedding"), len(sums))
            sums = np.append(sums, _integers(np.zeros(x.shape[1] - len(sums)))) + _integers(_whole(x, len(x)).sum(0))
            n += len(rows)
        values = pa.array([*map(Decimal, (n, *sums))], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, len(sums)), pa.int32()), values], names=["dimension", "total"])

    parts = vectors.select("embedding").mapInArrow(add, "dimension int, total decimal(38,0)")
    found = {r["dimension"]: int(r["total"]) for r in parts.groupBy("dimension").agg(F.sum("total").cast("decimal(38,0)").alias("total")).collect()}
    return found.pop(-1, 0), [found[i] for i in sorted(found)]


def centred(column: pa.Array, n: int, sums: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The rows that take part, and ``n`` times their distances from the mean, exactly."""
    rows, x = _grid(column, len(sums))
    x = _whole(x, 2 * n)
    return rows, n * x - np.array(sums, x.dtype if max(map(abs, sums), default=0) < 2**62 else object)


def covariance(vectors: DataFrame, points: Callable[[pa.Array], np.ndarray], n: int) -> np.ndarray:
    """The covariance of the centred ``points`` that each batch of vectors gives, with divisor ``n``.

    A task returns its sum of products by rows, which are added up in a shuffle.
    """

    def multiply(batches):
        total = np.zeros((0, 0))
        for batch in batches:
            x = points(batch.column("embedding"))
            x = np.column_stack([x, np.ones(len(x))])  # the last row and column sum up the points
            total = x.T @ x + (total if total.size else 0)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["row", "products"])

    def add(batches):
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, products in zip(batch.column("row").to_pylist(), batch.column("products"), strict=True):
                found[row] = found.get(row, 0) + products.values.to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int32()), pa.array(list(found.values()), pa.list_(pa.float64()))], names=["row", "products"])

    kinds = "row int, products array<double>"
    parts = vectors.select("embedding").mapInArrow(multiply, kinds)
    total = np.array([r["products"] for r in parts.repartition("row").mapInArrow(add, kinds).orderBy("row").collect()]) / n
    mean = total[-1, :-1]  # zero but for rounding
    return total[:-1, :-1] - np.outer(mean, mean)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: the same eigenvectors, with eigenvalues 1 and -1.

    Eigenvalues within rounding of zero may end between the two.
    """
    x = a / np.linalg.norm(a)
    try:
        low = max(1 / np.linalg.norm(np.linalg.inv(x)), _EPS)  # no singular value is lower
    except np.linalg.LinAlgError:
        low = _EPS
    one = np.eye(len(a))
    while True:
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        f = np.sqrt(1 + d) + np.sqrt(max(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d)), 0)) / 2
        g = (f - 1) ** 2 / 4
        h = f + g - 1
        q = np.linalg.qr(np.vstack([np.sqrt(h) * x, one]))[0]
        new = g / h * x + (f - g / h) / np.sqrt(h) * q[: len(a)] @ q[len(a) :].T
        new = (new + new.T) / 2
        low = min(low * (f + g * square) / (1 + h * square), 1.0)
        if np.linalg.norm(new - x) < 1e-10 or low == 1.0 and np.linalg.norm(new @ new - one) < 1e-14 * len(a):
            return new
        x = new


def _halves(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bases of two subspaces that a symmetric matrix maps to themselves: eigenvalues above a shift, and below it.

    The mean eigenvalue lies between the others. If one is too close to it, the shift moves a little.
    """
    n, rng = len(a), np.random.default_rng(0)
    mean = np.trace(a) / n
    spread = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    best = None
    for move in (0, 0.05, -0.05, 0.1, -0.1, 0.2, -0.2, 0.4, -0.4):
        above = (polar_factor(a - (mean + move * spread) * np.eye(n)) + np.eye(n)) / 2
        rank = round(np.trace(above))
        if not 0 < rank < n:
            continue
        high = np.linalg.qr(above @ np.linalg.qr(above @ rng.standard_normal((n, rank)))[0])[0]
        both = np.linalg.qr(high, mode="complete")[0]
        high, low = both[:, :rank], both[:, rank:]
        left = np.linalg.norm(low.T @ a @ high) / spread
        if best is None or left < best[0]:
            best = left, high, low
        if left < 100 * n * _EPS:
            break
    return best[1:]


def principal_components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns."""
    done, todo, size = [], [np.eye(len(a))], np.linalg.norm(a)
    while todo:
        basis = todo.pop()
        block = basis.T @ a @ basis
        block = (block + block.T) / 2
        if np.linalg.norm(block - np.diag(np.diag(block))) <= 4 * _EPS * size:
            done.append(basis)
        else:
            todo += [basis @ half for half in _halves(block)]
    vectors = np.linalg.qr(np.hstack(done))[0] if done else np.zeros((0, 0))
    values = np.einsum("ij,ik,kj->j", vectors, a, vectors, optimize=True)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Per vector that takes part: ``vec_id, n, deviation, whitened, explained, identity_error``.

    ``n`` vectors take part: those that are not null and hold no null or non-finite entry. Shorter vectors end in
    zeros. ``deviation`` (a decimal, null beyond 38 digits) is the squared distance from the mean on the grid, times the
    square of ``n``.
    ``whitened`` and ``explained`` are arrays over the first ``components``: the vector's values, and each
    component's share of the variance. Components without variance have null values, and no share if no component has
    any. ``identity_error`` is the largest entry by which the covariance of the values differs from the identity.
    Repeated rows and rows without an id each take part and get their row.
    """
    n, sums = totals(vectors)
    kinds = "vec_id long, deviation decimal(38,0), whitened array<double>"
    if not n or not sums:
        empty = vectors.sparkSession.createDataFrame([], kinds)
        return empty.selectExpr("vec_id", "0L AS n", "deviation", "whitened", "array(0D) AS explained", "0D AS identity_error")

    def points(column: pa.Array) -> np.ndarray:
        return (centred(column, n, sums)[1] / n).astype(float)

    spread = covariance(vectors, points, n)
    values, axes = principal_components(spread)
    total, kept = float(np.trace(spread)), len(sums[:components])
    varied = int((values[:kept] > len(sums) * _EPS * values[0]).sum()) if total > 0 else 0
    scaled = axes[:, :varied] / np.sqrt(values[:varied])
    error = float(np.abs(covariance(vectors, lambda c: points(c) @ scaled, n) - np.eye(varied)).max()) if varied else None

    def project(batches):
        for batch in batches:
            rows, x = centred(batch.column("embedding"), n, sums)
            whole = _whole(x, int(np.abs(x).max(initial=0)) * len(sums))
            found = np.full((len(x), kept), None) if varied < kept else np.empty((len(x), kept))
            found[:, :varied] = (x / n).astype(float) @ scaled
            deviation = pa.array([Decimal(int(d)) if d < 10**38 else None for d in (whole * whole).sum(1)], pa.decimal128(38, 0))
            ends = pa.array(range(0, kept * len(x) + 1, kept), pa.int32())
            whitened = pa.ListArray.from_arrays(ends, pa.array(found.ravel(), pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(rows)), deviation, whitened], names=["vec_id", "deviation", "whitened"])

    shares = F.lit([max(float(v), 0.0) / total for v in values[:kept]] if total > 0 else None).cast("array<double>")
    found = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(project, kinds)
    return found.select("vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened", shares.alias("explained"), F.lit(error).cast("double").alias("identity_error"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's values on the first 32 principal components, one row each.

    ``deviation`` is a long here, and null if it doesn't fit.
    """
    found = whiten(table(spark, folder, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
    rows = found.select("*", F.posexplode("whitened").alias("place", "value"))
    return rows.selectExpr("vec_id", "place + 1 AS component", "n", "deviation", "value AS whitened", "explained[place] AS explained", "identity_error")
