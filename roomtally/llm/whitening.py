"""Whitened leading components of vectors, with certified eigenvalues.

Sums and products of the vectors are whole numbers, added up exactly by Spark; only
the covariance matrix reaches the driver, whose size depends on the dimension alone.

Its leading eigenvalues are found by slicing the spectrum. An LDL' factorisation of
the matrix minus a shift has as many negative pivots as there are eigenvalues below
the shift. Such counts close in on one eigenvalue at a time, Rayleigh quotient
iteration then converges on it within a few steps, and two more counts certify its
number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PRECISION = np.finfo(float).eps
_EXACT = pa.decimal128(38, 0)
_PIVOT = 0.64  # least size of a single pivot, as a share of the largest entry beside the diagonal


def is_finite(vector: str) -> Column:
    """True for a vector without null, NaN or infinite entries."""
    whole = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    return F.col(vector).isNotNull() & F.coalesce(whole, F.lit(False))


def count_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix lie below ``shift``: the negative pivots of an LDL' factorisation."""
    rest, negative = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        beside = np.abs(rest)
        np.fill_diagonal(beside, 0)
        row, column = divmod(int(beside.argmax()), len(rest))
        single = int(np.abs(rest.diagonal()).argmax())
        if abs(rest[single, single]) >= _PIVOT * beside[row, column]:
            pivot = [single]
            if not rest[single, single]:
                break
            negative += rest[single, single] < 0
        else:
            pivot = [row, column]
            negative += 1  # such a pair has one eigenvalue of either sign
        others = np.delete(np.arange(len(rest)), pivot)
        across = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - across @ np.linalg.solve(rest[np.ix_(pivot, pivot)], across.T)
    return int(negative)


def _iterate(matrix: np.ndarray, shift: float, known: np.ndarray, start: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration near ``shift``, at right angles to the ``known`` eigenvectors."""
    size, vector = np.abs(matrix).sum(axis=0).max(), start
    for step in range(30):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (shift + 4 * _PRECISION * size) * np.eye(len(matrix)), vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - known.T @ (known @ vector)
        vector = vector / np.linalg.norm(vector)
        # The first steps keep the shift, so that the iteration settles on its nearest eigenvalue.
        value = vector @ matrix @ vector
        if np.linalg.norm(matrix @ vector - value * vector) <= 4 * _PRECISION * size:
            break
        shift = value if step else shift
    return float(value), vector


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` positive eigenvalues of a covariance matrix, falling, and their unit eigenvectors as rows.

    Equal eigenvalues get some set of vectors at right angles. An eigenvector's largest entry is positive.
    """
    size = len(matrix)
    top = float(np.abs(matrix).sum(axis=0).max()) if size else 0.0
    least = 8 * size * _PRECISION * top
    values, vectors = [], np.zeros((0, size))
    above = {top + least: 0, least: size - count_below(matrix, least)} if top else {0.0: 0}
    random = np.random.default_rng(0)
    for number in range(1, min(most, max(above.values())) + 1):
        while True:
            low = max(shift for shift, count in above.items() if count >= number)
            high = min(shift for shift, count in above.items() if count < number)
            alone = above[low] == number and above[high] == number - 1
            if alone or high - low <= least:
                value, vector = _iterate(matrix, (low + high) / 2, vectors, random.standard_normal(size))
                # Certified: fewer than ``number`` eigenvalues lie above it, and not fewer from just below on.
                over, under = (size - count_below(matrix, value + sign * least) for sign in (1, -1))
                if over < number <= under:
                    break
                if high - low <= least:
                    raise ArithmeticError(f"eigenvalue {number} could not be told from its neighbours")
            middle = (low + high) / 2
            above[middle] = size - count_below(matrix, middle)
        values.append(value)
        vectors = np.vstack([vectors, vector * np.sign(vector[np.abs(vector).argmax()])])
    return np.array(values), vectors


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of whole numbers."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _largest(numbers: np.ndarray) -> int:
    return max(int(numbers.max(initial=0)), -int(numbers.min(initial=0)))


def _products(rows: np.ndarray) -> np.ndarray:
    """Exact sums of the products of every two columns, as Python integers."""
    largest = _largest(rows)
    fits = (1 << 53) // max(1, largest * largest)
    if not fits:
        return rows.astype(object).T @ rows.astype(object)
    parts = (rows[at : at + fits].astype(float) for at in range(0, len(rows), fits))
    return sum((part.T @ part).astype(np.int64).astype(object) for part in parts)


def _total(vectors: DataFrame, amounts: Callable[[np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """Exact sums of what ``amounts`` makes of all vectors, per length of vector."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch.column(1).to_numpy()
            for size in np.unique(sizes).tolist():
                found = amounts(_matrix(batch.column(0).filter(pa.array(sizes == size))))
                sums[size] = sums[size] + found if size in sums else found
        for size, amount in sums.items():
            cells = pa.array(np.arange(len(amount)))
            yield pa.RecordBatch.from_arrays([pa.array([size] * len(cells), pa.int32()), cells, pa.array(amount.tolist(), _EXACT)], ["size", "cell", "amount"])

    parts = vectors.select("vector", F.size("vector")).mapInArrow(add, "size int, cell bigint, amount decimal(38,0)")
    sums = parts.groupBy("size", "cell").agg(F.sum("amount").cast("string").alias("amount")).orderBy("size", "cell").collect()
    found: dict[int, list[int]] = {}
    for row in sums:
        found.setdefault(row.size, []).append(int(row.amount))
    return {size: np.array(amount, object) for size, amount in found.items()}


def whiten(rows: DataFrame, key: str, vector: str, components: int = 8) -> DataFrame:
    """Per vector and component ``key, component, n, deviation, whitened, explained, identity_error``.

    ``rows`` has ``key`` and ``vector``, an array of 64-bit integers; other columns are
    ignored. Vectors that are null, hold a null or differ in length from most are left out (of equally
    frequent lengths the longest stays). ``n`` counts the others; all of them, repeated ones
    included, make up mean and covariance. ``deviation`` is the exact sum of the squares of ``n``
    times a vector minus the sum of all. ``whitened`` is the centred vector's part along an
    eigenvector, over the root of its eigenvalue, and ``explained`` that eigenvalue's share of the
    variance. ``identity_error`` measures how far the covariance of all whitened values is from the
    identity. Components without variance are left out: equal vectors, or none, give no rows.
    """
    kept = rows.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    kept = kept.where(F.col("vector").isNotNull() & ~F.exists("vector", F.isnull))
    sums = _total(kept, lambda x: np.append(x.astype(object).sum(axis=0), len(x)))
    out = f"{key} {dict(rows.dtypes)[key]}, component int, n bigint, deviation decimal(38,0), whitened double, explained double"
    size = max(sums, key=lambda s: (sums[s][-1], s), default=0)
    if not size:
        return rows.sparkSession.createDataFrame([], f"{out}, identity_error double")
    kept = kept.where(F.size("vector") == size)
    n, total = int(sums[size][-1]), sums[size][:-1]
    # Vectors are centred on the whole numbers next to their mean; ``left`` is what that leaves of the sums.
    centre = np.array([(2 * s + n) // (2 * n) for s in total], np.int64)
    left = total - n * centre.astype(object)
    products = _total(kept, lambda x: _products(x - centre).ravel())[size].reshape(size, size)
    covariance = ((n * products - np.outer(left, left)) / (n * n)).astype(float)
    values, vectors = leading_eigenpairs(covariance, components)
    explained, away, axes = values / covariance.trace(), (left / n).astype(float), (vectors / np.sqrt(values)[:, None]).T

    def project(x: np.ndarray) -> np.ndarray:
        return (x - centre - away) @ axes

    def deviations(x: np.ndarray) -> list[int]:
        apart = x - centre
        if (n * (_largest(apart) + 1)) ** 2 * size >= 1 << 63:
            apart = apart.astype(object)
        return ((n * apart - left.astype(apart.dtype)) ** 2).sum(axis=1).tolist()

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        added = np.zeros((len(values), len(values)))
        for batch in batches:
            whitened = project(_matrix(batch.column(0)))
            added += whitened.T @ whitened
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(added.size)), pa.array(added.ravel())], ["cell", "amount"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1))
            row = np.repeat(np.arange(len(x)), len(values))
            columns = [
                batch.column(0).take(pa.array(row)),
                pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(row), n)),
                pa.array(deviations(x), _EXACT).take(pa.array(row)),
                pa.array(project(x).ravel()),
                pa.array(np.tile(explained, len(x))),
            ]
            yield pa.RecordBatch.from_arrays(columns, [key, "component", "n", "deviation", "whitened", "explained"])

    cells = kept.select("vector").mapInArrow(spread, "cell bigint, amount double").groupBy("cell").agg(F.sum("amount").alias("amount"))
    found = cells.orderBy("cell").toPandas()["amount"].to_numpy() / n
    error = float(np.abs(found - np.eye(len(values)).ravel()).max(initial=0))
    return kept.mapInArrow(write, out).withColumn("identity_error", F.lit(error))
