"""Whitening of embeddings by spectrum slicing.

The leading eigenvalues of the covariance are found one by one.  The pivots of
an LDL' factorization of the covariance minus a shift tell how many eigenvalues
lie above that shift; halving the interval by these counts isolates an
eigenvalue, Rayleigh quotient iteration then converges to it, and two more
counts certify that it is the one with the wanted number.

Spark adds up the covariance; only sums of the size of one vector or of the
covariance itself reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.llm.tables import stored
from cabwise.llm.vectors import matrix, whole_vectors
from cabwise.session import read_table

COMPONENTS = 4
#: A single pivot is taken if it is at least this part of the largest entry beside the diagonal.
PIVOT = (1 + 17**0.5) / 8
RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def positive_eigenvalues(symmetric: np.ndarray) -> int:
    """How many eigenvalues are above 0, by the signs of the pivots of an LDL' factorization."""
    rest, above = symmetric.copy(), 0
    while len(rest):
        diagonal = np.abs(rest.diagonal())
        beside = np.abs(rest)
        np.fill_diagonal(beside, 0)
        r, (p, q) = diagonal.argmax(), np.unravel_index(beside.argmax(), beside.shape)
        if diagonal[r] == beside[p, q] == 0:
            break
        if diagonal[r] >= PIVOT * beside[p, q]:
            pivot = [r]
            above += rest[r, r] > 0
        else:
            pivot = [p, q]
            above += 1  # such a pair has one eigenvalue of each sign
        left = np.delete(np.arange(len(rest)), pivot)
        edge = rest[np.ix_(left, pivot)]
        rest = rest[np.ix_(left, left)] - edge @ np.linalg.solve(rest[np.ix_(pivot, pivot)], edge.T)
    return int(above)


def eigenpair(matrix_: np.ndarray, number: int, known: list[np.ndarray]) -> tuple[float, np.ndarray]:
    """The eigenvalue with ``number - 1`` larger ones, and a unit eigenvector at right angles to ``known``."""
    size = len(matrix_)
    unit = np.eye(size)
    bound = np.abs(matrix_).sum(axis=1).max()
    close = 4 * size * np.finfo(float).eps * bound  # what rounding can hide
    above = lambda shift: positive_eigenvalues(matrix_ - shift * unit)
    low, high, n_low, n_high = -bound - close, bound + close, size, 0

    def halve() -> None:
        nonlocal low, high, n_low, n_high
        middle = (low + high) / 2
        if (n := above(middle)) >= number:
            low, n_low = middle, n
        else:
            high, n_high = middle, n

    vector = np.random.default_rng(number).standard_normal(size)
    while True:
        while n_low - n_high > 1 and high - low > close:
            halve()
        shift = (low + high) / 2
        for _ in range(20):
            try:
                vector = np.linalg.solve(matrix_ - shift * unit, vector)
            except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
                vector = np.linalg.solve(matrix_ - (shift + close) * unit, vector)
            for _ in range(2):
                vector = vector / np.linalg.norm(vector)
                for other in known:
                    vector = vector - (other @ vector) * other
            vector = vector / np.linalg.norm(vector)
            value = float(vector @ matrix_ @ vector)
            if not low <= value <= high:
                break
            if np.linalg.norm(matrix_ @ vector - value * vector) <= close:
                if above(value + 2 * close) < number <= above(value - 2 * close):
                    return value, vector
                break
            shift = value
        if high - low <= close:
            return value, vector
        halve()


def leading_eigenpairs(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as rows."""
    values, vectors = [], []
    for number in range(1, min(count, len(covariance)) + 1):
        if not covariance.any():
            value, vector = 0.0, np.eye(len(covariance))[number - 1]
        else:
            value, vector = eigenpair(covariance, number, vectors)
        values.append(value)
        vectors.append(vector)
    return np.array(values), np.array(vectors).reshape(len(values), len(covariance))


def column_sums(fit: DataFrame, dims: int) -> tuple[int, list[int]]:
    """Number of vectors and the exact sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, total = 0, [0] * dims
        for batch in batches:
            x = matrix(batch.column(0), dims)
            if len(x) and np.abs(x.astype(float)).max() * len(x) >= 2**62:
                x = x.astype(object)
            rows, total = rows + len(x), [a + int(b) for a, b in zip(total, x.sum(axis=0))]
        sums = pa.array([Decimal(v) for v in (rows, *total)], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, dims), pa.int32()), sums], ["dim", "total"])

    parts = fit.select("x").mapInArrow(add, "dim int, total decimal(38,0)")
    found = {r.dim: int(r.total) for r in parts.groupBy("dim").agg(F.sum("total").alias("total")).collect()}
    return found[-1], [found[d] for d in range(dims)]


def covariance_of(fit: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Covariance (divisor n) of the column ``x``; every vector is centred before multiplying."""
    dims = len(mean)
    upper = np.triu_indices(dims)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((dims, dims)), 0
        for batch in batches:
            centred = matrix(batch.column(0), dims) - mean
            total, rows = total + centred.T @ centred, rows + len(centred)
        if rows:
            columns = [pa.array(upper[0], pa.int32()), pa.array(upper[1], pa.int32()), pa.array(total[upper])]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(upper[0]), rows))], ["i", "j", "part", "rows"])

    parts = fit.select("x").mapInArrow(add, "i int, j int, part double, rows long")
    found = np.zeros((dims, dims))
    for i, j, value in parts.groupBy("i", "j").agg(F.sum("part") / F.sum("rows")).collect():
        found[i, j] = found[j, i] = value
    return found


def whiten(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened leading components of every vector in ``rows`` (``vec_id, embedding``).

    One row for each vector and component, numbered from 1 by falling variance:
    ``vec_id, component, n, deviation, whitened, explained, identity_error``.
    The covariance is that of the ``n`` distinct vectors, in whole numbers (see
    ``whole_vectors``, also for the vectors left out).  ``deviation`` is the
    squared distance of ``n * x`` from the sum of all, null if no long holds it.
    ``explained`` is the component's share of all variance.  ``identity_error``
    tells how far the covariance of the result is from the identity.  Along a
    direction without variance ``whitened`` is null.
    """
    vectors, dims = whole_vectors(rows.select("vec_id", "embedding"))
    if not dims:
        return rows.sparkSession.createDataFrame([], RESULT)
    fit = stored(vectors.select("x").distinct(), "whitening")
    n, sums = column_sums(fit, dims)
    mean = np.array([s / n for s in sums])
    covariance = covariance_of(fit, mean)
    values, directions = leading_eigenpairs(covariance, components)
    trace = float(np.trace(covariance))
    usable = int((values > 4 * dims * np.finfo(float).eps * trace).sum())
    axes = directions[:usable] / np.sqrt(values[:usable, None])
    square = sum(s * s for s in sums)

    @F.arrow_udf("struct<whitened:array<double>,deviation:long>")
    def project(column: pa.Array) -> pa.Array:
        x = matrix(column, dims)
        places = (x - mean) @ axes.T
        large = float(np.abs(x.astype(float)).max(initial=1)) * max(*map(abs, sums), 2**20) * dims >= 2**62
        exact, weights = (x.astype(object), np.array(sums, object)) if large else (x, np.array(sums, np.int64))
        own, shared = (exact * exact).sum(axis=1), exact @ weights
        far = [n * n * int(a) - 2 * n * int(b) + square for a, b in zip(own, shared)]
        ends = pa.array(np.arange(len(x) + 1) * usable, pa.int32())
        found = pa.ListArray.from_arrays(ends, pa.array(places.ravel()))
        return pa.StructArray.from_arrays([found, pa.array([f if f < 2**63 else None for f in far], pa.int64())], ["whitened", "deviation"])

    at = lambda k: F.col("found.whitened")[k]
    pairs = [(i, j) for i in range(usable) for j in range(i, usable)]
    errors = [F.abs(F.covar_pop(at(i), at(j)) - F.lit(float(i == j))) for i, j in pairs]
    project = project.asNondeterministic()
    error = max(fit.select(project("x").alias("found")).agg(*errors).first()) if pairs else None

    numbers = F.explode(F.sequence(F.lit(1), F.lit(len(values)))).alias("component")
    share = F.lit([float(v / trace) if trace else 0.0 for v in values])
    return vectors.select("vec_id", project("x").alias("found")).select("vec_id", "found", numbers).select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "found.deviation",
        F.get("found.whitened", F.col("component") - 1).alias("whitened"),
        F.get(share, F.col("component") - 1).alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The four leading whitened components of all embeddings."""
    return whiten(read_table(spark, tables, "embeddings"))
