"""Whitening of embeddings: uncorrelated components of unit variance.

The components are the singular vectors of the centred vectors. Their
covariance matrix isn't decomposed, as that would square the condition number.
Shifted CholeskyQR factors the vectors themselves: a distributed pass sums up
the Gram matrix, its Cholesky factor orthogonalises the vectors by triangular
solves, and further passes repeat this on the result until it is orthonormal.
A shift keeps the first factor positive definite. The factors compose to R,
which is as small as the Gram matrix and has the singular vectors wanted.

Vectors are rounded to whole steps first, so sums over them are exact, and
each distinct vector counts once, however many copies it has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.storage import stored

#: Steps in one unit of an embedding, and the number that stands for zero.
STEPS = 64
ZERO = 1_000_000
#: Components with less than this share of the variance are rounding errors of constant directions.
LEAST_SHARE = 1e-13
#: Most passes after the shifted one. Two are enough unless directions depend on each other.
PASSES = 8
UNIT = np.finfo(float).eps / 2


def _solved(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """``rows @ inv(upper)`` for an upper triangular matrix, column by column."""
    out = np.empty_like(rows)
    for k in range(len(upper)):
        out[:, k] = (rows[:, k] - out[:, :k] @ upper[:k, k]) / upper[k, k]
    return out


def _matrix(batch: pa.Array) -> np.ndarray:
    """A batch of vectors of equal length as the rows of a matrix."""
    values = batch.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(batch), -1)


def _gram(vectors: DataFrame, transform: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The Gram matrix of the transformed vectors.

    Every task sums up its own part, row by row of the matrix; the parts of a
    matrix row are added in Spark. Only the sum comes to the driver.
    """
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                rows = transform(_matrix(batch.column("x")))
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))],
                                         ["i", "sums"])

    parts = vectors.select("x").mapInArrow(part, "i int, sums array<double>")
    sums = parts.groupBy("i").agg(*(F.sum(F.get("sums", F.lit(k))) for k in range(size))).collect()
    return np.array([row[1:] for row in sorted(sums)])


def factor(vectors: DataFrame, centred: Callable[[np.ndarray], np.ndarray], n: int, size: int) -> np.ndarray:
    """The triangular factor R of the centred vectors, by shifted CholeskyQR."""
    gram = _gram(vectors, centred, size)
    shift = 11 * size * (n + size + 1) * UNIT * np.trace(gram)
    upper = np.linalg.cholesky(gram + shift * np.eye(size)).T
    factors, whole = [upper], upper
    for _ in range(PASSES):
        def orthogonal(rows: np.ndarray, factors: tuple = tuple(factors)) -> np.ndarray:
            rows = centred(rows)
            for upper in factors:
                rows = _solved(rows, upper)
            return rows

        gram = _gram(vectors, orthogonal, size)
        if np.abs(gram @ gram - gram).max() < 64 * size * UNIT:  # orthonormal, or zero in constant directions
            break
        try:
            upper = np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:  # a direction without any variance
            upper = np.linalg.cholesky(gram + 64 * size * UNIT * np.eye(size)).T
        factors.append(upper)
        whole = upper @ whole
    return whole


def whitened(vectors: DataFrame, most: int = 16, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """The first ``most`` whitened components of every vector.

    The result has, for each vector and component: ``key``, ``component`` (from
    1, by falling variance), ``n`` distinct vectors, ``deviation`` (the exact
    squared distance from the mean in steps, times the square of n; null if a
    long can't hold it), ``whitened``, ``explained`` (the component's share of
    all variance) and ``identity_error`` (how far the covariance matrix of the
    whitened vectors is from the identity).

    Vectors that are null or hold nulls, NaNs, infinities or entries beyond
    2^40 are left out, and so are those that haven't the most frequent length.
    Directions without variance have no component, so vectors that are all
    equal, and an empty table, give an empty result. Repeated rows and keys give
    repeated results; other columns are not read.
    """
    usable = F.forall(column, lambda v: v.isNotNull() & (F.abs(v.cast("double")) < 2.0**40))
    rows = vectors.where(F.col(column).isNotNull() & usable).select(F.col(key).alias("key"), F.transform(
        column, lambda v: F.floor(v.cast("double") * STEPS) + ZERO).alias("x"))
    schema = f"`{key}` {rows.schema['key'].dataType.simpleString()}, component int, n long, deviation long, " \
             "whitened double, explained double, identity_error double"
    nothing = vectors.sparkSession.createDataFrame([], schema)
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if not lengths or not lengths["size"]:
        return nothing
    size = lengths["size"]
    rows = rows.where(F.size("x") == size)
    distinct = stored(rows.select("x").distinct(), "vectors")
    n, *sums = distinct.agg(F.count("*"), *(F.sum(F.get("x", F.lit(k))) for k in range(size))).first()
    if n < 2:
        return nothing
    sums = np.array(sums, np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    _, spread, directions = np.linalg.svd(factor(distinct, centred, n, size))
    share = spread**2 / max((spread**2).sum(), np.finfo(float).tiny)
    count = min(most, n - 1, int((share > LEAST_SHARE).sum()))
    if count < 1:
        return nothing
    components = directions[:count].T * (np.sqrt(n) / spread[:count])
    check = _gram(distinct, lambda x: np.column_stack([centred(x) @ components, np.ones(len(x))]), count + 1) / n
    covariance = check[:-1, :-1] - np.outer(check[-1, :-1], check[-1, :-1])
    error = float(np.abs(covariance - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column("x"))
            off = n * x - sums
            fits = ((n * x.astype(float) - sums) ** 2).sum(axis=1) < 2.0**63
            each = np.repeat(np.arange(len(x)), count)
            deviation = pa.array((off**2).sum(axis=1), mask=~fits)
            yield pa.RecordBatch.from_arrays([
                batch.column("key").take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), n, np.int64)), deviation.take(pa.array(each)),
                pa.array((centred(x) @ components).ravel()), pa.array(np.tile(share[:count], len(x))),
                pa.array(np.full(len(each), error))],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
