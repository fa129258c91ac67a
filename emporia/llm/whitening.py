"""Whitening of embeddings by their principal components, found by the Jacobi-Davidson method.

The covariance is never formed: Spark multiplies it with a few directions at a time, summing products of the
centred vectors over all tasks.  The driver keeps only those directions.  It takes the best approximations
in their span (Rayleigh-Ritz), sets aside those that are exact, and widens the span by corrections for the others.
A correction solves the eigenvalue equation beside the directions already known, by some steps of MINRES, each
of them one more distributed product for all directions together.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from emporia.llm.frames import stored, without

#: A direction is exact when its residual is this small beside the largest eigenvalue.
PRECISION = 1e-13
#: Steps of MINRES for each correction.
INNER_STEPS = 4
#: Components that explain less than this share of the variance cannot be told from none.
LEAST_SHARE = 1e-12
BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class Whitening:
    """Whitening fitted on ``rows`` distinct vectors with exact ``sums`` by dimension.  ``axes`` are unit vectors, one
    a row, by falling eigenvalue (``variances``); ``total_variance`` is that of all dimensions.  ``identity_error`` is the largest
    departure of the whitened vectors' covariance from the identity."""

    rows: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return _centred(vectors, self.rows, self.sums) @ (self.axes / np.sqrt(self.variances)[:, None]).T


def _matrix(vectors: pa.Array) -> np.ndarray:
    return np.asarray(vectors.flatten(), np.int64).reshape(len(vectors), -1)


def _centred(vectors: np.ndarray, rows: int, sums: list[int]) -> np.ndarray:
    """Vectors less their mean.  Its whole part is taken off in integers, so that large values lose no digits."""
    whole = [s // rows for s in sums]
    return (vectors - np.array(whole, np.int64)) - np.array([(s - w * rows) / rows for s, w in zip(sums, whole)])


def _sum_over(parts: DataFrame, part: Callable[[pa.Array], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of an array that ``part`` makes of each batch of the only column."""
    def run(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                some = part(batch.column(0)).ravel()
                total = some if total is None else total + some
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "value"])

    sums = parts.mapInArrow(run, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(sums, key=lambda r: r["at"])])


def _minres(apply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``apply(x) = right``, column by column, after some steps of MINRES."""
    safe = lambda x: np.where(x > 0, x, 1.0)
    beta = np.linalg.norm(right, axis=0)
    x, before, vector = np.zeros_like(right), np.zeros_like(right), right / safe(beta)
    eta, (c0, c1), (s0, s1) = beta, (1.0, 1.0), (0.0, 0.0)
    w0 = w1 = np.zeros_like(right)
    for _ in range(steps):
        product = apply(vector)
        alpha = (vector * product).sum(0)
        product = product - alpha * vector - beta * before
        following = np.linalg.norm(product, axis=0)
        delta = c1 * alpha - c0 * s1 * beta
        r1, r2, r3 = np.hypot(delta, following), s1 * alpha + c0 * c1 * beta, s0 * beta
        w0, w1 = w1, (vector - r3 * w0 - r2 * w1) / safe(r1)
        c0, c1, s0, s1 = c1, delta / safe(r1), s1, following / safe(r1)
        x = x + c1 * eta * w1
        eta = -s1 * eta
        before, vector, beta = vector, product / safe(following), following
    return x


def _new_directions(candidates: np.ndarray, known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``candidates`` add to the orthonormal ``known``."""
    candidates = candidates / np.maximum(np.linalg.norm(candidates, axis=0), np.finfo(float).tiny)
    for _ in range(2):  # once more removes what rounding left
        candidates = candidates - known @ (known.T @ candidates)
        basis, sizes, _ = np.linalg.svd(candidates, full_matrices=False)
        candidates = basis[:, sizes > 1e-10]
    return candidates[:, :known.shape[0] - known.shape[1]]


def largest_eigenpairs(multiply: Callable[[np.ndarray], np.ndarray], length: int, count: int, seed: int = 0,
                       most_steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors (columns) of a symmetric matrix
    without negative eigenvalues, known only by its products with blocks of columns."""
    random = np.random.default_rng(seed)
    locked, values = np.zeros((length, 0)), np.zeros(0)
    span = _new_directions(random.normal(size=(length, count)), locked)
    products, scale = multiply(span), 0.0
    for _ in range(most_steps):
        small = span.T @ products
        theta, turn = np.linalg.eigh((small + small.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        span, products = span @ turn, products @ turn
        scale = max([scale, *theta])
        wanted = min(count - len(values), span.shape[1])
        residual = products[:, :wanted] - span[:, :wanted] * theta[:wanted]
        exact = np.linalg.norm(residual, axis=0) <= PRECISION * scale
        # Only leading pairs are set aside: a later one may still be overtaken.
        done = wanted if exact.all() else int(exact.argmin())
        locked, values = np.hstack([locked, span[:, :done]]), np.r_[values, theta[:done]]
        span, products, theta, residual = span[:, done:], products[:, done:], theta[done:], residual[:, done:]
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        open_pairs = wanted - done
        if span.shape[1] > 6 * count:
            span, products = span[:, :2 * count], products[:, :2 * count]
        near = np.hstack([locked, span[:, :open_pairs]])

        def beside(columns: np.ndarray) -> np.ndarray:
            return columns - near @ (near.T @ columns)

        shifts = theta[:open_pairs]
        corrections = _minres(lambda c: beside(multiply(c) - c * shifts), -beside(residual), INNER_STEPS)
        more = _new_directions(corrections, np.hstack([locked, span]))
        if not more.shape[1]:
            more = _new_directions(random.normal(size=(length, count)), np.hstack([locked, span]))
        if more.shape[1]:
            span, products = np.hstack([span, more]), np.hstack([products, multiply(more)])
    raise RuntimeError(f"eigenvectors did not reach double precision in {most_steps} steps")


def fit(vectors: DataFrame, vector_column: str, components: int = 16) -> Whitening:
    """Whitening to the first ``components`` principal components of the distinct vectors.

    Vectors are arrays of long integers of one length, without nulls (fixed-point numbers, say); equal ones count once.
    Components without variance are left out, so few distinct vectors have fewer components, and a single one none.
    """
    distinct = stored(vectors.select(F.col(vector_column).alias("vector")).distinct(), "distinct-vectors")
    rows = distinct.count()
    sums = [int(s) for s in _sum_over(distinct, lambda v: _matrix(v).sum(0), "long")]
    length = len(sums)

    def pack(batches):
        for batch in batches:
            height = max(1, BLOCK_BYTES // (8 * length))
            blocks = [_centred(_matrix(batch.column(0).slice(at, height)), rows, sums).tobytes() for at in range(0, batch.num_rows, height)]
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.binary())], names=["block"])

    if not length:
        return Whitening(rows, sums, np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    blocks = stored(distinct.mapInArrow(pack, "block binary"), "centred-vectors")

    def over(part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        def each(column: pa.Array) -> np.ndarray:
            return sum(part(np.frombuffer(block.as_py()).reshape(-1, length)) for block in column)
        return _sum_over(blocks, each) / rows

    total = float(over(lambda x: np.array([(x * x).sum()]))[0])
    if not total:
        return Whitening(rows, sums, np.zeros((0, length)), np.zeros(0), 0.0, 0.0)
    variances, axes = largest_eigenpairs(
        lambda columns: over(lambda x: x.T @ (x @ columns)).reshape(columns.shape), length, min(components, length))
    present = variances > LEAST_SHARE * total
    variances, axes = variances[present], axes[:, present]
    scaled = axes / np.sqrt(variances)
    covariance = over(lambda x: (x @ scaled).T @ (x @ scaled)).reshape(len(variances), -1)
    return Whitening(rows, sums, axes.T, variances, total, float(np.abs(covariance - np.eye(len(variances))).max()))


def with_whitened(vectors: DataFrame, model: Whitening, vector_column: str, whitened_column: str = "whitened") -> DataFrame:
    """``vectors`` with their whitened coordinates, one for each component, as an array of doubles."""
    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def whiten(column: pa.Array) -> pa.Array:
        return pa.array(list(model.whiten(_matrix(column))), pa.list_(pa.float64()))

    return without(vectors, [whitened_column]).withColumn(whitened_column, whiten(vector_column))
