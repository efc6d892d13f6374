"""Whiten embeddings: leading principal components with unit variance and no correlation.

Components come from Chebyshev-filtered subspace iteration. A block of vectors is multiplied
with the covariance again and again, combined by a polynomial that damps the unwanted part of
the spectrum; then the block is made orthogonal and the eigenvalue problem is solved inside
it, until every wanted component fits. The covariance matrix itself is never formed: each
multiplication is one pass over the centred vectors, and every task returns one small block.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

COMPONENTS = 16
FIRST_DEGREE, MOST_DEGREES = 8, 14
# A component is certified when the covariance moves it by this share of the largest variance at most.
CERTIFIED = 1e-13
# Components below this share of the largest variance are rounding, not variance.
NO_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """Components (columns) and variances over ``n`` distinct vectors with the given sums."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def grid_vector(embedding: Column, steps: int = 64, shift: int = 1_000_000) -> Column:
    """An embedding in whole steps, so that sums are exact; null if it holds no usable vector.

    Vectors that are null or hold null, infinite or not-a-number entries give null. Entries
    beyond 2^40 steps count as that many.
    """
    most = float(1 << 40)
    usable = ~F.exists(embedding, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    in_steps = F.transform(
        embedding, lambda v: F.floor(F.greatest(F.lit(-most), F.least(F.lit(most), v.cast("double") * steps))) + shift
    )
    return F.when(usable, in_steps)


def matrix_of(batch: pa.RecordBatch, column: int, size: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def total(vectors: DataFrame, size: int, kind: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all batches of ``vectors`` (x), in one pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = None
        for batch in batches:
            if batch.num_rows:
                one = part(matrix_of(batch, 0, size)).ravel()
                done = one if done is None else done + one
        if done is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(done), dtype=np.int32)), pa.array(done)], ["cell", "value"])

    cells = vectors.select("x").mapInArrow(run, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(cells.collect())])


class SpectrumEdge:
    """A lower bound of the smallest eigenvalue, by Lanczos steps that ride along on other passes."""

    def __init__(self, start: np.ndarray):
        self.vectors, self.on, self.off = [start / np.linalg.norm(start)], [], []

    def step(self, image: np.ndarray) -> None:
        self.on.append(self.vectors[-1] @ image)
        for _ in range(2):
            for v in self.vectors:
                image = image - (v @ image) * v
        self.off.append(np.linalg.norm(image))
        self.vectors.append(image / self.off[-1] if self.off[-1] > 0 else image)

    def bound(self) -> float:
        inner = np.diag(self.on) + np.diag(self.off[:-1], 1) + np.diag(self.off[:-1], -1)
        return max(0.0, np.linalg.eigvalsh(inner)[0] - self.off[-1])


def leading_components(
    times_covariance: Callable[[np.ndarray], np.ndarray], size: int, mean_variance: float, wanted: int, seed: int = 0
) -> np.ndarray:
    """Orthonormal eigenvectors (columns) of the ``wanted`` largest eigenvalues, largest first.

    The block is three times as wide as wanted, so the damped part of the spectrum ends well
    below the last wanted value. Should a round not get far, the block is widened; a block as
    wide as the vectors are long is exact, so this always ends.
    """
    random = np.random.default_rng(seed)
    block = np.linalg.qr(random.standard_normal((size, min(size, 3 * wanted))))[0]
    low, high, degree, edge, before = 0.0, mean_variance, FIRST_DEGREE, SpectrumEdge(random.standard_normal(size)), np.inf
    while True:
        if block.shape[1] < size:
            # Chebyshev recurrence on the interval [low, high], scaled by its first factors.
            middle, half = (high + low) / 2, (high - low) / 2
            older, newer = np.zeros_like(block), block
            for step in range(degree):
                if len(edge.on) < FIRST_DEGREE and 0.0 not in edge.off:
                    image = times_covariance(np.column_stack([newer, edge.vectors[-1]]))
                    edge.step(image[:, -1])
                    image = image[:, :-1]
                else:
                    image = times_covariance(newer)
                moved = (image - middle * newer) / half
                older, newer = newer, moved if step == 0 else 2 * moved - older
                scale = np.linalg.norm(newer, axis=0)
                older, newer = older / scale, newer / scale
            block = np.linalg.qr(newer)[0]
        image = times_covariance(block)
        inner = block.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        error = np.linalg.norm(image - block * values, axis=0)[:wanted].max()
        if error <= CERTIFIED * values[0] or block.shape[1] == size:
            return block[:, :wanted]
        low = edge.bound()
        high = max(values[-1], low + 1e-6 * values[0])
        reach = max(1.0, (2 * values[min(wanted, len(values)) - 1] - high - low) / (high - low))
        growth = np.log(reach + np.sqrt(reach * reach - 1))
        needed = np.log(error / (CERTIFIED * values[0])) + 2
        degree = int(min(MOST_DEGREES, np.ceil(needed / growth) if growth > 0 else MOST_DEGREES))
        if error > before / 10:
            extra = random.standard_normal((size, min(size, 2 * block.shape[1]) - block.shape[1]))
            block = np.linalg.qr(np.column_stack([block, extra]))[0]
        before = error


def fit_whitening(vectors: DataFrame, work_dir: str, components: int = COMPONENTS) -> Whitening | None:
    """Components of the distinct vectors in column ``x`` (array<long>) of ``vectors``.

    Null vectors are left out, and so are vectors of another length than most distinct ones
    (of equally many, the longer). Fewer components come back where fewer directions have any
    variance. None if there is no vector at all. The distinct vectors are written to
    ``work_dir``, a new folder on shared storage, and read once a pass.
    """
    spark = vectors.sparkSession
    vectors.select("x").where(F.size("x") > 0).distinct().write.parquet(f"{work_dir}/distinct")
    distinct = spark.read.parquet(f"{work_dir}/distinct")
    lengths = distinct.groupBy(F.size("x").alias("size")).count().collect()
    if not lengths:
        return None
    n, size = max((r["count"], r["size"]) for r in lengths)
    distinct = distinct.where(F.size("x") == size)
    sums = total(distinct, size, "long", lambda x: x.sum(0))
    centre = Centre.of(n, sums)
    squares = total(distinct, size, "double", lambda x: np.square(centre.away(x)).sum(0))
    total_variance = float(squares.sum() / n)

    def times_covariance(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            away = centre.away(x)
            return away.T @ (away @ block)

        return total(distinct, size, "double", part).reshape(block.shape) / n

    found = np.zeros((size, 0))
    variances, error = np.zeros(0), 0.0
    if total_variance > 0:
        found = leading_components(times_covariance, size, total_variance / size, min(components, size))
        covariance = found.T @ times_covariance(found)
        variances = np.diag(covariance)
        real = variances > NO_VARIANCE * variances.max()
        found, variances, covariance = found[:, real], variances[real], covariance[np.ix_(real, real)]
        error = float(np.abs(covariance / np.sqrt(np.outer(variances, variances)) - np.eye(len(variances))).max())
    return Whitening(n, [int(s) for s in sums], found, variances, total_variance, error)


@dataclass(frozen=True)
class Centre:
    """A mean as whole steps plus a rest, so that subtracting it from whole vectors loses no digits."""

    n: int
    whole: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, n: int, sums: np.ndarray) -> Centre:
        whole, rest = np.divmod(np.asarray(sums, np.int64), n)
        return cls(n, whole, rest)

    def away(self, x: np.ndarray) -> np.ndarray:
        """``x`` minus the mean."""
        return (x - self.whole) - self.rest / self.n

    def deviation(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sum of squares of ``n * x - sums``, and whether it fits 64 bits."""
        exact = np.square(self.n * (x - self.whole) - self.rest).sum(1)
        return exact, np.square(self.away(x) * self.n).sum(1) < 2.0**63


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """Every vector on the components of ``fit``: ``vec_id, deviation long, whitened array<double>``.

    ``vectors`` has ``vec_id`` and ``x``; other columns are ignored. One row for every row
    whose vector is not null and has the length that ``fit`` has, repeated rows included.
    ``deviation`` is the exact sum of squares of ``n * x - sums``, or null beyond 64 bits.
    """
    size, centre = len(fit.sums), Centre.of(fit.n, np.array(fit.sums))
    scaled = fit.components / np.sqrt(fit.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix_of(batch, 1, size)
            deviation, fits = centre.deviation(x)
            white = centre.away(x) @ scaled
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * scaled.shape[1]), pa.array(white.ravel()))
            columns = [batch.column(0), pa.array(deviation, mask=~fits), lists]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "deviation", "whitened"])

    kind = vectors.select("vec_id").schema[0].dataType.simpleString()
    return vectors.where(F.size("x") == size).select("vec_id", "x").mapInArrow(run, f"vec_id {kind}, deviation long, whitened array<double>")
