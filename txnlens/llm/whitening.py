"""Whiten embeddings: directions without correlation, each with variance 1.

Covariances come from variances alone (polarisation): the variance of the sum of two dimensions exceeds
the sum of their variances by twice their covariance. So tasks only add up squares, of every dimension and
of every sum of two. Vectors are rounded to whole steps first, and all sums are exact integers: they do
not depend on how rows are dealt to tasks, and nothing cancels when they are subtracted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.llm.storage import stored
from txnlens.sources.tables import read_table

#: Steps in a unit, and what is added to their number.
STEPS, OFFSET = 64, 1_000_000
#: Larger numbers of steps are cut to this, so that they fit 64 bits.
FARTHEST = float(1 << 60)
#: Vectors whose squares are added at once.
ROWS = 4096
#: Below this share of the largest variance a direction holds rounding errors only.
NO_VARIANCE = 1e-13


def grid_rows(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and steps (one row for each) of the vectors in ``column`` that have ``size`` entries, all of them finite."""
    lengths = np.asarray(column.value_lengths().fill_null(-1))
    at = np.flatnonzero(lengths == size)
    entries = column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(at), size)
    finite = np.isfinite(entries).all(axis=1)
    return at[finite], np.clip(np.floor(STEPS * entries[finite]), -FARTHEST, FARTHEST).astype(np.int64) + OFFSET


def usual_size(vectors: DataFrame, column: str) -> int:
    """The number of entries that most vectors have; the larger one in a tie, 0 without vectors."""
    sizes = vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("size")).count()
    most = sizes.agg(F.max(F.struct("count", "size")).alias("most")).first()["most"]
    return most["size"] if most else 0


def distinct_vectors(vectors: DataFrame, column: str, size: int) -> DataFrame:
    """Each different vector once, as the bytes of its steps; copies meet their like before they are shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = grid_rows(batch.column(0), size)[1]
            different = list(dict.fromkeys(row.tobytes() for row in steps))
            yield pa.RecordBatch.from_arrays([pa.array(different, pa.binary())], names=["steps"])

    return vectors.select(column).mapInArrow(run, "steps binary").distinct()


def column_sums(fit: DataFrame, size: int, parts: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """The sums over all vectors of what ``parts`` makes of blocks of them: one row of whole numbers for each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                block = np.frombuffer(b"".join(batch.column(0).slice(at, ROWS).to_pylist()), np.int64).reshape(-1, size)
                found = parts(block).astype(object)  # whole numbers of any size
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([str(x) for x in total])], names=["at", "total"])

    sums = fit.mapInArrow(run, "at int, total string").groupBy("at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    return [int(r["total"]) for r in sums.orderBy("at").collect()]  # one number for each dimension or pair of them


def squares(steps: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Sums of squares of all dimensions and then of all sums of two, ``(0, 1), (0, 2), ..., (1, 2), ...``, about ``centre``."""
    apart = (steps - centre).T
    if apart.size and np.abs(apart).max() >= 1 << 24:  # squares of a block would not fit 64 bits
        apart = apart.astype(object)
    pairs = [((apart[i] + apart[i + 1 :]) ** 2).sum(axis=1) for i in range(len(apart))]
    return np.concatenate([(apart**2).sum(axis=1), *pairs])


@dataclass(frozen=True)
class Whitening:
    """``n`` fitted vectors with the sums ``total`` of their steps; ``directions`` (columns) by falling ``variances``."""

    n: int
    total: Sequence[int]
    directions: np.ndarray
    variances: np.ndarray
    all_variance: float

    @property
    def centre(self) -> np.ndarray:
        """The whole steps nearest to the mean."""
        return np.array([(2 * t + self.n) // (2 * self.n) for t in self.total], np.int64)

    @property
    def rest(self) -> list[int]:
        """The sums of the steps about ``centre``."""
        return [t - self.n * int(c) for t, c in zip(self.total, self.centre)]

    def whitened(self, steps: np.ndarray) -> np.ndarray:
        """Vectors along the directions, each scaled to variance 1."""
        apart = (steps - self.centre).astype(np.float64) - np.array([r / self.n for r in self.rest])
        return apart @ self.directions / np.sqrt(self.variances)

    def deviations(self, steps: np.ndarray) -> list[int | None]:
        """For each vector the exact sum of ``(n * step - total) ** 2``; null if it does not fit 64 bits."""
        apart, rest = steps - self.centre, np.array(self.rest, object)
        wide = apart.size and np.abs(apart).max() >= 1 << 24
        own = (apart.astype(object) if wide else apart) ** 2
        crossed = (apart.astype(object) if wide or self.n >= 1 << 32 else apart) * (rest if wide or self.n >= 1 << 32 else rest.astype(np.int64))
        constant = sum(int(r) ** 2 for r in rest)
        found = [self.n * self.n * int(a) - 2 * self.n * int(b) + constant for a, b in zip(own.sum(axis=1), crossed.sum(axis=1))]
        return [x if x < 1 << 63 else None for x in found]


def covariances(n: int, sums: Sequence[int], square_sums: Sequence[int]) -> np.ndarray:
    """The covariance matrix from sums about a common centre, by polarisation; divisor ``n``."""
    size = len(sums)
    spread = [n * q - s * s for q, s in zip(square_sums, sums)]  # variances, times n * n
    found, pairs = np.zeros((size, size)), iter(square_sums[size:])
    for i in range(size):
        found[i, i] = spread[i] / (n * n)
        for j in range(i + 1, size):
            found[i, j] = found[j, i] = (n * next(pairs) - (sums[i] + sums[j]) ** 2 - spread[i] - spread[j]) / (2 * n * n)
    return found


def fit_whitening(fit: DataFrame, size: int, components: int) -> Whitening | None:
    """Directions of the vectors ``fit`` (see ``distinct_vectors``), at most ``components``; None without vectors."""
    sums = column_sums(fit, size, lambda steps: np.append(steps.astype(object).sum(axis=0), len(steps)))
    if not sums:
        return None
    *total, n = sums
    start = Whitening(n, total, np.zeros((size, 0)), np.zeros(0), 0.0)
    centre = start.centre
    covariance = covariances(n, start.rest, column_sums(fit, size, lambda steps: squares(steps, centre)))
    variances, directions = np.linalg.eigh(covariance)
    order = [k for k in np.argsort(-variances)[:components] if variances[k] > NO_VARIANCE * variances[-1] and variances[k] > 0]
    return Whitening(n, total, directions[:, order], variances[order], float(np.trace(covariance)))


def identity_error(fit: DataFrame, size: int, model: Whitening) -> float:
    """How far the covariances of the whitened vectors are from those of independent ones: the largest difference."""
    k = len(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                block = np.frombuffer(b"".join(batch.column(0).slice(at, ROWS).to_pylist()), np.int64).reshape(-1, size)
                white = model.whitened(block)
                total += np.vstack((white.T @ white, white.sum(axis=0)))
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["at", "total"])

    sums = fit.mapInArrow(run, "at int, total double").groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()
    found = np.array([r["total"] for r in sums]).reshape(k + 1, k) / model.n
    return float(np.abs(found[:k] - np.outer(found[k], found[k]) - np.eye(k)).max())


def whiten(vectors: DataFrame, column: str = "embedding", key: str = "vec_id", components: int = 16) -> DataFrame:
    """Every vector of ``column`` along the ``components`` directions of largest variance, one row for each direction.

    Columns: ``key``, ``component`` (from 1), ``n`` (different vectors fitted), ``deviation`` (the squared distance from the mean in
    steps, times ``n * n``; null beyond 64 bits), ``whitened``, ``explained`` (the direction's part of all variance) and
    ``identity_error`` (largest entry of the whitened covariance minus the identity). Copies count once in the
    fit, and all of them are returned. Vectors that are null, that have null, NaN or infinite entries or another length than
    most are left out. Directions without variance are left out, so no rows come from an empty table or from equal vectors.
    """
    schema = f"key {vectors.schema[key].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    size = usual_size(vectors, column)
    fit = stored(distinct_vectors(vectors, column, size), "distinct-vectors") if size else None
    model = fit_whitening(fit, size, components) if size else None
    k = len(model.variances) if model else 0
    if not k:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("key", key)
    error = identity_error(fit, size, model)
    explained = model.variances / model.all_variance

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, steps = grid_rows(batch.column(1), size)
            each, rows = np.repeat(np.arange(len(at)), k), len(at) * k
            columns = [
                batch.column(0).take(pa.array(at[each])),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(at))),
                pa.array(np.full(rows, model.n)),
                pa.array(model.deviations(steps), pa.int64()).take(pa.array(each)),
                pa.array(model.whitened(steps).ravel()),
                pa.array(np.tile(explained, len(at))),
                pa.array(np.full(rows, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select(key, column).mapInArrow(run, schema).withColumnRenamed("key", key)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their 16 main directions, without correlation."""
    return whiten(read_table(spark, data_dir, "embeddings"))
