"""Whitening of embedding vectors with Jacobi-Davidson eigenvectors.

The covariance matrix is never built.  Each step needs only its product with a few vectors,
one distributed pass over the centred data: ``sum(c * (c . b)) / n``.  Correction equations,
projected away from the current eigenvectors, are solved by a few steps of MINRES, all open
vectors sharing each pass.  Rayleigh-Ritz over the growing subspace then gives the next
approximations.  Vectors that reach double precision are locked: they stay in the subspace but
get no more corrections.

Entries are whole numbers, so their sums, means and distances are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annexa.llm.common import stored
from annexa.sources.tables import read_table

COMPONENTS = 8
GUARD = 4  # further vectors kept in the subspace
INNER_STEPS = 6
MAX_ROUNDS = 200
BLOCK_VALUES = 1 << 19
LARGEST = 2.0 ** 30
SCALE, SHIFT = 1024.0, 100_000
RESULT = "vec_id long, component int, n long, deviation decimal(38,0), whitened double"


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """vec_id and x, the entries as whole numbers, of the vectors that can be compared.

    Missing vectors are left out, and so are those with a missing or non-finite entry, with
    one of 2**30 or more in size, or with another length than most (of equally common lengths
    the longest counts)."""
    v = F.col(column).cast("array<double>")
    sound = F.forall(v, lambda c: c.isNotNull() & F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("v")).where(
        v.isNotNull() & (F.size(v) > 0) & sound)
    common = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    whole = F.transform("v", lambda c: F.floor(c * SCALE) + SHIFT)
    return rows.where(F.size("v") == (common["d"] if common else 0)).select("vec_id", whole.alias("x"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def column_sums(rows: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors and the exact sum of each dimension."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sums = _matrix(batch).sum(axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(sums)), pa.int32()), pa.array(sums), pa.array([batch.num_rows] * len(sums), pa.int64())],
                    names=["i", "total", "n"])

    parts = rows.select("x").mapInArrow(run, "i int, total long, n long")
    sums = parts.groupBy("i").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total"), F.sum("n").alias("n"))
    found = sorted(sums.collect())
    return (found[0]["n"] if found else 0), [int(r["total"]) for r in found]


class CentredVectors:
    """Vectors less their mean, stored as blocks of doubles: ids, the whole numbers less ``base``
    and what remains of the mean, so that nothing is lost by cancellation."""

    def __init__(self, rows: DataFrame):
        self.n, sums = column_sums(rows)
        self.size = len(sums)
        base = [s // self.n for s in sums]
        self.base = np.array(base, dtype=np.int64)
        self.left = [s - self.n * b for s, b in zip(sums, base)]  # of the sums, at least 0 and below n
        self.mean = np.array([float(Fraction(s, self.n)) for s in self.left])
        self.blocks = stored(rows.mapInArrow(self._pack, "ids binary, x binary, squares double"), "whitening-blocks")

    def _pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, BLOCK_VALUES // max(1, self.size))
        for batch in batches:
            ids, x = batch.column("vec_id").to_numpy(zero_copy_only=False), _matrix(batch) - self.base if batch.num_rows else None
            for at in range(0, batch.num_rows, step):
                part = x[at:at + step].astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[at:at + step].astype(np.int64).tobytes()]), pa.array([part.tobytes()]),
                     pa.array([float(((part - self.mean) ** 2).sum())])], names=["ids", "x", "squares"])

    def total_variance(self) -> float:
        return (self.blocks.agg(F.sum("squares")).first()[0] or 0.0) / self.n

    def product(self, vectors: np.ndarray) -> np.ndarray:
        """The covariance matrix times ``vectors``, in one pass over the blocks."""
        size, mean, width = self.size, self.mean, vectors.shape[1]
        names = [f"c{j}" for j in range(width)]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size, width))
            for batch in batches:
                for block in batch.column("x"):
                    c = np.frombuffer(block.as_buffer()).reshape(-1, size) - mean
                    total += c.T @ (c @ vectors)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(size), pa.int32()), *map(pa.array, np.ascontiguousarray(total.T))], names=["i", *names])

        parts = self.blocks.select("x").mapInArrow(run, "i int, " + ", ".join(f"{c} double" for c in names))
        sums = parts.groupBy("i").agg(*[F.sum(c).alias(c) for c in names]).collect()
        return np.array([list(r)[1:] for r in sorted(sums)]) / self.n

    def projected(self, axes: np.ndarray) -> DataFrame:
        """Every vector on every axis (a column of ``axes``), with its exact distance from the
        mean: the sum over dimensions of (n * x - sum)**2."""
        size, mean, n = self.size, self.mean, self.n
        left = np.array(self.left, dtype=object)

        def distances(x: np.ndarray) -> list[Decimal]:
            far = n * (int(np.abs(x).max(initial=0)) + 1)
            kind = np.int64 if size * far * far < 2 ** 63 else object
            off = n * x.astype(np.int64).astype(kind) - left.astype(kind)
            return [Decimal(int(s)) for s in (off * off).sum(axis=1)]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            k = axes.shape[1]
            for batch in batches:
                for ids, block in zip(batch.column("ids"), batch.column("x")):
                    x = np.frombuffer(block.as_buffer()).reshape(-1, size)
                    far = pa.array(distances(x), pa.decimal128(38, 0))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(np.frombuffer(ids.as_buffer(), np.int64), k)),
                         pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                         pa.array(np.full(k * len(x), n)), far.take(pa.array(np.repeat(np.arange(len(x)), k))),
                         pa.array(((x - mean) @ axes).ravel())],
                        names=["vec_id", "component", "n", "deviation", "whitened"])

        return self.blocks.select("ids", "x").mapInArrow(run, RESULT)


def corrections(product, values: np.ndarray, axes: np.ndarray, residuals: np.ndarray, steps: int) -> np.ndarray:
    """Directions t that solve P (A - value) P t = -residual, P projecting away from ``axes``:
    ``steps`` steps of MINRES for every column at once, one ``product`` each."""
    def away(m: np.ndarray) -> np.ndarray:
        return m - axes @ (axes.T @ m)

    v = away(-residuals)
    beta = np.linalg.norm(v, axis=0)
    v = v / np.where(beta > 0, beta, 1.0)
    zero = np.zeros_like(v)
    found, before, w1, w2, eta = zero, zero, zero, zero, beta
    cos1, cos2, sin1, sin2, beta = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta), 0 * beta
    for _ in range(steps):
        u = away(product(v) - v * values)
        alpha = (v * u).sum(axis=0)
        u = u - alpha * v - beta * before
        following = np.linalg.norm(u, axis=0)
        # The new column of the tridiagonal matrix, turned by the last two rotations.
        first = sin2 * beta
        second = sin1 * alpha + cos2 * cos1 * beta
        pivot = cos1 * alpha - cos2 * sin1 * beta
        length = np.hypot(pivot, following)
        length = np.where(length > 0, length, 1.0)
        w1, w2 = (v - first * w2 - second * w1) / length, w1
        cos2, sin2, cos1, sin1 = cos1, sin1, pivot / length, following / length
        found = found + cos1 * eta * w1
        eta = -sin1 * eta
        before, v, beta = v, u / np.where(following > 0, following, 1.0), following
    return away(found)


def leading_eigenvectors(product, size: int, count: int = COMPONENTS, seed: int = 0,
                         inner_steps: int = INNER_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors, of the symmetric
    matrix of ``size`` rows that ``product`` multiplies with."""
    count, kept = min(count, size), min(count + GUARD, size)
    largest = max(64, 4 * kept)  # vectors in the subspace before it starts again from the best
    precise = 2e-15 * np.sqrt(size)
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, kept)))[0]
    image = product(basis)
    best, stale = np.inf, 0
    for _ in range(MAX_ROUNDS):
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        axes = basis @ turn[:, :count]
        residuals = image @ turn[:, :count] - axes * values[:count]
        errors = np.linalg.norm(residuals, axis=0) / max(values[0], np.finfo(float).tiny)
        best, stale = (errors.max(), 0) if errors.max() < best / 2 else (best, stale + 1)
        unlocked = errors > precise
        # Rounding in the sums can keep an error just above the last digit.
        if not unlocked.any() or (errors.max() < 1e3 * precise and stale >= 3):
            return values[:count], axes
        if basis.shape[1] + unlocked.sum() > largest:
            basis, image = basis @ turn[:, :kept], image @ turn[:, :kept]
        new = corrections(product, values[:count][unlocked], axes, residuals[:, unlocked], inner_steps)
        new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
        for _ in range(2):
            new = new - basis @ (basis.T @ new)
        directions, weights, _ = np.linalg.svd(new, full_matrices=False)
        new = directions[:, weights > 1e-10]
        if not new.shape[1]:
            return values[:count], axes
        new = np.linalg.qr(new - basis @ (basis.T @ new))[0]
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
    raise ArithmeticError(f"eigenvectors still off by {best:.1e} after {MAX_ROUNDS} rounds")


def whitened_vectors(vectors: DataFrame, column: str = "embedding", count: int = COMPONENTS) -> DataFrame:
    """Every usable vector on the ``count`` leading principal components, each with variance 1.

    Returns vec_id, component (from 1, by falling variance), n, deviation (exact squared
    distance from the mean, times n squared), whitened, explained (the component's share of all
    variance) and identity_error (how far the covariance of the whitened values is from the
    identity, the same on all rows).

    Components without variance can't be scaled and are left out, so equal vectors, a single
    one or an empty table give no rows.  Repeated rows each count and each come back.  For the
    vectors left out see ``usable_vectors``; other columns don't matter."""
    spark = vectors.sparkSession
    rows = stored(usable_vectors(vectors, column), "whitening-vectors")
    schema = RESULT + ", explained double, identity_error double"
    if rows.isEmpty():
        return spark.createDataFrame([], schema)
    centred = CentredVectors(rows)
    variance = centred.total_variance()
    if not variance:
        return spark.createDataFrame([], schema)
    values, axes = leading_eigenvectors(centred.product, centred.size, count)
    varied = values > 1e-12 * variance
    values, axes = values[varied], axes[:, varied]
    scaled = axes / np.sqrt(values)
    error = float(np.abs(scaled.T @ centred.product(scaled) - np.eye(len(values))).max())
    shares = F.array(*[F.lit(float(v / variance)) for v in values])
    return centred.projected(scaled).select(
        "*", F.get(shares, F.col("component") - 1).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings table on its leading eight components."""
    found = whitened_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
