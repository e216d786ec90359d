"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

The covariance matrix of all vectors is summed up by Spark.  Its strongest
eigenpairs are found by contour integration (FEAST): the real line is cut into
intervals that hold few eigenvalues each, and an integral of resolvents around
an interval projects any vectors onto the eigenvectors that belong to it.
Counts of eigenvalues by inertia say how many each interval must give.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.store import stored, table
from riskframe.llm.vectors import matrix, whole_vectors

#: Points of the quadrature on the upper half of a contour; the lower half is its mirror image.
NODES = 12
WHITENED = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def eigenvalues_below(v: np.ndarray, shift: float) -> int | None:
    """Number of eigenvalues of ``v`` below ``shift``, as the negative pivots of ``v - shift``.

    ``None`` where a pivot is too close to zero for its sign to be sure.
    """
    rest, negative = v - shift * np.eye(len(v)), 0
    least = 1e-11 * max(np.abs(rest).max(), 1e-300)
    while len(rest):
        pivot, column = rest[0, 0], rest[1:, 0]
        if abs(pivot) < least:
            return None
        negative += pivot < 0
        rest = rest[1:, 1:] - np.outer(column, column / pivot)
    return int(negative)


def intervals(v: np.ndarray, wanted: int, most: int = 12) -> list[tuple[float, float, int]]:
    """Intervals with the number of eigenvalues in each, from the largest down to the ``wanted``-th.

    An interval holds at most ``most`` eigenvalues unless they lie too close
    together to be parted.
    """
    top = 1.01 * np.abs(v).sum(axis=1).max()  # no eigenvalue is larger than a row's sum
    open_, done = [(-0.01 * top, top, 0, len(v))], []
    while open_ and sum(count for _, _, count in done) < wanted:
        low, high, under, upto = open_.pop()
        middle = None
        if upto - under > most and high - low > 1e-9 * top:
            tries = (low + part * (high - low) for part in (0.5, 0.47, 0.53, 0.41, 0.59))
            middle = next(((at, n) for at in tries if (n := eigenvalues_below(v, at)) is not None), None)
        if middle:
            open_ += [(low, middle[0], under, middle[1]), (middle[0], high, middle[1], upto)]
        elif upto > under:
            done.append((low, high, upto - under))
    return done


def rayleigh_ritz(v: np.ndarray, space: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and unit eigenvectors of ``v`` within the span of ``space``'s columns, rising."""
    basis = np.linalg.qr(space)[0]
    values, turn = np.linalg.eigh(basis.T @ v @ basis)
    return values, basis @ turn


def eigenpairs_between(v: np.ndarray, low: float, high: float, count: int, rounds: int = 40) -> np.ndarray:
    """Eigenvectors of the ``count`` eigenvalues between ``low`` and ``high``."""
    width = len(v)
    radius = (high - low) / 2
    angles, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (angles + 1))
    space = np.random.default_rng(count).standard_normal((width, min(width, 2 * count + 4)))
    for _ in range(rounds):
        projected = sum(
            weight * np.real(turn * np.linalg.solve((low + radius + radius * turn) * np.eye(width) - v, space))
            for turn, weight in zip(turns, weights)
        )
        values, space = rayleigh_ritz(v, projected)
        # Mixtures of vectors from both sides may seem to lie inside; their residuals give them away.
        exact = np.abs(v @ space - space * values).max(axis=0) <= 1e-14 * width * np.abs(v).max()
        found = exact & (values > low) & (values < high)
        if found.sum() == count:
            return space[:, found]
    raise ArithmeticError(f"{found.sum()} of {count} eigenvalues found between {low} and {high}")


def strongest(v: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns."""
    wanted = min(wanted, len(v))
    if not v.any():
        return np.zeros(wanted), np.eye(len(v))[:, :wanted]
    found = np.hstack([eigenpairs_between(v, *interval) for interval in intervals(v, wanted)])
    values, vectors = rayleigh_ritz(v, found)
    return values[::-1][:wanted], vectors[:, ::-1][:, :wanted]


def covariance(vectors: DataFrame, n: int, sums: np.ndarray, onto: np.ndarray) -> np.ndarray:
    """Covariance, with divisor ``n``, of centred vectors projected onto the columns of ``onto``.

    Each task adds up the products of its rows; Spark adds the tasks' sums.
    """
    width, size = onto.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = (n * matrix(batch.column("x"), width) - sums) / n @ onto
            total += centred.T @ centred
        flat = pa.ListArray.from_arrays(pa.array(range(0, size * size + 1, size), pa.int32()), pa.array(total.ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), flat], ["i", "row"])

    cells = vectors.select("x").mapInArrow(run, "i int, row array<double>").select("i", F.posexplode("row").alias("j", "product"))
    out = np.zeros((size, size))
    for i, j, product in cells.groupBy("i", "j").agg(F.sum("product")).collect():  # as many numbers as the matrix has
        out[i, j] = product / n
    return (out + out.T) / 2


def whiten(rows: DataFrame, components: int = 32, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """Each vector's whitened components, one row for each.

    Vectors are fitted and returned as whole numbers (``whole_vectors``).
    ``deviation`` is the exact squared distance of ``n`` times the vector from
    the sum of all, null where it exceeds 64 bits.  ``explained`` is the
    component's share of all variance, and ``identity_error`` the largest entry
    by which the covariance of the returned components, measured over all rows,
    differs from the identity.

    Vectors that are shorter than the longest count as ending in zeros.
    Components without variance, as when all vectors are equal, are null.
    There are no rows if no vector is usable or all are empty.
    """
    spark = rows.sparkSession
    x = whole_vectors(rows, scale, shift)
    n, width = x.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    if not width:
        return spark.createDataFrame([], WHITENED)
    x = stored(x.withColumn("x", F.concat("x", F.array_repeat(F.lit(shift).cast("bigint"), F.lit(width) - F.size("x")))), "vectors")
    sums = np.zeros(width, np.int64)
    for i, total in x.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.sum("v")).collect():
        sums[i] = total
    v = covariance(x, n, sums, np.eye(width))
    values, vectors = strongest(v, components)
    real = values > 1e-13 * width * np.abs(v).max()
    onto = np.where(real, vectors / np.sqrt(np.where(real, values, 1)), np.nan)
    error = np.abs(covariance(x, n, sums, onto[:, real]) - np.eye(real.sum())).max() if real.any() else None
    explained = values / np.trace(v) if real.any() else np.full(len(values), np.nan)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = len(values)
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, len(batch), 1000)):
                away = n * matrix(part.column("x"), width) - sums
                fits = (away.astype(float) ** 2).sum(axis=1) < 2.0**63
                columns = [
                    np.repeat(part.column("vec_id").to_numpy(zero_copy_only=False), each),
                    np.tile(np.arange(1, each + 1, dtype=np.int32), len(part)),
                    np.full(len(part) * each, n),
                    pa.array(np.repeat((away**2).sum(axis=1), each), mask=np.repeat(~fits, each)),
                    pa.array((away / n @ onto).ravel(), from_pandas=True),
                    pa.array(np.tile(explained, len(part)), from_pandas=True),
                    pa.array([error] * (len(part) * each), pa.float64()),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in WHITENED.split(", ")])

    return x.mapInArrow(run, WHITENED)


def whiten_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings, whitened to their 32 strongest components."""
    return whiten(table(spark, folder, "embeddings"))
