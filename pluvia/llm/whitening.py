"""Whitening of embedding vectors: uncorrelated components, each of variance 1.

The covariance matrix follows from variances alone.  For two dimensions a and b,
``var(a + b) - var(a) - var(b)`` is twice their covariance, so summing squares for every
dimension and for the sum of every pair gives all of it.  Entries are coded as whole numbers
and centred before they are squared, and every sum is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, SHIFT = 64, 1_000_000
TOTAL = "decimal(38,0)"


@dataclass
class Whitening:
    """A fitted transformation; ``components`` has a column for each component."""

    n: int
    sums: list[int]
    variances: np.ndarray
    total_variance: float
    components: np.ndarray

    @property
    def explained(self) -> list[float]:
        """Each component's share of the whole variance."""
        return (self.variances / self.total_variance).tolist()


def _coded(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and those coded as ``floor(64 * entry) + 1000000``, one in each row."""
    usable = pc.equal(pc.list_value_length(vectors), size).fill_null(False).to_numpy(zero_copy_only=False)
    entries = vectors.filter(pa.array(usable)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
    finite = np.isfinite(entries).all(axis=1)
    usable[usable] = finite
    levels = np.floor(entries[finite] * SCALE)
    if (np.abs(levels) >= 2.0**62).any():
        raise ValueError("an entry of a vector is 2**56 or larger; rescale the vectors first")
    return usable, levels.astype(np.int64) + SHIFT


def _exact(whole: np.ndarray, terms: int, factor: int = 1) -> np.ndarray:
    """The same numbers, in Python's integers if a sum of ``terms`` squares of twice ``factor`` times them may pass 64 bits."""
    largest = int(np.abs(whole).max(initial=0)) + 1
    return whole if (2 * factor * largest) ** 2 * terms < 1 << 63 else whole.astype(object)


def _decimals(whole: np.ndarray) -> pa.Array:
    return pa.array(map(Decimal, whole.tolist()), pa.decimal128(38, 0))


def _totals(df: DataFrame, vector_col: str, size: int, measure) -> dict[int, int]:
    """Exact sums over all usable vectors of the numbers that ``measure`` makes of a batch, by their place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            usable, coded = _coded(batch.column(0), size)
            total = total + np.array([len(coded), *measure(coded).tolist()], dtype=object)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), _decimals(total)], names=["place", "total"])

    parts = df.select(vector_col).mapInArrow(run, f"place long, total {TOTAL}")
    return {r.place: int(r.total) for r in parts.groupBy("place").agg(F.sum("total").cast(TOTAL).alias("total")).collect()}


def fit_whitening(df: DataFrame, vector_col: str = "embedding", components: int = 32) -> Whitening | None:
    """The ``components`` directions of greatest variance of all usable vectors, and their scales.

    A vector is unusable if it is null, has a null or non-finite entry, or is not as long as most
    vectors.  Directions in which the vectors do not vary are left out, so there are fewer
    components where vectors are few or repeat each other.  Returns None without usable vectors.
    What reaches the driver are sums for each dimension and pair of dimensions, whatever the
    number of rows.
    """
    lengths = df.groupBy(F.size(vector_col).alias("size")).count().where("size > 0")
    common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    size = common["size"]
    sums = _totals(df, vector_col, size, lambda x: _exact(x, len(x)).sum(axis=0))
    n = sums.get(0, 0)
    if not n:
        return None
    sums = [sums[i + 1] for i in range(size)]
    centre = np.array([s // n for s in sums])
    first, second = np.triu_indices(size)

    def squares(coded: np.ndarray) -> np.ndarray:
        """Sums of the squares of a dimension (doubled, on the diagonal) or of the sum of two, for all pairs."""
        x = np.ascontiguousarray(_exact(coded - centre, len(coded)).T)
        return np.concatenate([((x[i] + x[i:]) ** 2).sum(axis=1) for i in range(size)])

    found = _totals(df, vector_col, size, squares)
    # The centre is the mean rounded down; what rounding left (rest / n) is taken out exactly.
    rest = [s - n * int(c) for s, c in zip(sums, centre)]
    spread = {(i, j): n * found[k + 1] - (rest[i] + rest[j]) ** 2 for k, (i, j) in enumerate(zip(first.tolist(), second.tolist()))}
    covariance = np.empty((size, size))
    for (i, j), both in spread.items():
        # Four times the variance stands on the diagonal, since a dimension was added to itself.
        cross = Fraction(both, 4) if i == j else Fraction(4 * both - spread[i, i] - spread[j, j], 8)
        covariance[i, j] = covariance[j, i] = float(cross / (n * n))
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = min(components, int((values > values[0] * size * 1e-14).sum())) if values[0] > 0 else 0
    return Whitening(n, sums, values[:kept], float(np.trace(covariance)) or 1.0, vectors[:, :kept])


def whiten(df: DataFrame, fitted: Whitening | None, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, deviation, whitened`` for every usable vector.

    ``whitened`` has one value for each component: the coded vector minus the mean, projected on
    the component, in units of its standard deviation.  ``deviation`` is the exact squared
    distance from the mean, times the square of the number of vectors.  Vectors that could not be
    used for the fit have no row; those with a repeated or null id have one each.
    """
    n, sums = (fitted.n, fitted.sums) if fitted else (1, [])
    centre = np.array([s // n for s in sums], np.int64)
    rest = np.array([s % n for s in sums], np.int64)
    scaled = fitted.components / np.sqrt(fitted.variances) if fitted else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if fitted else ():
            usable, coded = _coded(batch.column(1), len(sums))
            whole = coded - centre
            distance = ((n * _exact(whole, len(sums), n) - rest) ** 2).sum(axis=1)
            white = (whole - rest / n) @ scaled
            columns = [
                batch.column(0).filter(pa.array(usable)),
                _decimals(distance),
                pa.array(list(white), pa.list_(pa.float64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "deviation", "whitened"])

    rows = df.select(F.col(id_col).cast("long").alias("vec_id"), vector_col)
    return rows.mapInArrow(run, f"vec_id long, deviation {TOTAL}, whitened array<double>")


def identity_error(white: DataFrame, fitted: Whitening | None) -> float:
    """How far the measured covariance of the whitened vectors is from the identity, at its worst entry.

    They are centred already, since the exact mean was taken from every vector.
    """
    size = len(fitted.variances) if fitted else 0
    if not size:
        return 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            z = batch.column(0).flatten().to_numpy().reshape(-1, size)
            total += z.T @ z
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size)), pa.array(total.ravel())], names=["place", "total"])

    parts = white.select("whitened").mapInArrow(run, "place long, total double")
    total = np.zeros(size * size)
    for row in parts.groupBy("place").agg(F.sum("total").alias("total")).collect():
        total[row.place] = row.total
    return float(np.abs(total.reshape(size, size) / fitted.n - np.eye(size)).max())
