"""Whitened principal components of embedding vectors.

Entries are turned into whole numbers, so sums and cross products are exact whatever the
order in which tasks deliver them.  Each task adds up its own rows and sends one value per
dimension, then one per pair of dimensions; the covariance of ``d`` dimensions is all that
reaches the driver, however many vectors there are.

Its leading eigenvalues are found by slicing the spectrum.  The signs of the pivots of an
LDL' factorization of ``V - s I`` tell how many eigenvalues lie above ``s``; halving by
these counts isolates each eigenvalue.  Rayleigh quotient iteration then converges to it
from inside its interval, and the counts on both sides certify its number.

Nulls and odd rows: vectors that are null or empty, or hold null or non-finite entries,
are dropped, as are vectors of another length than most (the longer on ties).  Repeated
rows count once per row.  Directions without variance are no components, so equal vectors,
a single one or an empty table give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.textblocks import ship_package

SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8
# Variance below this share of the total counts as rounding, not as a direction.
LEAST_SHARE = 1e-12


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above ``shift``: the positive pivots of an LDL' factorization.

    Pivots are single diagonal entries or, where an entry off the diagonal outweighs them,
    blocks of two, which have one positive and one negative eigenvalue.
    """
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        i = int(np.argmax(np.abs(np.diag(rest))))
        off = np.abs(np.triu(rest, 1))
        a, b = divmod(int(np.argmax(off)), len(rest))
        single = abs(rest[i, i]) >= 0.64 * off[a, b]
        pivot = [i] if single else [a, b]
        if single and rest[i, i] == 0:
            break
        above += int(rest[i, i] > 0) if single else 1
        keep = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(keep, pivot)]
        rest = rest[np.ix_(keep, keep)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
    return above


def rayleigh_quotient(matrix: np.ndarray, shift: float, found: np.ndarray,
                      start: np.ndarray) -> tuple[float, np.ndarray]:
    """The eigenvalue near ``shift`` and its unit vector, at right angles to those found."""
    def clean(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - found.T @ (found @ v)
            v = v / np.linalg.norm(v)
        return v

    vector, size = clean(start), np.linalg.norm(matrix)
    for step in range(60):
        try:
            vector = clean(np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector))
        except np.linalg.LinAlgError:
            shift += 1e-15 * size
            continue
        value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= 1e-15 * size and step > 1:
            break
        # The first steps stay at the isolated point, the others follow the quotient.
        shift = value if step else shift
    return value, vector


def leading_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit vectors as rows."""
    scale = float(np.trace(matrix))
    values, vectors = np.zeros(0), np.zeros((0, len(matrix)))
    if scale <= 0:
        return values, vectors
    close, start = 1e-13 * scale, np.random.default_rng(42)
    floor = LEAST_SHARE * scale
    for number in range(1, min(wanted, count_above(matrix, floor)) + 1):
        # The number-th eigenvalue lies between low and high.
        low, high = floor, float(values[-1]) + close if len(values) else scale * (1 + 1e-9)
        n_low, n_high = count_above(matrix, low), min(count_above(matrix, high), number - 1)
        value = None
        while value is None:
            middle = (low + high) / 2
            if n_low - n_high == 1 or high - low <= close:
                value, vector = rayleigh_quotient(matrix, middle, vectors,
                                                  start.standard_normal(len(matrix)))
                if low - close <= value <= high + close:
                    break
                value = None
                if high - low <= close:
                    raise ArithmeticError(f"eigenvalue {number} was not found in its interval")
            n_middle = count_above(matrix, middle)
            if n_middle >= number:
                low, n_low = middle, n_middle
            else:
                high, n_high = middle, n_middle
        if not count_above(matrix, value + close) < number <= count_above(matrix, value - close):
            raise ArithmeticError(f"eigenvalue {number} is not where the counts place it")
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors


@dataclass
class Whitening:
    """What whitening learned from the vectors; ``axes`` are scaled to variance one."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float


def whole_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """Adds ``__x``, the vector as whole numbers, and drops vectors that have gaps."""
    entries = F.transform(column, lambda c: c.cast("double"))
    gap = F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    x = F.transform(entries, lambda c: F.floor(c * SCALE).cast("long") + SHIFT)
    return rows.where(F.col(column).isNotNull() & (F.size(column) > 0) & ~gap).withColumn("__x", x)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("__x").flatten().to_numpy().reshape(batch.num_rows, -1)


def _added_up(rows: DataFrame, part, size: int) -> np.ndarray:
    """Sum over all rows of an array of whole numbers per batch, one row per task and entry."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                total += part(_matrix(batch))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(total)],
                                         ["at", "value"])

    ship_package(rows)
    sums = rows.select("__x").mapInArrow(add, "at int, value long").groupBy("at").agg(
        F.sum("value").alias("value")).toPandas()
    out = np.zeros(size, dtype=np.int64)
    out[sums["at"]] = sums["value"]
    return out


def fit_whitening(x: DataFrame, width: int, components: int = COMPONENTS) -> Whitening:
    """Learn the leading components from vectors ``__x`` of ``width`` whole numbers."""
    both = _added_up(x, lambda m: np.append(m.sum(0), len(m)), width + 1)
    sums, n = both[:-1], int(both[-1])
    near = sums // max(n, 1)
    upper = np.triu_indices(width)

    def products(m: np.ndarray) -> np.ndarray:
        # Centred on a whole number next to the mean; exact in doubles, block by block.
        centred = (m - near).astype(np.float64)
        return sum((c.T @ c)[upper].astype(np.int64) for c in np.array_split(centred, len(m) // 4096 + 1))

    cross = np.zeros((width, width))
    rest = (sums - n * near) / max(n, 1)
    cross[upper] = _added_up(x, products, len(upper[0])) / max(n, 1)
    covariance = np.triu(cross) + np.triu(cross, 1).T - np.outer(rest, rest)
    values, vectors = leading_components(covariance, components)
    axes = vectors / np.sqrt(values)[:, None]
    off = axes @ covariance @ axes.T - np.eye(len(values))
    return Whitening(n, sums, axes, values / max(np.trace(covariance), 1e-300),
                     float(np.abs(off).max()) if len(values) else 0.0)


def whiten_vectors(rows: DataFrame, column: str = "embedding", id_column: str = "vec_id",
                   components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: its whitened value and what the component explains.

    ``deviation`` is the exact sum of the squares of ``n x - S`` over the dimensions, null
    where it needs more than 64 bits.
    """
    x = whole_vectors(rows.select(F.col(id_column).cast("long").alias("vec_id"), column), column) \
        .select("vec_id", "__x")
    widths = x.groupBy(F.size("__x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    x = x.where(F.size("__x") == (widths["width"] if widths else 0))
    model = fit_whitening(x, widths["width"] if widths else 1, components)
    count = len(model.axes)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = _matrix(batch)
            whitened = (m - model.sums / model.n) @ model.axes.T
            away = model.n * m - model.sums
            fits = np.abs(away.astype(np.float64)).max(1) ** 2 * m.shape[1] < 2.0 ** 62
            deviation = (away * away).sum(1)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(m)), count))),
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(m))),
                "n": pa.array(np.full(len(m) * count, model.n)),
                "deviation": pa.array(np.repeat(deviation, count), mask=np.repeat(~fits, count)),
                "whitened": pa.array(whitened.ravel()),
                "explained": pa.array(np.tile(model.explained, len(m))),
                "identity_error": pa.array(np.full(len(m) * count, model.identity_error))})

    return (x if count else x.limit(0)).mapInArrow(
        project, "vec_id long, component int, n long, deviation long, whitened double, "
        "explained double, identity_error double")
