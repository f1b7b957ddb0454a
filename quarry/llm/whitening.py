"""Whitening of embeddings from exact sums of squares.

Entries are turned into whole numbers, so every sum is exact in any order.
The variance of each dimension and of the sum of each two dimensions comes from
squares of centred values; by polarisation, what the variance of a sum exceeds
its two parts by is twice their covariance.  The covariance matrix has a fixed
size, so its eigenvectors are found on the driver and applied to all vectors.

Defined results: a vector that is null, empty or holds a null, NaN, infinite or
enormous entry (from 2**42 on) is left out, and so are vectors whose length is
not the most frequent one (of equally frequent lengths the greatest counts).
Repeated rows count as often as they occur.  Directions whose variance is lost in
rounding give no component, so equal vectors, or none at all, give an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import stage_table
from quarry.llm.words import pieces
from quarry.sources.tables import read_table

#: A whole number is floor(SCALE * entry) + SHIFT.
SCALE, SHIFT = 1024, 100_000
LARGEST_ENTRY = 2.0 ** 42


@dataclass(frozen=True)
class Whitening:
    """What turns a whole-number vector into components: fitted on ``count`` vectors with sums ``totals``."""

    count: int
    totals: list[int]
    eigenvalues: np.ndarray
    directions: np.ndarray
    explained: np.ndarray


def usable_vectors(vectors: DataFrame, column: str) -> tuple[DataFrame, int]:
    """The rows whose vector can be used, and the common length of those vectors."""
    fine = vectors.where(F.forall(column, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < LARGEST_ENTRY)))
    found = fine.where(F.size(column) > 0).groupBy(F.size(column).alias("width")).count() \
        .orderBy(F.desc("count"), F.desc("width")).first()
    width = found["width"] if found else 0
    return fine.where(F.size(column) == width), width


def whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * entries).astype(np.int64).reshape(-1, width) + SHIFT


def _exact(values: np.ndarray, factor: int) -> np.ndarray:
    """``values``, as Python integers if 64 bits may not hold ``factor`` times the largest."""
    return values.astype(object) if int(np.abs(values).max(initial=0)) * factor >= 2 ** 63 else values


def _square_sums(values: np.ndarray, axis: int) -> np.ndarray:
    values = _exact(values, int(np.abs(values).max(initial=0)) * values.shape[axis])
    return (values * values).sum(axis=axis)


def _decimals(values: np.ndarray) -> pa.Array:
    return pa.array([Decimal(int(v)) if abs(v) < 10 ** 38 else None for v in values], pa.decimal128(38, 0))


def _exact_sums(vectors: DataFrame, column: str, width: int, sums: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """Adds up ``sums`` of the whole numbers over all rows; every task sends one partial result."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in pieces(batches):
            total = total + sums(whole_numbers(batch.column(0), width)).astype(object)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), _decimals(total)], ["at", "total"])

    parts = vectors.select(column).mapInArrow(partial, "at int, total decimal(38,0)")
    return [int(r["total"]) for r in parts.groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()]


def covariance(vectors: DataFrame, column: str, width: int) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, their sums and their covariance matrix (divisor: the number of vectors).

    Values are centred on the whole number nearest to their mean before they are
    squared; the rest of the mean is taken off the sum of squares exactly.
    """
    count, *totals = _exact_sums(vectors, column, width, lambda x: np.concatenate(([len(x)], x.sum(axis=0))))
    centre = np.array([(2 * t + count) // (2 * count) for t in totals])
    rest = np.array([t - count * int(c) for t, c in zip(totals, centre)], object)

    def squares(x: np.ndarray) -> np.ndarray:
        y = x - centre
        return np.concatenate([_square_sums(y, 0), *[_square_sums(y[:, k:] + y[:, :-k], 0) for k in range(1, width)]])

    found = np.array(_exact_sums(vectors, column, width, squares), object)
    own = count * found[:width] - rest * rest
    matrix = np.diag([v / count ** 2 for v in own])
    at = width
    for k in range(1, width):
        both = count * found[at:at + width - k] - (rest[k:] + rest[:-k]) ** 2
        for i, v in enumerate(both - own[k:] - own[:-k]):
            matrix[i, i + k] = matrix[i + k, i] = v / (2 * count ** 2)
        at += width - k
    return count, totals, matrix


def fit_whitening(vectors: DataFrame, column: str, width: int, components: int) -> Whitening:
    """The strongest ``components`` directions; the largest entry of each is positive."""
    count, totals, matrix = covariance(vectors, column, width)
    values, directions = np.linalg.eigh(matrix)
    total = np.trace(matrix)
    strongest = [i for i in range(width - 1, -1, -1) if values[i] > 1e-13 * width * total][:components]
    directions = directions[:, strongest]
    signs = np.sign(directions[np.abs(directions).argmax(axis=0), range(len(strongest))])
    return Whitening(count, totals, values[strongest], directions * signs, values[strongest] / (total or 1.0))


def apply_whitening(vectors: DataFrame, column: str, width: int, fitted: Whitening) -> DataFrame:
    """Struct ``row`` of the other columns, ``deviation`` and the array ``whitened`` of each vector.

    ``deviation`` is the exact squared distance from the mean times the squared
    number of vectors; it is null where 38 digits do not hold it.
    """
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = fitted.count
        centre = np.array([t // count for t in fitted.totals])
        rest = np.array([t % count for t in fitted.totals])
        scaled = fitted.directions / np.sqrt(fitted.eigenvalues)
        for batch in pieces(batches):
            y = whole_numbers(batch.column(1), width) - centre
            white = (y - rest / count) @ scaled
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _decimals(_square_sums(_exact(y, 2 * count) * count - rest, 1)),
                 pa.array(list(white), pa.list_(pa.float64()))], ["row", "deviation", "whitened"])

    packed = vectors.select(F.struct(*[F.col(f"`{c}`") for c in vectors.columns if c != column]).alias("row"), column)
    row = packed.schema["row"].dataType.simpleString()
    return packed.mapInArrow(project, f"row {row}, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> Column:
    """Largest entry of the covariance of ``whitened`` minus the identity, as a literal."""
    pairs = [F.abs(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) - float(i == j))
             for i in range(components) for j in range(i + 1)]
    return F.lit(float(whitened.agg(F.array_max(F.array(*pairs)).alias("error")).first()["error"]))


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 8) -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling variance.

    ``row`` holds the other columns, ``whitened`` the vector's value in units of
    the component's standard deviation, ``explained`` the component's share of all variance.
    """
    usable, width = usable_vectors(vectors, column)
    fitted = fit_whitening(usable, column, width, components) if width else \
        Whitening(0, [], np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    found = len(fitted.explained)
    if found:
        white = stage_table(apply_whitening(usable, column, width, fitted), "whitened-vectors")
        error = identity_error(white, found)
    else:
        white = apply_whitening(usable.limit(0), column, width, fitted)
        error = F.lit(0.0)
    shares = F.array(*[F.lit(float(e)) for e in fitted.explained]).cast("array<double>")
    return white.select("row", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "row", (F.col("at") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), error.alias("identity_error"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The eight strongest whitened components of the ``embeddings`` table.

    ``deviation`` is null where a long cannot hold it; ``exact_deviation`` can.
    """
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    return whiten(vectors).select("row.vec_id", "component", "n", F.col("deviation").try_cast("long").alias("deviation"),
                                  "whitened", "explained", "identity_error", F.col("deviation").alias("exact_deviation"))
