"""Whitening of integer vectors: uncorrelated components of unit variance.

The covariance is summed up on the cluster. Its eigenvectors are found in single
precision first and then corrected by the Ogita-Aishima iteration, which needs
matrix products only and about doubles the right digits at each step. Eigenvalues
too close together for it to tell apart are separated by an eigenproblem of their
own, of the cluster's size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.tables import narrow_batches

#: Precision of the first corrections; the last one is repeated.
PRECISIONS = (np.float64, np.longdouble)
#: Corrections that separate clusters change their vectors, so a few more follow in any case.
LEAST_STEPS, MOST_STEPS = 5, 12
RESULT = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def whole_entries(vectors: DataFrame, scale: int = 1024, shift: int = 100_000) -> DataFrame:
    """vec_id and ``x``, the ``embedding`` in whole numbers: floor(scale * entry) + shift.

    Vectors that are null or hold null or non-finite entries are left out. Entries
    beyond 2**40 in size are taken as 2**40.
    """
    usable = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    bound = F.lit(2.0**40)
    entry = F.transform("embedding", lambda c: F.floor(F.greatest(F.least(c.cast("double"), bound), -bound) * scale) + shift)
    return vectors.where(usable).select("vec_id", entry.alias("x"))


def _corrected(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Eigenvectors of ``matrix`` after one more step, and the size of the correction."""
    one = np.eye(len(matrix), dtype=matrix.dtype)
    overlap = one - vectors.T @ vectors
    image = vectors.T @ (matrix @ vectors)
    # Equal entries on both sides keep the vectors at right angles where eigenvalues are close.
    overlap, image = (overlap + overlap.T) / 2, (image + image.T) / 2
    values = np.diag(image) / (1 - np.diag(overlap))
    unsure = 2 * (np.linalg.norm((image - np.diag(values)).astype(float)) + np.linalg.norm(matrix.astype(float)) * np.linalg.norm(overlap.astype(float)))
    apart = values[None, :] - values[:, None]
    close = np.abs(apart) <= unsure
    change = np.where(close, overlap / 2, (image + values[None, :] * overlap) / np.where(close, 1, apart))
    vectors = vectors + vectors @ change

    order = np.argsort(-values)
    vectors, values, moved = vectors[:, order], values[order], np.abs(change).max()
    starts = np.flatnonzero(np.r_[True, values[:-1] - values[1:] > unsure, True])
    for start, end in zip(starts[:-1], starts[1:]):
        if end - start > 1:
            # Without the common part of the eigenvalues, their differences keep all their digits.
            group = vectors[:, start:end]
            middle = values[start:end].mean()
            small = group.T @ (matrix @ group - middle * group)
            turn = np.linalg.eigh(((small + small.T) / 2).astype(float))[1][:, ::-1]
            vectors[:, start:end] = group @ turn.astype(matrix.dtype)
    return vectors, float(moved)


def eigen_by_refinement(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns, right to double precision.

    The entry of greatest size in each eigenvector is positive.
    """
    scale = float(np.abs(matrix).max()) if matrix.size else 0.0
    if not scale:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    scaled = np.asarray(matrix, np.longdouble) / scale
    vectors = np.linalg.eigh(scaled.astype(np.float32))[1][:, ::-1]
    for step in range(MOST_STEPS):
        kind = PRECISIONS[min(step, len(PRECISIONS) - 1)]
        vectors, moved = _corrected(scaled.astype(kind), vectors.astype(kind))
        if step + 1 >= LEAST_STEPS and moved < np.finfo(float).eps / 8:
            break
    vectors = vectors / np.sqrt((vectors * vectors).sum(axis=0))
    values = (vectors * (scaled @ vectors)).sum(axis=0) * scale
    order = np.argsort(-values)
    vectors = vectors[:, order]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(matrix))])
    return values[order].astype(float), (vectors * signs).astype(float)


def _rows(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _totals(vectors: DataFrame, width: int, kind: str, over: Callable[[np.ndarray], np.ndarray]) -> list:
    """``over`` of every batch, summed over the table place by place. ``kind`` is the SQL type of the sums."""
    exact = kind.startswith("decimal")

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = over(_rows(batch, width)).astype(object if exact else float)
                total = part if total is None else total + part
        if total is not None:
            values = pa.array([Decimal(int(v)) for v in total], pa.decimal128(38, 0)) if exact else pa.array(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), values], names=["place", "value"])

    found = vectors.select("x").mapInArrow(summed, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return [r.value for r in found.orderBy("place").collect()]


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """The first ``components`` whitened components of every vector ``x`` (array of long) under its ``vec_id``.

    Returns one row per vector and component, by falling variance from 1: ``n``,
    the number of vectors; ``deviation``, the exact sum of the squares of n * x
    minus the column sums (null beyond 38 digits); ``whitened``, the centred
    vector along the component in units of its standard deviation; ``explained``,
    the component's share of the total variance; ``identity_error``, how far the
    covariance of what is returned is from the identity, at most.

    Repeated rows count and return as often as they occur. Vectors must not be
    null or hold nulls. Those of another length than most (on a tie, the longest)
    have no place in the covariance and are left out. A component without
    variance has null for ``whitened``, and for ``explained`` if no component has
    any; it is left out of ``identity_error``. No vectors give no rows.

    The tables of sums sent to the driver have as many entries as the covariance,
    however many vectors there are.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "x")
    lengths = vectors.where(F.size("x") > 0).groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if lengths is None:
        return spark.createDataFrame([], RESULT)
    width, n = lengths
    vectors = vectors.where(F.size("x") == width)
    narrow_batches(vectors)

    sums = [int(s) for s in _totals(vectors, width, "decimal(38,0)", lambda x: x.astype(object).sum(axis=0) if np.abs(x).max() >= 2**40 else x.sum(axis=0))]
    # Whole numbers next to the means keep products, and their sums, free of rounding; the rest of the mean is taken off after.
    middle = np.array([round(s / n) for s in sums], np.int64)
    rest = [s - n * int(m) for s, m in zip(sums, middle)]
    off = np.array(rest, np.longdouble) / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - middle).astype(float)
        return (centred.T @ centred).ravel()

    covariance = np.array(_totals(vectors, width, "double", products), np.longdouble).reshape(width, width) / n - np.outer(off, off)
    values, axes = eigen_by_refinement(covariance)
    total = float(np.trace(covariance))
    kept = min(components, width)
    live = int((values[:kept] > max(values[0], 0) * width * np.finfo(float).eps).sum())
    turn = axes[:, :live] / np.sqrt(values[:live])
    shift = off.astype(float)

    def projected(x: np.ndarray) -> np.ndarray:
        return ((x - middle).astype(float) - shift) @ turn

    def spread(x: np.ndarray) -> np.ndarray:
        white = projected(x)
        return (white.T @ white).ravel()

    error = float(np.abs(np.array(_totals(vectors, width, "double", spread)).reshape(live, live) / n - np.eye(live)).max()) if live else None
    shares = [float(v) / total if total > 0 else None for v in values[:kept]]

    def deviations(x: np.ndarray) -> pa.Array:
        centred = x - middle
        largest = n * (int(np.abs(centred).max()) + 1)
        if width * largest * largest < 2**63:
            return pa.array(((n * centred - np.array(rest)) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
        exact = ((n * centred.astype(object) - np.array(rest, object)) ** 2).sum(axis=1)
        return pa.array([Decimal(v) if v < 10**38 else None for v in exact], pa.decimal128(38, 0))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            if rows:
                x = _rows(batch, width)
                white = np.full((rows, kept), np.nan)
                white[:, :live] = projected(x)
                each = pa.array(np.repeat(np.arange(rows), kept))
                yield pa.RecordBatch.from_arrays([
                    batch["vec_id"].take(each), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), rows)), pa.array(np.full(rows * kept, n)),
                    deviations(x).take(each), pa.array(white.ravel(), from_pandas=True), pa.array(shares * rows, pa.float64()),
                    pa.array([error] * (rows * kept), pa.float64())],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(described, RESULT)
