"""Whitening vectors along their leading principal components.

The covariance matrix is never formed. Each pass over the data multiplies it with
a narrow block of vectors: tasks centre their rows, sum XᵀXQ, and Spark adds the
sums. A Chebyshev polynomial of the covariance, built up pass by pass, damps the
part of the spectrum that is not wanted. QR and a Rayleigh-Ritz step then give
the best components inside the block. This is repeated until the residual, which
comes from a pass over the data as well, certifies every wanted component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from quire.llm.common import stored

COMPONENTS = 8
SPARE = 24  # further columns of the block; the more, the fewer passes
DEGREE = 8  # passes of one filter
ROUNDS = 60
CERTIFIED = 1e-13  # largest residual, as a share of the largest eigenvalue
NO_SPREAD = 1e-12  # components with less variance, as a share of the largest eigenvalue, cannot be whitened


@dataclass(frozen=True)
class Whitening:
    """``sums`` and ``n`` give the mean; ``components`` has a unit vector in each column, ``variances`` its eigenvalue."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float  # of the covariance of the whitened data, as seen by the last pass


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, one: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all rows of what ``one`` makes of a matrix of rows; only the sum reaches the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = one(_matrix(batch["vector"]))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], names=["part"])

    parts = vectors.select("vector").mapInArrow(run, f"part array<{kind}>")
    rows = parts.select(F.posexplode("part").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value")).collect()
    out = np.zeros(len(rows), np.int64 if kind == "long" else np.float64)
    for r in rows:
        out[r["at"]] = r["value"]
    return out


def leading_components(times: Callable[[np.ndarray], np.ndarray], dims: int,
                       count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit eigenvectors Q with the largest eigenvalues of a symmetric matrix V without negative ones.

    ``times`` multiplies V with a block of columns. Returns Q, the eigenvalues, and VQ as ``times`` gave it.
    """
    rng = np.random.default_rng(7)
    block = np.linalg.qr(rng.normal(size=(dims, min(dims, count + SPARE))))[0]
    # One further column runs Lanczos steps in the same passes; they show where the spectrum begins.
    lowest, before, last = 0.0, np.zeros(dims), np.linalg.qr(rng.normal(size=(dims, 1)))[0][:, 0]
    diagonal, beside = [], []

    def passed(columns: np.ndarray) -> np.ndarray:
        nonlocal before, last
        found = times(np.column_stack([columns, last]))
        if len(diagonal) < DEGREE and last.any():
            ahead = found[:, -1] - (beside[-1] * before if beside else 0)
            diagonal.append(float(ahead @ last))
            ahead = ahead - diagonal[-1] * last
            beside.append(float(np.linalg.norm(ahead)))
            before, last = last, ahead / beside[-1] if beside[-1] > 1e-9 * abs(diagonal[0]) else np.zeros(dims)
        return found[:, :-1]

    for _ in range(ROUNDS):
        image = passed(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        turn, values = turn[:, ::-1], values[::-1]
        block, image = block @ turn, image @ turn
        residuals = np.linalg.norm(image - block * values, axis=0)[:count]
        if residuals.max() <= CERTIFIED * values[0]:
            return block[:, :count], values[:count], image[:, :count]
        if len(diagonal) == DEGREE:
            ritz, weights = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
            lowest = max(0.0, ritz[0] - beside[-1] * abs(weights[-1, 0]))
        middle, half = (values[-1] + lowest) / 2, max((values[-1] - lowest) / 2, 1e-9 * values[0])
        older, newer = block, (image - middle * block) / half
        for _ in range(DEGREE - 1):
            older, newer = newer, 2 / half * (passed(newer) - middle * newer) - older
        block = np.linalg.qr(newer / np.linalg.norm(newer, axis=0))[0]
    raise ArithmeticError(f"no certified components after {ROUNDS} rounds; largest residual {residuals.max():.3g}")


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & (F.size(vector) > 0), F.lit(False))


def fit(vectors: DataFrame, count: int = COMPONENTS) -> Whitening | None:
    """Principal components of the column ``vector``, over all rows; None when fewer than two differ.

    Whole numbers are summed exactly. All vectors must be usable and of one length. Rows that repeat count each time.
    """
    kind = vectors.schema["vector"].dataType.elementType.simpleString().replace("bigint", "long")
    found = _summed(vectors, lambda x: np.append(x.sum(axis=0), x.dtype.type(len(x))), kind)
    if not len(found):
        return None
    n, sums = int(found[-1]), found[:-1]
    mean = sums / n

    def times(block: np.ndarray) -> np.ndarray:
        def one(x: np.ndarray) -> np.ndarray:
            own = x - mean
            return own.T @ (own @ block)

        return _summed(vectors, one, "double").reshape(block.shape) / n

    total = float(_summed(vectors, lambda x: ((x - mean) ** 2).sum(keepdims=True), "double")[0]) / n
    if not total > 0:
        return None
    components, variances, image = leading_components(times, len(mean), min(count, len(mean)))
    spread = variances > NO_SPREAD * variances[0]
    components, variances, image = components[:, spread], variances[spread], image[:, spread]
    scale = np.sqrt(variances)
    error = np.abs(components.T @ image / scale / scale[:, None] - np.eye(len(scale))).max()
    return Whitening(n, sums, components, variances, total, float(error))


def project(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Add ``whitened``: the centred vector along each component, with variance 1. A column of this name is replaced."""
    kept = vectors.drop("whitened")
    mean, turn = model.sums / model.n, model.components / np.sqrt(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                made = (_matrix(batch["vector"]) - mean) @ turn
                offsets = np.arange(len(made) + 1, dtype=np.int32) * made.shape[1]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, made.ravel())],
                                                 names=[*batch.schema.names, "whitened"])

    return kept.mapInArrow(run, StructType([*kept.schema, StructField("whitened", ArrayType(DoubleType()))]))


def whiten(vectors: DataFrame, count: int = COMPONENTS) -> tuple[DataFrame, Whitening | None]:
    """Whiten the column ``vector`` of a table; returns the table with the column ``whitened``, and the model.

    Rows whose vector is null, empty, or holds null or non-finite components are dropped; so are those of another length
    than most (of equally common lengths, the greatest counts). Without two different vectors no row stays. The table
    is written to the shared folder once, and every pass reads it there.
    """
    fine = vectors.where(usable(F.col("vector")))
    lengths = fine.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths:
        fine = fine.where(F.size("vector") == lengths["length"])
    fine = stored(fine, "vectors")
    if (model := fit(fine, count)) is None:
        return fine.limit(0).drop("whitened").withColumn("whitened", F.lit(None).cast("array<double>")), None
    return project(fine, model), model
