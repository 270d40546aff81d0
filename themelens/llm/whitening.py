"""Whitened embeddings: uncorrelated components of unit variance, by shifted Cholesky QR.

The centred vectors A are never gathered. Each pass computes the small matrix QᵀQ of Q = A R⁻¹ in
Spark, factors it on the driver and folds the factor into R, until the columns of Q are orthonormal.
Then A = Q R, and the singular vectors of R are those of A. A first factor made of the shifted matrix
lets the passes start from nearly dependent columns, for which a plain Cholesky factor does not exist.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Passes are d x d matrices in every task and on the driver, so the dimension is bounded.
MAX_DIMENSIONS = 4096
MAX_PASSES = 6
#: Singular values below this part of the largest one are rounding errors of 0.
NO_VARIANCE = 1e-12
_ROUNDING = np.finfo(float).eps


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    finite = F.forall(F.col(vector_col), lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return vectors.where(F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))


def _levels(batch: pa.RecordBatch, width: int, scale: float, offset: int) -> np.ndarray:
    """``floor(scale * c) + offset`` as whole numbers, one row per vector of the batch."""
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    return np.clip(np.floor(values * scale), -2.0 ** 62, 2.0 ** 62).astype(np.int64) + offset


def _deviations(levels: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n * x - S``: n times the centred vectors, in whole numbers and so without rounding."""
    return levels * np.int64(n) - sums


def _summed(rows: DataFrame, width: int, product: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum over all batches of the ``width`` x ``width`` matrix ``product``."""
    upper = np.triu_indices(width)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                total += product(batch)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["entry", "value"])

    sums = rows.mapInArrow(partial, "entry long, value double").groupBy("entry").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros((width, width))
    out[upper[0][sums["entry"]], upper[1][sums["entry"]]] = sums["value"]
    return np.triu(out) + np.triu(out, 1).T


def _factor(gram: np.ndarray, n: int, shifted: bool) -> np.ndarray:
    """An upper factor F of ``gram`` = FᵀF; ``shifted`` adds the multiple of 1 that makes it exist."""
    d = len(gram)
    shift = 11 * (n * d + d * (d + 1)) * _ROUNDING * np.linalg.norm(gram, 2) if shifted else 0.0
    return np.linalg.cholesky(gram + min(shift, np.linalg.norm(gram, 2)) * np.eye(d)).T


def whitened_components(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 32,
                        scale: float = 64.0, offset: int = 1_000_000) -> DataFrame:
    """Project all vectors on their principal components, scaled to unit variance.

    Entries become whole numbers ``x = floor(scale * c) + offset``, and all statistics are over
    all usable rows. Returns ``vec_id, n, deviation, whitened, explained, identity_error``, one
    row per usable vector: ``deviation`` is the sum of ``(n * x - S) ** 2`` over the dimensions,
    S being the sums of x (NULL where it exceeds a long), ``whitened`` and ``explained`` hold a
    value per component by falling variance, ``identity_error`` is the largest difference between
    the covariance of all whitened vectors and the identity.

    Vectors that are NULL or hold NULL or non-finite entries take no part. Shorter vectors are
    filled up with 0. Repeated rows count each; ids may be NULL or repeat. There are no more
    components than directions in which the vectors differ, so a single or constant vector gets
    empty arrays. An empty table gives an empty result.
    """
    schema = f"vec_id {vectors.schema[id_col].dataType.simpleString()}, deviation long, whitened array<double>"
    rows = _usable(vectors, id_col, vector_col)
    n, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n or not width:
        none = F.array().cast("array<double>")
        return rows.select("vec_id", F.lit(n).cast("long").alias("n"), F.lit(0).cast("long").alias("deviation"),
                           none.alias("whitened"), none.alias("explained"), F.lit(0.0).alias("identity_error"))
    if width > MAX_DIMENSIONS:
        raise ValueError(f"vectors have {width} dimensions; at most {MAX_DIMENSIONS} are supported")
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    rows = rows.withColumn("vector", F.when(F.size("vector") < width, filled).otherwise(F.col("vector")))

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            total += _levels(batch, width, scale, offset).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total)], ["entry", "value"])

    by_entry = rows.mapInArrow(totals, "entry long, value long").groupBy("entry").agg(F.sum("value").alias("value")).toPandas()
    sums = by_entry.sort_values("entry")["value"].to_numpy(np.int64)

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        return _deviations(_levels(batch, width, scale, offset), n, sums) / n

    def gram_through(solve: np.ndarray) -> np.ndarray:
        def product(batch: pa.RecordBatch) -> np.ndarray:
            q = np.linalg.solve(solve.T, centred(batch).T)
            return q @ q.T

        return _summed(rows, width, product)

    r = np.eye(width)
    for i in range(MAX_PASSES):
        gram = gram_through(r)
        if np.abs(gram - np.eye(width)).max() < 1e-10 or not gram.any() or i == MAX_PASSES - 1:
            break
        try:
            r = _factor(gram, n, shifted=i == 0) @ r
        except np.linalg.LinAlgError:
            break  # The vectors leave out some directions, and Q keeps leaving them out.
    # What the last pass measured is the rest of QᵀQ; its root completes R whether or not it is 1.
    values, basis = np.linalg.eigh(gram)
    root = basis * np.sqrt(np.clip(values, 0, None)) @ basis.T
    _, singular, directions = np.linalg.svd(root @ r)
    kept = int((singular > singular[0] * NO_VARIANCE).sum()) if singular[0] > 0 else 0
    kept = min(components, kept)
    explained = (singular ** 2 / max((singular ** 2).sum(), np.finfo(float).tiny))[:kept]
    project = directions[:kept].T / (singular[:kept] / np.sqrt(n)) if kept else np.zeros((width, 0))

    def covariance(batch: pa.RecordBatch) -> np.ndarray:
        w = centred(batch) @ project
        return w.T @ w / n

    error = float(np.abs(_summed(rows, kept, covariance) - np.eye(kept)).max()) if kept else 0.0

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = _deviations(_levels(batch, width, scale, offset), n, sums)
            # Whole numbers wrap around, so the sum is exact whenever it fits.
            fits = (far.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
            whitened = (far / n) @ project
            ends = pa.array(np.arange(len(far) + 1, dtype=np.int32) * kept)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array((far * far).sum(axis=1), mask=~fits),
                 pa.ListArray.from_arrays(ends, pa.array(whitened.ravel()))], ["vec_id", "deviation", "whitened"])

    return rows.mapInArrow(apply, schema).select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.lit(explained.tolist()).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
