"""Ridge regression on token counts, fitted for all folds in the same passes.

Each row of a fold is predicted by a model fitted without that fold, and rows
without a target by a model fitted on all targets.  The normal equations of
all these models are solved side by side by conjugate gradients: one pass over
the rows serves every model, so the number of passes does not grow with the
number of folds.

Features are standardised, as in Spark's ``LinearRegression``.  That cancels any
fixed weight of a token, so inverse document frequencies need not be multiplied
in; tokens found in fewer than ``MIN_ROWS`` training rows are left out.

The rows are packed once into blocks of arrays that stay on the executors.
The driver holds a few numbers per feature and model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.operators.learning import N_FOLDS, fold_of

MIN_ROWS = 2
BLOCK_ROWS = 50_000
_BLOCK_COLUMNS = "lengths binary, features binary, amounts binary, y binary, fold binary"


def _entries(features: pa.ListArray, amounts: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of entries per row, and the feature and amount of every entry."""
    return np.diff(features.offsets.to_numpy()), features.flatten().to_numpy(), amounts.flatten().to_numpy()


def _block(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One row whose values hold a whole column each."""
    features, amounts, y, fold = (pa.concat_arrays([p[c] for p in parts]) for c in ("features", "amounts", "y", "fold"))
    lengths, features, amounts = _entries(features, amounts)
    arrays = {"lengths": lengths.astype(np.int32), "features": features.astype(np.int32), "amounts": amounts.astype(np.float32),
              "y": y.to_numpy().astype(np.float64), "fold": fold.to_numpy().astype(np.int32)}
    return pa.RecordBatch.from_pydict({name: pa.array([a.tobytes()], pa.binary()) for name, a in arrays.items()})


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of about ``BLOCK_ROWS`` rows."""
    parts, n = [], 0
    for batch in batches:
        if batch.num_rows:
            parts.append(batch)
            n += batch.num_rows
        if n >= BLOCK_ROWS:
            yield _block(parts)
            parts, n = [], 0
    if parts:
        yield _block(parts)


def _unpack(block: Row) -> tuple[np.ndarray, ...]:
    """Row, feature and amount of every entry; target and fold of every row."""
    lengths = np.frombuffer(block.lengths, np.int32)
    return (np.repeat(np.arange(len(lengths)), lengths), np.frombuffer(block.features, np.int32).astype(np.intp),
            np.frombuffer(block.amounts, np.float32).astype(np.float64), np.frombuffer(block.y, np.float64),
            np.frombuffer(block.fold, np.int32).astype(np.intp))


def _add(a: np.ndarray | None, b: np.ndarray | None) -> np.ndarray | None:
    return b if a is None else a if b is None else a + b


def _fold_sums(block: Row, size: int, k: int) -> np.ndarray:
    """Per fold and feature: rows, sum, sum of squares and sum of products with the target.

    One more feature, which is 1 in every row, gives the number of rows and the target's sum;
    its sum of squares is that of the target.
    """
    row, feature, amount, y, fold = _unpack(block)
    at = fold[row] * (size + 1) + feature
    sums = np.stack([np.bincount(at, w, k * (size + 1)).reshape(k, size + 1)
                     for w in (None, amount, amount * amount, amount * y[row])]).astype(np.float64)
    for i, w in enumerate((None, None, y * y, y)):
        sums[i, :, size] = np.bincount(fold, w, k)
    return sums


def _products(block: Row, directions: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """For each model, X'(Xd - shift) over the block's rows that the model learns from."""
    row, feature, amount, y, fold = _unpack(block)
    out = np.empty_like(directions)
    for m, d in enumerate(directions):
        along = np.bincount(row, amount * d[feature], len(y)) - shifts[m]
        along[fold == m] = 0.0
        out[m] = np.bincount(feature, amount * along[row], directions.shape[1])
    return out


def _solve(blocks: RDD, size: int, n_tokens: int, reg: float, k: int, tol: float, max_iter: int) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients and intercepts of ``k`` models without one fold each, and of one on all rows."""
    sc = blocks.context
    by_fold = blocks.treeAggregate(None, lambda total, b: _add(total, _fold_sums(b, size, k)), _add)
    if by_fold is None:
        return np.zeros((k + 1, size)), np.full(k + 1, np.nan)
    every = by_fold.sum(axis=1, keepdims=True)
    found, total, squares, with_y = np.concatenate([every - by_fold, every], axis=1)
    n, sum_y, sum_yy = found[:, size:], with_y[:, size:], squares[:, size:]
    found, total, squares, with_y = (a[:, :size] for a in (found, total, squares, with_y))
    with np.errstate(divide="ignore", invalid="ignore"):
        mean, mean_y = total / n, sum_y / n
        variance = (squares - total * mean) / (n - 1)
        std_y = np.sqrt(np.maximum(sum_yy - sum_y * mean_y, 0.0) / (n - 1))
        used = (variance > 1e-12) & (std_y > 0) & ((found >= MIN_ROWS) | (np.arange(size) >= n_tokens))
        scale = np.where(used, 1 / np.sqrt(variance), 0.0)
        penalty = np.where(std_y > 0, reg / std_y, 1.0)
        residual = np.where(used, scale * (with_y - mean_y * total) / n, 0.0)
    mean, rows = np.nan_to_num(mean), np.maximum(n, 1.0)

    # Fewer tasks than blocks' partitions: each returns a number per feature and model.
    grouped = blocks.coalesce(2 * sc.defaultParallelism)
    weights, direction = np.zeros_like(residual), residual.copy()
    norm = first = (residual ** 2).sum(axis=1, keepdims=True)
    for _ in range(max_iter):
        open_models = norm > tol ** 2 * first
        if not open_models.any():
            break
        sent = sc.broadcast((scale * direction, (mean * scale * direction).sum(axis=1)))
        product = grouped.treeAggregate(None, lambda total, b: _add(total, _products(b, *sent.value)), _add)
        sent.destroy()
        curved = scale * product / rows + penalty * direction
        step = np.where(open_models, norm / np.where(open_models, (direction * curved).sum(axis=1, keepdims=True), 1.0), 0.0)
        weights += step * direction
        residual -= step * curved
        before, norm = norm, (residual ** 2).sum(axis=1, keepdims=True)
        direction = residual + np.where(open_models, norm / np.where(open_models, before, 1.0), 0.0) * direction
    weights *= scale
    return weights, mean_y[:, 0] - (mean * weights).sum(axis=1)


def out_of_fold(rows: DataFrame, key: str, tokens: str, extra: list[str], reg: float, k: int = N_FOLDS,
                num_features: int = 1 << 16, tol: float = 1e-4, max_iter: int = 30) -> DataFrame:
    """``key, y, fold, prediction`` for every row; ``y`` is the target or null.

    Features are the hashed counts of ``tokens`` and the numeric columns ``extra``.
    Rows without a target have fold -1.  A prediction is null if its model had no row to learn from.
    The counts are stored once (reliable checkpoint), so ``rows`` is worked out once.
    """
    size = num_features + len(extra)
    counts = F.unwrap_udt("__tf")
    data = HashingTF(inputCol=tokens, outputCol="__tf", numFeatures=num_features).transform(rows).select(
        key, F.col("y").cast("double").alias("y"), F.when(F.col("y").isNotNull(), fold_of(F.col(key), k)).otherwise(-1).alias("fold"),
        F.concat(counts["indices"], F.array(*[F.lit(num_features + i) for i in range(len(extra))]).cast("array<int>")).alias("features"),
        F.concat(counts["values"], F.array(*[F.col(c) for c in extra]).cast("array<double>")).alias("amounts")).checkpoint()
    blocks = data.where(F.col("y").isNotNull()).drop(key).mapInArrow(_pack, _BLOCK_COLUMNS).rdd.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        weights, intercepts = _solve(blocks, size, num_features, reg, k, tol, max_iter)
    finally:
        blocks.unpersist()
    model = rows.sparkSession.sparkContext.broadcast((weights, intercepts))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, intercepts = model.value
        for batch in batches:
            if not batch.num_rows:
                continue
            lengths, features, amounts = _entries(batch["features"], batch["amounts"])
            row = np.repeat(np.arange(batch.num_rows), lengths)
            # Fold -1 picks the last model, which learned from all rows.
            fold = batch["fold"].to_numpy()
            found = intercepts[fold] + np.bincount(row, amounts * weights[fold[row], features], batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch[key], batch["y"], batch["fold"], pa.array(found, from_pandas=True)],
                                             [key, "y", "fold", "prediction"])

    return data.mapInArrow(predict, T.StructType([*data.select(key, "y", "fold").schema, T.StructField("prediction", T.DoubleType())]))
