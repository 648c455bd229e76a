"""Run NumPy code on Arrow batches of feature columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcadence.columns import column_array_sql
from rxcadence.session import ship_package

BLOCK_ROWS = 65_536
_ROWS_PER_COPY = 512


def as_matrix(vectors: pa.ListArray, n_features: int) -> np.ndarray:
    """Convert a batch of feature arrays to a matrix with one contiguous row per feature."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return transpose_contiguous(values.reshape(len(vectors), n_features))


def transpose_contiguous(matrix: np.ndarray) -> np.ndarray:
    """Return a contiguous copy of `matrix.T`, copying in chunks that fit in the CPU cache."""
    transposed = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), _ROWS_PER_COPY):
        transposed[:, start : start + _ROWS_PER_COPY] = matrix[
            start : start + _ROWS_PER_COPY
        ].T
    return transposed


def downcast_if_lossless(values: np.ndarray, dtype: type[np.integer]) -> np.ndarray:
    """Cast `values` to the integer `dtype` if lossless, otherwise return them unchanged."""
    downcast = values.clip(np.iinfo(dtype).min, np.iinfo(dtype).max).astype(dtype)
    return downcast if (downcast == values).all() else values


def matrix_column(
    spark: SparkSession,
    features: Sequence[str],
    func: Callable[[np.ndarray], np.ndarray],
    result_type: str,
) -> Column:
    """Build a column by applying `func` to each block's (n_features, n_rows) matrix.

    `func` must return a vector if `result_type` is "double", or an (n_outputs, n_rows) matrix if it
    is "array<double>".
    """
    ship_package(spark)
    n_features = len(features)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for result in map(func, _iter_matrix_blocks(batches, n_features)):
            if result.ndim == 1:
                yield pa.array(result)
            else:
                offsets = np.arange(result.shape[1] + 1, dtype=np.int32) * len(result)
                yield pa.ListArray.from_arrays(offsets, result.T.ravel())

    return F.arrow_udf(apply, result_type)(F.expr(column_array_sql(features)))


def map_matrices(
    df: DataFrame,
    features: Sequence[str],
    func: Callable[[np.ndarray], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each block's feature matrix and return a DataFrame with `schema`."""
    ship_package(df.sparkSession)
    n_features = len(features)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrix in _iter_matrix_blocks((batch[0] for batch in batches), n_features):
            yield from func(matrix)

    return df.selectExpr(column_array_sql(features)).mapInArrow(apply, schema)


def sum_over_matrices(
    df: DataFrame,
    features: Sequence[str],
    func: Callable[[np.ndarray], np.ndarray],
    output_size: int,
) -> np.ndarray:
    """Apply `func` to each block's matrix and sum the resulting vectors of length `output_size`.

    Each task computes a partial sum for its partition, and Spark aggregates these element-wise.
    """
    ship_package(df.sparkSession)
    n_features = len(features)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            map(func, _iter_matrix_blocks((batch[0] for batch in batches), n_features)),
            np.zeros(output_size),
        )
        indices = np.flatnonzero(total)
        yield pa.record_batch({"cell": indices, "amount": total[indices]})

    partial_sums = df.selectExpr(column_array_sql(features)).mapInArrow(
        sum_partition, "cell bigint, amount double"
    )
    indices, sums = partial_sums.groupBy("cell").sum("amount").toArrow().columns
    return np.bincount(indices, sums, output_size).astype(float)


def _iter_matrix_blocks(
    batches: Iterator[pa.ListArray], n_features: int
) -> Iterator[np.ndarray]:
    """Concatenate Arrow batches into matrices large enough to amortize model traversal."""
    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(as_matrix(batch, n_features))
        if sum(matrix.shape[1] for matrix in buffer) >= BLOCK_ROWS:
            yield np.hstack(buffer)
            buffer = []
    if buffer:
        yield np.hstack(buffer)
