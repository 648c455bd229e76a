"""Vectorized text utilities for size-based batching and word tokenization."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rxcadence.llm.arrays import binary_array, byte_view, batch_slices
from rxcadence.session import ship_package

BATCH_BYTES = 2 * 2**20
WHITE_SPACE = b" \t\n\v\f\r"

Kernel = Callable[[pa.Array], pa.Array]


def utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def size_batched_udf(
    spark: SparkSession,
    kernel_factory: Callable[[], Kernel],
    return_type: str,
    batch_size: int = BATCH_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that batches binary or list values by `batch_size` bytes or elements.

    Spark batches by row count, so memory usage varies with text length. These batches exceed the
    limit only for a single oversized value. `kernel_factory` is called once per task.
    """
    ship_package(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for values in batches:
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(values.type)
                else pc.binary_length
            )
            for batch_slice in batch_slices(
                length_fn(values).fill_null(0).to_numpy(), batch_size
            ):
                yield kernel(values[batch_slice])

    return F.arrow_udf(apply, return_type)


def split_words(
    texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITE_SPACE
) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into a flat array of ASCII-lowercased words and per-text offsets into it.

    A word is a maximal run of bytes not in `separators`.
    """
    data, bounds = byte_view(texts)
    raw = data.tobytes()
    word_byte_table = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(raw.translate(word_byte_table), bool)
    is_word_start = in_word.copy()
    is_word_start[1:] &= ~in_word[:-1]
    text_starts = bounds[bounds < len(data)]
    is_word_start[text_starts] = in_word[text_starts]
    word_data = np.frombuffer(
        raw.translate(bytes(range(256)).lower(), separators), np.uint8
    )
    words = binary_array(
        word_data, np.append(np.flatnonzero(is_word_start[in_word]), len(word_data))
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), bounds)
