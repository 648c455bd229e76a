"""Build word shingle sets as sparse matrix rows and compute their pairwise intersection sizes."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from rxcadence.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    batch_slices,
    concat_ranges,
    run_offsets,
)
from rxcadence.llm.texts import split_words

_POSITION_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Approximate cost of one scatter-add relative to one cell of a dense matrix product.
_DENSE_SPEEDUP = 256
_CELLS_PER_STEP = 2**21


class ShingleSets(NamedTuple):
    """A sparse incidence matrix of each document's distinct shingle hashes, in ascending order."""

    doc_ids: np.ndarray
    keys: np.ndarray
    rows: np.ndarray


def shingle_sets(documents: pa.Table, words_per_shingle: int) -> ShingleSets:
    """Build the shingle set of each `doc_id` from the `text` of all its rows.

    A text with at least one word but fewer than `words_per_shingle` yields a single shingle.
    """
    documents = documents.sort_by("doc_id")
    words, offsets = split_words(documents["text"])
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))

    # Zero-pad each text so that shingles never cross text boundaries.
    n_words = np.diff(offsets)
    padding = words_per_shingle - 1
    starts = lengths_to_offsets(n_words + padding)
    padded = np.zeros(starts[-1] + padding, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = hashes[encoded.indices.to_numpy()]
    shingles = np.zeros(starts[-1], np.uint64)
    for position in range(words_per_shingle):
        shingles *= _POSITION_MULTIPLIER
        shingles += padded[position : position + len(shingles)]
    n_shingles = np.maximum(n_words - padding, n_words > 0)
    keys = shingles[concat_ranges(starts[:-1], n_shingles)]

    doc_ids = documents["doc_id"].to_numpy()
    doc_offsets = run_offsets(doc_ids)
    bounds = lengths_to_offsets(n_shingles)[doc_offsets]
    for start, end in pairwise(bounds.tolist()):
        keys[start:end].sort()
    rows = parent_indices(bounds)
    distinct_indices = run_offsets(rows, keys)[:-1]
    return ShingleSets(
        doc_ids[doc_offsets[:-1]], keys[distinct_indices], rows[distinct_indices]
    )


def overlap_counts(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Compute `left @ right.T` for two incidence matrices, each given as keys and row offsets.

    Columns shared by many rows are multiplied in dense batches. The remaining columns use a
    scatter-add to increment the count for each pair of rows that shares them.
    """
    keys, columns = np.unique(np.concatenate([left[0], right[0]]), return_inverse=True)
    matrices = [
        _CscMatrix(col_indices, offsets, len(keys))
        for col_indices, (_, offsets) in zip(
            np.split(columns, [len(left[0])]), (left, right)
        )
    ]
    lhs, rhs = matrices
    overlaps = np.zeros((lhs.n_rows, rhs.n_rows), np.int64)
    n_pairs = lhs.counts * rhs.counts
    is_dense = n_pairs * _DENSE_SPEEDUP >= overlaps.size

    dense_cols = np.flatnonzero(is_dense)
    batch_size = max(1, _CELLS_PER_STEP // max(overlaps.shape))
    for start in range(0, len(dense_cols), batch_size):
        dense_batch = dense_cols[start : start + batch_size]
        overlaps += (lhs.strip(dense_batch) @ rhs.strip(dense_batch).T).astype(np.int64)

    sparse_cols = np.flatnonzero(~is_dense & (n_pairs > 0))
    for batch in (
        sparse_cols[s] for s in batch_slices(n_pairs[sparse_cols], _CELLS_PER_STEP)
    ):
        entry_cols = np.repeat(batch, lhs.counts[batch])
        row_starts = np.repeat(lhs.rows_in(batch) * rhs.n_rows, rhs.counts[entry_cols])
        np.add.at(overlaps.reshape(-1), row_starts + rhs.rows_in(entry_cols), 1)
    return overlaps


class _CscMatrix:
    """An incidence matrix in compressed sparse column (CSC) format."""

    def __init__(self, columns: np.ndarray, row_offsets: np.ndarray, n_columns: int):
        self.n_rows = len(row_offsets) - 1
        self.counts = np.bincount(columns, minlength=n_columns)
        self._starts = lengths_to_offsets(self.counts)
        self._rows = np.sort(columns << 32 | parent_indices(row_offsets)) & 0xFFFFFFFF

    def rows_in(self, columns: np.ndarray) -> np.ndarray:
        return self._rows[concat_ranges(self._starts[columns], self.counts[columns])]

    def strip(self, columns: np.ndarray) -> np.ndarray:
        dense = np.zeros((self.n_rows, len(columns)), np.float32)
        dense[
            self.rows_in(columns),
            np.repeat(np.arange(len(columns)), self.counts[columns]),
        ] = 1
        return dense
