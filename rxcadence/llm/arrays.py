"""NumPy and Arrow building blocks for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finalizer.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _HASH_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _HASH_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, followed by their total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of many ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the item that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, followed by the number of rows."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = False
    for column in columns:
        changes[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the integers between each two offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive portions of at most `limit` in all. A larger item stays alone."""
    offsets, first = lengths_to_offsets(sizes), 0
    while first < len(sizes):
        end = max(
            first + 1,
            int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1,
        )
        yield slice(first, end)
        first = end


def byte_view(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries laid end to end, and their offsets. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes between each two offsets, without copying them."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_view(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of Arrow lists laid end to end, and their offsets. Null is empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values, lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The values between each two offsets, as Arrow lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def padded_matrix(lists: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """One row per list. Shorter lists are filled up with zeros."""
    values, offsets = list_view(lists)
    lengths = np.diff(offsets)
    filled = np.arange(lengths.max(initial=1)) < lengths[:, None]
    matrix = np.zeros(filled.shape, dtype)
    matrix[filled] = values
    return matrix


def resize_columns(matrix: np.ndarray, width: int) -> np.ndarray:
    """Cut the rows to `width` columns, or fill them up with zeros."""
    return np.pad(matrix[:, :width], ((0, 0), (0, max(0, width - matrix.shape[1]))))


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """The groups of a partition that is sorted by the integer columns `keys`, one at a time."""
    held, held_key = [], None
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        for start, end in pairwise(run_offsets(*columns).tolist()):
            key = [column[start] for column in columns]
            if held and key != held_key:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch[start:end])
            held_key = key
    if held:
        yield pa.Table.from_batches(held)
