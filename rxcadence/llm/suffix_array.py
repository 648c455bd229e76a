"""Build the suffix array and permuted longest common prefix (PLCP) array of a shard.

Suffixes are sorted with the SA-IS induced sorting algorithm (Nong, Zhang and Chan, 2009). The PLCP
array is computed from its irreducible values (Kärkkäinen, Manzini and Puglisi, 2009).
"""

from __future__ import annotations

import numpy as np

from rxcadence.llm.arrays import lengths_to_offsets, concat_ranges

_EMPTY = -1

# Fall back to a scalar loop when fewer than this many suffixes are ready for a vectorized step.
_MIN_BATCH_SIZE = 48
_MAX_BATCH_SIZE = 2**14
_WORDS_PER_COMPARISON = 2**16


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return suffix start offsets in sorted order for an array of small non-negative integers."""
    if not len(text):
        return np.zeros(0, np.int64)
    return _sort_suffixes(np.append(text.astype(np.int32) + 1, np.int32(0)))[1:]


def permuted_lcp_array(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in `order`, indexed by text position.

    If both suffixes are preceded by the same byte, the value is one less than at the previous
    position. Only the remaining (irreducible) pairs need to be compared.
    """
    size = len(text)
    previous = np.full(size, size)
    previous[order[1:]] = order[:-1]
    preceding_byte = np.concatenate(
        [[-1], text[:-1], [-2]], dtype=np.int16, casting="unsafe"
    )
    irreducible = np.flatnonzero(preceding_byte[:size] != preceding_byte[previous])
    ends = np.zeros(size, np.int64)
    ends[irreducible] = irreducible + _common_prefix_lengths(
        text, irreducible, previous[irreducible]
    )
    return np.maximum.accumulate(ends) - np.arange(size)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a text terminated by a unique 0 sentinel."""
    is_s_type = _is_s_type(text)
    lms_starts = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    sorter = _InducedSorter(text, is_s_type)
    ranks = _rank_lms_substrings(
        text, lms_starts, sorter.induce(lms_starts[_stable_argsort(text[lms_starts])])
    )
    all_unique = ranks.max() == len(ranks) - 1
    return sorter.induce(
        lms_starts[_stable_argsort(ranks) if all_unique else _sort_suffixes(ranks)]
    )


def _is_s_type(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes. In a run of equal symbols, the symbol after the run sets the type."""
    run_ends = np.flatnonzero(text[1:] != text[:-1])
    is_s_run = text[run_ends] < text[run_ends + 1]
    return np.append(np.repeat(is_s_run, np.diff(run_ends, prepend=-1)), True)


def _rank_lms_substrings(
    text: np.ndarray, lms_starts: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the leftmost S-type (LMS) substrings. Equal substrings share a rank."""
    lms_ids = np.full(len(text), -1, np.int32)
    lms_ids[lms_starts] = np.arange(len(lms_starts))
    ranked = lms_ids[order]
    ranked = ranked[ranked >= 0]
    starts = lms_starts[ranked]
    lengths = np.diff(lms_starts, append=len(text) - 1)[ranked] + 1

    differs = lengths[1:] != lengths[:-1]
    ties = np.flatnonzero(~differs)
    positions = concat_ranges(starts[ties], lengths[ties])
    shift = np.repeat(starts[ties + 1] - starts[ties], lengths[ties])
    differs[
        np.repeat(ties, lengths[ties])[text[positions] != text[positions + shift]]
    ] = True
    ranks = np.empty(len(lms_starts), np.int32)
    ranks[ranked] = lengths_to_offsets(differs)
    return ranks


def _stable_argsort(symbols: np.ndarray) -> np.ndarray:
    return (
        np.sort(symbols.astype(np.int64) << 32 | np.arange(len(symbols))) & 0xFFFFFFFF
    )


class _InducedSorter:
    """Induces L-type suffixes from left to right, then S-type suffixes from right to left."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        self._last = len(text) - 1
        self._rightwards = _InductionPass(text, ~is_s_type[:-1])
        self._leftwards = _InductionPass(text.max() - text, is_s_type[:-1])

    def induce(self, lms_starts: np.ndarray) -> np.ndarray:
        l_suffixes = self._rightwards.run(lms_starts)
        s_suffixes = self._leftwards.run(l_suffixes[::-1])[::-1]
        # Within each symbol's bucket, L-type suffixes precede S-type suffixes.
        is_l_slot = _alternating_mask(
            self._rightwards.counts, self._leftwards.counts[::-1]
        )
        order = np.full(self._last + 1, self._last)
        order[1:][is_l_slot], order[1:][~is_l_slot] = l_suffixes, s_suffixes
        return order


class _InductionPass:
    """One pass of induced sorting: scanning suffix i inserts suffix i - 1 into its bucket."""

    def __init__(self, symbols: np.ndarray, is_induced: np.ndarray):
        self._symbols = symbols
        self.counts = np.bincount(symbols[:-1][is_induced], minlength=symbols.max() + 1)
        self._bucket_before = np.append(
            np.int32(-1), np.where(is_induced, symbols[:-1], -1)
        )

    def run(self, seeds: np.ndarray) -> np.ndarray:
        """Return the suffixes induced from `seeds` of the opposite type, both in scan order.

        All slots before the first empty one are final, so they can be processed as one batch.
        """
        seeds = seeds[self._bucket_before[seeds] >= 0]
        seed_counts = np.bincount(self._symbols[seeds], minlength=len(self.counts))
        is_induced = _alternating_mask(self.counts, seed_counts)
        slots = np.full(len(is_induced), _EMPTY)
        slots[~is_induced] = seeds
        heads = lengths_to_offsets(self.counts + seed_counts)
        indices = np.arange(_MAX_BATCH_SIZE)
        offset = batch_size = 0
        while offset < len(slots):
            is_empty = (
                slots[offset : offset + min(4 * batch_size + 1024, _MAX_BATCH_SIZE)]
                == _EMPTY
            )
            batch_size = int(is_empty.argmax()) or len(is_empty)
            if batch_size >= _MIN_BATCH_SIZE:
                self._read_wave(
                    slots[offset : offset + batch_size], slots, heads, indices
                )
            else:
                batch_size = _MIN_BATCH_SIZE
                self._read_singly(
                    slots[offset : offset + batch_size].data, slots.data, heads.data
                )
            offset += batch_size
        return slots[is_induced]

    def _read_wave(
        self,
        batch: np.ndarray,
        slots: np.ndarray,
        heads: np.ndarray,
        indices: np.ndarray,
    ) -> None:
        keys = self._bucket_before[batch].astype(np.int64) << 32 | indices[: len(batch)]
        keys = keys.compress(keys >= 0)
        keys.sort()
        buckets = keys >> 32
        indices = indices[: len(keys)]
        bucket_starts = indices.copy()
        bucket_starts[1:] *= buckets[1:] != buckets[:-1]
        targets = heads[buckets] + indices - np.maximum.accumulate(bucket_starts)
        slots[targets] = batch[keys & 0xFFFFFFFF] - 1
        heads[buckets] = targets + 1

    def _read_singly(
        self, batch: memoryview, slots: memoryview, heads: memoryview
    ) -> None:
        bucket_before = self._bucket_before.data
        for suffix in batch:
            bucket = bucket_before[suffix]
            if bucket >= 0:
                slots[heads[bucket]] = suffix - 1
                heads[bucket] += 1


def _alternating_mask(true_counts: np.ndarray, false_counts: np.ndarray) -> np.ndarray:
    lengths = np.column_stack([true_counts, false_counts]).ravel()
    return np.repeat(np.tile([True, False], len(true_counts)), lengths)


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes, comparing them in eight-byte words."""
    size = len(text)
    words = np.ndarray(
        size + 1, "<u8", np.append(text, np.zeros(8, np.uint8)), strides=(1,)
    )
    limits = size - np.maximum(left, right)
    lengths, active, width = np.zeros(len(left), np.int64), np.arange(len(left)), 1
    while len(active):
        offsets = lengths[active, None] + 8 * np.arange(width)
        lhs, rhs = (
            words[np.minimum(s[active, None] + offsets, size)] for s in (left, right)
        )
        mismatch_col = (lhs != rhs).argmax(axis=1)
        diff_bits = (lhs ^ rhs)[np.arange(len(mismatch_col)), mismatch_col]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        lengths[active] += np.where(
            diff_bits == 0, 8 * width, 8 * mismatch_col + equal_bytes
        )
        active = active[(diff_bits == 0) & (lengths[active] < limits[active])]
        width = max(1, min(2 * width, _WORDS_PER_COMPARISON // max(1, len(active))))
    return np.minimum(lengths, limits)
