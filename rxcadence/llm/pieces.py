"""Split texts at pre-tokenization boundaries, so each distinct piece is encoded only once."""

from __future__ import annotations

import os
from collections.abc import Callable, Collection, Sequence
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa

from rxcadence.llm.arrays import binary_array, byte_view

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
CACHE_BYTES = 64 * 2**20

# Memory overhead of a Python dict entry in bytes, excluding the piece and its tokens.
_ENTRY_OVERHEAD = 120

# Word terminators besides space: a line break or tab, or this punctuation after a letter or digit.
BREAKS, SIGNS = "\t\n\r", ".,;:!?"
WORD_MARK = "▁"

# UTF-8 encodings of all non-ASCII whitespace and of the SentencePiece space marker.
_WHITESPACE_CHARS = [
    c.encode() for c in map(chr, range(0x80, 0x3001)) if c.isspace() or c == WORD_MARK
]
_WHITESPACE_CODES = list(map(int.from_bytes, _WHITESPACE_CHARS))

_BYTES = np.arange(256)
_STARTS_VISIBLE = (_BYTES > 0x20) & ~np.isin(
    _BYTES, [char[0] for char in _WHITESPACE_CHARS]
)
_IS_BREAK = np.isin(_BYTES, list(BREAKS.encode()))
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_ENDS_WORD = bytes(chr(byte) in BREAKS + SIGNS for byte in range(256))

# Maps a byte array to a mask of valid split positions, including the end position.
Boundaries = Callable[[np.ndarray], np.ndarray]


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path to `name` in `directory`, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def before_words(data: np.ndarray) -> np.ndarray:
    """Mark a boundary before each space that follows a visible character and precedes a word.

    Longer whitespace runs are never split, because their tokens depend on the whole run.
    """
    spaces = np.flatnonzero(data[1:-1] == ord(" ")) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = (
        _follows_visible(data, spaces) & _STARTS_VISIBLE[data[spaces + 1]]
    )
    return is_boundary


def around_words(data: np.ndarray) -> np.ndarray:
    """Mark the `before_words` boundaries, plus those before word-ending `BREAKS` and `SIGNS`.

    This also splits texts without spaces, such as tables, minified code or lines of Chinese.
    """
    positions = (
        np.flatnonzero(np.frombuffer(data[1:].tobytes().translate(_ENDS_WORD), bool))
        + 1
    )
    is_boundary = before_words(data)
    is_boundary[positions] = np.where(
        _IS_BREAK[data[positions]],
        _follows_visible(data, positions),
        _IS_ALPHANUMERIC[data[positions - 1]],
    )
    return is_boundary


def split_texts(
    texts: pa.Array, find_boundaries: Boundaries
) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened pieces and each text's offsets into them. Empty texts have no pieces."""
    data, text_offsets = byte_view(texts)
    is_boundary = find_boundaries(data)
    is_boundary[text_offsets[1:] - 1] = False
    is_boundary[text_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    return binary_array(data, piece_offsets), np.searchsorted(
        piece_offsets, text_offsets
    )


class PieceCache:
    """Caches a batch encoder's result for each piece.

    When full, it evicts all pieces not in the current batch, which tends to keep the most frequent.
    """

    def __init__(
        self, encode: Callable[[list[bytes]], Sequence], max_bytes: int = CACHE_BYTES
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._known: dict[bytes, object] = {}
        self._used_bytes = 0

    def look_up(
        self, pieces: pa.Array, min_count: int = 1, missing: object = None
    ) -> tuple[list, np.ndarray]:
        """Return the results for the distinct pieces, and each piece's index into those results.

        Uncached pieces that occur fewer than `min_count` times are not encoded and get `missing`.
        """
        dict_array, cache = pieces.dictionary_encode(), self._known
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
        indices = dict_array.indices.to_numpy()
        if self._used_bytes > self._max_bytes:
            self._known = cache = {
                piece: cache[piece] for piece in distinct if piece in cache
            }
            self._used_bytes = _estimate_cache_bytes(cache)
        frequent = distinct[np.bincount(indices) >= min_count].tolist()
        if uncached := [piece for piece in frequent if piece not in cache]:
            cache.update(zip(uncached, self._encode(uncached), strict=True))
            self._used_bytes += _estimate_cache_bytes(uncached)
        return list(map(cache.get, distinct.tolist(), repeat(missing))), indices


def _estimate_cache_bytes(pieces: Collection[bytes]) -> int:
    return _ENTRY_OVERHEAD * len(pieces) + 4 * sum(map(len, pieces))


def _follows_visible(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each position follows a character other than whitespace or ASCII control."""
    last_byte = data[positions - 1]
    is_visible = last_byte > 0x20
    multibyte = np.flatnonzero(last_byte >= 0x80)
    last_two = (
        data[positions[multibyte] - 2].astype(np.int32) << 8 | last_byte[multibyte]
    )
    last_three = data[positions[multibyte] - 3].astype(np.int32) << 16 | last_two
    is_visible[multibyte] = ~np.isin([last_two, last_three], _WHITESPACE_CODES).any(
        axis=0
    )
    return is_visible
