"""Document-level features for text quality filtering in any space-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from rxcadence.llm.arrays import byte_view, parent_indices, run_offsets
from rxcadence.llm.texts import split_words

# Byte classes whose proportions are measured. Unlisted ASCII characters count as symbols.
_BYTE_CLASSES = {
    "symbol": b"",
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t\v\f\r",
    "line_break": b"\n",
    "punctuation": b".,;:'\"()-",
    "exclamation": b"!?",
    "beyond_ascii": bytes(range(128, 256)),
}
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values())
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
_SHORT_WORD_BYTES = 3

STATISTICS = (
    "log_words",
    "log_word_bytes",
    *(f"{byte_class}_share" for byte_class in _BYTE_CLASSES),
    "distinct_word_share",
    "top_word_share",
    "echoed_word_share",
    "short_word_share",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` per text. Empty texts produce all zeros.

    Proportions are square-root transformed to spread out small values. `echoed_word_share`
    measures words that are identical to the preceding word.
    """
    data, bounds = byte_view(texts)
    class_ids = np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    n_texts = len(texts)
    n_classes = len(_BYTE_CLASSES)
    bin_ids = np.repeat(np.arange(n_texts) * n_classes, np.diff(bounds)) + class_ids
    class_counts = np.bincount(bin_ids, minlength=n_texts * n_classes).reshape(
        n_texts, n_classes
    )

    words, offsets = split_words(texts)
    word_rows = parent_indices(offsets)
    word_bytes = np.diff(byte_view(words)[1])
    keys = word_rows << 32 | words.dictionary_encode().indices.to_numpy()
    n_repeated = np.bincount(word_rows[1:][keys[1:] == keys[:-1]], minlength=n_texts)
    n_short = np.bincount(word_rows[word_bytes <= _SHORT_WORD_BYTES], minlength=n_texts)
    runs = run_offsets(np.sort(keys))
    run_rows = word_rows[runs[:-1]]
    max_freq = np.zeros(n_texts, np.int64)
    np.maximum.at(max_freq, run_rows, np.diff(runs))
    word_counts = np.column_stack(
        [np.bincount(run_rows, minlength=n_texts), max_freq, n_repeated, n_short]
    )

    n_words = np.diff(offsets)
    mean_word_bytes = np.bincount(word_rows, word_bytes, n_texts) / np.maximum(
        n_words, 1
    )
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log1p(mean_word_bytes),
            np.sqrt(class_counts / np.maximum(np.diff(bounds), 1)[:, None]),
            np.sqrt(word_counts / np.maximum(n_words, 1)[:, None]),
        ]
    )
