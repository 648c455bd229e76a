"""Count tokens per document with a public tokenizer, without storing the tokens.

Token counts are additive across safe boundaries, such as spaces between words. Long texts can
therefore be encoded in chunks, and repeated words are encoded once and their counts cached.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rxcadence.llm.arrays import (
    binary_array,
    byte_view,
    parent_indices,
    batch_slices,
    run_offsets,
    segment_sums,
)
from rxcadence.llm.pieces import (
    BREAKS,
    SIGNS,
    WORD_MARK,
    Boundaries,
    PieceCache,
    around_words,
    before_words,
    split_texts,
)
from rxcadence.llm.texts import BATCH_BYTES, size_batched_udf, utf8_bytes

TOKEN_LIMIT = 2048

# Limit the input per call: the tokenizer libraries use about 100 bytes of memory per token.
_BYTES_PER_CALL = 64 * 2**10
_PART_BYTES = 4 * 2**10
_PROBE_TEXTS = (
    "One of the 12 cats' toys, isn't it?",
    " a  b \n c\td ",
    "Ça va l'été \u0301 1 2",
    "Yes.\n\nNo!\r\n  3.14;x:y,1,000... 日本語。\n中文\n",
)

# Vocabularies represent whitespace literally, as the word marker, or as byte-level BPE characters.
_SPACES = f" {WORD_MARK}Ġ"
_BREAKS = f"{BREAKS}ĉĊč"
_NO_BREAK_SPACE = "Âł"
_AFTER_VISIBLE = f"(?<=[^{_SPACES}{_BREAKS}])(?<!{_NO_BREAK_SPACE})"

# Candidate boundaries, finest first, each mapped to a pattern for tokens that would cross them.
_CROSSING_TOKENS = {
    around_words: re.compile(
        f"{_AFTER_VISIBLE}[{_SPACES}{_BREAKS}]|[0-9A-Za-z][{SIGNS}]"
    ),
    before_words: re.compile(f"{_AFTER_VISIBLE}[{_SPACES}]"),
}


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str | Path,
    token_limit: int = TOKEN_LIMIT,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add or overwrite the `n_bytes`, `n_tokens` and `over_limit` columns, computed from `text`.

    The tokenizer is a Hugging Face `.json` file or a SentencePiece `.model` file. It is read on the
    driver and sent to the executors. No special tokens are added, truncation and padding are
    disabled, and special-token strings in the text get the library's default handling.

    Null text is treated as empty, with zero bytes and tokens. Rows are counted independently, so
    duplicates are preserved and there is no shuffle. Long texts are counted in full: in chunks if
    the tokenizer has safe boundaries, otherwise in a single call.
    """
    path = Path(tokenizer_path)
    if path.suffix not in _ENCODERS:
        raise ValueError(f"expected a .json or .model tokenizer, not {path.name}")
    encoder_cls = _ENCODERS[path.suffix]
    model = path.read_bytes()
    boundaries = _find_safe_boundaries(encoder_cls(model))
    count_udf = size_batched_udf(
        documents.sparkSession,
        lambda: _get_cached_counter(encoder_cls, model, boundaries),
        "long",
        batch_bytes,
    )
    size_cols = {
        "n_bytes": F.octet_length(utf8_bytes()).cast("long"),
        "n_tokens": count_udf(utf8_bytes()),
    }
    return documents.withColumns(size_cols).withColumn(
        "over_limit", F.col("n_tokens") > token_limit
    )


class _JsonEncoder:
    """Adapter for a Hugging Face tokenizer."""

    opens_with_space = False

    def __init__(self, model: bytes):
        self._tokenizer = Tokenizer.from_buffer(model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def lengths(self, texts: list[str]) -> list[int]:
        return list(
            map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    def tokens(self) -> list[str]:
        return list(self._tokenizer.get_vocab())


class _SentencePieceEncoder:
    """Adapter for a SentencePiece model. Most models prepend a space to each text."""

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        self.opens_with_space = self._processor.normalize("a").startswith(WORD_MARK)

    def lengths(self, texts: list[str]) -> list[int]:
        return list(map(len, self._processor.encode(texts, num_threads=1)))

    def tokens(self) -> list[str]:
        return self._processor.id_to_piece(
            list(range(self._processor.get_piece_size()))
        )


_Encoder = _JsonEncoder | _SentencePieceEncoder
_ENCODERS = {".json": _JsonEncoder, ".model": _SentencePieceEncoder}


class _TokenCounter:
    """Count tokens for a batch of texts, splitting them into pieces if the tokenizer allows it."""

    def __init__(self, encoder: _Encoder, boundaries: Boundaries | None):
        self._encoder = encoder
        self._boundaries = boundaries
        self._recurring = PieceCache(self._lengths_within_text)

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._boundaries is None:
            return pa.array(self._lengths(texts.to_pylist()), pa.int64())
        pieces, offsets = split_texts(texts, self._boundaries)
        distinct_lengths, codes = self._recurring.look_up(
            pieces, min_count=2, missing=-1
        )
        lengths = np.array(distinct_lengths, np.int64)[codes]
        lengths[offsets[:-1][np.diff(offsets) > 0]] = -1
        counts = segment_sums(lengths.clip(min=0), offsets)
        is_uncounted = lengths < 0

        # Encode the uncounted pieces, which always include each text's first, in small chunks.
        # Non-adjacent pieces share a chunk only if concatenation preserves the boundary.
        data, byte_offsets = byte_view(pieces.filter(is_uncounted))
        piece_text_ids = parent_indices(offsets)[is_uncounted]
        would_merge = ~self._boundaries(data)[byte_offsets[:-1]]
        splits = run_offsets(
            piece_text_ids, byte_offsets[:-1] // _PART_BYTES, np.cumsum(would_merge)
        )
        chunks = binary_array(data, byte_offsets[splits])
        chunk_text_ids = piece_text_ids[splits[:-1]]
        is_first = np.diff(chunk_text_ids, prepend=-1) > 0
        for mask, count_fn in (
            (is_first, self._lengths),
            (~is_first, self._lengths_within_text),
        ):
            chunk_counts = np.array(count_fn(chunks.filter(mask).to_pylist()), np.int64)
            np.add.at(counts, chunk_text_ids[mask], chunk_counts)
        return pa.array(counts)

    def _lengths_within_text(self, pieces: list[bytes]) -> list[int]:
        if self._encoder.opens_with_space:
            pieces = [piece.removeprefix(b" ") for piece in pieces]
        return self._lengths(pieces)

    def _lengths(self, pieces: list[bytes]) -> list[int]:
        lengths = []
        for batch in batch_slices(
            np.fromiter(map(len, pieces), np.int64), _BYTES_PER_CALL
        ):
            lengths += self._encoder.lengths(
                [p.decode(errors="replace") for p in pieces[batch]]
            )
        return lengths


@lru_cache(maxsize=1)
def _get_cached_counter(
    encoder_cls: type[_Encoder], model: bytes, boundaries: Boundaries | None
) -> _TokenCounter:
    """Return a counter, caching the latest per worker so its piece cache is reused across tasks."""
    return _TokenCounter(encoder_cls(model), boundaries)


def _find_safe_boundaries(encoder: _Encoder) -> Boundaries | None:
    """Return the finest boundaries that no token crosses and that preserve the probe counts."""
    # Duplicate the probes, since only repeated pieces are counted individually.
    probes = pa.array(_PROBE_TEXTS * 2).cast(pa.binary())
    vocab = encoder.tokens()
    expected_counts = _TokenCounter(encoder, None)(probes)
    for boundaries, crossing_pattern in _CROSSING_TOKENS.items():
        counts_match = _TokenCounter(encoder, boundaries)(probes).equals(
            expected_counts
        )
        if counts_match and not any(map(crossing_pattern.search, vocab)):
            return boundaries
    return None
