"""Byte-level BPE tokenization using a SentencePiece model built from a rank file.

Both algorithms repeatedly merge the best-ranked pair that forms a token, breaking ties leftmost
first. A model that represents each token with one character per byte and scores it by negative
rank therefore produces the same ids as the rank file. No training is needed.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import struct
import unicodedata
from array import array
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, pre_tokenizers

from rxcadence.llm.arrays import byte_view, list_array, lengths_to_offsets, batch_slices
from rxcadence.llm.pieces import PieceCache, around_words, split_texts
from rxcadence.llm.texts import Kernel, size_batched_udf, utf8_bytes

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte b to U+0100 + b. None of these characters has a special meaning in SentencePiece.
_BYTE_TO_CHAR = "".join(chr(0x100 + byte) for byte in range(256))
_CHAR_TO_BYTE = codecs.charmap_build(_BYTE_TO_CHAR)

# Field numbers and enum values from the SentencePiece model protobuf schema.
_MODEL_FIELDS = {"pieces": 1, "trainer_spec": 2, "normalizer_spec": 3}
_PIECE_FIELDS = {"piece": 1, "score": 2, "type": 3}
_TRAINER_FIELDS = {"model_type": 3}
_NORMALIZER_FIELDS = {
    "name": 1,
    "add_dummy_prefix": 3,
    "remove_extra_whitespaces": 4,
    "escape_whitespaces": 5,
}
_NORMAL_PIECE = 1
_UNKNOWN_PIECE = 2
_CONTROL_PIECE = 3
_BPE_MODEL = 2

_BYTES_PER_CALL = 256 * 2**10


@dataclass(frozen=True)
class ByteBpe:
    """A serialized SentencePiece `model` whose piece ids are the ranks, and its split pattern."""

    model: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a `.tiktoken` file with one base64-encoded token and its rank per line."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return cls.from_ranks(ranks, pattern)

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> ByteBpe:
        """Build the model from token ranks. All 256 bytes need a rank; ranks may have gaps."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        tokens = {rank: token for token, rank in ranks.items() if token}
        pieces = [
            (
                _encode_piece(_token_to_piece(tokens[rank]), -rank, _NORMAL_PIECE)
                if rank in tokens
                else _encode_piece(f"<free{rank}>", 0, _CONTROL_PIECE)
            )
            for rank in range(max(ranks.values()) + 1)
        ]
        normalizer = _encode_message(
            _NORMALIZER_FIELDS,
            name=b"identity",
            add_dummy_prefix=False,
            remove_extra_whitespaces=False,
            escape_whitespaces=False,
        )
        trainer = _encode_message(_TRAINER_FIELDS, model_type=_BPE_MODEL)
        settings = _encode_message(
            _MODEL_FIELDS, trainer_spec=trainer, normalizer_spec=normalizer
        )
        return cls(
            b"".join([*pieces, _encode_piece("<unk>", 0, _UNKNOWN_PIECE), settings]),
            pattern,
        )


def encode(
    documents: DataFrame, vocabulary: ByteBpe, verify: bool = False
) -> DataFrame:
    """Tokenize `text` without truncation, adding or replacing the `token_ids` column.

    Special tokens are treated as plain text. Null or empty text yields no ids. Rows are encoded
    independently, so duplicates are preserved and there is no shuffle. If `verify` is set, the
    task also decodes the ids and fails if the result differs from the original text.
    """

    def make_kernel() -> Kernel:
        encoder = _encoder(vocabulary)
        return (
            partial(_encode_and_verify, encoder, Decoder(vocabulary))
            if verify
            else encoder
        )

    encode_udf = size_batched_udf(documents.sparkSession, make_kernel, "array<int>")
    return documents.withColumn("token_ids", encode_udf(utf8_bytes()))


def decode(documents: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Decode `token_ids` to bytes, adding or replacing the `decoded` column.

    The result is null if the list is null or contains a null or out-of-vocabulary id.
    """
    decode_udf = size_batched_udf(
        documents.sparkSession, lambda: Decoder(vocabulary), "binary"
    )
    return documents.withColumn("decoded", decode_udf(F.col("token_ids")))


def audit_round_trip(documents: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Encode and decode each `text` as `encode` and `decode` do, and keep only digests.

    Returns each row's `doc_id`, `n_tokens`, `ids_sha256` (over the space-separated decimal ids) and
    `decoded_sha256`. The ids never leave the task, so this is a cheap way to validate a vocabulary.
    """

    def make_kernel() -> Kernel:
        encoder = _encoder(vocabulary)
        decoder = Decoder(vocabulary)
        id_strings = (
            pa.array(np.arange(decoder.n_ids)).cast(pa.string()).cast(pa.binary())
        )

        def audit_batch(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            joined_ids = pc.binary_join(
                list_array(id_strings.take(ids.values), ids.offsets), b" "
            )
            columns = {
                "n_tokens": ids.value_lengths().cast(pa.int64()),
                "ids_sha256": _sha256_digests(joined_ids),
                "decoded_sha256": _sha256_digests(decoder(ids)),
            }
            return pa.record_batch(columns).to_struct_array()

        return audit_batch

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    audit_col = size_batched_udf(documents.sparkSession, make_kernel, schema)(
        utf8_bytes()
    )
    return documents.select("doc_id", audit_col.alias("audit")).select(
        "doc_id", "audit.*"
    )


class Encoder:
    """Encodes a batch of texts into lists of token ids."""

    def __init__(self, vocabulary: ByteBpe):
        self._processor = SentencePieceProcessor(model_proto=vocabulary.model)
        self._pattern = regex.compile(vocabulary.pattern)
        self._splitter = pre_tokenizers.Split(
            Regex(vocabulary.pattern), "removed", invert=True
        )
        self._whole_tokens = {
            piece: [rank] for rank, piece in _token_pieces(self._processor)
        }
        # Only the default pattern guarantees that pre-tokens never cross word boundaries.
        self._may_cut = vocabulary.pattern == SPLIT_PATTERN
        self._memo = PieceCache(self._packed_ids)

    def __call__(self, texts: pa.Array) -> pa.Array:
        unsplit = texts, np.arange(len(texts) + 1)
        pieces, offsets = split_texts(texts, around_words) if self._may_cut else unsplit
        distinct_ids, indices = self._memo.look_up(pieces)
        packed, byte_offsets = byte_view(
            pa.array(distinct_ids, pa.large_binary()).take(indices)
        )
        return list_array(packed.view(np.int32), byte_offsets[offsets] // 4)

    def _packed_ids(self, pieces: list[bytes]) -> list[bytes]:
        batches = batch_slices(np.fromiter(map(len, pieces), np.int64), _BYTES_PER_CALL)
        return [ids for batch in batches for ids in self._encode(pieces[batch])]

    def _encode(self, pieces: list[bytes]) -> list[bytes]:
        """Return each piece's token ids as packed 32-bit integers."""
        splits = [
            self._pre_tokens(piece.decode(errors="surrogateescape")) for piece in pieces
        ]
        mapped = [
            _token_to_piece(t.encode(errors="surrogateescape"))
            for t in chain.from_iterable(splits)
        ]
        merged_ids = self._processor.encode(mapped, num_threads=1) if mapped else []
        # A pre-token in the vocabulary maps directly to its id, even if no merges produce it.
        ids = list(map(self._whole_tokens.get, mapped, merged_ids))
        packed = array("i", chain.from_iterable(ids)).tobytes()
        offsets = (
            4
            * lengths_to_offsets(list(map(len, ids)))[
                lengths_to_offsets(list(map(len, splits)))
            ]
        )
        return [packed[start:end] for start, end in pairwise(offsets.tolist())]

    def _pre_tokens(self, text: str) -> list[str]:
        if (
            text.isascii()
            or text.isprintable()
            or "Cn" not in map(unicodedata.category, text)
        ):
            return self._pattern.findall(text)
        # Regex engines differ on the newest code points; the one in `tokenizers` matches tiktoken.
        matches = self._splitter.pre_tokenize_str(
            text.encode(errors="replace").decode()
        )
        return [text[start:end] for _, (start, end) in matches]


class Decoder:
    """Decodes a batch of token id lists by mapping the model's pieces back to bytes."""

    def __init__(self, vocabulary: ByteBpe):
        processor = SentencePieceProcessor(model_proto=vocabulary.model)
        tokens = [None] * processor.get_piece_size()
        for rank, piece in _token_pieces(processor):
            tokens[rank] = codecs.charmap_encode(piece, "strict", _CHAR_TO_BYTE)[0]
        self._tokens = pa.array(tokens, pa.binary())
        # The model's last piece, <unk>, is not a real token. All invalid ids map to it.
        self.n_ids = processor.unk_id()

    def __call__(self, token_ids: pa.Array) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            np.where((ids >= 0) & (ids < self.n_ids), ids, self.n_ids)
        )
        offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(list_array(tokens, offsets), b"")
        return (
            pc.if_else(token_ids.is_valid(), joined, None)
            if token_ids.null_count
            else joined
        )


@lru_cache(maxsize=1)
def _encoder(vocabulary: ByteBpe) -> Encoder:
    """Return an encoder. Each worker caches the latest to reuse its piece cache across tasks."""
    return Encoder(vocabulary)


def _encode_and_verify(encoder: Encoder, decoder: Decoder, texts: pa.Array) -> pa.Array:
    ids = encoder(texts)
    if not decoder(ids).cast(texts.type).equals(texts):
        raise ValueError(
            "the ids do not decode to the text; the pattern must match all of it"
        )
    return ids


def _sha256_digests(values: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(value).hexdigest() for value in values.to_pylist()])


def _token_to_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _BYTE_TO_CHAR)[0]


def _token_pieces(processor: SentencePieceProcessor) -> list[tuple[int, str]]:
    """Return (id, piece) pairs for all vocabulary tokens, excluding placeholders."""
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    return [(rank, piece) for rank, piece in enumerate(pieces) if piece[0] != "<"]


def _encode_piece(text: str, score: float, piece_type: int) -> bytes:
    piece = _encode_message(
        _PIECE_FIELDS, piece=text.encode(), score=float(score), type=piece_type
    )
    return _encode_message(_MODEL_FIELDS, pieces=piece)


def _encode_message(
    field_numbers: dict[str, int], **values: bytes | float | int
) -> bytes:
    """Serialize the fields to the protobuf wire format."""
    parts = []
    for name, value in values.items():
        tag = field_numbers[name] << 3
        if isinstance(value, bytes):
            parts += [_encode_varint(tag | 2), _encode_varint(len(value)), value]
        elif isinstance(value, float):
            parts += [_encode_varint(tag | 5), struct.pack("<f", value)]
        else:
            parts += [_encode_varint(tag), _encode_varint(value)]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    high_bits = value >> 7
    return (
        bytes([value & 0x7F | 0x80]) + _encode_varint(high_bits)
        if high_bits
        else bytes([value])
    )
