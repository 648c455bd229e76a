import base64
import random
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor

from rxcadence.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    Decoder,
    Encoder,
    audit_round_trip,
    decode,
    encode,
)
from rxcadence.llm.pieces import tokenizer_file
from rxcadence.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_df_with_ids,
    prose,
    make_mixed_character_texts,
    with_conflicting_columns,
)

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def load_reference_encoding(name: str = "byte_bpe_50k.tiktoken") -> tiktoken.Encoding:
    entries = map(bytes.split, tokenizer_file(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary() -> ByteBpe:
    return ByteBpe.from_rank_file(tokenizer_file("byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(2)
    alphabet = "".join(EDGE_CASE_TEXTS[3:13]) + " " * 60
    random_texts = ["".join(rng.choices(alphabet, k=40)) for _ in range(500)]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *make_mixed_character_texts(2000, rng),
        prose(20_000, rng),
    ]
    bpe = ByteBpe.from_rank_file(tokenizer_file(name))
    reference = load_reference_encoding(name)
    df = with_conflicting_columns(
        make_documents_df(spark, texts), "token_ids", "decoded"
    ).coalesce(2)
    for row in decode(encode(df, bpe, verify=True), bpe).collect():
        assert row.token_ids == reference.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_model_scores_pieces_by_negative_rank(vocabulary):
    model = SentencePieceProcessor(model_proto=vocabulary.model)
    assert model.get_piece_size() == 50_257
    assert [model.get_score(rank) for rank in (0, 300, 50_255)] == [0, -300, -50_255]


def test_invalid_utf8_round_trips(vocabulary):
    # Use random bytes to produce invalid UTF-8.
    texts = pa.array([random.Random(seed).randbytes(200) for seed in range(50)])
    assert Decoder(vocabulary)(Encoder(vocabulary)(texts)).equals(texts)


def test_tokenization_matches_tiktoken_across_code_points(vocabulary):
    code_points = [*range(0, 0xD800, 7), *range(0xE000, 0x40000, 23)]
    texts = [f"x{chr(code_point)}'s 1{chr(code_point)}'t" for code_point in code_points]
    ids = Encoder(vocabulary)(pa.array(texts).cast(pa.binary()))
    assert ids.to_pylist() == list(
        map(load_reference_encoding().encode_ordinary, texts)
    )


def test_ties_merge_leftmost_and_in_vocabulary_pre_tokens_are_not_split():
    encoder = Encoder(ByteBpe.from_ranks(SINGLE_BYTES | {b"aa": 256, b"xyz": 300}))
    ids = encoder(pa.array([b"aaa", b"xyz", b"xyzz"]))
    assert ids.to_pylist() == [[256, 97], [300], list(b"xyzz")]


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [[104, 300], [], None, [104, None], [-1], [299], [301], [9999]]
    df = create_small_df(spark, zip(id_lists), "token_ids array<int>")
    decoded = decode(df, ByteBpe.from_ranks(SINGLE_BYTES | {b"i!": 300})).collect()
    assert [row.decoded for row in decoded] == [b"hi!", b"", *[None] * 6]


def test_verification_fails_for_lossy_split_pattern(spark):
    lossy_bpe = ByteBpe.from_ranks(SINGLE_BYTES, pattern=r"\w+")
    with pytest.raises(PythonException, match="do not decode"):
        encode(make_documents_df(spark, ["a b"]), lossy_bpe, verify=True).collect()


def test_vocabulary_requires_all_256_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe.from_ranks({b"a": 0})


def test_audit_hashes_token_ids_and_decoded_bytes_per_row(spark, vocabulary):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (None, "x")]
    reference = load_reference_encoding()
    input_df = with_conflicting_columns(
        make_documents_df_with_ids(spark, rows), "audit", "n_tokens"
    )
    audit_df = audit_round_trip(input_df.coalesce(2), vocabulary)
    for (doc_id, text), actual in zip(rows, audit_df.collect(), strict=True):
        ids = reference.encode_ordinary(text or "")
        digests = (
            sha256(s.encode()).hexdigest()
            for s in (" ".join(map(str, ids)), text or "")
        )
        assert actual == (doc_id, len(ids), *digests)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_audit_handles_empty_and_null_input(spark, texts):
    audit_df = audit_round_trip(
        make_documents_df(spark, texts), ByteBpe.from_ranks(SINGLE_BYTES)
    )
    assert [row.n_tokens for row in audit_df.collect()] == [0] * len(texts)
