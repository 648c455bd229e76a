import json
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rxcadence.llm.pieces import (
    PieceCache,
    around_words,
    before_words,
    split_texts,
    tokenizer_file,
)
from rxcadence.llm.texts import size_batched_udf, utf8_bytes
from rxcadence.llm.token_counts import count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_df_with_ids,
    prose,
    make_mixed_character_texts,
    with_conflicting_columns,
)


def get_reference_token_counts(path, texts) -> list[int]:
    texts = [text or "" for text in texts]
    if path.suffix == ".model":
        return [
            len(ids)
            for ids in SentencePieceProcessor(model_file=str(path)).encode(texts)
        ]
    tokenizer = Tokenizer.from_file(str(path))
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer_on_unsplit_texts(spark, name):
    rng = random.Random(1)
    alphabet = "".join(EDGE_CASE_TEXTS[3:13]) + " " * 60
    random_texts = ["".join(rng.choices(alphabet, k=40)) for _ in range(500)]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *make_mixed_character_texts(2000, rng),
        prose(20_000, rng),
    ]
    counts_df = count_tokens(
        make_documents_df(spark, texts), tokenizer_file(name), batch_bytes=2000
    )
    expected = get_reference_token_counts(tokenizer_file(name), texts)
    assert [
        (r.n_bytes, r.n_tokens, r.over_limit) for r in sorted(counts_df.collect())
    ] == [
        (len((text or "").encode()), count, count > 2048)
        for text, count in zip(texts, expected)
    ]


def test_texts_are_not_split_for_tokenizer_with_multiword_tokens(spark, tmp_path):
    config = json.loads(tokenizer_file("byte_bpe_50k.json").read_text())
    config["added_tokens"].append(
        config["added_tokens"][0] | {"id": 50257, "content": "up to"}
    )
    path = tmp_path / "phrases.json"
    path.write_text(json.dumps(config))
    texts = ["up to", "count up to ten"]
    rows = count_tokens(make_documents_df(spark, texts), path).collect()
    assert [row.n_tokens for row in rows] == get_reference_token_counts(path, texts)


def test_texts_are_not_split_for_tokenizer_with_prepend_normalizer(spark, tmp_path):
    config = json.loads(tokenizer_file("word_bpe_49k.json").read_text())
    path = tmp_path / "marking.json"
    path.write_text(
        json.dumps(config | {"normalizer": {"type": "Prepend", "prepend": "▁"}})
    )
    texts = ["a b b b", "so, so, so, so"]
    rows = count_tokens(make_documents_df(spark, texts), path).collect()
    assert [row.n_tokens for row in rows] == get_reference_token_counts(path, texts)


def test_flags_only_counts_above_limit_and_preserves_rows_and_extra_columns(spark):
    documents_df = make_documents_df_with_ids(
        spark, [(1, "a b"), (1, "a b"), (None, "a b c")]
    )
    conflicting_df = with_conflicting_columns(
        documents_df, "n_tokens", "over_limit", "note"
    )
    counts_df = count_tokens(
        conflicting_df, tokenizer_file("word_bpe_49k.json"), token_limit=2
    )
    assert counts_df.select("doc_id", "n_tokens", "over_limit", "note").collect() == [
        (1, 2, False, "clash"),
        (1, 2, False, "clash"),
        (None, 3, True, "clash"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(
        make_documents_df(spark, []), tokenizer_file("piece_bpe_32k.model")
    ).isEmpty()


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="tokenizer"):
        count_tokens(
            make_documents_df(spark, []), tokenizer_file("byte_bpe_50k.tiktoken")
        )


def test_batches_respect_byte_limit_unless_single_text_exceeds_it(spark):
    def get_batch_bytes(texts):
        return pa.array([sum(map(len, texts.to_pylist()))] * len(texts))

    df = make_documents_df(
        spark, ["a" * size for size in (40, 40, 40, 500, 10, 0, 90)]
    ).coalesce(1)
    sizes_df = df.select(
        size_batched_udf(spark, lambda: get_batch_bytes, "long", 100)(utf8_bytes())
    )
    assert [row[0] for row in sizes_df.collect()] == [80, 80, 40, 500, 100, 100, 100]


def test_splits_texts_only_at_single_spaces_between_words():
    pieces, offsets = split_texts(pa.array([b"a b  c\n d ", b"", b"e f"]), before_words)
    assert pieces.to_pylist() == [b"a", b" b  c\n d ", b"e", b" f"]
    assert offsets.tolist() == [0, 2, 2, 4]


def test_splits_texts_without_spaces_at_word_ends():
    pieces = ["a", ",1", ";b", "...", "\n\n日本。", "\r\n中\u3000\n\nc", "\td"]
    actual, _ = split_texts(pa.array(["".join(pieces).encode()]), around_words)
    assert actual.to_pylist() == [piece.encode() for piece in pieces]


def test_cache_encodes_each_piece_once_and_evicts_unused_pieces_when_full():
    calls = []
    cache = PieceCache(
        lambda pieces: calls.append(pieces) or list(map(len, pieces)), max_bytes=300
    )
    for pieces in ([b"a", b"bb", b"a"], [b"bb", b"ccc"], [b"bb"], [b"a", b"bb"]):
        results, indices = cache.look_up(pa.array(pieces))
        assert [results[index] for index in indices] == list(map(len, pieces))
    assert calls == [[b"a", b"bb"], [b"ccc"], [b"a"]]
