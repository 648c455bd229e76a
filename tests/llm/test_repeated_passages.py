import random
import re

import numpy as np
import pytest

from rxcadence.llm import repeated_passages
from rxcadence.llm.repeated_passages import (
    find_repeats,
    deduplicated_bytes,
    deduplicated_text,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_df_with_ids,
    prose,
    with_conflicting_columns,
)


def brute_force_deduplicate_passages(
    texts: list[str | None], window: int = 100
) -> list[tuple[list, bytes]]:
    """Return the removed spans and the deduplicated bytes for each text."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        deduped = b"".join(
            data[slice(*run.span())] for run in re.finditer(b"\0+", duplicate_mask)
        )
        results.append(
            ([run.span() for run in re.finditer(b"\1+", duplicate_mask)], deduped)
        )
    return results


def found(spark, texts, **size_options) -> list[tuple[list, bytes]]:
    shuffled = random.Random(0).sample(list(enumerate(texts)), len(texts))
    repeats_df = find_repeats(
        make_documents_df_with_ids(spark, shuffled), **size_options
    )
    return [
        row[1:]
        for row in sorted(
            repeats_df.select("doc_id", "repeats", deduplicated_bytes()).collect()
        )
    ]


def test_repeats_match_brute_force(spark):
    rng = random.Random(4)
    passage = prose(60, rng)
    long_text = prose(9000, rng)
    hex_text = rng.randbytes(60).hex()
    texts = [
        *EDGE_CASE_TEXTS,
        f"{prose(30, rng)} {passage}",
        f"{passage} {prose(30, rng)} {passage}",
        long_text,
        f"{long_text[15_000:40_000]}#{long_text[40_001:41_000]}",
        *(f"<{hex_text[:100]}>", f"[{hex_text[:100]}]", f"({hex_text[:99]})"),
        *(hex_text[:50], hex_text[50:100], hex_text[:100] * 2),
        *("word " * 21, "tick tock " * 10, "ab" * 20_000),
        *(prose(40, rng) for _ in range(30)),
    ]
    assert found(spark, texts) == brute_force_deduplicate_passages(texts)


@pytest.mark.parametrize("window", [1, 13, 40])
def test_repeats_in_random_texts_match_brute_force(spark, window):
    rng = random.Random(window)
    parts = ["a", "b", "ab" * 4, "a" * 11, "abcabd" * 3]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(60)]
    assert found(
        spark, texts, min_bytes=window, piece_bytes=64
    ) == brute_force_deduplicate_passages(texts, window)


def test_common_passage_is_distributed_across_shards(spark, at_any_size, monkeypatch):
    rng = random.Random(5)
    max_shard_sizes = []
    original_with_shard = repeated_passages._with_shard

    def with_shard_spy(*args):
        segments_df = original_with_shard(*args)
        sizes_df = (
            segments_df.selectExpr("shard", "length(bytes) AS size")
            .groupBy("shard")
            .sum("size")
        )
        max_shard_sizes.append(max(size for _, size in sizes_df.collect()))
        return segments_df

    monkeypatch.setattr(repeated_passages, "_with_shard", with_shard_spy)
    passage = prose(50, rng)
    texts = [f"{prose(9, rng)} {passage} {prose(9, rng)}" for _ in range(600)]
    assert found(spark, texts, shard_bytes=30_000) == brute_force_deduplicate_passages(
        texts
    )
    assert len(max_shard_sizes) > 1
    assert max(max_shard_sizes) < 600 * len(passage) / 3


def test_anchors_are_minimum_window_hashes_and_change_rarely():
    data = np.frombuffer(random.Random(3).randbytes(40_000), np.uint8)
    starts, anchors = repeated_passages._anchor_changes(data, window=100, anchor=32)
    hashes = repeated_passages._rolling_hashes(data, 32)
    min_hashes = np.lib.stride_tricks.sliding_window_view(hashes, 69).min(axis=1)
    assert np.array_equal(
        np.repeat(anchors, np.diff(starts, append=len(min_hashes))), min_hashes
    )
    assert len(starts) < len(data) / 30


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    text = prose(30, random.Random(6))
    rows = [(None, text), (5, text), (5, text), (9, text), (9, "other"), (-3, None)]
    input_df = with_conflicting_columns(
        make_documents_df_with_ids(spark, rows), "repeats", "row", "bytes", "text_hash"
    )
    repeats_df = find_repeats(input_df)
    assert repeats_df.columns == [
        "doc_id",
        "text",
        "row",
        "bytes",
        "text_hash",
        "repeats",
    ]
    actual = repeats_df.collect()
    assert len(actual) == len(rows)
    assert [(row.doc_id, row.text, row.row) for row in actual if row.repeats] == [
        (9, text, "clash")
    ]


def test_deduplicated_text_drops_partial_utf8_characters(spark):
    # The repeated span starts at the last byte of a letter and ends with the first bytes of an emoji.
    texts = ["aé-shared-🙂b", "cĩ-shared-🙃d", None]
    repeats_df = find_repeats(make_documents_df(spark, texts), min_bytes=8)
    deduped = sorted(
        repeats_df.select("doc_id", deduplicated_bytes(), deduplicated_text()).collect()
    )
    assert deduped[1:] == [(1, b"c\xc4\x83d", "cd"), (2, b"", None)]


@pytest.mark.parametrize(
    "texts", [[], [None, "", "short"], [prose(99, random.Random(7))]]
)
def test_handles_input_without_repeats(spark, texts):
    assert found(spark, texts) == brute_force_deduplicate_passages(texts)
