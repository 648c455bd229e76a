import random
from collections import Counter
from functools import partial
from itertools import chain, combinations

import numpy as np
import pytest

from rxcadence.llm import jaccard_join as module
from rxcadence.llm.arrays import lengths_to_offsets
from rxcadence.llm.jaccard_join import jaccard_join
from rxcadence.llm.shingles import overlap_counts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_df_with_ids,
    with_conflicting_columns,
    make_random_words,
)
from tests.llm.test_links import brute_force_connected_components

jaccard_join_with_counts = partial(jaccard_join, count_links=True)


def brute_force_jaccard_join(
    texts: list[str | None], threshold_pct: int = 75, shingle_size: int = 5
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    links = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
    ]
    components = brute_force_connected_components(range(len(shingle_sets)), links)
    degrees = Counter(chain(*links))
    return [
        (i, len(shingles), components[i], degrees[i])
        for i, shingles in enumerate(shingle_sets)
    ]


def apply_random_edits(base_words: list[str], n_edits: int, rng: random.Random) -> str:
    edited = list(base_words)
    for word in make_random_words(n_edits, rng):
        edited[rng.randrange(len(edited))] = word
    return " ".join(edited)


def make_varied_corpus() -> list[str | None]:
    rng = random.Random(9)
    base_words = make_random_words(120, rng)
    long_text = make_random_words(20_000, rng)
    word_stream = make_random_words(400, rng)
    texts = [*EDGE_CASE_TEXTS, "Two\tWORDS", "two words", "two words more", "É", "é"]
    texts += [
        apply_random_edits(base_words, rng.randint(0, 5), rng) for _ in range(150)
    ]
    texts += [apply_random_edits(long_text, n_edits, rng) for n_edits in (0, 400, 900)]
    texts += [" ".join(word_stream[start : start + 80]) for start in range(0, 320, 8)]
    texts += [
        " ".join(base_words[:size] + make_random_words(20, rng))
        for size in range(60, 120, 3)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 90))) for _ in range(60)]
    rng.shuffle(texts)
    return texts


@pytest.fixture
def tile_entries(monkeypatch) -> list[int]:
    """Record the input row count for each round of matrix products."""
    counts, original_tiles = [], module._tiles

    def tiles_spy(entries, n_leading):
        tiles_df = original_tiles(entries, n_leading)
        counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(module, "_tiles", tiles_spy)
    return counts


@pytest.mark.parametrize("block_rows", [1024, 20])
def test_links_and_components_match_brute_force(spark, block_rows):
    texts = make_varied_corpus()
    joined_df = jaccard_join_with_counts(
        make_documents_df(spark, texts), block_rows=block_rows
    )
    assert sorted(joined_df.collect()) == brute_force_jaccard_join(texts)


def test_skipping_tiles_of_connected_rows_preserves_components(spark):
    texts = make_varied_corpus()
    joined_df = jaccard_join(make_documents_df(spark, texts), block_rows=3)
    assert sorted(joined_df.collect()) == [
        row[:3] for row in brute_force_jaccard_join(texts)
    ]


def test_large_near_duplicate_group_scales_linearly(spark, tile_entries):
    rng = random.Random(20)
    base_words = make_random_words(150, rng)
    texts = [apply_random_edits(base_words, 2, rng) for _ in range(3000)]
    assert {
        row.component_id
        for row in jaccard_join(make_documents_df(spark, texts)).collect()
    } == {0}
    assert sum(tile_entries) < 8 * len(texts)


def test_custom_threshold_and_shingle_size_match_brute_force(spark, as_if_large):
    texts = make_varied_corpus()
    joined_df = jaccard_join_with_counts(
        make_documents_df(spark, texts), threshold=0.4, words_per_shingle=2
    )
    assert sorted(joined_df.collect()) == brute_force_jaccard_join(texts, 40, 2)


def test_threshold_is_inclusive_and_edge_cases_are_handled(spark):
    rows = [
        *((1, "a b c d e f g"), (2, "a b c d e f g h")),
        *((3, "p q r s t u"), (4, "p q r s t u v")),
        *(
            (5, "twice"),
            (5, "twice"),
            (6, "one"),
            (6, "id"),
            (None, "twice"),
            (7, None),
            (8, None),
        ),
    ]
    input_df = with_conflicting_columns(
        make_documents_df_with_ids(spark, rows), "block", "digest", "component_id", "id"
    )
    assert sorted(jaccard_join_with_counts(input_df).collect()) == [
        *((1, 3, 1, 1), (2, 4, 1, 1)),
        *((3, 2, 3, 0), (4, 3, 4, 0)),
        *((5, 1, 5, 0), (6, 2, 6, 0), (7, 0, 7, 0), (8, 0, 8, 0)),
    ]


def test_exact_duplicates_and_common_passage_skip_matrix_products(spark, tile_entries):
    rng = random.Random(10)
    shared_words = make_random_words(60, rng)
    duplicate_text = " ".join(make_random_words(50, rng))
    texts = [
        " ".join(shared_words + make_random_words(40, rng)) for _ in range(200)
    ] + [duplicate_text] * 200
    assert sorted(
        jaccard_join_with_counts(make_documents_df(spark, texts)).collect()
    ) == brute_force_jaccard_join(texts)
    assert tile_entries == [0]


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_and_blank_input(spark, texts):
    assert sorted(
        jaccard_join_with_counts(make_documents_df(spark, texts)).collect()
    ) == brute_force_jaccard_join(texts)


def test_overlap_counts_match_matrix_product_for_dense_and_sparse_columns():
    rng = np.random.default_rng(11)
    density = np.concatenate([np.full(20, 0.6), np.full(500, 0.01)])
    left, right = (rng.random((n_rows, len(density))) < density for n_rows in (150, 90))
    sparse = (
        (np.nonzero(m)[1].astype(np.uint64), lengths_to_offsets(m.sum(1)))
        for m in (left, right)
    )
    assert np.array_equal(overlap_counts(*sparse), left.astype(int) @ right.T)
