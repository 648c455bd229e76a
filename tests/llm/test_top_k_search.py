import math
from itertools import combinations

import numpy as np
import pytest

from rxcadence.llm import top_k_search
from rxcadence.llm.cover_tree import BestMatches, CoverTree, DualTreeSearch
from rxcadence.llm.top_k_search import quantize_embedding, top_inner_products
from rxcadence.sources.tables import create_small_df
from tests.llm.corpora import with_conflicting_columns


def brute_force_top_k(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = (
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        top_k = enumerate(sorted(scores)[:k], start=1)
        rows += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return rows


def make_clustered_vectors(count: int, dimensions: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centers = rng.normal(0, 100, (30, dimensions))
    noise = rng.normal(0, 4, (count, dimensions))
    return (centers[rng.integers(0, 30, count)] + noise).astype(np.int64)


def run_top_k_search(spark, rows, **options) -> list:
    df = create_small_df(spark, rows, "vec_id long, vector array<long>")
    df = with_conflicting_columns(df, "block", "score", "rank", "query_id")
    return sorted(
        top_inner_products(df.filter("vec_id % 10 = 0"), df, **options).collect()
    )


def count_scored_pairs(best_matches: BestMatches, data_tree: CoverTree) -> int:
    search = DualTreeSearch(best_matches, data_tree)
    search.run()
    return search.n_scored


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    points = make_clustered_vectors(2000, 6, seed=0)
    tree = CoverTree.build(np.arange(len(points)), points, leaf_size=8)
    assert np.array_equal(tree.points, points[tree.ids])
    centers = points[tree.ids[tree.center]]
    for node, (start, size) in enumerate(zip(tree.start, tree.size)):
        distances = np.linalg.norm(
            tree.points[start : start + size] - centers[node], axis=1
        )
        assert distances.min() == 0 and distances.max() == pytest.approx(
            tree.radius[node]
        )
        if len(children := tree.children([node])):
            assert tree.center[children[0]] == tree.center[node]
            assert tree.size[children].sum() == size
            sibling_distances = [
                math.dist(*pair) for pair in combinations(centers[children], 2)
            ]
            assert min(sibling_distances) >= tree.radius[children].max() - 1e-9


@pytest.mark.parametrize("dimensions", [2, 16])
def test_pruning_skips_most_pairs_of_clustered_data_and_stays_exact(dimensions):
    points = make_clustered_vectors(8000, dimensions, seed=1)
    ids = np.arange(8000)
    best_matches = BestMatches(CoverTree.build(ids[::5], points[::5], 16), k=5)
    n_scored = count_scored_pairs(best_matches, CoverTree.build(ids, points))
    query_ids, match_ids, _ = best_matches.found()
    scores = points[::5].astype(float) @ points.T
    scores[np.arange(1600), ids[::5]] = -np.inf
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    assert np.array_equal(
        match_ids[np.argsort(query_ids, kind="stable")], expected.ravel()
    )
    assert n_scored < scores.size / 4


def test_matches_from_earlier_trees_prune_later_tree_at_root():
    points = np.abs(make_clustered_vectors(3000, 4, seed=3)) + 300
    ids = np.arange(3000)
    query_tree = CoverTree.build(ids[:200], points[:200], 16)
    high_norm_tree = CoverTree.build(ids, points)
    low_norm_tree = CoverTree.build(ids + 3000, points // 8)
    best_matches = BestMatches(query_tree, k=5)
    assert count_scored_pairs(BestMatches(query_tree, k=5), low_norm_tree) > 0
    assert count_scored_pairs(best_matches, high_norm_tree) > 0
    assert count_scored_pairs(best_matches, low_norm_tree) == 0


@pytest.mark.parametrize("sign", [1, -1])
def test_scores_outside_int64_range_tie_in_deep_tree(sign):
    ids = np.arange(1, 2001)
    points = (sign * 2**45 + ids * 2**30)[:, None]
    best_matches = BestMatches(CoverTree.build(np.array([0]), np.array([[2**40]])), k=3)
    count_scored_pairs(best_matches, CoverTree.build(ids, points, leaf_size=8))
    assert best_matches.ids.tolist() == [[1, 2, 3]]


def test_search_with_uneven_bands_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k_search, "BLOCKS_PER_BAND", 4)
    monkeypatch.setattr(top_k_search, "MAX_TASKS", 5)
    vectors = dict(enumerate(make_clustered_vectors(690, 3, seed=4).tolist()))
    expected = brute_force_top_k(vectors, range(0, 690, 10), 5)
    assert run_top_k_search(spark, vectors.items(), block_rows=30) == expected


@pytest.mark.parametrize("spread, block_rows", [(2, 25), (200, 1000)])
def test_blockwise_search_with_ties_matches_brute_force(spark, spread, block_rows):
    points = np.random.default_rng(2).integers(-spread, spread, (700, 4))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist(), start=-50))
    expected = brute_force_top_k(vectors, range(-50, 650, 10), 5)
    assert run_top_k_search(spark, vectors.items(), block_rows=block_rows) == expected


def test_handles_ragged_vectors_invalid_rows_and_duplicate_ids(spark):
    large = 2**30 + 1
    valid_vectors = {
        0: [large, 1],
        1: [large, 0],
        2: [large, 1],
        3: [],
        4: [2, 0, 7],
        10: [0, 0],
    }
    ignored_rows = [
        (20, None),
        (30, [1, None]),
        (None, [5, 5]),
        (40, [2**60, 0]),
        (4, [1, 9]),
        (3, []),
    ]
    assert run_top_k_search(
        spark, [*valid_vectors.items(), *ignored_rows], k=9
    ) == brute_force_top_k(valid_vectors, [0, 10], 9)


def test_scores_are_exact_and_saturate_at_int64_limits(spark):
    rows = [(0, [2**40 + 1]), (1, [2**22 + 1]), (2, [2**40]), (3, [-(2**40)])]
    scores = [row.score for row in run_top_k_search(spark, rows)]
    assert scores == [2**63 - 1, (2**40 + 1) * (2**22 + 1), 1 - 2**63]


@pytest.mark.parametrize("rows", [[], [(0, [1])], [(1, [1]), (2, [1])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert run_top_k_search(spark, rows) == []


def test_quantization_rounds_down_and_nulls_non_finite_or_out_of_range_values(spark):
    vectors = [[0.5, -0.001, 0.999], [math.nan, math.inf, None, 3e38], None]
    quantized_df = create_small_df(
        spark, zip(vectors), "embedding array<float>"
    ).select(quantize_embedding())
    assert [row[0] for row in quantized_df.collect()] == [
        [128, -1, 255],
        [None] * 4,
        None,
    ]
