"""Check that scoring and SHAP read a feature once per distinct threshold, for any number of trees."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from rxcadence.models import shapley, trees
from rxcadence.models.trees import LEAF, Ensemble, Tree


class ReadCountingMatrix(np.ndarray):
    reads = 0

    def __getitem__(self, feature):
        self.reads += 1
        return np.asarray(self)[feature]


def make_full_trees(n_trees: int, n_splits: int, n_thresholds: int) -> list[Tree]:
    """Build random trees over three features, in which every split halves the cover."""
    rng = np.random.default_rng(8)
    nodes = np.arange(2 * n_splits + 1)
    children = np.where(
        (nodes < n_splits)[:, None], 2 * nodes[:, None] + [1, 2], nodes[:, None]
    )
    return [
        Tree(
            np.where(nodes < n_splits, rng.integers(3, size=len(nodes)), LEAF),
            rng.integers(n_thresholds, size=len(nodes)) / 4,
            children,
            rng.normal(size=len(nodes)),
            cover=0.5 ** np.log2(nodes + 1).astype(int),
        )
        for _ in range(n_trees)
    ]


def values(n_thresholds: int) -> np.ndarray:
    return np.random.default_rng(9).integers(-2, 2 * n_thresholds + 2, (3, 500)) / 8


@pytest.mark.parametrize("splits, thresholds", [(0, 1), (63, 5), (511, 2_000)])
def test_rank_encoding_preserves_leaf_assignments(splits, thresholds):
    model = make_full_trees(3, splits, thresholds)
    matrix = values(thresholds)
    matrix[0, :3] = np.nan, np.inf, -np.inf
    encoded_trees, ranks = trees.rank_encode(model, matrix)
    for original_tree, encoded_tree in zip(model, encoded_trees, strict=True):
        distinct_rows, group_ids = encoded_tree.alike_rows(ranks)
        assert (
            encoded_tree.leaves_of(distinct_rows)[group_ids]
            == original_tree.leaves_of(matrix)
        ).all()


def test_shap_reads_each_feature_once_per_threshold():
    model = make_full_trees(20, 15, 4)
    matrix = values(4)
    counting_matrix = matrix.view(ReadCountingMatrix)
    attributions = shapley._compute_attributions(
        [(tree, None) for tree in model], [0, 1, 2], counting_matrix
    )
    base_value = sum(tree.value[tree.feature == LEAF].mean() for tree in model)
    assert_allclose(
        attributions.sum(axis=0) + base_value, Ensemble("abc", model).margins(matrix)
    )
    assert counting_matrix.reads <= 3 * 4


@pytest.mark.parametrize("count", [0, 20])
def test_scoring_reads_each_feature_once_per_threshold(count):
    model = make_full_trees(count, 15, 4)
    matrix = values(4)
    counting_matrix = matrix.view(ReadCountingMatrix)
    expected = sum(tree.value[tree.leaves_of(matrix)] for tree in model)
    assert (Ensemble("abc", model).margins(counting_matrix) == expected).all()
    assert counting_matrix.reads <= 3 * 4
