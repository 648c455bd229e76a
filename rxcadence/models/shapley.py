"""Exact Shapley attributions of a tree ensemble's margins.

A row reaches a leaf when each feature on the leaf's path lies in some interval. For each leaf, a
row is therefore encoded as a bit pattern of the intervals it satisfies. The value of a coalition
of features is the leaf value if the row satisfies all of the coalition's intervals, times the
probability that the remaining features satisfy theirs.

That probability comes from the training cover, or from the patterns of background rows. Spark
counts those patterns in one pass, so the background can be a full table and needs no cross join.
Tasks receive only the trees and the counts of observed patterns. They compute each leaf's
probability table on demand and discard it after use.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxcadence.columns import column_array_sql, quote_identifiers, string_array_sql
from rxcadence.models.matrices import matrix_column, map_matrices
from rxcadence.models.trees import LEAF, Ensemble, Tree, rank_encode
from rxcadence.operators.ordering import with_tolerant_rank
from rxcadence.sources.workspace import materialize

# Tasks hold one count per leaf pattern observed in the background data. Models that exceed this
# limit are explained in multiple passes.
PATTERNS_PER_PASS = 2**22


class _Leaf(NamedTuple):
    """A leaf whose `intervals` map each path feature to its bounds and their cover fraction."""

    value: float
    intervals: dict[int, tuple[float, float, float]]

    @property
    def pattern_count(self) -> int:
        return 1 << len(self.intervals)

    def patterns(self, matrix: np.ndarray) -> np.ndarray:
        pattern = np.zeros(matrix.shape[1], np.min_scalar_type(self.pattern_count - 1))
        for feature, (low, high, _) in reversed(self.intervals.items()):
            # Comparing against an infinite bound would upcast narrow integers to floats.
            in_bounds = (
                matrix[feature] >= low if high == math.inf else matrix[feature] < high
            )
            if low > -math.inf and high < math.inf:
                in_bounds &= matrix[feature] >= low
            pattern += pattern + in_bounds.view(np.uint8)
        return pattern.astype(np.intp)


class _Background(NamedTuple):
    """Sparse pattern `counts` for a tree. Sorted `cells` index its concatenated leaf patterns."""

    cells: np.ndarray
    counts: np.ndarray


_Trees = list[tuple[Tree, _Background | None]]


def explain(
    model: Ensemble,
    rows: DataFrame,
    keys: Sequence[str],
    background_df: DataFrame | None = None,
    only: str | None = None,
) -> DataFrame:
    """Decompose each row's margin into `base_value` and one `attribution` per `feature`.

    Features outside a coalition are marginalized over `background_df`, or over the training cover
    if it is omitted. `only` restricts the output to one feature; all features still count as players.
    """
    features = list(model.features)
    if only is not None and only not in features:
        raise ValueError(f"the model has no feature {only!r}")
    output_features = features if only is None else [only]
    feature_indices = [features.index(name) for name in output_features]

    rows = rows.selectExpr(*quote_identifiers(dict.fromkeys([*keys, *features])))
    base_value = 0.0
    cover_batches = [[(tree, None) for tree in model.trees]]
    for batch_idx, trees in enumerate(
        cover_batches
        if background_df is None
        else _iter_tree_batches(model, background_df)
    ):
        leaves = (pair for tree in trees for pair in _iter_leaf_probabilities(*tree))
        base_value += math.fsum(
            leaf.value * probabilities[-1] for leaf, probabilities in leaves
        )
        attribution_fn = functools.partial(
            _compute_attributions, trees, feature_indices
        )
        attributions = matrix_column(
            rows.sparkSession, features, attribution_fn, "array<double>"
        )
        if batch_idx:
            rows = materialize(rows)
            attributions = F.zip_with("_shares", attributions, lambda a, b: a + b)
        rows = rows.withColumn("_shares", attributions)

    per_row_df = rows.selectExpr(
        *keys, f"{column_array_sql(output_features)} AS inputs", "_shares"
    )
    return per_row_df.selectExpr(
        *keys, "inputs", "posexplode(_shares) AS (place, share)"
    ).selectExpr(
        *keys,
        f"{string_array_sql(output_features)}[place] AS feature",
        "inputs[place] AS feature_value",
        "share AS attribution",
        f"{base_value!r}D AS base_value",
    )


def summarize_attributions(attributions_df: DataFrame) -> DataFrame:
    """Rank the features in the output of `explain` by mean absolute attribution."""
    means_df = attributions_df.groupBy("feature").agg(
        F.expr("avg(abs(attribution)) AS mean_abs_attribution"),
        F.expr("avg(attribution) AS mean_attribution"),
    )
    ranked_df = with_tolerant_rank(
        means_df, [], F.col("mean_abs_attribution"), "feature", "feature_rank"
    )
    return ranked_df.select(
        "feature", "feature_rank", "mean_abs_attribution", "mean_attribution"
    )


def _compute_attributions(
    trees: _Trees, feature_indices: list[int], matrix: np.ndarray
) -> np.ndarray:
    result = np.zeros((len(feature_indices), matrix.shape[1]))
    totals = dict(zip(feature_indices, result))
    encoded_trees, ranks = rank_encode([tree for tree, _ in trees], matrix)
    for tree, (_, background) in zip(encoded_trees, trees):
        distinct_rows, group_ids = tree.alike_rows(ranks)
        used_features = totals.keys() & tree.feature.tolist()
        group_totals = {
            feature: np.zeros(distinct_rows.shape[1]) for feature in used_features
        }
        for leaf, probabilities in _iter_leaf_probabilities(tree, background):
            # Reversing the probabilities maps each coalition to its complement.
            coalition_values = leaf.value * probabilities[::-1]
            pattern_attributions = _subset_sums(
                _shapley_weights(len(leaf.intervals)) * coalition_values
            )
            patterns = leaf.patterns(distinct_rows)
            for feature, attributions in zip(leaf.intervals, pattern_attributions):
                if feature in used_features:
                    group_totals[feature] += attributions.take(patterns)
        for feature, attributions in group_totals.items():
            totals[feature] += attributions.take(group_ids)
    return result


def _iter_tree_batches(model: Ensemble, background_df: DataFrame) -> Iterator[_Trees]:
    """Count background patterns in one pass, then yield batches of trees with their counts."""
    count_fn = functools.partial(_count_patterns, model.trees)
    partial_counts_df = map_matrices(
        background_df, model.features, count_fn, "tree long, cell long, n double"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("tree", "cell").agg(F.sum("n").alias("n"))
    )
    patterns_per_tree = dict(counts_df.groupBy("tree").count().collect())

    def collect_batch(start: int, end: int) -> _Trees:
        batch_table = counts_df.filter(F.col("tree").between(start, end - 1)).toArrow()
        sorted_table = batch_table.sort_by(
            [("tree", "ascending"), ("cell", "ascending")]
        )
        tree_ids, cells, counts = (column.to_numpy() for column in sorted_table.columns)
        offsets = np.searchsorted(tree_ids, np.arange(start + 1, end))
        backgrounds = map(
            _Background, np.split(cells, offsets), np.split(counts, offsets)
        )
        return list(zip(model.trees[start:end], backgrounds))

    start = num_patterns = 0
    for tree_id in range(len(model.trees)):
        if num_patterns >= PATTERNS_PER_PASS:
            yield collect_batch(start, tree_id)
            start, num_patterns = tree_id, 0
        num_patterns += patterns_per_tree.get(tree_id, 0)
    yield collect_batch(start, len(model.trees))


def _count_patterns(
    trees: Sequence[Tree], matrix: np.ndarray
) -> Iterator[pa.RecordBatch]:
    encoded_trees, ranks = rank_encode(trees, matrix)
    for tree_id, tree in enumerate(encoded_trees):
        distinct_rows, group_ids = tree.alike_rows(ranks)
        group_sizes, leaves = np.bincount(group_ids), _iter_leaves(tree)
        counts = np.concatenate(
            [
                np.bincount(
                    leaf.patterns(distinct_rows), group_sizes, leaf.pattern_count
                )
                for leaf in leaves
            ]
        )
        cells = np.flatnonzero(counts)
        tree_ids = np.full(len(cells), tree_id)
        yield pa.record_batch({"tree": tree_ids, "cell": cells, "n": counts[cells]})


def _iter_leaves(tree: Tree) -> Iterator[_Leaf]:
    stack = [(0, {})]
    while stack:
        node, intervals = stack.pop()
        feature = int(tree.feature[node])
        threshold = tree.threshold[node].item()
        if feature == LEAF:
            yield _Leaf(float(tree.value[node]), intervals)
            continue
        low, high, cover_fraction = intervals.get(feature, (-math.inf, math.inf, 1.0))
        child_bounds = ((low, min(high, threshold)), (max(low, threshold), high))
        for child, bounds in zip(tree.children[node], child_bounds):
            child_fraction = float(
                cover_fraction * tree.cover[child] / tree.cover[node]
            )
            stack.append((child, intervals | {feature: (*bounds, child_fraction)}))


def _cover_probabilities(leaf: _Leaf) -> np.ndarray:
    probabilities = np.ones(1)
    for _, _, cover_fraction in leaf.intervals.values():
        probabilities = np.concatenate([probabilities, probabilities * cover_fraction])
    return probabilities


def _iter_leaf_probabilities(
    tree: Tree, background: _Background | None
) -> Iterator[tuple[_Leaf, np.ndarray]]:
    """Yield each leaf with the probability, per coalition bitmask, that all members are in bounds."""
    offset = 0
    for leaf in _iter_leaves(tree):
        if background is None:
            yield leaf, _cover_probabilities(leaf)
            continue
        cells, counts = background
        leaf_slice = slice(
            *np.searchsorted(cells, [offset, offset + leaf.pattern_count])
        )
        row_counts = np.bincount(
            cells[leaf_slice] - offset, counts[leaf_slice], leaf.pattern_count
        )
        offset += leaf.pattern_count
        # A row satisfies a coalition if its pattern is a superset of that coalition.
        yield leaf, _subset_sums(row_counts[None, ::-1])[0, ::-1] / max(
            row_counts.sum(), 1
        )


@functools.cache
def _shapley_weights(num_players: int) -> np.ndarray:
    """Return the signed Shapley weights, indexed by player and coalition bitmask."""
    coalitions = np.arange(1 << num_players)
    is_member = (coalitions >> np.arange(num_players)[:, None]) & 1
    num_others = is_member.sum(axis=0) - is_member
    denominators = np.array(
        [num_players * math.comb(num_players - 1, size) for size in range(num_players)]
    )
    return (2 * is_member - 1) / denominators[num_others]


def _subset_sums(values: np.ndarray) -> np.ndarray:
    """Return the sum over all subsets of each bitmask, computed row by row."""
    sums = values.copy()
    for bit in range(sums.shape[1].bit_length() - 1):
        halves = sums.reshape(-1, 2, 1 << bit)
        halves[:, 1] += halves[:, 0]
    return sums
