"""Tree ensembles: table serialization, scoring and gain importance."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcadence.models.matrices import matrix_column
from rxcadence.operators.ordering import get_top_n
from rxcadence.sources.tables import create_small_df

TREE_SCHEMA = (
    "tree_id bigint, nodes array<struct<node_no int, feature string, threshold double,"
    " left_no int, right_no int, leaf_value double, cover double, gain double>>"
)
LEAF = -1

# Every scoring task holds the full model in memory, so larger saved models are rejected on load.
MAX_NODES = 2_000_000

# Up to this size, evaluating every split on every row is faster than traversing each row's path.
_MAX_SWEEP_NODES = 255


class Tree(NamedTuple):
    """A tree stored as per-node arrays, root first. A leaf has feature `LEAF` and is its own child."""

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray | None = None
    gain: np.ndarray | None = None
    cover: np.ndarray | None = None

    def leaves_of(self, matrix: np.ndarray) -> np.ndarray:
        """Return leaf indices for a features-by-rows matrix. Values below a threshold go left."""
        if len(self.feature) > _MAX_SWEEP_NODES:
            row_indices = np.arange(matrix.shape[1])
            nodes = np.zeros(matrix.shape[1], np.intp)
            while (self.feature.take(nodes) != LEAF).any():
                nodes = self.step_down(matrix, row_indices, nodes)
            return nodes
        features, thresholds, children = (column.tolist() for column in self[:3])
        node_ids = np.arange(len(features), dtype=np.min_scalar_type(len(features)))

        def find_leaves(node: int) -> np.ndarray:
            if features[node] == LEAF:
                return node_ids[node : node + 1]
            left, right = map(find_leaves, children[node])
            # Arithmetic on narrow integers is several times faster than a gather or np.where.
            goes_right = matrix[features[node]] >= thresholds[node]
            return left + goes_right.view(np.uint8) * (right - left)

        return np.zeros(matrix.shape[1], np.intp) + find_leaves(0)

    def step_down(
        self, matrix: np.ndarray, row_indices: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Advance the given rows one level from their current `nodes`. Rows at a leaf stay there."""
        feature_values = matrix.take(
            (self.feature * matrix.shape[1]).take(nodes) + row_indices
        )
        return self.children.take(
            2 * nodes + (feature_values >= self.threshold.take(nodes))
        )

    def alike_rows(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate rows by their split outcomes. Return one row per group and each row's group ID."""
        group_ids = np.zeros(matrix.shape[1], np.int64)
        num_bits = 0
        for splits in itertools.batched(np.flatnonzero(self.feature != LEAF), 8):
            if num_bits + len(splits) > 63:
                group_ids, num_bits = (
                    pd.factorize(group_ids)[0],
                    len(group_ids).bit_length(),
                )
            split_bits = np.zeros(len(group_ids), np.uint8)
            for node in splits:
                split_bits += split_bits + (
                    matrix[self.feature[node]] >= self.threshold[node]
                ).view(np.uint8)
            group_ids <<= len(splits)
            group_ids |= split_bits
            num_bits += len(splits)
        group_ids = pd.factorize(group_ids)[0]
        representatives = np.zeros(group_ids.max(initial=-1) + 1, np.intp)
        representatives[group_ids] = np.arange(len(group_ids))
        return matrix.take(representatives, axis=1), group_ids

    def rolled_up(self, leaf_sums: np.ndarray) -> np.ndarray:
        """Aggregate leaf sums bottom-up to all nodes. Children must be stored after their parents."""
        sums = leaf_sums.tolist()
        children = self.children.tolist()
        for node in np.flatnonzero(self.feature != LEAF)[::-1].tolist():
            left, right = children[node]
            sums[node] = sums[left] + sums[right]
        return np.array(sums)


@dataclass(frozen=True)
class Ensemble:
    """Trees whose leaf values sum to a margin. `Tree.feature` indexes `features`."""

    features: Sequence[str]
    trees: Sequence[Tree]

    @classmethod
    def from_table(cls, model_df: DataFrame) -> Ensemble:
        """Load a model from a table with schema `TREE_SCHEMA`."""
        num_nodes = model_df.selectExpr("zeroifnull(sum(size(nodes)))").first()[0]
        if num_nodes > MAX_NODES:
            raise ValueError(
                f"the model has {num_nodes} nodes; at most {MAX_NODES} are supported"
            )
        saved_trees = model_df.toArrow().sort_by("tree_id")["nodes"].to_pylist()
        features = sorted(
            {node["feature"] for nodes in saved_trees for node in nodes} - {None}
        )
        feature_to_index = {None: LEAF} | {
            name: idx for idx, name in enumerate(features)
        }
        return cls(
            features,
            [_tree_from_nodes(nodes, feature_to_index) for nodes in saved_trees],
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        trees = (_nodes_from_tree(tree, self.features) for tree in self.trees)
        return create_small_df(spark, enumerate(trees), TREE_SCHEMA)

    def margins(self, matrix: np.ndarray) -> np.ndarray:
        total = np.zeros(matrix.shape[1])
        encoded_trees, ranks = rank_encode(self.trees, matrix)
        for tree in encoded_trees:
            total += tree.value.take(tree.leaves_of(ranks))
        return total

    def with_margin(self, df: DataFrame, output_col: str = "margin") -> DataFrame:
        """Score `df` using the model's feature columns. Nulls are treated as 0, as in training."""

        def score(matrix: np.ndarray) -> np.ndarray:
            return self.margins(np.nan_to_num(matrix))

        margin = matrix_column(df.sparkSession, self.features, score, "double")
        return df.withColumn(output_col, margin)

    def with_probability(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add `margin` (log-odds) and the corresponding probability."""
        return self.with_margin(df).withColumn(
            output_col, F.expr("1 / (1 + exp(-margin))")
        )


def rank_encode(
    trees: Sequence[Tree], matrix: np.ndarray
) -> tuple[list[Tree], np.ndarray]:
    """Encode each value and threshold as the number of its feature's thresholds at or below it.

    Split outcomes are unchanged, but each split reads one or two bytes per row instead of eight.
    """
    if not trees:
        return [], matrix
    features, thresholds = map(np.concatenate, zip(*(tree[:2] for tree in trees)))
    edge_indices = np.zeros(len(features), int)
    bin_edges = {}
    for feature in np.unique(features[features != LEAF]):
        node_mask = features == feature
        bin_edges[feature], edge_indices[node_mask] = np.unique(
            thresholds[node_mask], return_inverse=True
        )
    ranks = np.zeros(matrix.shape, np.min_scalar_type(edge_indices.max() + 1))
    for feature, edges in bin_edges.items():
        for edge in edges:
            ranks[feature] += (matrix[feature] >= edge).view(np.uint8)
    end_offsets = np.cumsum([len(tree.feature) for tree in trees])
    threshold_ranks = np.split((edge_indices + 1).astype(ranks.dtype), end_offsets[:-1])
    return [
        tree._replace(threshold=tree_ranks)
        for tree, tree_ranks in zip(trees, threshold_ranks)
    ], ranks


def gain_importance(model_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` features by mean gain per split. Importance is normalized over all features."""
    feature_gains_df = (
        model_df.selectExpr("inline(nodes)")
        .where("feature IS NOT NULL")
        .groupBy("feature")
        .agg(F.expr("count(*) AS splits"), F.expr("avg(gain) AS mean_gain"))
    )
    total_mean_gain = feature_gains_df.selectExpr("sum(mean_gain)").scalar()
    top_features_df = get_top_n(
        feature_gains_df, [F.desc("mean_gain"), "feature"], top_n, "importance_rank"
    )
    importance = (F.col("mean_gain") / total_mean_gain).alias("importance")
    return top_features_df.select(
        "feature", "importance_rank", "splits", "mean_gain", importance
    )


def _tree_from_nodes(
    nodes: list[dict], feature_to_index: dict[str | None, int]
) -> Tree:
    def extract_field(field: str) -> np.ndarray:
        return np.array([node[field] or 0.0 for node in nodes])

    children = [
        (
            (node_id, node_id)
            if node["feature"] is None
            else (node["left_no"], node["right_no"])
        )
        for node_id, node in enumerate(nodes)
    ]
    return Tree(
        feature=np.array([feature_to_index[node["feature"]] for node in nodes]),
        threshold=extract_field("threshold"),
        children=np.array(children),
        value=extract_field("leaf_value"),
        gain=extract_field("gain"),
        cover=extract_field("cover"),
    )


def _nodes_from_tree(tree: Tree, features: Sequence[str]) -> list[dict]:
    nodes = []
    for feature, threshold, (left, right), value, gain, cover in zip(
        *(a.tolist() for a in tree)
    ):
        node = {"node_no": len(nodes), "cover": float(cover)}
        if feature == LEAF:
            node |= {"leaf_value": value}
        else:
            node |= {"feature": features[feature], "threshold": threshold, "gain": gain}
            node |= {"left_no": left, "right_no": right}
        nodes.append(node)
    return nodes
