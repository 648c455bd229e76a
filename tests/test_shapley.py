"""Compare attributions with brute-force Shapley values computed over all feature subsets."""

import itertools
import math
import pickle
import random

import numpy as np
import pytest
from numpy.testing import assert_allclose

from rxcadence.models import shapley
from rxcadence.models.trees import LEAF, TREE_SCHEMA, Ensemble, Tree
from rxcadence.sources.tables import create_small_df
from tests.comparing import assert_same_rows

FEATURES = "abcd"
ROW_SCHEMA = "id int, a double, b double, c double, d double"
KEY_COLUMNS = ["line_id", "match_no"]


def make_random_tree(rng: random.Random, depth: int) -> list[dict]:
    """Build a random tree. At depth 5, paths reuse the four features and splits may conflict."""
    nodes = []

    def add_subtree(remaining_depth: int) -> dict:
        node = {"node_no": len(nodes)}
        nodes.append(node)
        if remaining_depth == 0 or (remaining_depth < depth and rng.random() < 0.2):
            node.update(leaf_value=rng.gauss(0, 1), cover=float(rng.randint(1, 50)))
        else:
            left = add_subtree(remaining_depth - 1)
            right = add_subtree(remaining_depth - 1)
            node.update(feature=rng.choice(FEATURES), threshold=rng.randint(1, 4))
            node.update(left_no=left["node_no"], right_no=right["node_no"], gain=1.0)
            node.update(cover=left["cover"] + right["cover"])
        return node

    add_subtree(depth)
    return nodes


def expected_leaf_value(
    nodes: list[dict], known_features: dict, node_no: int = 0
) -> float:
    node = nodes[node_no]
    if "feature" not in node:
        return node["leaf_value"]
    children = (node["left_no"], node["right_no"])
    if node["feature"] in known_features:
        return expected_leaf_value(
            nodes,
            known_features,
            children[known_features[node["feature"]] >= node["threshold"]],
        )
    return (
        sum(
            nodes[n]["cover"] * expected_leaf_value(nodes, known_features, n)
            for n in children
        )
        / node["cover"]
    )


def shapley_value(value_fn, feature: str) -> float:
    other_features = set(FEATURES) - {feature}
    return sum(
        (value_fn({*coalition, feature}) - value_fn(coalition))
        / (4 * math.comb(3, size))
        for size in range(4)
        for coalition in itertools.combinations(other_features, size)
    )


@pytest.fixture(scope="module")
def trees() -> list:
    rng = random.Random(11)
    return [make_random_tree(rng, depth) for depth in (0, 1, 3, 5, 5)]


@pytest.fixture(scope="module")
def records() -> list[dict]:
    rng = random.Random(12)
    return [{name: float(rng.randint(0, 4)) for name in FEATURES} for _ in range(15)]


@pytest.fixture(scope="module")
def model(spark, trees) -> Ensemble:
    return Ensemble.from_table(create_small_df(spark, enumerate(trees), TREE_SCHEMA))


@pytest.fixture(scope="module")
def rows(spark, records):
    return create_small_df(
        spark, ((n, *row.values()) for n, row in enumerate(records)), ROW_SCHEMA
    )


def test_model_round_trip_and_margins(spark, model, rows, trees, records):
    assert_same_rows(
        model.to_table(spark), create_small_df(spark, enumerate(trees), TREE_SCHEMA)
    )
    for row in model.with_margin(rows).collect():
        assert row.margin == pytest.approx(
            sum(expected_leaf_value(t, records[row.id]) for t in trees)
        )


@pytest.mark.parametrize("background_size", [None, 1, 9])
def test_attributions_are_exact(model, rows, trees, records, background_size):
    baselines = records[:background_size] if background_size else [{}]
    background_df = rows.where(f"id < {background_size}") if background_size else None

    def make_value_fn(record):
        def coalition_value(coalition):
            samples = [
                baseline | {name: record[name] for name in coalition}
                for baseline in baselines
            ]
            return sum(
                expected_leaf_value(t, sample) for t in trees for sample in samples
            ) / len(samples)

        return coalition_value

    actual = shapley.explain(model, rows, ["id"], background_df).collect()
    assert len(actual) == len(records) * len(FEATURES)
    for row in actual:
        value_fn = make_value_fn(records[row.id])
        assert row.feature_value == records[row.id][row.feature]
        assert row.base_value == pytest.approx(value_fn(()), abs=1e-12)
        assert row.attribution == pytest.approx(
            shapley_value(value_fn, row.feature), abs=1e-12
        )


def test_multi_pass_attributions_match_single_pass(model, rows, monkeypatch):
    single_pass_df = shapley.explain(model, rows, ["id"], rows)
    monkeypatch.setattr(shapley, "PATTERNS_PER_PASS", 20)
    assert_same_rows(shapley.explain(model, rows, ["id"], rows), single_pass_df)


@pytest.mark.parametrize("has_background", [False, True])
def test_deep_model_closures_exclude_full_pattern_table(
    spark, monkeypatch, has_background
):
    rng = np.random.default_rng(5)
    nodes = np.arange(2**11 - 1)
    level = np.log2(nodes + 1).astype(int)
    children = np.where(
        (level < 10)[:, None], 2 * nodes[:, None] + [1, 2], nodes[:, None]
    )
    values = rng.normal(size=len(nodes))
    feature_names = [f"x{i}" for i in range(10)]
    tree = Tree(
        np.where(level < 10, level, LEAF),
        0.0 * nodes,
        children,
        values,
        None,
        0.5**level,
    )
    matrix = rng.normal(size=(10, 8))
    closure_sizes = []
    original_matrix_column = shapley.matrix_column
    schema = ", ".join(f"{name} double" for name in ["id", *feature_names])
    df = create_small_df(
        spark, ([n, *row] for n, row in enumerate(matrix.T.tolist())), schema
    )

    def spy_matrix_column(spark, features, function, result_type):
        closure_sizes.append(len(pickle.dumps(function)))
        return original_matrix_column(spark, features, function, result_type)

    monkeypatch.setattr(shapley, "matrix_column", spy_matrix_column)
    model = Ensemble(feature_names, [tree])
    attributions_pdf = shapley.explain(
        model, df, ["id"], df if has_background else None
    ).toPandas()
    totals = (
        attributions_pdf.groupby("id").attribution.sum()
        + attributions_pdf.base_value[0]
    )
    assert_allclose(totals, model.margins(matrix))
    assert sum(closure_sizes) < 8 * 4**10 / 20


def test_rejects_unknown_feature(model, rows):
    with pytest.raises(ValueError, match="no feature 'z'"):
        shapley.explain(model, rows, ["id"], only="z")
