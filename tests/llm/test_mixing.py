import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from rxcadence.llm.mixing import Mixture, mix_sources, plan_mixture
from rxcadence.sources.tables import create_small_df
from tests.llm.corpora import (
    make_documents_df_with_ids,
    uses_python,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, domain string, lang string, source string, size long"
WEIGHTS = {
    "domain": {"web": 1, "books": 3},
    "lang": {"de": 4, "xx": 0},
    "source": {"c": 0.1},
}


def make_random_corpus() -> list[tuple]:
    rng = random.Random(17)
    choices = (
        ["web", "web", "web", "books", None],
        ["en", "en", "en", "de", "xx"],
        "aaabc",
    )
    return [(i, *map(rng.choice, choices), rng.randint(1, 99)) for i in range(700)]


def compute_expected_budgets(
    capacities: dict[tuple, int], budget: Fraction, path: tuple = ()
) -> dict:
    """Recursively allocate the budget by weight, redistributing any excess over a child's capacity."""
    if len(path) == 3:
        return {path: budget}
    child_capacities = Counter()
    level_weights = list(WEIGHTS.values())[len(path)]
    for leaf, capacity in capacities.items():
        if leaf[: len(path)] == path:
            child_capacities[leaf[len(path)]] += capacity
    weights, shares = {
        child: Fraction(level_weights.get(child, 1)) for child in child_capacities
    }, {}
    while weights:
        unit_budget = (budget - sum(shares.values())) / sum(weights.values())
        capped = {
            child: child_capacities[child]
            for child in weights
            if child_capacities[child] <= unit_budget * weights[child]
        }
        shares |= capped or {
            child: unit_budget * weight for child, weight in weights.items()
        }
        weights = {
            child: weight for child, weight in weights.items() if child not in shares
        }
    subtree_budgets = (
        compute_expected_budgets(capacities, share, (*path, child))
        for child, share in shares.items()
    )
    return {
        leaf: share for subtree in subtree_budgets for leaf, share in subtree.items()
    }


@pytest.mark.parametrize("total", [5_000, 40_000, 10**9])
def test_budgets_match_iterative_redistribution(spark, total):
    rows, capacities = make_random_corpus(), Counter()
    for _, domain, lang, source, size in rows:
        if lang != "xx":
            capacities[domain, lang, source] += 2 * size
    mixture = Mixture(WEIGHTS, total_tokens=total)
    plan = plan_mixture(
        create_small_df(spark, rows, SCHEMA), mixture, F.col("size")
    ).collect()
    expected = compute_expected_budgets(capacities, Fraction(total))
    assert sum(leaf.budget for leaf in plan) == min(total, capacities.total())
    assert all(abs(leaf.budget - expected.get(leaf[:3], 0)) < 3 for leaf in plan)


def test_unused_budget_is_redistributed_to_siblings_first(spark):
    rows = [
        (1, "books", "de", "a", 10),
        (2, "books", "de", "b", 20),
        (3, "books", "en", "a", 10),
        (4, "books", "en", "b", 900),
        (5, "web", "en", "a", 900),
    ]
    mixture = Mixture(total_tokens=400, max_epochs=1)
    plan_df = plan_mixture(create_small_df(spark, rows, SCHEMA), mixture, F.col("size"))
    assert [leaf.budget for leaf in sorted(plan_df.collect())] == [10, 20, 10, 160, 200]


def test_each_leaf_samples_in_seeded_epoch_order_until_budget_is_met(
    spark, at_any_size
):
    df = create_small_df(spark, make_random_corpus(), SCHEMA)
    mixture = Mixture(WEIGHTS, corpus_share=1.1, max_epochs=3, seed=7)
    sampled_df = mix_sources(df.repartition(5), mixture, F.col("size"))
    samples = sampled_df.collect()
    sizes_by_leaf = defaultdict(list)
    expected = []
    budgets = {row[1:4]: row.leaf_budget for row in samples}
    epochs_df = df.selectExpr("*", "explode(sequence(0L, 2L)) AS epoch")
    for row in epochs_df.orderBy(
        "epoch", F.xxhash64(F.lit(7), "epoch", "doc_id")
    ).collect():
        if sum(sizes_by_leaf[row[1:4]]) < budgets.get(row[1:4], 0):
            sizes_by_leaf[row[1:4]].append(row.size)
            expected.append((row.doc_id, row.epoch))
    assert sorted((row.doc_id, row.epoch) for row in samples) == sorted(expected)
    assert {row.epoch for row in samples} == {0, 1, 2} and "xx" not in {
        row.lang for row in samples
    }
    assert not uses_python(sampled_df)


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, None),
        (3, " "),
        (None, "c"),
        (4, "w " * 50_000),
    ]
    docs = make_documents_df_with_ids(spark, rows).withColumn("lang", F.lit(None))
    input_df = with_conflicting_columns(
        docs, "path", "n_tokens", "epoch", "budget", "order"
    )
    sampled_df = mix_sources(input_df, Mixture(levels=["lang"]))
    assert sorted(sampled_df.collect()) == [
        (1, None, 4, 0, 50_004),
        (4, None, 50_000, 0, 50_004),
    ]


@pytest.mark.parametrize("rows, weight", [([], 1), ([(1, "a", "b", "c", 5)], 0)])
def test_empty_input_or_zero_weight_yields_no_samples(spark, rows, weight):
    df = create_small_df(spark, rows, SCHEMA)
    assert mix_sources(df, Mixture(default_weight=weight), F.col("size")).isEmpty()


@pytest.mark.parametrize(
    "options",
    [{"max_epochs": 0}, {"weights": {"lang": {"en": -1}}}, {"weights": {"topic": {}}}],
)
def test_rejects_invalid_mixture_options(options):
    with pytest.raises(ValueError):
        Mixture(**options)
