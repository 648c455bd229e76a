"""Mix sources to target weights using only built-in DataFrame functions.

A token budget is allocated top-down over a tree of domains, languages and sources. Each leaf then
fills its budget by sampling from seeded permutations of its documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxcadence.operators.skew import LookupTable
from rxcadence.sources.workspace import materialize, materialize_with_total

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class Mixture:
    """Sampling configuration. `weights` gives each value's weight among its siblings, per level.

    Unlisted and null values get `default_weight`; a weight of 0 excludes the subtree. The budget
    is `total_tokens` if set, otherwise `corpus_share` of all tokens. Each document is sampled at
    most `max_epochs` times.
    """

    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    levels: Sequence[str] = LEVELS
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 2
    default_weight: float = 1.0
    seed: int = 42

    def __post_init__(self):
        all_weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        if (
            min(
                [
                    *all_weights,
                    self.default_weight,
                    self.corpus_share,
                    self.total_tokens or 0,
                ]
            )
            < 0
        ):
            raise ValueError("weights and budgets must not be negative")
        if (
            self.max_epochs < 1
            or not self.levels
            or set(self.weights) - set(self.levels)
        ):
            raise ValueError(
                "a mixture needs an epoch, and a level for each set of weights"
            )

    def weight(self, depth: int) -> Column:
        """Return the weight of the node identified by a `path` of length `depth`."""
        level_weights = self.weights.get(self.levels[depth - 1], {})
        map_args = [
            F.lit(arg)
            for value, weight in level_weights.items()
            for arg in (value, float(weight))
        ]
        weight_map = F.create_map(*map_args).cast("map<string, double>")
        value = F.get("path", depth - 1)
        return F.coalesce(
            F.try_element_at(weight_map, value), F.lit(float(self.default_weight))
        )


def word_count(text_column: str = "text") -> Column:
    """Count whitespace-delimited words, as a fallback when token counts are unavailable."""
    return F.regexp_count(text_column, F.lit(r"\S+"))


def mix_sources(
    documents: DataFrame, mixture: Mixture, token_count: Column | None = None
) -> DataFrame:
    """Return a row per sample: `doc_id`, the levels, `n_tokens`, zero-based `epoch`, `leaf_budget`.

    Each leaf orders its documents by a new seeded permutation per epoch and samples those that
    start within its budget, so it overshoots by less than one document. The result is independent
    of row order and partitioning. `token_count` defaults to `word_count`.

    Null is treated as a regular level value. Rows with a null id or no tokens, such as null and
    empty texts, are never sampled. Rows with the same id and leaf are merged into one document by
    summing their token counts. Other columns are not read.
    """
    doc_tokens_df, corpus_tokens = materialize_with_total(
        _document_token_counts(documents, mixture, token_count), F.col("n_tokens")
    )
    budget_lookup = LookupTable(
        _allocate_leaf_budgets(doc_tokens_df, corpus_tokens, mixture).filter(
            "budget > 0"
        ),
        ["path"],
    )
    budgeted_df = budget_lookup.attach(doc_tokens_df, salt_by="doc_id").withColumns(
        {"whole_epochs": F.expr("budget DIV supply"), "rest": F.expr("budget % supply")}
    )
    n_samples = F.col("whole_epochs") + F.expr("tokens_before < rest").cast("int")
    return (
        _with_token_offsets(
            budgeted_df, F.xxhash64(F.lit(mixture.seed), "whole_epochs", "doc_id")
        )
        .filter(n_samples > 0)
        .select(
            "doc_id",
            *_level_columns(mixture),
            "n_tokens",
            F.explode(F.sequence(F.lit(0), (n_samples - 1).cast("int"))).alias("epoch"),
            F.col("budget").alias("leaf_budget"),
        )
    )


def plan_mixture(
    documents: DataFrame, mixture: Mixture, token_count: Column | None = None
) -> DataFrame:
    """Return each leaf's levels, `n_documents`, `supply` (tokens per epoch) and `budget`.

    A node splits its budget among its children by weight. Budget beyond a child's capacity is
    redistributed to its siblings by weight, and goes to the parent's siblings only once all of them
    are at capacity. The budgets sum to the requested total, capped at the overall capacity.
    """
    doc_tokens_df, corpus_tokens = materialize_with_total(
        _document_token_counts(documents, mixture, token_count), F.col("n_tokens")
    )
    leaves_df = _allocate_leaf_budgets(doc_tokens_df, corpus_tokens, mixture)
    return leaves_df.select(*_level_columns(mixture), "n_documents", "supply", "budget")


def _document_token_counts(
    documents: DataFrame, mixture: Mixture, token_count: Column | None
) -> DataFrame:
    path = F.array(*(F.col(level).cast("string") for level in mixture.levels))
    n_tokens = (word_count() if token_count is None else token_count).cast("long")
    return (
        documents.select("doc_id", path.alias("path"), n_tokens.alias("n_tokens"))
        .groupBy("doc_id", "path")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .filter("doc_id IS NOT NULL AND n_tokens > 0")
    )


def _level_columns(mixture: Mixture) -> list[Column]:
    return [
        F.get("path", depth).alias(level) for depth, level in enumerate(mixture.levels)
    ]


def _allocate_leaf_budgets(
    doc_tokens: DataFrame, corpus_tokens: int, mixture: Mixture
) -> DataFrame:
    leaves_df = materialize(
        doc_tokens.groupBy("path").agg(
            F.count("*").alias("n_documents"), F.sum("n_tokens").alias("supply")
        )
    )
    level_dfs = []
    nodes_df = leaves_df.select(
        "path", (F.col("supply") * mixture.max_epochs).alias("capacity")
    )
    for depth in range(len(mixture.levels), 0, -1):
        node_columns = {
            "weight": mixture.weight(depth),
            "parent": F.slice("path", 1, depth - 1),
        }
        level_dfs.append(nodes_df.withColumns(node_columns).filter("weight > 0"))
        by_parent = level_dfs[-1].groupBy(F.col("parent").alias("path"))
        nodes_df = by_parent.agg(F.sum("capacity").alias("capacity"))

    default_budget = round(mixture.corpus_share * corpus_tokens)
    total_budget = (
        default_budget if mixture.total_tokens is None else mixture.total_tokens
    )
    budgets_df = nodes_df.select(
        "path", F.least("capacity", F.lit(total_budget)).alias("budget")
    )
    for level_df in reversed(level_dfs):
        parent_budgets_df = budgets_df.selectExpr(
            "path AS parent", "budget AS parent_budget"
        )
        budgets_df = _allocate_sibling_budgets(
            level_df.join(parent_budgets_df, "parent")
        )
    return leaves_df.join(budgets_df, "path", "left").fillna({"budget": 0})


def _allocate_sibling_budgets(children: DataFrame) -> DataFrame:
    """Allocate the full parent budget by water-filling: min(capacity, weight * level) per child.

    Children are sorted by the level at which they saturate. Assuming all preceding children are
    saturated gives a lower bound on the level, which is exact for the first unsaturated child.
    """
    sibling_window = Window.partitionBy("parent")
    saturation_window = sibling_window.orderBy(F.expr("capacity / weight"), "path")
    preceding_window = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    # Summing following rows would be quadratic; subtracting from the total would lose small weights.
    reverse_window = sibling_window.orderBy(
        F.expr("capacity / weight").desc(), F.desc("path")
    )
    remaining_budget = F.col("parent_budget") - F.zeroifnull(
        F.sum("capacity").over(preceding_window)
    )
    return (
        children.withColumn(
            "level", remaining_budget / F.sum("weight").over(reverse_window)
        )
        .withColumn(
            "exact",
            F.least("capacity", F.col("weight") * F.max("level").over(sibling_window)),
        )
        .withColumn("rounded", F.least("capacity", F.floor(F.round("exact", 3))))
        .transform(_distribute_remainders)
    )


def _distribute_remainders(children: DataFrame) -> DataFrame:
    """Distribute the tokens left after rounding down, using the largest remainder method."""
    sibling_window = Window.partitionBy("parent")
    has_capacity = F.expr("rounded < capacity")
    remainder_window = sibling_window.orderBy(
        ~has_capacity, F.expr("round(rounded - exact, 3)"), "path"
    )
    remaining_budget = F.col("parent_budget") - F.sum("rounded").over(sibling_window)
    gets_extra_token = has_capacity & (
        F.row_number().over(remainder_window) <= remaining_budget
    )
    return children.select(
        "path", (F.col("rounded") + gets_extra_token.cast("int")).alias("budget")
    )


def _with_token_offsets(documents: DataFrame, sort_hash: Column) -> DataFrame:
    """Add `tokens_before`, the exclusive prefix sum of tokens per leaf in 64-bit `sort_hash` order.

    A leaf of n documents is split into sqrt(n) hash ranges. One window runs within each range and
    another over the range totals, so no window partition holds much more than sqrt(n) rows.
    """
    normalized_hash = F.col("order") / 2.0**64 + 0.5
    bucketed_df = documents.withColumn("order", sort_hash).withColumn(
        "range", F.floor(normalized_hash * F.ceil(F.sqrt("n_documents")))
    )
    range_window = Window.partitionBy("path").orderBy("range")
    range_offsets_df = (
        bucketed_df.groupBy("path", "range")
        .agg(F.sum("n_tokens").alias("own"))
        .select(
            "path",
            "range",
            (F.sum("own").over(range_window) - F.col("own")).alias("start"),
        )
    )
    running_total = F.sum("n_tokens").over(
        Window.partitionBy("path", "range").orderBy("order", "doc_id")
    )
    return bucketed_df.join(range_offsets_df, ["path", "range"]).withColumn(
        "tokens_before", F.col("start") + running_total - F.col("n_tokens")
    )
