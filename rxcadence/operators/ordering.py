"""Row numbers, running totals and exact medians over groups of any size.

A standard window processes a whole group in one task. These operators range-partition by the full
sort key instead, process each partition independently, then add offsets from preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxcadence.operators.skew import LookupTable, broadcast_left_join
from rxcadence.sources.workspace import checkpoint

SortKeys = Sequence[str | Column]

# Floating-point sums vary slightly between runs, so values within this tolerance count as ties.
TIE_TOLERANCE = 1e-9

# monotonically_increasing_id() stores the row number in this many low bits, below the partition ID.
_ROW_NUMBER_BITS = 33


def with_position(rows: DataFrame, order: SortKeys) -> DataFrame:
    """Sort `rows` and add `position`, a consecutive row number starting at 1."""
    partitioned = _checkpoint_with_partition_id(
        rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ).withColumn(
        "_index", F.expr(f"monotonically_increasing_id() & {2**_ROW_NUMBER_BITS - 1}")
    )
    # Safe to collect: there is at most one row per partition.
    partition_sizes = dict(partitioned.groupBy("_range").count().collect())
    start_positions, offset = [], 0
    for partition_id in range(max(partition_sizes, default=0) + 1):
        start_positions.append(f"{offset + 1}L")
        offset += partition_sizes.get(partition_id, 0)
    position = F.expr(f"array({', '.join(start_positions)})[_range] + _index")
    return partitioned.withColumn("position", position).drop("_range", "_index")


def with_running_totals(
    rows: DataFrame, group_keys: Sequence[str], order: SortKeys, measures: Sequence[str]
) -> DataFrame:
    """Add the inclusive running total `running_<m>` and the group total `total_<m>` per measure.

    Group keys may be null. The measures must not be null.
    """
    partitioned = _checkpoint_with_partition_id(
        rows.repartitionByRange(*group_keys, *order)
    )
    local_window = Window.partitionBy("_range", *group_keys)
    running_window = local_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_exprs = {
        f"running_{name}": F.sum(name).over(running_window) for name in measures
    }
    total_exprs |= {
        f"total_{name}": F.sum(name).over(local_window) for name in measures
    }
    if (num_partitions := partitioned.rdd.getNumPartitions()) <= 1:
        return (
            partitioned.coalesce(1)
            .withColumns(total_exprs)
            .select(*rows.columns, *total_exprs)
        )
    partitioned = partitioned.withColumn("_piece", F.struct(*group_keys, "_range"))
    local_totals = partitioned.repartitionById(num_partitions, "_range").withColumns(
        total_exprs
    )
    return broadcast_left_join(
        local_totals,
        _compute_partition_offsets(partitioned, group_keys, measures),
        "_piece",
    ).select(
        *rows.columns,
        *((F.col(c) + F.zeroifnull(f"_other_{c}")).alias(c) for c in total_exprs),
    )


def with_group_position(
    rows: DataFrame, group_keys: Sequence[str], order: SortKeys
) -> DataFrame:
    """Add `position`, a consecutive row number per group starting at 1. Group keys may be null."""
    numbered = with_position(rows, [*group_keys, *order]).withColumn(
        "_group", F.struct(*group_keys)
    )
    group_offsets = numbered.groupBy("_group").agg(
        F.expr("min(position) - 1 AS _before")
    )
    joined = LookupTable(group_offsets, ["_group"]).attach(numbered, salt_by="position")
    return joined.select(*rows.columns, F.expr("position - _before AS position"))


def value_counts(rows: DataFrame, group_keys: Sequence[str], column: str) -> DataFrame:
    """Count the `occurrences` of each `value` per group. Null is included with a count of 0."""
    return rows.groupBy(*group_keys, F.col(column).alias("value")).agg(
        F.count(column).alias("occurrences")
    )


def compute_median_and_mean(counts: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute the exact interpolated `median` and the `mean` per group from `value_counts` output."""

    def build_value_at_rank_sql(rank: str) -> str:
        return f"min(value) FILTER (WHERE running_occurrences >= {rank})"

    lower = build_value_at_rank_sql("(total_occurrences + 1) DIV 2")
    upper = build_value_at_rank_sql("total_occurrences DIV 2 + 1")
    return (
        with_running_totals(counts, group_keys, ["value"], ["occurrences"])
        .groupBy(*group_keys)
        .agg(
            F.expr(f"({lower} + {upper}) / 2 AS median"),
            F.expr("try_divide(sum(value * occurrences), sum(occurrences)) AS mean"),
        )
    )


def get_top_n(rows: DataFrame, order: SortKeys, n: int, rank_column: str) -> DataFrame:
    """Return the top `n` rows by `order`, ranked from 1. Only those rows go to a single partition."""
    top_rows = rows.orderBy(*order).limit(n)
    return top_rows.withColumn(rank_column, F.row_number().over(Window.orderBy(*order)))


def with_tolerant_rank(
    rows: DataFrame,
    group_keys: Sequence[str],
    score: Column,
    name_column: str,
    rank_column: str,
) -> DataFrame:
    """Rank model features (one row each) by descending `score`, breaking near ties by `name_column`."""
    score_window = Window.partitionBy(*group_keys).orderBy(score.desc(), name_column)
    tier_window = Window.partitionBy(*group_keys).orderBy("_tier", name_column)
    return (
        rows.withColumn(
            "_steps_down", F.lag(score).over(score_window) - score > TIE_TOLERANCE
        )
        .withColumn("_tier", F.count_if("_steps_down").over(score_window))
        .withColumn(rank_column, F.row_number().over(tier_window))
        .drop("_steps_down", "_tier")
    )


def _checkpoint_with_partition_id(partitioned: DataFrame) -> DataFrame:
    # Range boundaries are sampled. Checkpointing keeps them stable across reads and retries.
    return checkpoint(partitioned).withColumn("_range", F.spark_partition_id())


def _compute_partition_offsets(
    partitioned: DataFrame, group_keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute per-partition offsets to the totals of groups that span multiple partitions.

    Only a partition's first and last group can do so, giving at most two rows per partition.
    """
    group_window = Window.partitionBy(*(f"_piece.{key}" for key in group_keys))
    preceding_window = group_window.orderBy("_piece._range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_exprs = [F.count("*").over(group_window).alias("_pieces")]
    for name in measures:
        offset_exprs.append(
            F.sum(name).over(preceding_window).alias(f"_other_running_{name}")
        )
        offset_exprs.append(
            (F.sum(name).over(group_window) - F.col(name)).alias(f"_other_total_{name}")
        )
    partial_sums = partitioned.groupBy("_piece").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    return partial_sums.select("_piece", *offset_exprs).filter("_pieces > 1")
