"""Skew-tolerant lag features over each customer's purchase history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxcadence.columns import HISTORY_ORDER, PRODUCT
from rxcadence.functions.refills import switch_scores
from rxcadence.operators.skew import (
    LookupTable,
    find_skewed_keys,
    disable_broadcast,
    broadcast_left_join,
)


def with_last_known(
    df: DataFrame, group_keys: Sequence[str], value_exprs: Mapping[str, Column]
) -> DataFrame:
    """Add a column per entry in `value_exprs`, holding its last non-null value in preceding rows.

    A non-skewed key uses one window partition. A skewed key is split into slices that run in
    separate tasks. Each slice starts with a temporary seed row holding the last values of the
    preceding slices, so a single window pass gives exact results for all rows.
    """

    def build_last_value_exprs(window: Window) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: F.last(name, ignorenulls=True).over(preceding_window)
            for name in value_exprs
        }

    def with_last_values(
        df: DataFrame, keys: Sequence[str], exprs: Mapping[str, Column]
    ) -> DataFrame:
        # The values duplicate existing columns, so add them after the shuffle and the sort.
        sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *HISTORY_ORDER)
        window = Window.partitionBy(*keys).orderBy(*HISTORY_ORDER)
        return sorted_df.withColumns(dict(exprs)).withColumns(
            build_last_value_exprs(window)
        )

    skewed_keys = find_skewed_keys(
        df,
        group_keys,
        F.expr("double(min(line_id)) AS _first_id"),
        F.expr("double(max(line_id)) - min(line_id) + 1 AS _id_span"),
    )
    if skewed_keys is None:
        return with_last_values(df, group_keys, value_exprs)

    sliced = _with_slice_id(df, group_keys, skewed_keys)
    sort_key = f"struct({', '.join(HISTORY_ORDER)})"
    last_value_aggs = [
        F.expr(f"max_by({c}, nvl2({c}, {sort_key}, NULL)) AS {c}") for c in value_exprs
    ]
    skewed_rows = sliced.filter("_slice IS NOT NULL").withColumns(dict(value_exprs))
    slices = skewed_rows.groupBy(*group_keys, "_slice").agg(*last_value_aggs)

    # Use one window within each day and another across days, so neither holds all slices.
    slices = slices.withColumn("_day", F.struct(*group_keys, "_slice.transaction_dte"))
    prior_day_values = (
        slices.groupBy(*group_keys, "_day")
        .agg(
            *(
                F.expr(f"max_by({c}, nvl2({c}, _slice, NULL)) AS {c}")
                for c in value_exprs
            )
        )
        .withColumns(
            build_last_value_exprs(Window.partitionBy(*group_keys).orderBy("_day"))
        )
        .select("_day", F.struct(*value_exprs).alias("_before_day"))
    )
    intraday_exprs = build_last_value_exprs(
        Window.partitionBy("_day").orderBy("_slice")
    )
    seed_values = (
        F.coalesce(expr, f"_before_day.{c}").alias(c)
        for c, expr in intraday_exprs.items()
    )
    seed_rows = slices.join(disable_broadcast(prior_day_values), "_day").select(
        *group_keys, "_slice", F.struct(*seed_values).alias("_opening")
    )
    seeded_exprs = {
        c: F.nvl2("_opening", f"_opening.{c}", expr) for c, expr in value_exprs.items()
    }
    # Seed rows have a null date and line_id, so they sort first.
    return (
        with_last_values(
            sliced.unionByName(seed_rows, allowMissingColumns=True),
            [*group_keys, "_slice"],
            seeded_exprs,
        )
        .filter("line_id IS NOT NULL")
        .drop("_slice", "_opening")
    )


def with_previous_purchase(
    purchases: DataFrame, group_keys: Sequence[str] = (), carry: Sequence[str] = ()
) -> DataFrame:
    """Add `prev_*` columns from the preceding row, and the gap `days_since_prev`.

    The `supply_*` columns come from the last preceding row with a non-null product, whose supply
    the customer has been consuming. Histories are partitioned by `group_keys` and customer.
    `carry` lists additional columns to lag.
    """
    prev_columns = (*PRODUCT, "transaction_dte", *carry)
    supply_columns = (*PRODUCT, *carry)
    lagged = with_last_known(
        purchases,
        [*group_keys, "cust_no"],
        {
            "_previous": F.expr(f"struct({', '.join(prev_columns)})"),
            "_supply": F.expr(
                f"nvl2(pharm_no, struct({', '.join(supply_columns)}), NULL)"
            ),
        },
    )
    return lagged.selectExpr(
        *purchases.columns,
        *(f"_previous.{name} AS prev_{name}" for name in prev_columns),
        *(f"_supply.{name} AS supply_{name}" for name in supply_columns),
        "bigint(extract(DAY FROM transaction_dte - _previous.transaction_dte)) AS days_since_prev",
    )


def compute_mean_supply(purchases: DataFrame) -> DataFrame:
    """Compute each customer's mean days of therapy per purchase."""
    return purchases.groupBy("cust_no").agg(F.expr("avg(mixed_dot) AS mixed_mean_dot"))


def with_switch_affinity(purchases: DataFrame) -> DataFrame:
    """Score how each purchase differs from the previous one in timing, drug class and product."""
    mean_supply = LookupTable(compute_mean_supply(purchases), ["cust_no"])
    return mean_supply.attach(with_previous_purchase(purchases)).withColumns(
        switch_scores()
    )


def _with_slice_id(
    df: DataFrame, group_keys: Sequence[str], skewed_keys: DataFrame
) -> DataFrame:
    """Add `_slice`, which increases in history order for skewed keys and is null otherwise.

    Rows are sliced by day and then by line_id range, so even a single very large day is split.
    """
    id_range = "floor((line_id - _first_id) / _id_span * _slices)"
    return broadcast_left_join(
        df.withColumn("_key", F.struct(*group_keys)), skewed_keys, "_key"
    ).selectExpr(
        *df.columns,
        f"nvl2(_slices, struct(transaction_dte, {id_range} AS id_range), NULL) AS _slice",
    )
