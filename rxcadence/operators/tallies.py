"""Partial aggregates (tallies) per customer and drug class, used to build the basic profile.

Tallies from consecutive periods can be merged, so a profile can be updated incrementally without
rereading earlier purchases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxcadence.operators.adherence import HAS_PRODUCT
from rxcadence.operators.customers import (
    BASIC_PROFILE_COLUMNS,
    class_diversity_aggregates,
)

TALLY_KEY = ("cust_no", "product_atc")
TALLY_SCHEMA = (
    "cust_no bigint, product_atc string, bought bigint, known bigint, dots bigint, dot_sum double,"
    " dot_squares double, gaps bigint, gap_sum bigint, scores bigint, score_sum double,"
    " first_order_date date, last_order_date date"
)

# Aggregates over purchases of known products. `dot_squares` is the sum of squared deviations from
# the group's own mean.
_SUM_AGGREGATES = {
    "known": "sum(1)",
    "dots": "count(mixed_dot)",
    "dot_sum": "sum(mixed_dot)",
    "dot_squares": "regr_sxx(mixed_dot, mixed_dot)",
    "gaps": "count(days_since_prev)",
    "gap_sum": "sum(days_since_prev)",
    "scores": "count(adherence_score)",
    "score_sum": "sum(adherence_score)",
}
_DATE_AGGREGATES = {"first_order_date": "min", "last_order_date": "max"}


def compute_class_tallies(scored_purchases: DataFrame) -> DataFrame:
    """Aggregate purchases by customer and drug class.

    Expects purchases with refill gap and adherence columns, including those without a product.
    """
    aggs = _SUM_AGGREGATES | {
        name: f"{func}(transaction_dte)" for name, func in _DATE_AGGREGATES.items()
    }
    return scored_purchases.groupBy(*TALLY_KEY).agg(
        F.count("*").alias("bought"),
        *(
            F.expr(f"{expr} FILTER (WHERE {HAS_PRODUCT}) AS {name}")
            for name, expr in aggs.items()
        ),
    )


def merge_tallies(tallies: DataFrame) -> DataFrame:
    """Merge tallies into one row per customer and drug class."""
    return _merge_tallies_by(tallies, TALLY_KEY)


def build_profile_from_tallies(tallies: DataFrame) -> DataFrame:
    """Build the `basic_profile` from exactly one tally per customer and drug class."""
    stats = {
        "avg_mixed_dot": "try_divide(dot_sum, dots)",
        "std_mixed_dot": "if(dots > 1, sqrt(dot_squares / (dots - 1)), NULL)",
        "avg_days_between_orders": "try_divide(gap_sum, gaps)",
        "overall_adherence_score": "try_divide(score_sum, scores)",
    }
    totals = _merge_tallies_by(
        tallies, ["cust_no"], *class_diversity_aggregates()
    ).filter("known > 0")
    return totals.withColumns(
        {name: F.expr(expr) for name, expr in stats.items()}
    ).select(*BASIC_PROFILE_COLUMNS)


def _merge_tallies_by(
    tallies: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge tallies by `keys`.

    Window partitions stay small because a customer has only a few tallies per drug class.
    """
    window = Window.partitionBy(*keys)
    pooled_mean = F.try_divide(
        F.sum("dot_sum").over(window), F.sum("dots").over(window)
    )
    delta = F.try_divide("dot_sum", "dots") - pooled_mean
    return (
        tallies.withColumn(
            "dot_squares", F.col("dot_squares") + F.col("dots") * delta * delta
        )
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in ("bought", *_SUM_AGGREGATES)),
            *(
                F.expr(f"{func}({name}) AS {name}")
                for name, func in _DATE_AGGREGATES.items()
            ),
            *extra_aggs,
        )
    )
