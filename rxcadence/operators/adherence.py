"""Measure refill adherence against the median days of therapy of the previously purchased product."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxcadence.columns import CUSTOMER_PRODUCT, PRODUCT
from rxcadence.functions.activity import ACTIVE_DAYS, days_until
from rxcadence.functions.refills import LATE_RATIO, refill_metrics
from rxcadence.operators.history import with_previous_purchase
from rxcadence.operators.ordering import compute_median_and_mean, value_counts
from rxcadence.operators.skew import LookupTable

HAS_PRODUCT = "pharm_no IS NOT NULL"


def supply_counts(purchases_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count purchases by product and days of therapy. The counts are additive."""
    return value_counts(
        purchases_df.filter(HAS_PRODUCT), [*group_cols, *PRODUCT], "mixed_dot"
    )


def supply_stats(counts_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the exact median and mean days of therapy per product from `supply_counts`."""
    return compute_median_and_mean(
        counts_df, [*group_cols, *PRODUCT]
    ).withColumnsRenamed(
        {"median": "median_dot_per_product", "mean": "mean_dot_per_product"}
    )


def build_supply_lookup(
    purchases_df: DataFrame, group_cols: Sequence[str] = ()
) -> LookupTable:
    """Build a lookup table of `supply_stats`, keyed by `group_cols` and product."""
    return LookupTable(
        supply_stats(supply_counts(purchases_df, group_cols), group_cols),
        [*group_cols, *PRODUCT],
    )


def approx_supply_stats(
    purchases_df: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Approximate `supply_stats` in one aggregation. `rank_error` bounds the median's rank error."""
    median = F.percentile_approx("mixed_dot", 0.5, round(1 / rank_error))
    return (
        purchases_df.filter(HAS_PRODUCT)
        .groupBy(*PRODUCT)
        .agg(
            F.count("mixed_dot").alias("value_count"),
            median.alias("approx_median_dot"),
            F.avg("mixed_dot").alias("mean_dot_per_product"),
        )
    )


def with_refill_metrics(history_df: DataFrame, supply: LookupTable) -> DataFrame:
    """Add `prev_median_dot` and refill metrics to the output of `with_previous_purchase`."""
    rename_map = {key: f"supply_{key}" for key in PRODUCT}
    rename_map["median_dot_per_product"] = "prev_median_dot"
    joined_df = supply.attach(
        history_df, "left", columns=["median_dot_per_product"], rename=rename_map
    )
    return joined_df.withColumns(refill_metrics())


def classify_refills(
    purchases_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Classify each purchase of a known product as an early, on-time or late refill.

    Purchases with a null product still end a gap, so they are dropped only after computing the lag.
    """
    history_df = with_previous_purchase(purchases_df, group_cols).filter(HAS_PRODUCT)
    return with_refill_metrics(
        history_df, build_supply_lookup(purchases_df, group_cols)
    )


def adherence_aggregates() -> list[Column]:
    """Return the aggregate expressions that summarize a customer's refills.

    `median` keeps a count per distinct value. Only the first purchase of a day has a nonzero ratio,
    so the number of days bounds the aggregation state, even for a customer with a third of all rows.
    """
    return [
        F.expr("avg(adherence_score) AS mean_adherence_score"),
        F.expr("sum(early_refill_flag) AS total_early_refills"),
        F.expr("sum(late_refill_flag) AS total_late_refills"),
        F.expr("median(refill_ratio) AS median_refill_ratio"),
        F.expr("stddev_samp(refill_ratio) AS std_dev_refill_ratio"),
    ]


def summarize_adherence(
    refills_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    return refills_df.groupBy(*group_cols, "cust_no").agg(*adherence_aggregates())


def find_overdue_refills(purchases_df: DataFrame, as_of: datetime.date) -> DataFrame:
    """Return the products overdue for a refill on `as_of`, for customers active on that date."""
    last_purchases_df = (
        purchases_df.filter(f"{HAS_PRODUCT} AND transaction_dte IS NOT NULL")
        .groupBy(*CUSTOMER_PRODUCT)
        .agg(F.max("transaction_dte").alias("last_purchase_date"))
        .withColumn("days_waiting", days_until(as_of, "last_purchase_date"))
        # With one row per customer and product, the product count bounds each window partition.
        .withColumn(
            "idle_days", F.min("days_waiting").over(Window.partitionBy("cust_no"))
        )
        .filter(F.col("idle_days") <= ACTIVE_DAYS)
    )
    return (
        build_supply_lookup(purchases_df)
        .attach(last_purchases_df, salt_by="cust_no")
        .selectExpr(
            *CUSTOMER_PRODUCT,
            "last_purchase_date",
            "days_waiting",
            "median_dot_per_product",
            "try_divide(days_waiting, median_dot_per_product) AS refill_ratio",
        )
        .filter(f"median_dot_per_product > 0 AND refill_ratio > {LATE_RATIO}D")
    )
