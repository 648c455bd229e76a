"""Customer-level tables: labels, product diversity and the three feature sets."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxcadence.columns import AFFINITY, CUSTOMER_PRODUCT
from rxcadence.functions.activity import activity_flags, days_until
from rxcadence.functions.refills import change_factors
from rxcadence.operators.adherence import (
    HAS_PRODUCT,
    adherence_aggregates,
    build_supply_lookup,
    with_refill_metrics,
)
from rxcadence.operators.history import with_previous_purchase
from rxcadence.operators.skew import LookupTable, disable_broadcast
from rxcadence.operators.trends import (
    compute_gap_trends,
    latest_purchase_date,
    compute_trend_risk,
)
from rxcadence.sources.workspace import materialize

ORDER_DATE_COLUMNS = ("first_order_date", "last_order_date")
FAVOURITE_COLUMNS = ("unique_products", "most_purchased_product")
BASIC_PROFILE_COLUMNS = (
    "cust_no",
    *ORDER_DATE_COLUMNS,
    *FAVOURITE_COLUMNS,
    "avg_mixed_dot",
    "std_mixed_dot",
    "avg_days_between_orders",
    "overall_adherence_score",
    *AFFINITY,
)


def compute_customer_labels(lines_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute activity flags from `days_since_last_order` on each customer's latest order line."""
    recency_sql = "max_by(days_since_last_order, struct(transaction_dte, line_id))"
    return (
        lines_df.filter("cust_no IS NOT NULL")
        .groupBy("cust_no")
        .agg(F.expr(f"{recency_sql} AS days_since_last_order"), *extra_aggs)
        .withColumns(activity_flags("days_since_last_order"))
    )


def compute_recency(purchases_df: DataFrame, as_of: datetime.date) -> DataFrame:
    """Compute the days from each customer's last purchase of a known product to `as_of`."""
    return (
        purchases_df.filter(HAS_PRODUCT)
        .groupBy("cust_no")
        .agg(F.max("transaction_dte").alias("last_order_date"))
        .withColumn("days_since_last_order", days_until(as_of, "last_order_date"))
    )


def compute_product_affinity(purchases_df: DataFrame) -> DataFrame:
    """Compute each customer's product and drug class diversity, and most purchased classes.

    Purchases with a null product count towards diversity but not the most purchased classes.
    """
    class_counts_df = (
        purchases_df.groupBy(*CUSTOMER_PRODUCT)
        .count()
        .groupBy("cust_no", "product_atc")
        .agg(
            F.expr("count(*) AS products"),
            F.expr("sum(count) AS bought"),
            F.expr(f"sum(count) FILTER (WHERE {HAS_PRODUCT}) AS known"),
        )
    )
    total_products = F.expr("sum(products) AS total_products")
    return class_counts_df.groupBy("cust_no").agg(
        total_products, *class_diversity_aggregates()
    )


def class_diversity_aggregates() -> list[Column]:
    """Return aggregates over per-class purchase counts: `bought` (all), `known` (non-null product)."""
    return [
        F.expr("count(*) AS unique_therapeutic_classes"),
        F.expr("sum(bought) AS total_products_bought"),
        F.expr("1 - 1 / count(*) AS product_affinity_score"),
        F.expr("count(known) AS unique_products"),
        # The collected list has one entry per drug class, regardless of the number of purchases.
        F.expr(
            "sort_array(filter(collect_list(struct(known, product_atc)),"
            " class -> class.known = max(known)).product_atc) AS most_purchased_product"
        ),
    ]


def materialize_history(
    purchases_df: DataFrame, supply: LookupTable | None = None
) -> DataFrame:
    """Materialize all purchases with lag columns and refill metrics for reuse across summaries."""
    history_df = with_refill_metrics(
        with_previous_purchase(purchases_df),
        supply or build_supply_lookup(purchases_df),
    )
    return materialize(history_df.drop("supply_pharm_no", "supply_product_atc"))


def basic_profile(
    purchases_df: DataFrame, supply: LookupTable | None = None
) -> DataFrame:
    """Build 11 features on dates, product diversity, supply and adherence. Nulls are ignored."""
    history_df = with_previous_purchase(purchases_df).filter(HAS_PRODUCT)
    refills_df = with_refill_metrics(
        history_df, supply or build_supply_lookup(purchases_df)
    )
    stats_df = refills_df.groupBy("cust_no").agg(
        *_order_aggregates(), F.expr("avg(adherence_score) AS overall_adherence_score")
    )
    affinity_df = disable_broadcast(compute_product_affinity(purchases_df))
    return stats_df.join(affinity_df, "cust_no").selectExpr(*BASIC_PROFILE_COLUMNS)


def extended_profile(purchases_df: DataFrame) -> DataFrame:
    """Build 21 features: the basic set plus refill rates, gap variability and lifetime.

    Null inputs are treated as 0.
    """
    history_df = with_refill_metrics(
        with_previous_purchase(purchases_df), build_supply_lookup(purchases_df)
    )
    return (
        _compute_customer_statistics(history_df)
        .join(disable_broadcast(compute_product_affinity(purchases_df)), "cust_no")
        .selectExpr(
            *BASIC_PROFILE_COLUMNS,
            "avg_early_refill_flag",
            "avg_late_refill_flag",
            "avg_refill_ratio",
            "median_refill_ratio",
            "avg_std_dev_refill_ratio",
            "customer_lifetime_days",
            "frequency",
            "avg_switch_affinity",
            "median_days_between_orders",
            "std_days_between_orders",
        )
    )


def full_profile(purchases_df: DataFrame) -> DataFrame:
    """Build 28 features on adherence, lifetime, supply, product diversity, switching and risk.

    Null inputs are treated as 0.
    """
    history_df = materialize_history(purchases_df)
    features_df = (
        _compute_customer_statistics(history_df)
        .join(disable_broadcast(compute_product_affinity(history_df)), "cust_no")
        .selectExpr(
            "cust_no",
            "mean_adherence_score",
            "total_early_refills",
            "total_late_refills",
            "median_refill_ratio",
            "std_dev_refill_ratio",
            *ORDER_DATE_COLUMNS,
            "customer_lifetime_days",
            "frequency",
            "avg_mixed_dot AS avg_order_value",
            "std_mixed_dot AS std_order_value",
            "avg_days_between_orders",
            "std_days_between_orders",
            *FAVOURITE_COLUMNS,
            *AFFINITY,
            "avg_switch_affinity",
            "std_switch_affinity",
        )
    )
    risk_df = compute_trend_risk(
        compute_gap_trends(history_df, latest_purchase_date(history_df))
    )
    return features_df.join(disable_broadcast(risk_df), "cust_no")


FEATURE_PRESETS = {"less": basic_profile, "more": full_profile}


def _order_aggregates() -> list[Column]:
    return [
        F.expr("min(transaction_dte) AS first_order_date"),
        F.expr("max(transaction_dte) AS last_order_date"),
        F.expr("avg(mixed_dot) AS avg_mixed_dot"),
        F.expr("stddev_samp(mixed_dot) AS std_mixed_dot"),
        F.expr("avg(days_since_prev) AS avg_days_between_orders"),
    ]


def _compute_customer_statistics(history_df: DataFrame) -> DataFrame:
    """Compute per-customer statistics over purchases of known products, treating nulls as 0."""
    zero_fill_cols = (
        "mixed_dot",
        "days_since_prev",
        "refill_ratio",
        "early_refill_flag",
        "late_refill_flag",
        "adherence_score",
        "changes",
    )
    # Purchases with a null product count for `mixed_mean_dot` only. Mask their other values with
    # nulls so the remaining aggregates ignore them.
    masked_df = history_df.withColumn(
        "changes", sum(change_factors().values())
    ).selectExpr(
        "cust_no",
        "mixed_dot AS any_dot",
        "nvl2(pharm_no, transaction_dte, NULL) AS transaction_dte",
        "nvl2(pharm_no, adherence_score, NULL) AS known_score",
        "nvl2(pharm_no, refill_ratio, NULL) AS known_ratio",
        *(
            f"nvl2(pharm_no, zeroifnull({name}), NULL) AS {name}"
            for name in zero_fill_cols
        ),
    )
    stats_df = masked_df.groupBy("cust_no").agg(
        *_order_aggregates(),
        *adherence_aggregates(),
        *_switch_affinity_moments(),
        F.datediff(F.max("transaction_dte"), F.min("transaction_dte"))
        .cast("bigint")
        .alias("customer_lifetime_days"),
        F.expr("count(transaction_dte) AS frequency"),
        F.expr("median(days_since_prev) AS median_days_between_orders"),
        F.expr("stddev_samp(days_since_prev) AS std_days_between_orders"),
        F.expr("avg(early_refill_flag) AS avg_early_refill_flag"),
        F.expr("avg(late_refill_flag) AS avg_late_refill_flag"),
        F.expr("avg(refill_ratio) AS avg_refill_ratio"),
        F.expr("zeroifnull(avg(known_score)) AS overall_adherence_score"),
        F.expr("zeroifnull(stddev_samp(known_ratio)) AS avg_std_dev_refill_ratio"),
    )
    return stats_df.filter("total_early_refills IS NOT NULL")


def _switch_affinity_moments() -> list[Column]:
    """Return aggregates for the mean and standard deviation of gap / mean supply + changes.

    The mean supply is constant per customer, so both follow from the moments of gap and changes.
    This avoids joining the mean back onto the purchases.
    """
    scale = "zeroifnull(try_divide(1, avg(any_dot)))"
    sum_of_variances = (
        f"var_samp(days_since_prev) * {scale} * {scale} + var_samp(changes)"
    )
    variance = (
        f"{sum_of_variances} + 2 * covar_samp(days_since_prev, changes) * {scale}"
    )
    is_near_zero = f"{variance} < 1e-14 * ({sum_of_variances})"
    return [
        F.expr(f"avg(days_since_prev) * {scale} + avg(changes) AS avg_switch_affinity"),
        F.expr(f"if({is_near_zero}, 0D, sqrt({variance})) AS std_switch_affinity"),
    ]
