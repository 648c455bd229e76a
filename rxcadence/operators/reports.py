"""Adherence reports aggregated across customers by drug class, manufacturer, month and activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxcadence.functions.names import company_key
from rxcadence.operators.ordering import (
    compute_median_and_mean,
    get_top_n,
    value_counts,
)
from rxcadence.operators.skew import LookupTable
from rxcadence.sources.workspace import materialize


def get_least_adherent(summary: DataFrame, n: int) -> DataFrame:
    """Return the `n` customers with the lowest mean adherence, compared to nine decimal places."""
    sort_keys = [F.round("mean_adherence_score", 9), "cust_no"]
    scored = summary.filter("mean_adherence_score IS NOT NULL")
    return get_top_n(scored, sort_keys, n, "adherence_rank")


def count_class_switches(history: DataFrame) -> DataFrame:
    """Count switches from one drug class to another between consecutive purchases."""
    switch_counts = (
        history.filter("prev_product_atc <> product_atc")
        .groupBy("prev_product_atc", "product_atc")
        .agg(
            F.expr("count(*) AS switches"),
            F.expr("count(DISTINCT cust_no) AS customers"),
            F.expr("avg(days_since_prev) AS mean_gap_days"),
        )
    )
    source_class_total = F.sum("switches").over(Window.partitionBy("prev_product_atc"))
    return switch_counts.withColumn(
        "switch_share", F.col("switches") / source_class_total
    )


def summarize_adherence_by_company(
    refills: DataFrame, raw_names: DataFrame
) -> DataFrame:
    """Aggregate refill metrics by normalized `product_company`.

    `raw_names` lists the company names in `refills`, so each is normalized once instead of per row.
    """

    def with_join_key(df: DataFrame) -> DataFrame:
        # Wrap the join key in a struct to make the join null-safe.
        return df.withColumn("spelling", F.struct("product_company"))

    name_lookup = LookupTable(
        with_join_key(raw_names.select("product_company").distinct()).withColumn(
            "product_company", company_key("product_company")
        ),
        ["spelling"],
    )
    variant_counts = name_lookup.table.groupBy("product_company").agg(
        F.expr("count(spelling.product_company) AS spellings")
    )
    normalized = name_lookup.attach(with_join_key(refills).drop("product_company"))
    totals = normalized.groupBy("product_company").agg(*_refill_aggregates())
    return variant_counts.join(totals, "product_company")


def summarize_adherence_by_month_and_class(refills: DataFrame) -> DataFrame:
    """Aggregate refill metrics and the exact median refill ratio by order month and drug class."""
    group_keys = ["order_month", "product_atc"]
    dated_refills = materialize(
        refills.filter("transaction_dte IS NOT NULL").selectExpr(
            "trunc(transaction_dte, 'month') AS order_month",
            "product_atc",
            "cust_no",
            "refill_ratio",
            "early_refill_flag",
            "late_refill_flag",
            "adherence_score",
        )
    )
    medians = compute_median_and_mean(
        value_counts(dated_refills, group_keys, "refill_ratio"), group_keys
    )
    totals = dated_refills.groupBy(*group_keys).agg(*_refill_aggregates())
    return totals.join(
        medians.selectExpr(*group_keys, "median AS median_refill_ratio"), group_keys
    )


def summarize_risk_by_trend_and_activity(customers: DataFrame) -> DataFrame:
    """Compute mean customer risk and adherence by dominant trend and activity status."""
    activity = F.expr(
        "CASE WHEN active_flag = 1 THEN 'active' WHEN inactive_flag = 1 THEN 'inactive'"
        " ELSE 'neither' END AS activity"
    )
    summary = customers.groupBy("dominant_refill_trend", activity).agg(
        F.expr("count(*) AS customers"),
        F.expr("avg(adherence_risk_score) AS mean_risk_score"),
        F.expr("avg(mean_adherence_score) AS mean_adherence_score"),
    )
    return summary.selectExpr(
        "dominant_refill_trend",
        "activity",
        "customers",
        "customers / sum(customers) OVER (PARTITION BY dominant_refill_trend) AS share_of_trend",
        "mean_risk_score",
        "mean_adherence_score",
    )


def _refill_aggregates() -> list[Column]:
    return [
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT cust_no) AS customers"),
        F.expr("sum(early_refill_flag) AS early_refills"),
        F.expr("sum(late_refill_flag) AS late_refills"),
        F.expr("avg(adherence_score) AS mean_adherence_score"),
    ]
