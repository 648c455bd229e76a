"""Recent trends in refill gaps and the risk scores derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxcadence.columns import CUSTOMER_PRODUCT
from rxcadence.functions.refills import TRENDS, gap_trend, risk_scores
from rxcadence.operators.adherence import HAS_PRODUCT

RECENT_DAYS = 240


def latest_purchase_date(purchases: DataFrame) -> Column:
    """Return the latest purchase date of any known product as a scalar subquery."""
    return purchases.filter(HAS_PRODUCT).selectExpr("max(transaction_dte)").scalar()


def with_recency(
    df: DataFrame, latest_date: Column, days: int = RECENT_DAYS
) -> DataFrame:
    """Filter to known products and add the `latest_date` and `is_recent` columns."""
    with_latest_date = df.filter(HAS_PRODUCT).withColumn("latest_date", latest_date)
    return with_latest_date.withColumn(
        "is_recent", F.expr(f"transaction_dte >= date_sub(latest_date, {days:d})")
    )


def compute_gap_trends(
    history: DataFrame,
    latest_date: Column,
    *extra_aggs: Column,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Compare recent and overall mean refill gaps per customer and product.

    Any `extra_aggs` are computed over the same groups.
    """
    return (
        with_recency(history, latest_date, days)
        .groupBy(*CUSTOMER_PRODUCT)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("avg(days_since_prev) AS mean_refill_gap_overall"),
            F.expr(
                "avg(days_since_prev) FILTER (WHERE is_recent) AS mean_refill_gap_recent"
            ),
            *extra_aggs,
        )
        .withColumns(gap_trend())
    )


def compute_composite_trends(refills: DataFrame, latest_date: Column) -> DataFrame:
    """Extend `compute_gap_trends` with customer adherence discounted by per-product gap drift."""
    trends = compute_gap_trends(
        refills,
        latest_date,
        F.expr("sum(adherence_score) AS score_sum"),
        F.expr("count(adherence_score) AS scores"),
    )
    # Each customer has one row per product, so the product count bounds the window partition size.
    window = Window.partitionBy("cust_no")

    def pooled_mean(total: str, weight: str) -> Column:
        return F.try_divide(
            *(F.expr(f"sum({expr})").over(window) for expr in (total, weight))
        )

    drift = F.expr("1 + abs(mean_refill_gap_recent - mean_refill_gap_overall)")
    weighted_mean_score = pooled_mean(
        "composite_adherence_score * row_count",
        "nvl2(composite_adherence_score, row_count, 0)",
    )
    return (
        trends.withColumn(
            "composite_adherence_score", pooled_mean("score_sum", "scores") / drift
        )
        .withColumn("mean_composite_adherence_score", weighted_mean_score)
        .drop("score_sum", "scores")
    )


def count_purchases_by_trend(trends: DataFrame) -> DataFrame:
    """Count purchases per customer and observed trend."""
    return trends.groupBy("cust_no", "refill_trend", "trend_label").agg(
        F.expr("sum(row_count) AS count")
    )


def build_trend_histograms(trends: DataFrame) -> DataFrame:
    """Collect `count_purchases_by_trend` into an array of at most three entries per customer."""
    return (
        count_purchases_by_trend(trends)
        .groupBy("cust_no")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(refill_trend, count))) AS refill_trend_summary"
            )
        )
    )


def compute_trend_risk(trends: DataFrame, inflated_counts: bool = False) -> DataFrame:
    """Pivot each customer's purchase counts into three trend columns and add risk scores.

    `inflated_counts` multiplies the counts by the customer's number of purchases, for models
    trained on histograms that were summed over all of a customer's rows. Proportions are unchanged.
    """
    scale = "sum(row_count)" if inflated_counts else "1"
    counts = (
        F.expr(f"sum(if(refill_trend = {value}, row_count, 0)) * {scale} AS {name}")
        for name, value in TRENDS.items()
    )
    return trends.groupBy("cust_no").agg(*counts).withColumns(risk_scores())
