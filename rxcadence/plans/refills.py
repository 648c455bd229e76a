"""Jobs that measure refill timing, product switching and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxcadence import columns
from rxcadence.functions.refills import prevailing_trend
from rxcadence.operators import adherence, trends
from rxcadence.operators.features import LineFeatures
from rxcadence.operators.history import with_previous_purchase, with_switch_affinity
from rxcadence.plans.lines import read_purchases
from rxcadence.sources.outputs import OutputFolder
from rxcadence.sources.tables import read_order_data
from rxcadence.sources.workspace import frees_scratch

MAIN_FEATURES = (
    *columns.ENRICHED_LINE,
    "official_pharmacode",
    "days_since_last_order",
    "product_company",
    "main_supplier",
    "product_basename",
    *columns.PREVIOUS_PURCHASE,
    *columns.SWITCHING,
    "total_products",
    *columns.AFFINITY,
    "median_dot_per_product",
    "mean_dot_per_product",
    *columns.REFILL_METRICS,
    "mean_adherence_score",
    "total_early_refills",
    "total_late_refills",
    "median_refill_ratio",
    "std_dev_refill_ratio",
    "mean_refill_gap_overall",
    "mean_refill_gap_recent",
    "refill_trend",
    "composite_adherence_score",
    "mean_composite_adherence_score",
    "adherence_risk_score",
)


def previous_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the customer's previous product, class and date, and the gap in days, to each purchase."""
    history_df = with_previous_purchase(read_purchases(spark, data_dir))
    return history_df.selectExpr(*columns.PURCHASE, *columns.PREVIOUS_PURCHASE)


def switch_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how much each purchase differs from the previous one in time, drug class and product."""
    scored_df = with_switch_affinity(read_purchases(spark, data_dir))
    return scored_df.selectExpr(*columns.ROW_KEY, "cust_no", *columns.SWITCHING)


def product_dot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and mean days of therapy per purchase for each product."""
    return adherence.supply_stats(
        adherence.supply_counts(read_purchases(spark, data_dir))
    )


def approx_product_dot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `product_dot_stats`, but with an approximate median that needs only one shuffle."""
    return adherence.approx_supply_stats(read_purchases(spark, data_dir))


def refill_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each purchase as an early, on-time or late refill of the previous supply."""
    return adherence.classify_refills(read_purchases(spark, data_dir)).selectExpr(
        *columns.REFILL
    )


def adherence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate refill adherence metrics per customer."""
    return adherence.summarize_adherence(
        adherence.classify_refills(read_purchases(spark, data_dir))
    )


def recent_transactions(
    spark: SparkSession, data_dir: str, lookback_days: int = trends.RECENT_DAYS
) -> DataFrame:
    """Return the purchases within `lookback_days` of the latest purchase date."""
    purchases_df = read_purchases(spark, data_dir)
    flagged_df = trends.with_recency(
        purchases_df, trends.latest_purchase_date(purchases_df), lookback_days
    )
    return flagged_df.filter("is_recent").selectExpr(*columns.PURCHASE, "latest_date")


def refill_trend(
    spark: SparkSession, data_dir: str, lookback_days: int = trends.RECENT_DAYS
) -> DataFrame:
    """Compare the recent and overall mean refill gaps for each customer and product."""
    purchases_df = read_purchases(spark, data_dir)
    return trends.compute_gap_trends(
        with_previous_purchase(purchases_df),
        trends.latest_purchase_date(purchases_df),
        days=lookback_days,
    )


def composite_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each customer's adherence with refill gap stability, per product and overall."""
    purchases_df = read_purchases(spark, data_dir)
    scored_df = trends.compute_composite_trends(
        adherence.classify_refills(purchases_df),
        trends.latest_purchase_date(purchases_df),
    )
    return scored_df.select(
        *columns.CUSTOMER_PRODUCT,
        "composite_adherence_score",
        "mean_composite_adherence_score",
    )


def trend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's purchases per refill trend, with one labelled row per trend."""
    return trends.count_purchases_by_trend(refill_trend(spark, data_dir))


def trend_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase counts per refill trend as an array of structs."""
    return trends.build_trend_histograms(refill_trend(spark, data_dir))


def adherence_risk(
    spark: SparkSession, data_dir: str, inflated_counts: bool = False
) -> DataFrame:
    """Score customer risk from the proportions of improving, stable and declining purchases."""
    return trends.compute_trend_risk(refill_trend(spark, data_dir), inflated_counts)


def dominant_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's dominant refill trend as a label, flags and totals."""
    trend_columns = prevailing_trend()
    return (
        adherence_risk(spark, data_dir)
        .withColumns(trend_columns)
        .select("cust_no", *trend_columns)
    )


@frees_scratch
def order_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full order line feature table and return its main columns."""
    features_df = LineFeatures.of(read_order_data(spark, data_dir)).table()
    output = OutputFolder(spark, output_dir, "order_features")
    return output.write_table("order_features", features_df).selectExpr(*MAIN_FEATURES)
