"""Pharmacy reports that identify low adherence and customers who need refill reminders."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcadence.functions.activity import DEFAULT_AS_OF
from rxcadence.functions.refills import prevailing_trend
from rxcadence.operators import reports
from rxcadence.operators.adherence import (
    HAS_PRODUCT,
    classify_refills,
    find_overdue_refills,
    summarize_adherence,
)
from rxcadence.operators.customers import materialize_history
from rxcadence.operators.trends import (
    compute_gap_trends,
    latest_purchase_date,
    compute_trend_risk,
)
from rxcadence.plans.customers import activity_labels
from rxcadence.plans.lines import read_purchases
from rxcadence.plans.refills import (
    adherence_summary,
    previous_transaction,
    refill_adherence,
)


def least_adherent_customers(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the `limit` customers with the lowest refill adherence."""
    return reports.get_least_adherent(adherence_summary(spark, data_dir), limit).select(
        "cust_no",
        "adherence_rank",
        "mean_adherence_score",
        "total_early_refills",
        "total_late_refills",
    )


def adherence_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adherence summary independently for each product segment, in a single job."""
    segment_keys = ["product_segment"]
    purchases_df = read_purchases(spark, data_dir, *segment_keys).dropna(
        subset=segment_keys
    )
    return summarize_adherence(
        classify_refills(purchases_df, segment_keys), segment_keys
    )


def class_switch_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drug class transitions between customers' consecutive purchases."""
    return reports.count_class_switches(previous_transaction(spark, data_dir))


def company_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate refill adherence by normalized manufacturer name."""
    purchases_df = read_purchases(spark, data_dir, "product_company")
    return reports.summarize_adherence_by_company(
        classify_refills(purchases_df), purchases_df.filter(HAS_PRODUCT)
    )


def monthly_class_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate refill adherence by month and drug class."""
    return reports.summarize_adherence_by_month_and_class(
        refill_adherence(spark, data_dir)
    )


def risk_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize risk scores by dominant refill trend and customer activity status."""
    refills_df = materialize_history(read_purchases(spark, data_dir)).filter(
        HAS_PRODUCT
    )
    scores_df = refills_df.groupBy("cust_no").agg(
        F.avg("adherence_score").alias("mean_adherence_score")
    )
    return reports.summarize_risk_by_trend_and_activity(
        compute_trend_risk(
            compute_gap_trends(refills_df, latest_purchase_date(refills_df))
        )
        .withColumns(prevailing_trend())
        .join(scores_df, "cust_no")
        .join(activity_labels(spark, data_dir), "cust_no")
    )


def overdue_refills(
    spark: SparkSession, data_dir: str, as_of: datetime.date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the refills that are overdue on `as_of` for active customers."""
    return find_overdue_refills(read_purchases(spark, data_dir), as_of)
