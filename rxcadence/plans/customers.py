"""Jobs that return one row per customer."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from rxcadence.columns import AFFINITY
from rxcadence.functions.activity import ACTIVE_DAYS, DEFAULT_AS_OF
from rxcadence.operators import customers
from rxcadence.operators.adherence import HAS_PRODUCT
from rxcadence.operators.lapses import observed_lapses
from rxcadence.plans.lines import read_lines, read_purchases
from rxcadence.sources.outputs import OutputFolder
from rxcadence.sources.workspace import frees_scratch


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's product and drug class diversity."""
    affinity = customers.compute_product_affinity(read_purchases(spark, data_dir))
    return affinity.select("cust_no", "total_products", *AFFINITY)


def most_purchased_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top drug classes, including ties, and their distinct class count."""
    known_purchases = read_purchases(spark, data_dir).filter(HAS_PRODUCT)
    return customers.compute_product_affinity(known_purchases).select(
        "cust_no", *customers.FAVOURITE_COLUMNS
    )


def activity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each customer's active and inactive flags from the idle days on their latest line."""
    return customers.compute_customer_labels(read_lines(spark, data_dir))


def recency_target(
    spark: SparkSession, data_dir: str, as_of: datetime.date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the regression target: days from each customer's last purchase to `as_of`."""
    return customers.compute_recency(read_purchases(spark, data_dir), as_of)


def customer_profile_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 11 customer features covering dates, product diversity, supply and adherence."""
    return customers.basic_profile(read_purchases(spark, data_dir))


def customer_profile_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 21 customer features: the basic set plus refill rates, gap spread and lifetime."""
    return customers.extended_profile(read_purchases(spark, data_dir))


@frees_scratch
def customer_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the full table of 28 customer features."""
    features = customers.full_profile(read_purchases(spark, data_dir))
    output = OutputFolder(spark, output_dir, "customer_features")
    return output.write_table("customer_features", features)


def lapse_examples(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime.date = DEFAULT_AS_OF,
    horizon: int = ACTIVE_DAYS,
) -> DataFrame:
    """Return features and lapse labels for customers active `horizon` days before `as_of`.

    A customer has lapsed if they made no purchase between that cutoff and `as_of`.
    """
    return observed_lapses(read_purchases(spark, data_dir), as_of, horizon)
