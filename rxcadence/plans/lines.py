"""Jobs that filter, sort, enrich and clean order lines."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcadence.columns import ENRICHED_LINE, ROW_KEY
from rxcadence.operators import cohorts
from rxcadence.operators.enrichment import (
    enrich_orders,
    purchases,
    audit_enrichment_stages,
)
from rxcadence.operators.features import with_normalized_names
from rxcadence.operators.ordering import with_position
from rxcadence.operators.splits import is_sampled_customer
from rxcadence.sources.outputs import OutputFolder
from rxcadence.sources.tables import read_order_data, read_table
from rxcadence.sources.workspace import materialize

_SUMMARY_COLUMNS = ("cust_no", "transaction_dte", "pharm_no", "mixed_dot")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def read_purchases(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read the input for all refill jobs: enriched, column-pruned rows with a non-null customer."""
    return purchases(enrich_orders(read_order_data(spark, data_dir)), *extra_columns)


def prune_columns(
    spark: SparkSession,
    data_dir: str,
    num_leading_columns: int = cohorts.LEADING_COLUMNS,
) -> DataFrame:
    """Drop the complaint, status and unused supply columns from the order lines."""
    return cohorts.drop_unused_columns(read_lines(spark, data_dir), num_leading_columns)


def filter_cohort(
    spark: SparkSession,
    data_dir: str,
    start_date: datetime.date | None = datetime.date(2022, 1, 1),
    address_type: str | None = "HOME",
    segment: str | None = "All",
) -> DataFrame:
    """Filter the order lines to a study cohort. Pass None to disable a filter."""
    cohort_df = cohorts.filter_by_cohort(
        read_lines(spark, data_dir), start_date, address_type, segment
    )
    filter_columns = ("transaction_dte", "adr_typ", "product_segment")
    return cohort_df.select(
        "line_id", "cust_no", *filter_columns, "pharm_no", "mixed_dot"
    )


def exclude_customers(
    spark: SparkSession, data_dir: str, product_type: str = "Device"
) -> DataFrame:
    """Return the order lines of customers who never bought `product_type`."""
    filtered_df = cohorts.exclude_buyers_of(read_lines(spark, data_dir), product_type)
    return filtered_df.select(
        "line_id", "cust_no", "transaction_dte", "pharm_no", "product_type", "mixed_dot"
    )


def sort_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all lines sorted by customer and date, with a global row number in `position`."""
    lines_df = read_lines(spark, data_dir).select("line_id", *_SUMMARY_COLUMNS)
    history_df = with_position(lines_df, cohorts.LINE_ORDER).select(
        "line_id", "position", *_SUMMARY_COLUMNS
    )
    return OutputFolder(spark, output_dir, "sort_history").write_table(
        "history", history_df
    )


def head_rows(spark: SparkSession, data_dir: str, limit: int = 10_000) -> DataFrame:
    """Return the first `limit` lines of the sorted history, for a quick training run."""
    lines_df = read_lines(spark, data_dir).select("line_id", *_SUMMARY_COLUMNS)
    return lines_df.orderBy(*cohorts.LINE_ORDER).limit(limit)


def tiny_customer_sample(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.1,
    output_dir: str | None = None,
) -> DataFrame:
    """Deterministically sample a fraction of customers and write their full order histories.

    The master tables are also written, so `output_dir` can be used as input to any other job.
    """
    data = read_order_data(spark, data_dir)
    customer_lines_df = data.lines.filter("cust_no IS NOT NULL")
    line_counts_df = materialize(
        customer_lines_df.groupBy("cust_no").agg(F.count("*").alias("line_count"))
    )
    is_sampled = is_sampled_customer(line_counts_df, fraction)
    sample_data = data._replace(lines=customer_lines_df.filter(is_sampled))
    OutputFolder(spark, output_dir, "tiny_customer_sample").write_order_data(
        sample_data
    )
    return line_counts_df.withColumn("sampled", is_sampled)


def enriched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with both ATC codes (WHO, EphMRA), joined to article and molecule data."""
    return enrich_orders(read_order_data(spark, data_dir)).selectExpr(*ENRICHED_LINE)


def enrichment_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, order lines and customers remaining after each enrichment stage."""
    return audit_enrichment_stages(read_order_data(spark, data_dir))


def clean_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each line's manufacturer and supplier names to keys without legal forms."""
    names_df = read_lines(spark, data_dir).select(
        "line_id", "product_company", "main_supplier"
    )
    return with_normalized_names(names_df)


def normalize_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each enriched row's product and molecule names to lowercase keys."""
    enriched_df = enrich_orders(read_order_data(spark, data_dir))
    return with_normalized_names(
        enriched_df.select(*ROW_KEY, "product_basename", "moltext")
    )
