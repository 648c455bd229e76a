"""Filter order lines and select columns for a study cohort."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxcadence.columns import ERROR_PREFIX
from rxcadence.operators.skew import LookupTable

DEFAULT_SEGMENT = "140:Diabetes"
LINE_ORDER = ("cust_no", "transaction_dte", "line_id")
LEADING_COLUMNS = 197

# Customer status columns and supply measures that the refill analysis does not use.
UNUSED_COLUMNS = (
    "iqvia_stop",
    "pipeline_actual",
    "pipeline_history",
    "pipeline_start",
    "pipeline_end",
    "inv_dte",
    "actual_dot_unit",
    "standard_dot_unit",
    "actual_dot",
    "standard_dot",
)


def filter_by_segment(
    lines_df: DataFrame, segment: str | None, segment_col: str = "product_segment"
) -> DataFrame:
    """Filter by exact segment match. None, "" or "all" (case-insensitive) disables the filter."""
    if not segment or segment.lower() == "all":
        return lines_df
    return lines_df.filter(F.col(segment_col) == segment)


def filter_by_cohort(
    lines_df: DataFrame,
    start_date: datetime.date | None = None,
    address_type: str | None = None,
    segment: str | None = None,
) -> DataFrame:
    """Return the order lines that match all of the given filters."""
    if start_date is not None:
        lines_df = lines_df.filter(F.col("transaction_dte") >= start_date)
    if address_type is not None:
        lines_df = lines_df.filter(F.col("adr_typ") == address_type)
    return filter_by_segment(lines_df, segment)


def filter_by_customers(
    df: DataFrame, customers_df: DataFrame, salt_by: str = "line_id"
) -> DataFrame:
    """Keep the rows whose `cust_no` is in `customers_df`. The semi join never duplicates rows."""
    return (
        _build_customer_lookup(customers_df)
        .attach(df, "left_semi", salt_by=salt_by)
        .select(*df.columns)
    )


def exclude_buyers_of(lines_df: DataFrame, product_type: str | None) -> DataFrame:
    """Remove all order lines of customers who bought `product_type`.

    Lines with a null `cust_no` are also dropped, since they cannot be attributed to a customer.
    """
    if not product_type:
        return lines_df
    identified_df = lines_df.filter("cust_no IS NOT NULL")
    buyer_lookup = _build_customer_lookup(
        identified_df.filter(F.col("product_type") == product_type)
    )
    return buyer_lookup.attach(identified_df, "left_anti").select(*lines_df.columns)


def drop_complaint_columns(lines_df: DataFrame) -> DataFrame:
    return lines_df.drop(
        *(name for name in lines_df.columns if name.startswith(ERROR_PREFIX))
    )


def drop_unused_columns(
    lines_df: DataFrame, num_leading_cols: int = LEADING_COLUMNS
) -> DataFrame:
    """Keep the leading columns, excluding complaints, customer status and unused supply measures."""
    return drop_complaint_columns(
        lines_df.drop(*lines_df.columns[num_leading_cols:], *UNUSED_COLUMNS)
    )


def _build_customer_lookup(df: DataFrame) -> LookupTable:
    return LookupTable(df.select("cust_no").distinct(), ["cust_no"])
