"""Read order exports with varying schemas, resolving columns from each file's header."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxcadence.columns import ERROR_PREFIX, string_array_sql
from rxcadence.functions.cells import parse_csv_array, field_count, try_cast_field
from rxcadence.functions.names import snake_case
from rxcadence.operators.skew import LookupTable
from rxcadence.sources.exports import IS_RECORD, ORDER_FIELDS
from rxcadence.sources.workspace import materialize

COMPLAINT_SLOTS = 17

# Code and text columns of a full-width export that are not in `ORDER_FIELDS`. Many look numeric.
_CODE_COLUMNS = """
    title_txt district_cde sex_cde language_cde action_desc orig_ord_type_cde ord_type_cde
    ord_line_type_id hp_cde shp_type_cde cool_class_cde doc_type_cde line_discount_cde interact_cde
    pay_rspbl pay_rspbl_type product_unit_container product_unit product_availability
    product_dispension_type product_dispension_type_class product_class_pcg product_description
    product_generics_code product_category_management product_therapeutic_index_code
    atc_who_level_1 atc_who_level_2 atc_who_level_3 atc_who_level_4 atc_who_level_5
    category_management_level_1 category_management_level_2 category_management_level_3
    category_management_level_4 category_management_level_5
    iqvia_stop pipeline_actual pipeline_history pipeline_start pipeline_end
""".split()
_SUPPLY_MEASURES = (
    "actual_dot_unit",
    "standard_dot_unit",
    "actual_dot",
    "standard_dot",
)
_COMPLAINT_SLOT_FIELDS = {
    "cat": "string",
    "dte": "date",
    "descr": "string",
    "src": "string",
    "corrt": "string",
}

WIDE_ORDER_FIELDS = {
    **ORDER_FIELDS,
    **dict.fromkeys(_CODE_COLUMNS, "string"),
    "inv_dte": "date",
    **dict.fromkeys(_SUPPLY_MEASURES, "double"),
    **{
        f"{ERROR_PREFIX}{name}_{slot}": data_type
        for slot in range(1, COMPLAINT_SLOTS + 1)
        for name, data_type in _COMPLAINT_SLOT_FIELDS.items()
    },
    "loaded_at": "timestamp_ntz",
}

# Source columns for the refill features.
FEATURE_SOURCE_COLUMNS = (
    "cust_no",
    "transaction_dte",
    "pharm_no",
    "official_pharmacode",
    "product_atc_who",
    "product_atc_ephmra",
    "mixed_dot",
)

# Exceeding this many distinct column names means some files start with data instead of a header.
MAX_COLUMNS = 2_000


class HeaderError(ValueError):
    """Raised when an order file has an invalid header."""


class WideOrders:
    """Parse raw order records using each file's header, rejecting headers with duplicate or missing
    `required` columns. Columns are matched by their `snake_case` name, never by position.
    """

    def __init__(
        self,
        raw_df: DataFrame,
        required: Collection[str] = FEATURE_SOURCE_COLUMNS,
        date_format: str | None = None,
    ):
        self._records = raw_df.filter(IS_RECORD)
        self._date_format = date_format
        header_lines = materialize(
            raw_df.filter("line_no = 1").select("file_name", "raw_line").distinct()
        )
        self._width = (
            header_lines.select(F.max(field_count("raw_line"))).first()[0] or 1
        )
        column_names = F.transform(
            parse_csv_array("raw_line", self._width), lambda name: snake_case(name)
        )
        self._headers = header_lines.select("file_name", column_names.alias("names"))
        self._refuse_bad_headers(required)
        self._stored: dict[bool, DataFrame] = {}

    def lines(self, as_exported: bool = False) -> DataFrame:
        """Return `line_id` and all `WIDE_ORDER_FIELDS`. Missing and unparsable values are null.

        With `as_exported`, return the union of the files' columns instead, with unknown columns as
        strings. Types are never inferred, so codes keep their leading zeros. The result is
        materialized as a scratch table.
        """
        return self._parsed(as_exported).drop("_file", "_filled")

    def report(self, as_exported: bool = False) -> DataFrame:
        """Report each file's missing and unknown columns, record count and unparsable cell count.

        Counts come from the scratch table behind `lines`, so no record is parsed twice.
        """
        parsed = self._parsed(as_exported)
        unparsable_count = F.col("_filled") - _count_non_null_typed_cells(
            parsed.columns
        )
        counts = parsed.groupBy(F.col("_file").alias("file_name")).agg(
            F.count("*").alias("records"), F.sum(unparsable_count).alias("bad")
        )
        known_columns_sql = string_array_sql(WIDE_ORDER_FIELDS)
        return self._headers.join(counts, "file_name", "left").selectExpr(
            "file_name",
            f"array_join(array_except({known_columns_sql}, names), ' ') AS absent_columns",
            f"array_join(array_except(names, {known_columns_sql}), ' ') AS unknown_columns",
            "zeroifnull(records) AS records",
            "zeroifnull(bad) AS unparsable_cells",
        )

    def _parsed(self, as_exported: bool) -> DataFrame:
        """Return parsed lines with `_file` and `_filled`, the non-null typed cell count before casting."""
        if as_exported not in self._stored:
            fields = self._exported_fields() if as_exported else WIDE_ORDER_FIELDS
            typed_columns = (
                self._typed(name, data_type).alias(name)
                for name, data_type in fields.items()
            )
            non_null_count = _count_non_null_typed_cells(fields).alias("_filled")
            parsed = self._cells(fields).select(
                "line_id", *typed_columns, "_file", non_null_count
            )
            self._stored[as_exported] = materialize(parsed)
        return self._stored[as_exported]

    def _cells(self, fields: Mapping[str, str]) -> DataFrame:
        """Extract `fields` from each record as string columns."""
        indices_sql = f"transform({string_array_sql(fields)}, name -> int(array_position(names, name) - 1))"
        layouts = self._headers.selectExpr("file_name", f"{indices_sql} AS places")
        joined_df = LookupTable(layouts, ["file_name"]).attach(self._records, "left")
        split_df = joined_df.withColumn(
            "cells", parse_csv_array("raw_line", self._width)
        )
        field_exprs = (
            f"get(cells, places[{index}]) AS `{name}`"
            for index, name in enumerate(fields)
        )
        return split_df.selectExpr("line_id", "file_name AS _file", *field_exprs)

    def _typed(self, name: str, data_type: str) -> Column:
        return try_cast_field(F.col(name), data_type, self._date_format)

    def _exported_fields(self) -> dict[str, str]:
        names_df = self._headers.selectExpr("explode(names) AS name").filter(
            "name <> ''"
        )
        names = sorted(name for (name,) in names_df.distinct().take(MAX_COLUMNS + 1))
        if len(names) > MAX_COLUMNS:
            raise HeaderError(f"the headers name over {MAX_COLUMNS} columns")
        known_fields = {
            name: data_type
            for name, data_type in WIDE_ORDER_FIELDS.items()
            if name in names
        }
        return known_fields | {
            name: "string" for name in names if name not in (*known_fields, "line_id")
        }

    def _refuse_bad_headers(self, required: Collection[str]) -> None:
        missing_sql = f"array_except({string_array_sql(required)}, names)"
        non_empty_sql = "array_remove(array_compact(names), '')"
        error_sql = f"""CASE
            WHEN size({missing_sql}) > 0 THEN 'lacks ' || array_join({missing_sql}, ', ')
            WHEN size(array_distinct({non_empty_sql})) < size({non_empty_sql}) THEN 'names a column twice'
            WHEN count(*) OVER (PARTITION BY file_name) > 1 THEN 'differs among files of that name'
        END"""
        errors = self._headers.selectExpr("file_name", f"{error_sql} AS fault").dropna()
        if first_error := errors.orderBy("file_name").first():
            raise HeaderError(
                f"the header of {first_error.file_name} {first_error.fault}"
            )


def _count_non_null_typed_cells(columns: Collection[str]) -> Column:
    """Count each row's non-null values across the numeric, date and timestamp `columns`."""
    typed_columns = (
        name for name in columns if WIDE_ORDER_FIELDS.get(name, "string") != "string"
    )
    return sum((F.isnotnull(name).cast("int") for name in typed_columns), F.lit(0))
