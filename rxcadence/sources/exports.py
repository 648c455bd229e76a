"""Read the CSV exports of orders, articles and molecules.

Each export is loaded as a table of raw lines (`line_id`, `file_name`, `line_no`, `raw_line`), from
either Parquet or CSV files. Parsing is a projection of that table, so it also works on streaming
DataFrames, and every malformed record can be traced to its source file and line.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxcadence.columns import ARTICLE, MOLECULE
from rxcadence.functions.cells import (
    INFERRED_TYPES,
    parse_csv_array,
    field_count,
    parse_csv_struct,
    try_cast_field,
)
from rxcadence.functions.names import snake_case
from rxcadence.operators.ordering import with_running_totals
from rxcadence.operators.skew import LookupTable
from rxcadence.sources.records import merge_multiline_records
from rxcadence.sources.tables import table_path
from rxcadence.sources.workspace import glob_paths, materialize

# The schema of each export, in CSV column order.
ORDER_FIELDS = {
    "cust_no": "bigint",
    "transaction_dte": "date",
    "pharm_no": "bigint",
    "official_pharmacode": "bigint",
    "product_atc_who": "string",
    "product_atc_ephmra": "string",
    "mixed_dot": "double",
    "product_dot_unit_pcg": "double",
    "days_since_last_order": "bigint",
    "product_type": "string",
    "product_segment": "string",
    "product_company": "string",
    "main_supplier": "string",
    "product_basename": "string",
    "adr_typ": "string",
}
ARTICLE_FIELDS = {
    "art_anr": "bigint",
    "pharmacode": "bigint",
    "art_status": "string",
    "art_basename": "string",
    "art_fullname": "string",
    "art_form": "string",
    "conct": "string",
    "art_multipl": "double",
}
MOLECULE_FIELDS = {
    "art_anr": "bigint",
    "mollang": "string",
    "moltext": "string",
    "mono_combi": "string",
}

# Table names of the order, article and molecule exports in an input directory.
NARROW_EXPORTS = ("order_csv", "article_csv", "molecule_csv")
WIDE_EXPORTS = ("later_order_csv", "articles", "molecules")

INFERENCE_RECORDS = 5_000
IS_RECORD = "line_no <> 1 AND raw_line <> ''"


class ExportLocations(NamedTuple):
    """Export paths. Each points to a `.parquet` table of raw lines or to CSV files.

    Jobs that parse orders by header also accept already-parsed master tables.
    """

    orders: str
    articles: str
    molecules: str

    @classmethod
    def under(
        cls, spark: SparkSession, data_dir: str, names: Sequence[str] = NARROW_EXPORTS
    ) -> ExportLocations:
        """Find each export's table or subdirectory. Orders fall back to top-level CSV files."""

        def resolve_path(*candidates: str) -> str:
            paths = [
                p
                for name in candidates
                for p in (table_path(data_dir, name), f"{data_dir}/{name}")
            ]
            return next((path for path in paths if glob_paths(spark, path)), paths[0])

        orders, articles, molecules = map(resolve_path, names, NARROW_EXPORTS)
        if not glob_paths(spark, orders):
            orders = f"{data_dir}/*.csv"
        return cls(orders, articles, molecules)


class RejectedRecordError(ValueError):
    """Raised in strict mode when a record does not match its export's schema."""


class ValidatedExport(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame


def read_raw_lines(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read raw lines from a `.parquet` table, a UTF-8 CSV file or a directory of such files.

    With `multi_line`, CSV lines spanned by a quoted field are merged into one row.
    """
    if str(path).rstrip("/").endswith(".parquet"):
        return spark.read.parquet(str(path))
    lines_df = _with_line_numbers(
        spark.read.text(str(path), lineSep="\n" if multi_line else None)
    )
    return materialize(merge_multiline_records(lines_df)) if multi_line else lines_df


def parse_orders(
    raw_df: DataFrame, *extra_cols: str, date_format: str | None = None
) -> DataFrame:
    """Parse typed order lines and append the raw `extra_cols`. Unparsable values become null."""
    parsed_df = _with_cells(raw_df.filter(IS_RECORD), ORDER_FIELDS)
    return parsed_df.select(
        "line_id", *_cast_fields(ORDER_FIELDS, date_format), *extra_cols
    )


def parse_articles(raw_df: DataFrame, strict: bool = False) -> ValidatedExport:
    """Parse the article master, rejecting records with an invalid number or too many fields."""
    return _validate(raw_df, ARTICLE_FIELDS, ["pharmacode", *ARTICLE], strict)


def parse_molecules(raw_df: DataFrame, strict: bool = False) -> ValidatedExport:
    """Parse the active ingredients, rejecting records with an invalid key or too many fields."""
    return _validate(raw_df, MOLECULE_FIELDS, ["art_anr", *MOLECULE], strict)


def count_parse_errors_per_file(raw_df: DataFrame) -> DataFrame:
    """Count the records that `parse_orders` truncates or fills with nulls, and bad values, per file."""

    def count_invalid_cells(*types: str) -> Column:
        names = [name for name, data_type in ORDER_FIELDS.items() if data_type in types]
        return sum(
            _is_invalid_cell(name, ORDER_FIELDS[name]).cast("int") for name in names
        )

    num_fields = len(ORDER_FIELDS)
    metrics = {
        "records": "1",
        "short_records": f"int(fields < {num_fields})",
        "long_records": f"int(fields > {num_fields})",
        "bad_number_cells": "bad_numbers",
        "bad_date_cells": "bad_dates",
        "damaged_records": f"int(fields <> {num_fields} OR bad_numbers + bad_dates > 0)",
    }
    line_stats_df = _with_cells(raw_df, ORDER_FIELDS).select(
        "file_name",
        F.expr(f"{IS_RECORD} AS is_record"),
        field_count("raw_line").alias("fields"),
        count_invalid_cells("bigint", "double").alias("bad_numbers"),
        count_invalid_cells("date").alias("bad_dates"),
    )
    return line_stats_df.groupBy("file_name").agg(
        *(
            F.expr(f"sum(if(is_record, {expr}, 0)) AS {name}")
            for name, expr in metrics.items()
        )
    )


def infer_fields(raw_df: DataFrame, records: int = INFERENCE_RECORDS) -> DataFrame:
    """Infer each file's column names and the narrowest types that fit its first `records` rows."""
    headers_df = (
        raw_df.filter("line_no = 1")
        .groupBy("file_name")
        .agg(F.expr("min_by(raw_line, line_id) AS raw_line"))
        .withColumn("fields", field_count("raw_line"))
    )
    max_fields = headers_df.selectExpr("max(fields)").first()[0] or 1

    def explode_cells(lines_df: DataFrame, *extra_cols: str) -> DataFrame:
        cells = F.posexplode(parse_csv_array("raw_line", max_fields)).alias(
            "index", "cell"
        )
        return lines_df.select("file_name", *extra_cols, cells)

    sample_df = explode_cells(_take_first_records(raw_df, records))
    inferred_types_df = _infer_narrowest_types(sample_df, ["file_name", "index"])
    return (
        explode_cells(headers_df, "fields")
        .filter("index < fields")
        .join(inferred_types_df, ["file_name", "index"], "left")
        .select(
            "file_name",
            F.expr("index + 1 AS position"),
            snake_case(F.expr("coalesce(cell, '')")).alias("column_name"),
            F.expr("coalesce(data_type, 'string') AS data_type"),
            F.expr("zeroifnull(filled_cells) AS filled_cells"),
        )
    )


def _infer_narrowest_types(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Count non-null values per group and find the first `data_type` they can all be cast to."""
    non_null_count = F.count("cell")
    type_candidates = (
        F.when(F.count(try_cast_field(df.cell, name)) == non_null_count, name)
        for name in INFERRED_TYPES
    )
    data_type = F.coalesce(*type_candidates, F.lit("string")).alias("data_type")
    return (
        df.filter("cell IS NOT NULL")
        .groupBy(*group_cols)
        .agg(non_null_count.alias("filled_cells"), data_type)
    )


def _with_cells(raw_df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    return raw_df.withColumn("cells", parse_csv_struct("raw_line", fields))


def _cast_fields(
    fields: Mapping[str, str], date_format: str | None = None
) -> list[Column]:
    return [
        try_cast_field(F.col(f"cells.{name}"), data_type, date_format).alias(name)
        for name, data_type in fields.items()
    ]


def _is_invalid_cell(name: str, data_type: str) -> Column:
    raw_value = F.col(f"cells.{name}")
    return raw_value.isNotNull() & try_cast_field(raw_value, data_type).isNull()


def _validate(
    raw_df: DataFrame, fields: Mapping[str, str], output_cols: list[str], strict: bool
) -> ValidatedExport:
    reason = F.when(
        field_count("raw_line") > len(fields), f"more than {len(fields)} fields"
    )
    for name, data_type in fields.items():
        if data_type != "string":
            reason = reason.when(
                _is_invalid_cell(name, data_type), f"{name} is not a {data_type}"
            )
    checked_df = _with_cells(raw_df.filter(IS_RECORD), fields).withColumn(
        "reason", reason
    )
    rejected_df = checked_df.dropna(subset="reason").select(
        "file_name", "line_no", "reason", "raw_line"
    )
    if strict and (error := rejected_df.orderBy("file_name", "line_no").first()):
        raise RejectedRecordError(
            f"{error.file_name}, line {error.line_no}: {error.reason}"
        )
    accepted_df = checked_df.filter("reason IS NULL").select(
        "line_id", *_cast_fields({name: fields[name] for name in output_cols})
    )
    return ValidatedExport(accepted_df, rejected_df)


def _take_first_records(raw_df: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` records of each file without a full sort.

    Records are counted in line-number buckets that double in size. Only required buckets are ranked.
    """
    records = raw_df.filter(IS_RECORD).selectExpr(
        "*", "floor(log2(greatest(line_no, 1))) AS stretch"
    )
    file_window = Window.partitionBy("file_name")
    required_buckets_df = (
        records.groupBy("file_name", "stretch")
        .count()
        .withColumn(
            "before",
            F.sum("count").over(file_window.orderBy("stretch")) - F.col("count"),
        )
        .filter(F.col("before") < limit)
    )
    return (
        LookupTable(required_buckets_df, ["file_name", "stretch"])
        .attach(records, "left_semi")
        .withColumn(
            "place", F.row_number().over(file_window.orderBy("line_no", "line_id"))
        )
        .filter(F.col("place") <= limit)
    )


def _with_line_numbers(text_df: DataFrame) -> DataFrame:
    """Add global and per-file line numbers, preserving input splits and without shuffling text."""
    block_keys = ["file_path", "block_start"]
    lines_df = materialize(
        text_df.selectExpr(
            "_metadata.file_name AS file_name",
            "_metadata.file_path AS file_path",
            "_metadata.file_block_start AS block_start",
            "monotonically_increasing_id() AS read_as",
            "value AS raw_line",
        )
    )
    block_sizes_df = lines_df.groupBy(*block_keys).agg(
        F.expr("count(*) AS lines"), F.expr("min(read_as) AS first")
    )
    offsets_df = (
        with_running_totals(block_sizes_df, [], block_keys, ["lines"])
        .withColumn("before_block", F.expr("running_lines - lines"))
        .withColumn(
            "before_file", F.min("before_block").over(Window.partitionBy("file_path"))
        )
    )
    return (
        LookupTable(offsets_df, block_keys)
        .attach(lines_df, salt_by="read_as")
        .selectExpr(
            "read_as - first + before_block + 1 AS line_id",
            "file_name",
            "read_as - first + before_block - before_file + 1 AS line_no",
            "raw_line",
        )
    )
