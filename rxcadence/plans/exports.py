"""Jobs that ingest the raw CSV exports, given as a directory path or `ExportLocations`."""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rxcadence.operators.cohorts import (
    DEFAULT_SEGMENT,
    LINE_ORDER,
    filter_by_cohort,
    filter_by_segment,
    exclude_buyers_of,
)
from rxcadence.operators.customers import FEATURE_PRESETS
from rxcadence.operators.enrichment import enrich_orders, purchases
from rxcadence.operators.features import LineFeatures
from rxcadence.sources.exports import (
    INFERENCE_RECORDS,
    NARROW_EXPORTS,
    WIDE_EXPORTS,
    ExportLocations,
    ValidatedExport,
    count_parse_errors_per_file,
    infer_fields,
    parse_articles,
    parse_molecules,
    parse_orders,
    read_raw_lines,
)
from rxcadence.sources.outputs import OutputFolder
from rxcadence.sources.tables import OrderData
from rxcadence.sources.wide_orders import WideOrders
from rxcadence.sources.workspace import frees_scratch, materialize

Exports = str | ExportLocations

# Columns that `preprocess_by_header` returns from the table it writes.
PREPROCESSED_COLUMNS = """
    line_id match_no cust_no transaction_dte pharm_no product_atc mixed_dot product_dot_unit_pcg
    art_anr moltext official_pharmacode days_since_last_order product_company main_supplier
    product_basename prev_pharm_no prev_product_atc prev_transaction_dte days_since_prev
    mixed_mean_dot normalized_mixed_dot time_factor product_switch_affinity total_products
    unique_therapeutic_classes total_products_bought product_affinity_score median_dot_per_product
    mean_dot_per_product prev_median_dot refill_ratio early_refill_flag late_refill_flag
    adherence_score mean_adherence_score total_early_refills total_late_refills median_refill_ratio
    std_dev_refill_ratio mean_refill_gap_overall mean_refill_gap_recent refill_trend
    composite_adherence_score mean_composite_adherence_score adherence_risk_score district_cde
    ord_line_type_id product_category_management category_management_level_2 standard_dot
    fault_dte_1 fault_descr_1 loaded_at
""".split()


def scan_orders(
    spark: SparkSession, exports: Exports, date_format: str | None = None
) -> DataFrame:
    """Parse the order exports permissively: set invalid values to null and keep the record."""
    return parse_orders(_read_raw_orders(spark, exports), date_format=date_format)


def scan_articles(
    spark: SparkSession,
    exports: Exports,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Parse the article master. Invalid records are reported, or fail the job if `strict`."""
    export = parse_articles(
        read_raw_lines(spark, _resolve_export_locations(spark, exports).articles),
        strict,
    )
    return _get_accepted_records(
        export, "articles", OutputFolder(spark, output_dir, "scan_articles")
    )


def scan_molecules(
    spark: SparkSession,
    exports: Exports,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Parse the molecule export. Invalid records are reported, or fail the job if `strict`."""
    export = parse_molecules(
        read_raw_lines(spark, _resolve_export_locations(spark, exports).molecules),
        strict,
    )
    return _get_accepted_records(
        export, "molecules", OutputFolder(spark, output_dir, "scan_molecules")
    )


def infer_export_schema(
    spark: SparkSession, exports: Exports, sample_size: int = INFERENCE_RECORDS
) -> DataFrame:
    """Infer the schema of each order file from its first `sample_size` records."""
    return infer_fields(_read_raw_orders(spark, exports), sample_size)


def export_damage_report(spark: SparkSession, exports: Exports) -> DataFrame:
    """Count the malformed records and unparsable values in each order file."""
    return count_parse_errors_per_file(_read_raw_orders(spark, exports))


def rejected_master_records(spark: SparkSession, exports: Exports) -> DataFrame:
    """Return rejected article and molecule records with their file, line number and reason."""
    articles = parse_articles(
        read_raw_lines(spark, _resolve_export_locations(spark, exports).articles)
    )
    molecules = parse_molecules(
        read_raw_lines(spark, _resolve_export_locations(spark, exports).molecules)
    )
    return articles.rejected.unionByName(molecules.rejected)


def load_exports(
    spark: SparkSession,
    exports: Exports,
    segment: str | None = DEFAULT_SEGMENT,
    excluded_type: str | None = None,
    output_dir: str | None = None,
) -> OrderData:
    """Load all three exports, filtering lines to `segment`, then dropping `excluded_type` buyers."""
    output_dir = OutputFolder(spark, output_dir, "load_exports").root
    return OrderData(
        lines=exclude_buyers_of(
            filter_by_segment(scan_orders(spark, exports), segment), excluded_type
        ),
        articles=scan_articles(spark, exports, output_dir=output_dir),
        molecules=scan_molecules(spark, exports, output_dir=output_dir),
    )


@frees_scratch
def load_order_exports(
    spark: SparkSession,
    exports: Exports,
    segment: str | None = DEFAULT_SEGMENT,
    excluded_type: str | None = "Device",
    output_dir: str | None = None,
) -> DataFrame:
    """Write the `load_exports` tables for downstream jobs.

    Returns the order lines sorted by customer and date.
    """
    output = OutputFolder(spark, output_dir, "load_order_exports")
    data = load_exports(spark, exports, segment, excluded_type, output.root)
    return output.write_order_data(data).lines.orderBy(*LINE_ORDER)


def load_by_header(
    spark: SparkSession,
    exports: Exports,
    output: OutputFolder,
    date_format: str | None = None,
    as_exported: bool = False,
) -> OrderData:
    """Load the order files, mapping columns by each file's header, and both master tables.

    Order files may have any number of columns, and quoted fields may span lines. The `order_files`
    report lists each file's missing columns, unknown columns and count of unparsable values.
    """
    locations = _resolve_export_locations(spark, exports, WIDE_EXPORTS)
    raw_df = read_raw_lines(spark, locations.orders, multi_line=True)
    orders = WideOrders(raw_df, date_format=date_format)
    output.write_csv("order_files", orders.report(as_exported))

    def load_master_table(
        name: str, parse: Callable[[DataFrame], ValidatedExport]
    ) -> DataFrame:
        df = read_raw_lines(spark, getattr(locations, name))
        return (
            _get_accepted_records(parse(df), name, output)
            if "raw_line" in df.columns
            else df
        )

    master_tables = load_master_table("articles", parse_articles), load_master_table(
        "molecules", parse_molecules
    )
    return OrderData(orders.lines(as_exported), *master_tables)


@frees_scratch
def load_wide_exports(
    spark: SparkSession,
    exports: Exports,
    date_format: str | None = None,
    output_dir: str | None = None,
    *,
    segment: str | None = None,
    start_date: datetime.date | None = None,
    address_type: str | None = None,
    excluded_type: str | None = None,
) -> DataFrame:
    """Write the `load_by_header` tables for downstream jobs, keeping all source columns.

    The keyword-only arguments filter the lines to a cohort, then drop buyers of `excluded_type`.
    """
    output = OutputFolder(spark, output_dir, "load_wide_exports")
    data = load_by_header(spark, exports, output, date_format, as_exported=True)
    cohort_df = filter_by_cohort(data.lines, start_date, address_type, segment)
    data = data._replace(lines=exclude_buyers_of(cohort_df, excluded_type))
    return output.write_order_data(data).lines


@frees_scratch
def preprocess_by_header(
    spark: SparkSession, exports: Exports, output_dir: str | None = None
) -> DataFrame:
    """Build and write `order_features` from wide exports read with `load_by_header`."""
    output = OutputFolder(spark, output_dir, "preprocess_by_header")
    features_df = LineFeatures.of(load_by_header(spark, exports, output)).table()
    return output.write_table("order_features", features_df).select(
        *PREPROCESSED_COLUMNS
    )


@frees_scratch
def preprocess_segment_exports(
    spark: SparkSession,
    exports: Exports,
    segment: str | None = DEFAULT_SEGMENT,
    preset: str = "more",
    output_dir: str | None = None,
    by_header: bool = False,
) -> DataFrame:
    """Build and write one segment's customer features from the raw exports.

    `preset` selects 11 ("less") or 28 ("more") features. Unless `by_header` is set, the order
    files must have the 15 standard fields in their fixed order.
    """
    if preset not in FEATURE_PRESETS:
        raise ValueError(
            f"preset must be one of {sorted(FEATURE_PRESETS)}, not {preset!r}"
        )
    output = OutputFolder(spark, output_dir, "preprocess_segment_exports")
    if by_header:
        data = load_by_header(spark, _resolve_export_locations(spark, exports), output)
        data = data._replace(lines=filter_by_segment(data.lines, segment))
    else:
        data = load_exports(spark, exports, segment, output_dir=output.root)
    # Materialize to avoid costly CSV re-parsing: the features scan the purchases several times.
    purchases_df = materialize(purchases(enrich_orders(data)))
    return output.write_table(
        "customer_features", FEATURE_PRESETS[preset](purchases_df)
    )


def _resolve_export_locations(
    spark: SparkSession,
    exports: Exports,
    export_names: tuple[str, ...] = NARROW_EXPORTS,
) -> ExportLocations:
    if isinstance(exports, ExportLocations):
        return exports
    return ExportLocations.under(spark, exports, export_names)


def _read_raw_orders(spark: SparkSession, exports: Exports) -> DataFrame:
    return read_raw_lines(spark, _resolve_export_locations(spark, exports).orders)


def _get_accepted_records(
    export: ValidatedExport, name: str, output: OutputFolder
) -> DataFrame:
    output.write_csv(f"rejected_{name}", export.rejected)
    return export.accepted
