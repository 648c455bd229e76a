"""DuckDB reference queries for the export jobs."""

from rxcadence.plans.customers_sql import CUSTOMER_FEATURES_SQL
from rxcadence.plans.exports import PREPROCESSED_COLUMNS
from rxcadence.plans.refills_sql import ORDER_FEATURES_SQL
from rxcadence.sources.exports import ARTICLE_FIELDS, MOLECULE_FIELDS, ORDER_FIELDS
from rxcadence.sources.wide_orders import WIDE_ORDER_FIELDS

_TYPE_PATTERNS = {
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?\d+(\.\d+)?",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}
_IS_RECORD = "line_no <> 1 AND raw_line <> ''"
_CELLS = """[
    nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]"""


def _split_cells_sql(table: str) -> str:
    return f"(SELECT *, {_CELLS} AS cells FROM {table})"


def _typed(cell: str, data_type: str) -> str:
    if data_type == "string":
        return cell
    matches_pattern = f"regexp_full_match({cell}, '{_TYPE_PATTERNS[data_type]}')"
    return f"CASE WHEN {matches_pattern} THEN try_cast({cell} AS {data_type}) END"


def _typed_columns_sql(fields: dict[str, str]) -> str:
    indexed_fields = enumerate(fields.items(), start=1)
    return ", ".join(
        f"{_typed(f'cells[{n}]', dtype)} AS {name}"
        for n, (name, dtype) in indexed_fields
    )


def _invalid_cell_count_sql(fields: dict[str, str], *data_types: str) -> str:
    return " + ".join(
        f"(cells[{n}] IS NOT NULL AND {_typed(f'cells[{n}]', dtype)} IS NULL)::INT"
        for n, dtype in enumerate(fields.values(), start=1)
        if dtype in data_types
    )


def _accepted_records_sql(table: str, fields: dict[str, str]) -> str:
    return f"""(
        SELECT line_id, {_typed_columns_sql(fields)} FROM {_split_cells_sql(table)}
        WHERE {_IS_RECORD} AND len(cells) <= {len(fields)}
          AND {_invalid_cell_count_sql(fields, "bigint", "double")} = 0)"""


def _rejected_records_sql(table: str, fields: dict[str, str]) -> str:
    reason_clauses = " ".join(
        f"WHEN cells[{n}] IS NOT NULL AND {_typed(f'cells[{n}]', dtype)} IS NULL"
        f" THEN '{name} is not a {dtype}'"
        for n, (name, dtype) in enumerate(fields.items(), start=1)
    )
    return f"""
        SELECT file_name, line_no,
               CASE WHEN len(cells) > {len(fields)} THEN 'more than {len(fields)} fields'
                    {reason_clauses} END AS reason, raw_line
        FROM {_split_cells_sql(table)} WHERE {_IS_RECORD} AND reason IS NOT NULL"""


def _columns_by_header_sql() -> str:
    return ", ".join(
        f"{_typed(f"cells[list_position(names, '{name}')]", dtype.removesuffix('_ntz'))} AS {name}"
        for name, dtype in WIDE_ORDER_FIELDS.items()
    )


ORDERS_WITH_FILE_SQL = f"""
SELECT line_id, {_typed_columns_sql(ORDER_FIELDS)}, file_name FROM {_split_cells_sql("order_csv")} WHERE {_IS_RECORD}
"""

ORDERS_SQL = f"SELECT * EXCLUDE (file_name) FROM ({ORDERS_WITH_FILE_SQL})"

ARTICLES_SQL = f"""
SELECT line_id, pharmacode, art_anr, art_basename, art_fullname, art_form, conct, art_multipl
FROM {_accepted_records_sql("article_csv", ARTICLE_FIELDS)}
"""

MOLECULES_SQL = f"""
SELECT line_id, art_anr, moltext, mono_combi FROM {_accepted_records_sql("molecule_csv", MOLECULE_FIELDS)}
"""

REJECTED_RECORDS_SQL = f"""
{_rejected_records_sql("article_csv", ARTICLE_FIELDS)} UNION ALL {_rejected_records_sql("molecule_csv", MOLECULE_FIELDS)}
"""

EXPORT_DAMAGE_SQL = f"""
SELECT file_name, count(fields) AS records,
       count(*) FILTER (WHERE fields < 15) AS short_records,
       count(*) FILTER (WHERE fields > 15) AS long_records,
       coalesce(sum(numbers), 0)::BIGINT AS bad_number_cells,
       coalesce(sum(dates), 0)::BIGINT AS bad_date_cells,
       count(*) FILTER (WHERE fields <> 15 OR numbers + dates > 0) AS damaged_records
FROM order_csv LEFT JOIN (
    SELECT line_id, len(cells) AS fields, {_invalid_cell_count_sql(ORDER_FIELDS, "bigint", "double")} AS numbers,
           {_invalid_cell_count_sql(ORDER_FIELDS, "date")} AS dates
    FROM {_split_cells_sql("order_csv")} WHERE {_IS_RECORD}) USING (line_id)
GROUP BY file_name
"""

EXPORT_SCHEMA_SQL = f"""
WITH headers AS (
    SELECT file_name, unnest(cells) AS title, generate_subscripts(cells, 1)::INT AS position
    FROM (FROM {_split_cells_sql("order_csv")} WHERE line_no = 1
          QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_id) = 1)),
seen AS (
    SELECT file_name, unnest(cells) AS cell, generate_subscripts(cells, 1)::INT AS position
    FROM (FROM {_split_cells_sql("order_csv")} WHERE {_IS_RECORD}
          QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no, line_id) <= 5000))
SELECT file_name, position,
       trim(regexp_replace(lower(coalesce(title, '')), '[^a-z0-9]+', '_', 'g'), '_') AS column_name,
       CASE count(cell) WHEN 0 THEN 'string'
            WHEN count({_typed("cell", "bigint")}) THEN 'bigint'
            WHEN count({_typed("cell", "double")}) THEN 'double'
            WHEN count({_typed("cell", "date")}) THEN 'date' ELSE 'string' END AS data_type,
       count(cell) AS filled_cells
FROM headers LEFT JOIN seen USING (file_name, position) GROUP BY file_name, position, title
"""

SEGMENT_ORDERS_SQL = f"""
SELECT * FROM ({ORDERS_SQL}) WHERE product_segment = '140:Diabetes' AND cust_no IS NOT NULL
QUALIFY count(*) FILTER (WHERE product_type = 'Device') OVER (PARTITION BY cust_no) = 0
"""

SEGMENT_CUSTOMER_FEATURES_SQL = f"""
WITH order_lines AS (FROM ({ORDERS_SQL}) WHERE product_segment = '140:Diabetes'),
     articles AS (SELECT * EXCLUDE (line_id) FROM ({ARTICLES_SQL})),
     molecules AS (SELECT * EXCLUDE (line_id) FROM ({MOLECULES_SQL}))
SELECT * FROM ({CUSTOMER_FEATURES_SQL})
"""

WIDE_ORDERS_SQL = f"""
SELECT line_id, {_columns_by_header_sql()}
FROM {_split_cells_sql("later_order_csv")} JOIN (
    SELECT file_name,
           [trim(regexp_replace(lower(t), '[^a-z0-9]+', '_', 'g'), '_') FOR t IN cells] AS names
    FROM {_split_cells_sql("later_order_csv")} WHERE line_no = 1) USING (file_name)
WHERE {_IS_RECORD}
"""

WIDE_ORDER_FEATURES_SQL = f"""
WITH order_lines AS MATERIALIZED ({WIDE_ORDERS_SQL})
SELECT {", ".join(PREPROCESSED_COLUMNS)}
FROM ({ORDER_FEATURES_SQL}) JOIN (
    SELECT line_id, district_cde, ord_line_type_id, product_category_management,
           category_management_level_2, coalesce(standard_dot, 0) AS standard_dot, fault_dte_1,
           fault_descr_1, loaded_at
    FROM order_lines) USING (line_id)
"""
