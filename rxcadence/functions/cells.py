"""Parse CSV lines into fields and cast them to their data types."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted format for each type, ordered from narrowest to widest. A plain cast is more
# lenient: it would read "2022" as a date and "NaN" or "1d" as numbers.
TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?[0-9]{1,200}(\.[0-9]+)?([eE][+-]?[0-9]{1,2})?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}
# Non-string types that schema inference detects.
INFERRED_TYPES = ("bigint", "double", "date")


def parse_csv_struct(line_col: str, names: Iterable[str]) -> Column:
    """Parse a CSV line into a struct of strings.

    Empty and missing fields are null, and extra fields are dropped.
    """
    schema = ", ".join(f"{name} string" for name in names)
    return F.from_csv(line_col, schema, {"escape": '"', "mode": "PERMISSIVE"})


def parse_csv_array(line_col: str, n_fields: int) -> Column:
    """Parse a CSV line like `parse_csv_struct`, returning the first `n_fields` as an array."""
    names = [f"cell_{index}" for index in range(n_fields)]
    # Bind the struct to a lambda variable so the line is parsed once, not once per field.
    parsed = F.array(parse_csv_struct(line_col, names))
    return F.transform(parsed, lambda record: F.array(*map(record.getField, names)))[0]


def field_count(line_col: str) -> Column:
    """Count the fields in a CSV line as the number of unquoted commas plus one."""
    return F.length(F.regexp_replace(line_col, '"[^"]*"|[^,"]+|"', "")) + 1


def try_cast_field(
    field: Column, data_type: str, date_format: str | None = None
) -> Column:
    """Cast a string field to `data_type`, returning null if it is malformed.

    Dates are parsed as yyyy-MM-dd, falling back to `date_format` if provided.
    """
    if data_type == "string":
        return field
    value = F.when(
        field.rlike(rf"\A{TYPE_PATTERNS[data_type]}\z"), field.try_cast(data_type)
    )
    if data_type == "date" and date_format:
        return F.coalesce(value, F.try_to_date(field, date_format))
    return value
