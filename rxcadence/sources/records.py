"""Reassemble multiline CSV records whose quoted fields contain line breaks.

Spark's multiline CSV reader uses a single task per file, while this module preserves input splits.
Only a line with an odd number of quotes can open or close a multiline field, so those few lines
are paired up and only the records they delimit are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxcadence.operators.ordering import with_group_position, with_running_totals
from rxcadence.operators.skew import LookupTable

# Match zero or more complete fields, quoted or not, followed by an unterminated quoted field.
_QUOTED_TEXT = r'"[^"]*+(?:""[^"]*+)*+'
_ENDS_IN_OPEN_FIELD = rf'\A(?:(?:{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+{_QUOTED_TEXT}\z'


def merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge raw lines split on line feeds into CSV records, numbered by their first line.

    A quote inside an unquoted field does not start a multiline record. A quoted field that is
    never closed ends at the end of its line.
    """
    span_lines_df = _find_multiline_spans(lines_df).selectExpr(
        "explode(sequence(first_id, last_id)) AS line_id", "first_id"
    )
    tagged_df = LookupTable(span_lines_df, ["line_id"]).attach(lines_df, "left")
    concat_expr = "array_join(sort_array(collect_list(struct(line_id, raw_line))).raw_line, '\\n')"
    merged_df = (
        tagged_df.dropna(subset="first_id")
        .groupBy("first_id", "file_name")
        .agg(F.min("line_no").alias("line_no"), F.expr(f"{concat_expr} AS raw_line"))
        .withColumnRenamed("first_id", "line_id")
    )
    records_df = (
        tagged_df.filter("first_id IS NULL").drop("first_id").unionByName(merged_df)
    )
    return records_df.withColumn("raw_line", F.rtrim("raw_line", F.lit("\r")))


def _find_multiline_spans(lines_df: DataFrame) -> DataFrame:
    """Return the first and last `line_id` of each multiline record.

    Only lines with an odd quote count are considered. After a line that cannot open a quoted field,
    no field is open. In each run of lines that can, the first, third, and so on each open a field,
    which the next line with an odd quote count closes.
    """
    quote_count_expr = "octet_length(raw_line) - octet_length(replace(raw_line, '\"'))"
    odd_quotes_df = lines_df.filter(f"({quote_count_expr}) % 2 = 1").select(
        "file_name",
        "line_id",
        F.lit(1).alias("odd"),
        (~F.col("raw_line").rlike(_ENDS_IN_OPEN_FIELD)).cast("int").alias("shut"),
    )
    totals_df = with_running_totals(
        odd_quotes_df, ["file_name"], ["line_id"], ["odd", "shut"]
    )
    span_starts_df = (
        with_group_position(
            totals_df.filter("shut = 0"), ["file_name", "running_shut"], ["line_id"]
        )
        .filter("position % 2 = 1")
        .selectExpr("file_name", "running_odd + 1 AS place", "line_id AS first_id")
    )
    span_ends_df = totals_df.selectExpr(
        "file_name", "running_odd AS place", "line_id AS last_id"
    )
    return span_starts_df.join(span_ends_df, ["file_name", "place"])
