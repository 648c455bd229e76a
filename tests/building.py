"""Helpers for building small test datasets."""

from __future__ import annotations

import datetime
import random
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rxcadence.sources.tables import create_small_df

TABLES = (
    "order_lines",
    "articles",
    "molecules",
    "order_csv",
    "later_order_csv",
    "article_csv",
    "molecule_csv",
    "complaint_labels",
    "baseline_scores",
    "saved_trees",
)
PURCHASE_SCHEMA = (
    "line_id bigint, match_no int, cust_no bigint, transaction_dte date, pharm_no bigint,"
    " product_atc string, mixed_dot double"
)


def parse_date(text: str | None) -> datetime.date | None:
    return datetime.date.fromisoformat(text) if text else None


def get_latest_output_path(output_dir: str | Path, name: str) -> Path:
    """Return the path to the latest version of a job output."""
    return max(Path(output_dir, name).iterdir())


def load(base_dir: str | Path, name: str) -> pa.Table:
    """Read an input table, falling back to the latest job output with that name."""
    path = Path(base_dir, f"{name}.parquet")
    return pq.read_table(
        path if path.exists() else get_latest_output_path(base_dir, name)
    )


def copy_tables(source: str | Path, target: Path, **overrides: pa.Table | None) -> str:
    """Copy the input tables to `target`, applying `overrides`. A None override omits the table."""
    target.mkdir(exist_ok=True)
    for name in TABLES:
        table = overrides[name] if name in overrides else load(source, name)
        if table is not None:
            pq.write_table(table, target / f"{name}.parquet")
    return str(target)


def write_csv_files(
    data_dir: str, table_name: str, output_dir: Path, line_sep: str = "\r\n"
) -> str:
    """Reconstruct the source CSV files from a table of raw lines."""
    output_dir.mkdir()
    sorted_lines = load(data_dir, table_name).to_pandas().sort_values("line_no")
    for file_name, lines in sorted_lines.groupby("file_name"):
        (output_dir / file_name).write_bytes(
            "".join(line + line_sep for line in lines.raw_line).encode()
        )
    return str(output_dir)


def replace_column_values(table: pa.Table, column: str, mask, value) -> pa.Table:
    new_values = pc.if_else(mask, pa.scalar(value, table[column].type), table[column])
    return table.set_column(table.column_names.index(column), column, new_values)


def write_skewed_tables(source: Path, target: Path) -> None:
    """Shuffle the order lines, skew a third each to one customer and one product, and add nulls."""
    rng = np.random.default_rng(7)
    lines = load(source, "order_lines")
    scores = load(source, "baseline_scores")

    def sample_mask(table: pa.Table, fraction: float) -> np.ndarray:
        return rng.random(table.num_rows) < fraction

    hot_key_mask = sample_mask(lines, 1 / 3)
    lines = replace_column_values(lines, "cust_no", hot_key_mask, 900001)
    lines = replace_column_values(
        lines,
        "transaction_dte",
        hot_key_mask & sample_mask(lines, 0.5),
        parse_date("2023-06-01"),
    )
    lines = replace_column_values(lines, "pharm_no", sample_mask(lines, 1 / 3), 5100000)
    for column in (
        "cust_no",
        "transaction_dte",
        "pharm_no",
        "mixed_dot",
        "product_company",
    ):
        lines = replace_column_values(lines, column, sample_mask(lines, 0.05), None)
    for column in ("set_name", "probability"):
        scores = replace_column_values(
            scores, column, scores["score_id"].to_numpy() % len(column) == 0, None
        )
    shuffled = lines.take(rng.permutation(lines.num_rows))
    copy_tables(source, target, order_lines=shuffled, baseline_scores=scores)


def make_random_purchases(num_lines: int, seed: int) -> list[tuple]:
    """Generate purchases with ties and nulls. Customer 1 has about half, many on the same date."""
    rng = random.Random(seed)
    dates = [
        None,
        *[parse_date("2023-03-01")] * 6,
        *(parse_date(f"2023-{month:02}-15") for month in range(1, 13)),
    ]
    rows = []
    for line_id in rng.sample(range(-(2**40), 2**40), num_lines):
        line = (
            rng.choice([1, 1, 1, 1, 2, 3, 4, rng.randrange(5, 30)]),
            rng.choice(dates),
            rng.choice([None, None, 10, 20, 30]),
            rng.choice(["A10", "B20", ""]),
            rng.choice([None, 0.0, -30.0, 28.0, 30.0, 90.0]),
        )
        rows += [
            (line_id, match_no + 1, *line) for match_no in range(rng.choice([1, 1, 2]))
        ]
    return rows


def make_raw_lines_df(
    spark: SparkSession, *records: str, header: str = "header"
) -> DataFrame:
    """Create a DataFrame of raw lines for one export file, with `line_id` equal to `line_no`."""
    rows = (
        (n, "export.csv", n, line) for n, line in enumerate((header, *records), start=1)
    )
    schema = "line_id bigint, file_name string, line_no bigint, raw_line string"
    return create_small_df(spark, rows, schema)


def read_report(spark: SparkSession, output_dir: Path, name: str) -> list:
    reader = spark.read.options(header=True, inferSchema=True, escape='"')
    return reader.csv(str(get_latest_output_path(output_dir, name))).collect()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)
