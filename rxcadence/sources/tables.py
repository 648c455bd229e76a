"""Readers for the Parquet input tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxcadence.sources.versions import get_current_version
from rxcadence.sources.workspace import glob_paths

ORDER_TABLES = ("order_lines", "articles", "molecules")


class OrderData(NamedTuple):
    """Order lines and the two product master tables."""

    lines: DataFrame
    articles: DataFrame
    molecules: DataFrame


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def locate_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve the `<name>.parquet` file or directory, falling back to the job output `name`."""
    path = table_path(data_dir, name)
    if glob_paths(spark, path):
        return path
    return get_current_version(spark, f"{data_dir}/{name}") or path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(locate_table(spark, data_dir, name))


def read_order_data(spark: SparkSession, data_dir: str) -> OrderData:
    return OrderData(*(read_table(spark, data_dir, name) for name in ORDER_TABLES))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream that also picks up files added later."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, the file source ignores files over a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    # The file source rejects a path to a single file, but accepts a glob matching only that file.
    parent_dir, _, basename = locate_table(spark, data_dir, name).rpartition("/")
    return reader.parquet(f"{parent_dir}/{{{basename}}}")


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small driver-side result, such as a learning curve."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
