"""Versioned output directory for a job's tables, reports and models."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rxcadence.sources.tables import ORDER_TABLES, OrderData
from rxcadence.sources.versions import get_current_version, write_version
from rxcadence.sources.workspace import new_temp_path

log = logging.getLogger(__name__)

# Standard CSV: include a header, escape quotes by doubling them and preserve whitespace.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# As uncompressed CSV, a training table is over ten times the size of its source orders.
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


class OutputFolder:
    """A directory with one named subdirectory per output. Reruns replace the previous version.

    The directory is created if missing. Without a `path`, the job gets a new temporary directory
    in the shared workspace.
    """

    def __init__(self, spark: SparkSession, path: str | None, job: str = "job"):
        self.spark = spark
        self.root = str(path).rstrip("/") if path else new_temp_path(spark, job)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Replace an output by calling `write_fn` with a new version path. Return that path."""
        path = write_version(self.spark, self.path(name), write_fn)
        log.info("Saved %s in %s", name, path)
        return path

    def has(self, name: str) -> bool:
        return get_current_version(self.spark, self.path(name)) is not None

    def current(self, name: str) -> str:
        """Return the path of an output's current version."""
        path = get_current_version(self.spark, self.path(name))
        if path is None:
            raise FileNotFoundError(f"{self.root} has no complete output named {name}")
        return path

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as Parquet and read it back."""
        return self.spark.read.schema(df.schema).parquet(
            self.write(name, df.write.parquet)
        )

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.current(name))

    def write_order_data(self, data: OrderData) -> OrderData:
        """Write the three order tables so that other jobs can use this directory as input."""
        return OrderData(*map(self.write_table, ORDER_TABLES, data))

    def write_csv(self, name: str, df: DataFrame) -> None:
        self.write(name, df.write.options(**CSV_OPTIONS).csv)

    def write_report(self, name: str, df: DataFrame) -> None:
        """Write a small, human-readable report, such as model metrics, as a single CSV file."""
        self.write_csv(name, df.repartition(1))

    def write_splits(self, df: DataFrame) -> None:
        """Write gzipped CSV partitioned by `split` in a single pass, and save the schema."""

        def write_data_and_schema(path: str) -> None:
            writer = df.write.options(**CSV_OPTIONS, **_FAST_GZIP_OPTIONS)
            writer.partitionBy("split").csv(f"{path}/sets")
            df.filter("false").write.parquet(f"{path}/schema")

        self.write("splits", write_data_and_schema)

    def read_splits(self) -> DataFrame:
        """Read the splits with their saved schema. Filters on `split` use partition pruning."""
        path = self.current("splits")
        reader = self.spark.read.schema(
            self.spark.read.parquet(f"{path}/schema").schema
        )
        return reader.options(**CSV_OPTIONS, mode="FAILFAST").csv(f"{path}/sets")
