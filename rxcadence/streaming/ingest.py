"""Streaming jobs that append parsed or enriched order lines to a stored table.

Like all streaming jobs in this package, they process the available data and return the stored
table. When rerun with the same `output_dir`, they resume from their checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rxcadence.columns import ENRICHED_LINE
from rxcadence.operators.enrichment import enrich, build_product_catalog
from rxcadence.sources.exports import parse_orders
from rxcadence.sources.outputs import OutputFolder
from rxcadence.sources.tables import read_table, stream_table, table_path


def stream_order_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Parse raw order lines as they arrive and append them to a typed order table."""
    parsed = parse_orders(
        stream_table(spark, data_dir, "order_csv", files_per_batch), "file_name"
    )
    return _append_to_parquet(
        parsed, OutputFolder(spark, output_dir, "stream_order_exports"), "order_lines"
    )


def stream_enriched_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Enrich incoming order lines with article and molecule data and append them to a table."""
    catalog = build_product_catalog(
        read_table(spark, data_dir, "articles"),
        read_table(spark, data_dir, "molecules"),
    )
    enriched = enrich(
        stream_table(spark, data_dir, "order_lines", files_per_batch), catalog
    )
    output = OutputFolder(spark, output_dir, "stream_enriched_lines")
    return _append_to_parquet(
        enriched.selectExpr(*ENRICHED_LINE), output, "enriched_lines"
    )


def run_available_now(
    writer: DataStreamWriter, output: OutputFolder, name: str
) -> None:
    """Run a streaming query until all available data is processed, checkpointing to `output`."""
    writer = writer.option("checkpointLocation", output.path(f"{name}_progress"))
    writer.trigger(availableNow=True).start().awaitTermination()


def _append_to_parquet(stream: DataFrame, output: OutputFolder, name: str) -> DataFrame:
    path = table_path(output.root, name)
    run_available_now(
        stream.writeStream.format("parquet").option("path", path), output, name
    )
    return output.spark.read.schema(stream.schema).parquet(path)
