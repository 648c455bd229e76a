"""Incrementally update each customer's order dates, volume and activity status."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcadence.functions.activity import DEFAULT_AS_OF, activity_flags, days_until
from rxcadence.sources.batches import UpsertTable
from rxcadence.sources.outputs import OutputFolder
from rxcadence.sources.tables import stream_table
from rxcadence.streaming.ingest import run_available_now

CUSTOMER_ACTIVITY_SQL = """
SELECT cust_no, count(*) AS line_count,
       min(transaction_dte) AS first_order_date, max(transaction_dte) AS last_order_date,
       avg(mixed_dot) AS avg_mixed_dot, DATE '2024-01-01' - last_order_date AS idle_days,
       CASE WHEN idle_days <= 180 THEN 1 ELSE 0 END AS active_flag,
       CASE WHEN idle_days > 365 THEN 1 ELSE 0 END AS inactive_flag
FROM order_lines WHERE cust_no IS NOT NULL GROUP BY cust_no
"""


def aggregate_order_totals(lines: DataFrame) -> DataFrame:
    """Compute order-independent aggregates per customer, so lines can arrive arbitrarily late."""
    return (
        lines.filter("cust_no IS NOT NULL")
        .groupBy("cust_no")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("min(transaction_dte) AS first_order_date"),
            F.expr("max(transaction_dte) AS last_order_date"),
            F.expr("avg(mixed_dot) AS avg_mixed_dot"),
        )
    )


def stream_customer_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    as_of: datetime.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert totals for customers with new lines and return every customer's status on `as_of`.

    The status is computed on read because it also changes for customers with no new lines.
    """
    output = OutputFolder(spark, output_dir, "stream_customer_activity")
    totals = aggregate_order_totals(
        stream_table(spark, data_dir, "order_lines", files_per_batch)
    )
    table = UpsertTable(output, "customer_activity", totals.schema, ["cust_no"])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.batches():
            # A replayed batch must still be evaluated, or the state store would miss its updates.
            batch_df.write.format("noop").mode("append").save()
        table.add(batch_id, batch_df)

    run_available_now(
        totals.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output,
        "customer_activity",
    )
    activity = table.read().withColumn(
        "idle_days", days_until(as_of, "last_order_date")
    )
    return activity.withColumns(activity_flags("idle_days"))
