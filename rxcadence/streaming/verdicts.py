"""Compute refill metrics as order lines arrive, and correct them for late-arriving lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcadence.columns import PRODUCT, REFILL, ROW_KEY, REFILL_METRICS
from rxcadence.operators.adherence import HAS_PRODUCT, with_refill_metrics
from rxcadence.operators.enrichment import enrich, build_product_catalog, purchases
from rxcadence.operators.history import with_previous_purchase
from rxcadence.operators.skew import LookupTable
from rxcadence.sources.batches import UpsertTable
from rxcadence.sources.outputs import OutputFolder
from rxcadence.sources.tables import read_table, stream_table
from rxcadence.sources.workspace import materialize, scratch_scope
from rxcadence.streaming.history import (
    HISTORY_SORT_KEY,
    ProductMedians,
    PurchaseHistory,
    get_first_sort_keys,
    last_purchases,
)
from rxcadence.streaming.ingest import run_available_now

# Each row stores the key of the product whose median it used, so its metrics can be recomputed.
_SUPPLY_KEY_COLUMNS = [f"supply_{name}" for name in PRODUCT]
_STORED_SCHEMA = (
    "line_id bigint, match_no int, cust_no bigint, transaction_dte date, pharm_no bigint,"
    " product_atc string, days_since_prev bigint, prev_median_dot double, refill_ratio double,"
    " early_refill_flag int, late_refill_flag int, adherence_score double,"
    " supply_pharm_no bigint, supply_product_atc string"
)


def compute_updated_refills(
    existing: DataFrame, incoming: DataFrame, median_lookup: LookupTable
) -> DataFrame:
    """Compute refill metrics for `incoming` purchases and `existing` ones with a new predecessor."""
    flagged = incoming.withColumn("is_new", F.lit(True))
    if not existing.isEmpty():
        flagged = flagged.unionByName(
            _get_context_purchases(existing, incoming).withColumn(
                "is_new", F.lit(False)
            )
        )
    history = with_previous_purchase(flagged, carry=["is_new"])
    changed = history.filter(
        f"{HAS_PRODUCT} AND (is_new OR prev_is_new OR supply_is_new)"
    )
    return with_refill_metrics(changed, median_lookup).selectExpr(
        *REFILL, *_SUPPLY_KEY_COLUMNS
    )


def stream_refill_adherence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    refresh_medians: bool = True,
) -> DataFrame:
    """Upsert new and corrected refill metrics for each micro-batch and return the stored table.

    Each run first updates the supply counts, so the medians cover all lines and stay fixed for
    that run. Stored rows whose median has changed are recomputed, which costs one table scan.
    Disabling `refresh_medians` skips that scan, and each product keeps its initial median.
    """
    output = OutputFolder(spark, output_dir, "stream_refill_adherence")
    catalog = build_product_catalog(
        *(read_table(spark, data_dir, n) for n in ("articles", "molecules"))
    )
    medians = ProductMedians(output)
    history = PurchaseHistory(output, "refill")
    refill_table = UpsertTable(output, "refill_adherence", _STORED_SCHEMA, ROW_KEY)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            median_lookup, changed_medians = medians.update(
                batch_id, only_new=not refresh_medians
            )
            incoming, previous, late_customers = history.add(batch_id, batch_df)
            existing = previous.join(
                late_customers, "cust_no", "left_anti"
            ).unionByName(history.of(late_customers, batch_id))
            updates = compute_updated_refills(existing, incoming, median_lookup)
            if (
                refresh_medians
                and refill_table.batches(before=batch_id)
                and not changed_medians.isEmpty()
            ):
                updates = materialize(updates)
                recomputed = _recompute_verdicts(
                    refill_table.read(before=batch_id), changed_medians, median_lookup
                )
                updates = updates.unionByName(
                    recomputed.join(updates, list(ROW_KEY), "left_anti")
                )
            refill_table.add(batch_id, updates)

    def run_stream(
        name: str, handle_batch: Callable[[DataFrame, int], None], max_files: int | None
    ) -> None:
        stream = purchases(
            enrich(stream_table(spark, data_dir, "order_lines", max_files), catalog)
        )
        run_available_now(stream.writeStream.foreachBatch(handle_batch), output, name)

    run_stream(
        "supply_counts",
        lambda batch_df, batch_id: medians.count(batch_id, batch_df),
        None,
    )
    run_stream("refill_adherence", upsert_batch, files_per_batch)
    return refill_table.read().select(*REFILL)


def _recompute_verdicts(
    refills: DataFrame, changed_medians: DataFrame, median_lookup: LookupTable
) -> DataFrame:
    products = LookupTable(
        changed_medians.select(*PRODUCT).toDF(*_SUPPLY_KEY_COLUMNS), _SUPPLY_KEY_COLUMNS
    )
    return with_refill_metrics(
        products.attach(refills, "left_semi").drop(*REFILL_METRICS), median_lookup
    )


def _get_context_purchases(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return existing purchases after each customer's first incoming one, plus its lookback rows."""
    history = materialize(
        LookupTable(get_first_sort_keys(incoming), ["cust_no"]).attach(existing)
    )
    lookback = last_purchases(
        history.filter(f"{HISTORY_SORT_KEY} < first").drop("first")
    )
    return (
        history.filter(f"{HISTORY_SORT_KEY} > first")
        .drop("first")
        .unionByName(lookback)
    )
