"""Incrementally refresh the basic customer profile table, one load at a time."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcadence.columns import CUSTOMER_PRODUCT, PRODUCT
from rxcadence.operators import tallies
from rxcadence.operators.adherence import HAS_PRODUCT, with_refill_metrics
from rxcadence.operators.cohorts import filter_by_customers
from rxcadence.operators.enrichment import enrich, build_product_catalog, purchases
from rxcadence.operators.history import with_previous_purchase
from rxcadence.operators.skew import LookupTable
from rxcadence.sources.batches import AppendTable, UpsertTable
from rxcadence.sources.outputs import OutputFolder
from rxcadence.sources.tables import read_order_data
from rxcadence.sources.workspace import materialize, scratch_scope
from rxcadence.streaming.history import (
    PRODUCT_SCHEMA,
    PurchaseBatch,
    ProductMedians,
    PurchaseHistory,
)

INITIAL_LOAD = 0

_PROFILE_SCHEMA = (
    "cust_no bigint, first_order_date date, last_order_date date, unique_products bigint,"
    " most_purchased_product array<string>, avg_mixed_dot double, std_mixed_dot double,"
    " avg_days_between_orders double, overall_adherence_score double,"
    " unique_therapeutic_classes bigint, total_products_bought bigint,"
    " product_affinity_score double"
)


class ProfileStore:
    """Customer profiles and the state tables needed for incremental loads.

    Each batch's line IDs are recorded in a write-ahead ledger, and the profiles are written last.
    This ensures that no line is ingested twice and that an interrupted batch can be resumed.
    """

    def __init__(self, output: OutputFolder, catalog: LookupTable):
        self.catalog = catalog
        self.ledger = AppendTable(
            output, "loaded_lines", "line_id bigint, loaded_at timestamp_ntz"
        )
        self.history = PurchaseHistory(output, "profile")
        self.medians = ProductMedians(output)
        self.buyers = AppendTable(
            output, "product_buyers", f"cust_no bigint, {PRODUCT_SCHEMA}"
        )
        self.tallies = UpsertTable(
            output, "class_tallies", tallies.TALLY_SCHEMA, tallies.TALLY_KEY
        )
        self.profiles = UpsertTable(
            output, "customer_profiles", _PROFILE_SCHEMA, ["cust_no"]
        )

    def apply(self, lines: DataFrame) -> None:
        """Ingest a load as a new batch, skipping lines that were already ingested."""
        if self._unfinished():
            raise ValueError(
                "an earlier batch was stopped; finish it with `resume` first"
            )
        min_ts, max_ts = lines.selectExpr(
            "string(min(loaded_at))", "string(max(loaded_at))"
        ).first()
        ingested = self.ledger.read().filter(F.col("loaded_at").between(min_ts, max_ts))
        new_lines = (
            lines
            if ingested.isEmpty()
            else lines.join(ingested, "line_id", "left_anti")
        )
        if not new_lines.isEmpty():
            batch_id = len(self.ledger.batches())
            self.ledger.add(batch_id, new_lines.select("line_id", "loaded_at"))
            self._take_in(batch_id, new_lines)

    def resume(self, lines: DataFrame) -> None:
        """Complete any interrupted batch. `lines` must include all lines of that batch."""
        for batch_id in self._unfinished():
            self._take_in(
                batch_id,
                lines.join(self.ledger.batch(batch_id), "line_id", "left_semi"),
            )

    def _unfinished(self) -> set[int]:
        return set(self.ledger.batches()) - set(self.profiles.batches())

    def _take_in(self, batch_id: int, lines: DataFrame) -> None:
        with scratch_scope(lines.sparkSession):
            batch = self.history.add(batch_id, purchases(enrich(lines, self.catalog)))
            customer_products = batch.purchases.filter(HAS_PRODUCT).select(
                *CUSTOMER_PRODUCT
            )
            self.buyers.add(batch_id, customer_products.distinct())
            self.medians.count(batch_id, batch.purchases)
            updated_tallies = self._updated_tallies(
                batch_id, batch, *self.medians.update(batch_id)
            )
            profiles = tallies.build_profile_from_tallies(
                self.tallies.add(batch_id, updated_tallies)
            )
            self.profiles.add(batch_id, profiles)

    def _updated_tallies(
        self,
        batch_id: int,
        batch: PurchaseBatch,
        median_lookup: LookupTable,
        changed_medians: DataFrame,
    ) -> DataFrame:
        """Return all tallies for the customers affected by a batch.

        Most customers are updated incrementally from their last purchases. A full history is
        reread only for a late-arriving line, or when the median of one of its products changes.
        """
        affected_buyers = LookupTable(changed_medians, PRODUCT).attach(
            self.buyers.read(batch_id), salt_by="cust_no"
        )
        recompute_keys = materialize(
            batch.late_customers.union(affected_buyers.select("cust_no")).distinct()
        )
        to_aggregate = batch.purchases.unionByName(
            self.history.of(recompute_keys, before=batch_id)
        )
        lookback = batch.last_purchases.join(recompute_keys, "cust_no", "left_anti")
        flagged = to_aggregate.withColumn("is_counted", F.lit(True))
        combined = materialize(flagged.unionByName(lookback, allowMissingColumns=True))
        refills = with_refill_metrics(
            with_previous_purchase(combined).filter("is_counted"), median_lookup
        )
        previous_tallies = filter_by_customers(
            self.tallies.read(batch_id), lookback, salt_by="product_atc"
        )
        return tallies.merge_tallies(
            tallies.compute_class_tallies(refills).unionByName(previous_tallies)
        )


def filter_lines_for_load(
    lines: DataFrame, load_id: int, first_before: datetime.date
) -> DataFrame:
    """Return lines loaded before `first_before` for `INITIAL_LOAD`, else the rest of month yyyymm."""
    cutoff = f"TIMESTAMP_NTZ '{first_before}'"
    if load_id == INITIAL_LOAD:
        return lines.filter(f"loaded_at < {cutoff}")
    month_start = f"TIMESTAMP_NTZ '{datetime.date(*divmod(load_id, 100), 1)}'"
    candidates = lines.filter(f"loaded_at >= greatest({cutoff}, {month_start})")
    return candidates.filter(f"loaded_at < {month_start} + INTERVAL 1 MONTH")


def incremental_customer_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_before: datetime.date = datetime.date(2023, 11, 1),
) -> DataFrame:
    """Ingest each monthly load's unprocessed lines into `output_dir` and return the profiles.

    Late-arriving lines for an already processed month are picked up by the next run.
    """
    data = read_order_data(spark, data_dir)
    output = OutputFolder(spark, output_dir, "incremental_customer_profile")
    store = ProfileStore(output, build_product_catalog(data.articles, data.molecules))
    store.resume(data.lines)
    available, ingested = (
        _get_load_checksums(lines, first_before)
        for lines in (data.lines, store.ledger.read())
    )
    for load_id, _ in sorted(available - ingested):
        store.apply(filter_lines_for_load(data.lines, load_id, first_before))
    return store.profiles.read()


def _get_load_checksums(
    lines: DataFrame, first_before: datetime.date
) -> set[tuple[int, int]]:
    """Return a (load ID, checksum of line IDs) pair for each load in `lines`."""
    month_sql = "year(loaded_at) * 100 + month(loaded_at)"
    load_id = F.expr(
        f"if(loaded_at < TIMESTAMP_NTZ '{first_before}', {INITIAL_LOAD}, {month_sql})"
    )
    return set(lines.groupBy(load_id).agg(F.bit_xor(F.xxhash64("line_id"))).collect())
