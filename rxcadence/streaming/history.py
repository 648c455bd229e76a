"""Persistent purchase state for the incremental jobs.

Lines can arrive arbitrarily late, so full histories must be retained. They are stored in tables
rather than in per-customer streaming state, which a single very large customer would overflow.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxcadence.columns import HISTORY_ORDER, PRODUCT
from rxcadence.operators.adherence import HAS_PRODUCT, supply_counts, supply_stats
from rxcadence.operators.cohorts import filter_by_customers
from rxcadence.operators.skew import LookupTable
from rxcadence.sources.batches import AppendTable, CustomerTable, UpsertTable
from rxcadence.sources.outputs import OutputFolder
from rxcadence.sources.workspace import materialize

HISTORY_SORT_KEY = f"struct({', '.join(HISTORY_ORDER)})"
PRODUCT_SCHEMA = "pharm_no bigint, product_atc string"
PURCHASE_SCHEMA = (
    "line_id bigint, match_no int, cust_no bigint, transaction_dte date,"
    f" {PRODUCT_SCHEMA}, mixed_dot double"
)


class PurchaseBatch(NamedTuple):
    """A batch's `purchases`, its customers' `last_purchases` from previous batches, and the
    `late_customers` with a new purchase that sorts before one of their last purchases.
    """

    purchases: DataFrame
    last_purchases: DataFrame
    late_customers: DataFrame


class PurchaseHistory:
    """Full purchase history bucketed by customer, plus a small table of each one's last purchases.

    Lines that arrive in order need only the small table.
    """

    def __init__(self, output: OutputFolder, name: str):
        self.purchases = CustomerTable(output, f"{name}_history", PURCHASE_SCHEMA)
        schema = f"{PURCHASE_SCHEMA}, has_product boolean"
        keys = ["cust_no", "has_product"]
        self._last = UpsertTable(output, f"{name}_last_purchases", schema, keys)

    def add(self, batch_id: int, batch_df: DataFrame) -> PurchaseBatch:
        """Write a batch idempotently and return it with its prior purchases and late customers."""
        incoming = self.purchases.add(batch_id, batch_df)
        previous = out_of_order = incoming.limit(0)
        if self._last.batches(before=batch_id):
            previous = materialize(
                filter_by_customers(
                    self._last.read(batch_id).drop("has_product"), incoming
                )
            )
            out_of_order = previous.join(
                get_first_sort_keys(incoming), "cust_no"
            ).filter(f"{HISTORY_SORT_KEY} > first")
        latest = last_purchases(incoming.unionByName(previous))
        self._last.add(batch_id, latest.withColumn("has_product", F.expr(HAS_PRODUCT)))
        return PurchaseBatch(incoming, previous, out_of_order.select("cust_no"))

    def of(self, customers: DataFrame, before: int) -> DataFrame:
        """Return the purchases of `customers` from batches with an ID less than `before`."""
        candidates = self.purchases.read_buckets_of(customers, before)
        return (
            filter_by_customers(candidates, customers)
            if candidates.inputFiles()
            else candidates
        )


class ProductMedians:
    """Days-of-therapy value counts per product, and the medians in effect for each batch."""

    def __init__(self, output: OutputFolder):
        counts_schema = f"{PRODUCT_SCHEMA}, value double, occurrences bigint"
        self._counts = AppendTable(output, "supply_counts", counts_schema)
        self.in_force = UpsertTable(
            output,
            "product_medians",
            f"{PRODUCT_SCHEMA}, median_dot_per_product double",
            PRODUCT,
        )

    def count(self, batch_id: int, purchases: DataFrame) -> None:
        self._counts.add(batch_id, supply_counts(purchases))

    def update(
        self, batch_id: int, only_new: bool = False
    ) -> tuple[LookupTable, DataFrame]:
        """Upsert medians computed from all counts. Return the full lookup and the changed rows."""
        medians = supply_stats(self._counts.read()).drop("mean_dot_per_product")
        if only_new:
            medians = medians.join(
                self.in_force.read(before=batch_id), list(PRODUCT), "left_anti"
            )
        changed_medians = self.in_force.add_changed(batch_id, medians)
        return (
            LookupTable(self.in_force.read(before=batch_id + 1), PRODUCT),
            changed_medians,
        )


def get_first_sort_keys(purchases: DataFrame) -> DataFrame:
    """Return each customer's minimum history sort key in `purchases` as the `first` column."""
    return purchases.groupBy("cust_no").agg(F.expr(f"min({HISTORY_SORT_KEY}) AS first"))


def last_purchases(purchases: DataFrame) -> DataFrame:
    """Return each customer's lookback rows: the last purchase with a product and the last without."""
    row_struct = f"struct({', '.join(purchases.columns)})"
    grouped = purchases.groupBy("cust_no", F.expr(HAS_PRODUCT))
    return grouped.agg(
        F.expr(f"max_by({row_struct}, {HISTORY_SORT_KEY}) AS purchase")
    ).select("purchase.*")
