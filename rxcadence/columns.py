"""Column name groups shared across the library."""

from __future__ import annotations

from collections.abc import Iterable

# An order line can match several catalog rows, so enriched rows need a composite key.
ROW_KEY = ("line_id", "match_no")
PRODUCT = ("pharm_no", "product_atc")
CUSTOMER_PRODUCT = ("cust_no", *PRODUCT)
HISTORY_ORDER = ("transaction_dte", *ROW_KEY)

PURCHASE = (*ROW_KEY, "cust_no", "transaction_dte", *PRODUCT)
ARTICLE = (
    "art_anr",
    "art_basename",
    "art_fullname",
    "art_form",
    "conct",
    "art_multipl",
)
MOLECULE = ("moltext", "mono_combi")
ENRICHED_LINE = (*PURCHASE, "mixed_dot", "product_dot_unit_pcg", *ARTICLE, *MOLECULE)

PREVIOUS_PURCHASE = (
    "prev_pharm_no",
    "prev_product_atc",
    "prev_transaction_dte",
    "days_since_prev",
)
SWITCHING = (
    "mixed_mean_dot",
    "normalized_mixed_dot",
    "time_factor",
    "atc_similarity_factor",
    "product_change_factor",
    "product_switch_affinity",
)
REFILL_METRICS = (
    "prev_median_dot",
    "refill_ratio",
    "early_refill_flag",
    "late_refill_flag",
    "adherence_score",
)
REFILL = (*PURCHASE, "days_since_prev", *REFILL_METRICS)
AFFINITY = (
    "unique_therapeutic_classes",
    "total_products_bought",
    "product_affinity_score",
)

ERROR_PREFIX = "fault_"
LABEL = "active_flag"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Return the names as backtick-quoted SQL identifiers."""
    return [f"`{name}`" for name in names]


def column_array_sql(names: Iterable[str], data_type: str = "double") -> str:
    """Return SQL that combines the named columns into an array of `data_type`."""
    return f"CAST(array({', '.join(quote_identifiers(names))}) AS array<{data_type}>)"


def string_array_sql(values: Iterable[str]) -> str:
    """Return SQL for a string array literal. Values are hex-encoded to avoid escaping."""
    literals = (f"X'{value.encode().hex()}'" for value in values)
    return f"CAST(array({', '.join(literals)}) AS array<string>)"
