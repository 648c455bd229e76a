"""Point-in-time customer profiles, labelled by whether the customer later lapsed (churned)."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxcadence.functions.activity import ACTIVE_DAYS, days_until
from rxcadence.operators.adherence import HAS_PRODUCT
from rxcadence.operators.customers import full_profile
from rxcadence.operators.skew import disable_broadcast

LAPSE_LABEL = "lapse_flag"
# Feature columns included in the forecast output.
FORECAST_COLUMNS = (
    "idle_days",
    "frequency",
    "mean_adherence_score",
    "adherence_risk_score",
)


def build_active_profiles(purchases: DataFrame, as_of: datetime.date) -> DataFrame:
    """Build the full profile and `idle_days` for each customer who is active on `as_of`.

    Only purchases before that date are used, including for product medians and trends.
    """
    profiles = full_profile(purchases.filter(F.col("transaction_dte") < as_of))
    profiles_with_idle_days = profiles.withColumn(
        "idle_days", days_until(as_of, "last_order_date")
    )
    return profiles_with_idle_days.filter(F.col("idle_days") <= ACTIVE_DAYS)


def observed_lapses(
    purchases: DataFrame, as_of: datetime.date, horizon: int
) -> DataFrame:
    """Return the profiles active `horizon` days before `as_of`, flagged if no purchase followed.

    Only purchases of known products count, consistent with the profile's last order date.
    """
    if horizon < 1:
        raise ValueError("the horizon must be at least one day")
    cutoff_date = as_of - datetime.timedelta(days=horizon)
    purchase_date = F.col("transaction_dte")
    horizon_purchases = purchases.filter(HAS_PRODUCT).filter(
        (purchase_date >= cutoff_date) & (purchase_date < as_of)
    )
    retained_customers = horizon_purchases.select("cust_no").distinct()
    return (
        build_active_profiles(purchases, cutoff_date)
        .join(
            disable_broadcast(retained_customers.withColumn(LAPSE_LABEL, F.lit(0))),
            "cust_no",
            "left",
        )
        .fillna({LAPSE_LABEL: 1})
    )
