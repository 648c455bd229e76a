"""Thresholds and expressions that convert days of inactivity and probabilities to 0/1 flags."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# A customer is active up to ACTIVE_DAYS idle days, and inactive beyond INACTIVE_DAYS.
ACTIVE_DAYS = 180
INACTIVE_DAYS = 365
# Minimum probability for flagging a reorder, and the reference date for counting idle days.
REORDER_PROBABILITY = 0.7
DEFAULT_AS_OF = datetime.date(2024, 1, 1)


def days_until(as_of: datetime.date, date_col: str) -> Column:
    """Return the number of days from `date_col` to `as_of`, negative if `date_col` is later."""
    return F.datediff(F.lit(as_of), date_col).cast("bigint")


def is_active(idle_days_col: str, threshold: float = ACTIVE_DAYS) -> Column:
    """Return 1 if observed or predicted idle days are <= `threshold`, else 0; null if unknown."""
    return (F.col(idle_days_col) <= threshold).cast("int")


def activity_flags(idle_days_col: str) -> dict[str, Column]:
    """Return `active_flag` and `inactive_flag`. Both are 0 between the thresholds and for null."""
    return {
        "active_flag": F.zeroifnull(is_active(idle_days_col)),
        "inactive_flag": F.zeroifnull(
            (F.col(idle_days_col) > INACTIVE_DAYS).cast("int")
        ),
    }


def predicted_class(probability_col: str) -> Column:
    """Return 1 if the probability of being active exceeds 0.5, else 0."""
    return (F.col(probability_col) > 0.5).cast("int")


def reorder_flag(
    probability_col: str, threshold: float = REORDER_PROBABILITY
) -> Column:
    """Return 1 if the reorder probability is at least `threshold`, else 0."""
    return (F.col(probability_col) >= threshold).cast("int")
