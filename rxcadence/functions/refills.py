"""Column expressions for refill timing, product switching and trend risk.

Each function returns a dict of column names to expressions for `DataFrame.withColumns`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A refill is on time if its gap is 90% to 110% of the previous purchase's days of supply.
EARLY_RATIO = 0.9
LATE_RATIO = 1.1

# Numeric encoding of `refill_trend`.
TRENDS = {"improving": 1, "stable": 0, "declining": -1}


def refill_metrics(
    early: float = EARLY_RATIO, late: float = LATE_RATIO
) -> dict[str, Column]:
    """Compute refill metrics from `days_since_prev / prev_median_dot`. Flags are 0 if null."""
    ratio = "try_divide(days_since_prev, prev_median_dot)"
    return {
        "refill_ratio": F.expr(ratio),
        "early_refill_flag": F.expr(f"if({ratio} < {early}D, 1, 0)"),
        "late_refill_flag": F.expr(f"if({ratio} > {late}D, 1, 0)"),
        "adherence_score": F.expr(f"1 / (1 + abs({ratio} - 1))"),
    }


def change_factors() -> dict[str, Column]:
    """Flag drug class and product changes since the previous purchase. Nulls count as no change."""
    return {
        "atc_similarity_factor": F.expr("if(product_atc <> prev_product_atc, 1, 0)"),
        "product_change_factor": F.expr("if(pharm_no <> prev_pharm_no, 1, 0)"),
    }


def switch_scores(change_flags: dict[str, Column] | None = None) -> dict[str, Column]:
    """Score how a purchase differs from the previous one, given the customer's `mixed_mean_dot`.

    Pass `change_flags` to reuse precomputed `change_factors`.
    """
    time_factor = F.expr("zeroifnull(try_divide(days_since_prev, mixed_mean_dot))")
    change_flags = change_flags or change_factors()
    return {
        "normalized_mixed_dot": F.expr(
            "zeroifnull(mixed_dot) - zeroifnull(mixed_mean_dot)"
        ),
        "time_factor": time_factor,
        **change_flags,
        "product_switch_affinity": sum(change_flags.values(), start=time_factor),
    }


def gap_trend() -> dict[str, Column]:
    """Classify the recent vs. overall mean gap: improving (shorter), declining (longer), stable."""
    trend = "int(zeroifnull(sign(mean_refill_gap_overall - mean_refill_gap_recent)))"
    cases = " ".join(
        f"WHEN {value} THEN '{name.title()}'" for name, value in TRENDS.items()
    )
    return {
        "refill_trend": F.expr(trend),
        "trend_label": F.expr(f"CASE {trend} {cases} END"),
    }


def risk_scores() -> dict[str, Column]:
    """Compute proportions and risk (-0.5 to 1) from `improving`, `stable`, `declining` counts."""
    total = "(improving + stable + declining)"
    return {
        **{f"proportion_{name}": F.expr(f"{name} / {total}") for name in TRENDS},
        "itd_ratio": F.expr("improving / (declining + 1)"),
        "adherence_risk_score": F.expr(
            f"(declining + 0.5D * (stable - improving)) / {total}"
        ),
    }


def prevailing_trend() -> dict[str, Column]:
    """Return the most frequent trend's label, flags and totals. Ties never resolve to improving."""
    trend = (
        "CASE WHEN improving > greatest(stable, declining) THEN 'Improving' "
        "WHEN declining > stable THEN 'Declining' ELSE 'Stable' END"
    )
    flags = {
        name: f"int({trend} = '{name.title()}')"
        for name in ("improving", "declining", "stable")
    }
    return {
        "dominant_refill_trend": F.expr(trend),
        "dominant_refill_trend_count": F.expr(
            " + ".join(f"{flag} * {name}" for name, flag in flags.items())
        ),
        **{f"{name}_flag": F.expr(flag) for name, flag in flags.items()},
        **{
            f"num_{name}_products": F.expr(f"{flag} * (improving + stable + declining)")
            for name, flag in flags.items()
        },
        "avg_adherence_risk_score": F.col("adherence_risk_score"),
    }
