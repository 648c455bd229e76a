"""Check for leakage: lapse features use only days before the cutoff, labels only days from it on."""

import pytest
from pytest import approx
from rxcadence.operators.lapses import observed_lapses
from rxcadence.sources.tables import create_small_df
from tests.building import PURCHASE_SCHEMA, parse_date


def test_feature_window_ends_and_label_window_starts_at_cutoff(spark):
    histories = {
        1: ["2023-06-30", "2023-07-01"],
        2: ["2023-06-01", "2023-07-30"],
        3: ["2023-06-01", "2023-07-31", None],
        4: ["2023-01-02"],
        5: ["2023-01-01", "2023-07-10"],
        6: ["2023-07-10"],
        7: [None],
    }
    purchases = [
        (customer, date) for customer, history in histories.items() for date in history
    ]
    rows = [
        (
            line_id,
            1,
            customer,
            parse_date(date),
            10,
            "A10",
            30.0 if date and date < "2023-07" else 900.0,
        )
        for line_id, (customer, date) in enumerate(purchases)
    ]
    rows.append((99, 1, 4, parse_date("2023-07-15"), None, "A10", 30.0))
    lapses_df = observed_lapses(
        create_small_df(spark, rows, PURCHASE_SCHEMA), parse_date("2023-07-31"), 30
    )
    examples = lapses_df.collect()
    outcomes = {row.cust_no: (row.idle_days, row.lapse_flag) for row in examples}
    assert outcomes == {1: (1, 0), 2: (30, 0), 3: (30, 1), 4: (180, 1)}
    assert {(row.total_products_bought, row.avg_order_value) for row in examples} == {
        (1, 30.0)
    }


def test_rejects_horizon_of_zero_days(spark):
    with pytest.raises(ValueError, match="at least one day"):
        observed_lapses(
            create_small_df(spark, [], PURCHASE_SCHEMA), parse_date("2023-07-31"), 0
        )
