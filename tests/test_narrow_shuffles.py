"""Check that values derivable from a row's other columns are not shuffled."""

from rxcadence.functions.refills import refill_metrics
from rxcadence.operators.history import with_previous_purchase
from rxcadence.plans import training
from tests.test_plans import filter_nodes_by_name, get_plan_nodes


def test_history_is_shuffled_and_sorted_once_without_redundant_columns(
    spark, at_any_size, capsys
):
    purchases_df = spark.range(60).selectExpr(
        "id AS line_id",
        "int(id % 2) AS match_no",
        "id % 3 AS cust_no",
        "date_add(DATE '2023-01-01', int(id DIV 10)) AS transaction_dte",
        "id AS pharm_no",
        "string(id % 4) AS product_atc",
        "id / 2 AS mixed_dot",
    )
    history_df = with_previous_purchase(purchases_df)
    plan = get_plan_nodes(history_df, capsys)
    for node_name in ("Exchange", "Sort"):
        (node,) = (
            node
            for node in filter_nodes_by_name(plan, node_name)
            if "mixed_dot#" in node
        )
        assert "_previous#" not in node and "_supply#" not in node
    actual = dict(history_df.select("line_id", "prev_pharm_no").collect())
    assert actual == {
        line_id: line_id - 3 if line_id >= 3 else None for line_id in range(60)
    }


def test_refill_metrics_are_computed_after_join_with_order_lines(
    spark, rough_dir, capsys
):
    plan = get_plan_nodes(training.training_table(spark, rough_dir), capsys)
    (refill_projection,) = (node for node in plan if "AS _refill#" in node)
    assert "prev_median_dot" in refill_projection
    assert not any(name in refill_projection for name in refill_metrics())
