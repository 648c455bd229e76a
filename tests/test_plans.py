"""Check physical plan properties that matter only at scale and are not visible in query results."""

import re

from rxcadence.operators import ordering
from rxcadence.operators.features import LineFeatures
from rxcadence.plans import lines, training
from rxcadence.sources import workspace
from rxcadence.sources.batches import UpsertTable
from rxcadence.sources.outputs import OutputFolder
from rxcadence.sources.tables import read_order_data
from tests.building import session_settings


def get_plan_nodes(df, capsys) -> list[str]:
    """Return the description of each physical plan node, each starting with the node name."""
    df.explain("formatted")
    return re.split(r"\n\(\d+\) ", capsys.readouterr().out)[1:]


def filter_nodes_by_name(plan: list[str], name: str) -> list[str]:
    return [node for node in plan if node.startswith(name)]


def test_enrichment_pushes_down_filters_and_does_not_shuffle(spark, rough_dir, capsys):
    plan = get_plan_nodes(lines.enriched_lines(spark, rough_dir), capsys)
    (scan,) = (node for node in filter_nodes_by_name(plan, "Scan") if "line_id" in node)
    assert "IsNotNull(product_atc_who)" in scan
    assert "fault_" not in scan
    assert not filter_nodes_by_name(plan, "Exchange")


def test_wide_rows_are_shuffled_once_on_line_id(spark, rough_dir, capsys):
    plan = get_plan_nodes(
        LineFeatures.of(read_order_data(spark, rough_dir)).table(), capsys
    )
    (shuffle,) = (
        node for node in filter_nodes_by_name(plan, "Exchange") if "_line#" in node
    )
    assert "hashpartitioning(line_id" in shuffle
    assert not any("Python" in node or "regexp_replace" in node for node in plan)


def test_refill_measures_scan_order_lines_once(spark, rough_dir, monkeypatch):
    input_files, original_store = [], workspace._store

    def store_spy(rows, scope):
        input_files.extend(rows.inputFiles())
        return original_store(rows, scope)

    monkeypatch.setattr(workspace, "_store", store_spy)
    input_files += LineFeatures.of(
        read_order_data(spark, rough_dir)
    ).measures.inputFiles()
    assert sum("order_lines" in path for path in input_files) == 1


def test_ranges_are_sorted_once_and_not_hash_partitioned(spark, capsys):
    df = spark.range(1_000).selectExpr("id % 3 AS name", "id AS step")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        positions_plan = get_plan_nodes(
            ordering.with_group_position(df, ["name"], ["step"]), capsys
        )
        totals_plan = get_plan_nodes(
            ordering.with_running_totals(df, ["name"], ["step"], ["step"]), capsys
        )
    assert not filter_nodes_by_name(
        positions_plan, "Exchange"
    ) and not filter_nodes_by_name(positions_plan, "Sort")
    (shuffle,) = (
        node
        for node in filter_nodes_by_name(totals_plan, "Exchange")
        if "REPARTITION" in node
    )
    assert "hashpartitioning" not in shuffle
    assert not any("hashpartitioning(_range" in node for node in totals_plan)


def test_categories_are_encoded_before_shuffle(spark, rough_dir, capsys):
    plan = get_plan_nodes(training.training_table(spark, rough_dir), capsys)
    encoder = filter_nodes_by_name(plan, "ArrowEvalPython")[0]
    shuffle = filter_nodes_by_name(plan, "Exchange")[0]
    assert "product_company" in encoder
    assert plan.index(encoder) < plan.index(shuffle)
    assert not any("regexp_replace" in node or "fault_" in node for node in plan)


def test_read_after_small_upsert_does_not_shuffle_base_table(spark, tmp_path, capsys):
    table = UpsertTable(
        OutputFolder(spark, str(tmp_path)), "table", "id bigint", ["id"]
    )
    table.add(0, spark.range(1_000))
    table.add(1, spark.range(3))
    plan = get_plan_nodes(table.read(), capsys)
    assert (
        len(filter_nodes_by_name(plan, "Exchange"))
        == len(filter_nodes_by_name(plan, "BroadcastHashJoin"))
        == 1
    )
    assert table.read().count() == 1_000
