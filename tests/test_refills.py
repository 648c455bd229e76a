"""Test refill metrics against hand-calculated results for a small set of purchases."""

import math

import pytest
from pytest import approx

from rxcadence.functions.refills import prevailing_trend, risk_scores
from rxcadence.operators import adherence, cohorts, customers, trends
from rxcadence.operators.enrichment import enrich_orders, audit_enrichment_stages
from rxcadence.operators.features import fill_numeric_nulls
from rxcadence.operators.history import with_switch_affinity
from rxcadence.plans import customers as customer_jobs
from rxcadence.plans import lines as line_jobs
from rxcadence.plans import refills as refill_jobs
from rxcadence.sources.tables import OrderData, create_small_df
from tests.building import PURCHASE_SCHEMA, parse_date, load, get_latest_output_path

# Customer, date, product and days of therapy. Median supply per product is 30, 75 and 0 days.
HISTORIES = [
    (1, "2023-01-01", 10, 30),
    (1, "2023-04-11", 10, 30),
    (1, "2023-05-08", 10, 30),
    (1, "2023-06-10", 10, 30),
    (2, "2023-03-01", 20, 60),
    (2, "2023-03-31", 20, 60),
    (2, "2023-12-31", 20, 90),
    (3, "2022-06-01", 30, 0),
    (4, "2023-05-05", 10, 30),
    (4, "2023-05-05", 20, 90),
    (5, "2023-06-24", 30, 0),
    (5, "2023-07-04", 30, 0),
]


def make_purchases_df(spark, histories):
    rows = (
        (
            line_id,
            1,
            customer,
            parse_date(date),
            product,
            f"class {product}",
            days_supply,
        )
        for line_id, (customer, date, product, days_supply) in enumerate(histories)
    )
    return create_small_df(spark, rows, PURCHASE_SCHEMA)


def columns(df, sort_key):
    return df.orderBy(sort_key).toArrow().to_pydict()


@pytest.fixture(scope="module")
def refills(spark):
    return customers.materialize_history(make_purchases_df(spark, HISTORIES))


def test_refill_flags_at_thresholds_and_with_zero_supply(refills):
    actual = columns(refills, "line_id")
    expected_ratios = [
        None,
        100 / 30,
        0.9,
        1.1,
        None,
        0.4,
        275 / 75,
        None,
        None,
        0,
        None,
        None,
    ]
    assert actual["refill_ratio"] == expected_ratios
    assert actual["early_refill_flag"] == [0, 0, 0, 0, 0, 1, 0, 0, 0, 1, 0, 0]
    assert actual["late_refill_flag"] == [0, 1, 0, 0, 0, 0, 1, 0, 0, 0, 0, 0]


def test_adherence_per_customer(refills):
    actual = columns(adherence.summarize_adherence(refills), "cust_no")
    assert actual["mean_adherence_score"] == approx(
        [0.706061, 0.448864, None, 0.5, None], abs=1e-6
    )
    assert actual["median_refill_ratio"] == approx(
        [1.1, 2.033333, None, 0, None], abs=1e-6
    )
    assert actual["std_dev_refill_ratio"] == approx(
        [1.350857, 2.309882, None, None, None], abs=1e-6
    )


def test_trends_and_risk(refills):
    scored_df = trends.compute_composite_trends(
        refills, trends.latest_purchase_date(refills)
    )
    means = columns(scored_df.dropDuplicates(["cust_no"]), "cust_no")
    expected = [0.029016, 0.003635, None, 0.5, None]
    assert means["mean_composite_adherence_score"] == approx(expected, abs=1e-6)
    default = columns(trends.compute_trend_risk(scored_df), "cust_no")
    inflated = columns(
        trends.compute_trend_risk(scored_df, inflated_counts=True), "cust_no"
    )
    for risk in (default, inflated):
        assert risk["adherence_risk_score"] == [-0.5, 1, 0.5, 0.5, 0.5]
    assert (default["improving"][0], default["declining"][1]) == (4, 3)
    assert (inflated["improving"][0], inflated["declining"][1]) == (16, 9)


def test_switch_affinity(spark):
    actual = columns(
        with_switch_affinity(make_purchases_df(spark, HISTORIES)), "line_id"
    )
    expected = [0, 100 / 30, 0.9, 1.1, 0, 30 / 70, 275 / 70, 0, 0, 2, 0, 0]
    assert actual["product_switch_affinity"] == approx(expected)


def test_equal_switch_affinities_have_zero_stddev(spark):
    # The first non-null product scores 1 for its class change, the second 1 for its purchase gap.
    history = [
        (1, "2023-01-01", None, 49),
        (1, "2023-01-01", 10, 49),
        (1, "2023-02-19", 10, 49),
    ]
    purchases_df = make_purchases_df(spark, [*history, (2, None, None, 1)])
    (profile,) = customers.full_profile(purchases_df).collect()
    assert (profile.avg_switch_affinity, profile.std_switch_affinity) == (approx(1), 0)
    assert (profile.total_products_bought, profile.frequency) == (3, 2)
    assert profile.most_purchased_product == ["class 10"]


def test_tied_trend_counts_never_resolve_to_improving(spark):
    expected = {
        (2, 1, 1): "Improving",
        (2, 1, 2): "Declining",
        (2, 2, 1): "Stable",
        (0, 1, 1): "Stable",
    }
    counts_df = create_small_df(
        spark, expected, "improving bigint, stable bigint, declining bigint"
    )
    labelled_rows = (
        counts_df.withColumns(risk_scores()).withColumns(prevailing_trend()).collect()
    )
    assert {row[:3]: row.dominant_refill_trend for row in labelled_rows} == expected


def test_customer_labels_use_latest_order_line(spark):
    rows = [
        (days or 0, days or 0, parse_date("2023-01-02"), days)
        for days in (None, 180, 181, 365, 366)
    ]
    rows += [
        (900, 0, parse_date("2023-01-01"), 5),
        (901, 180, None, 999),
        (1, 181, parse_date("2023-01-02"), 5),
    ]
    schema = "line_id bigint, cust_no bigint, transaction_dte date, days_since_last_order bigint"
    actual = columns(
        customers.compute_customer_labels(create_small_df(spark, rows, schema)),
        "cust_no",
    )
    assert actual["days_since_last_order"] == [None, 180, 181, 365, 366]
    assert actual["active_flag"] == [0, 1, 0, 0, 0]
    assert actual["inactive_flag"] == [0, 0, 0, 0, 1]


def test_enrichment_drops_and_fans_out_lines(spark):
    lines = [
        (1, 7, 10, 100, "A10", "a10 b1-22", None),
        (2, None, 10, 200, "", "", 2.0),
        (3, 7, 10, 100, None, "A10", 2.0),
        (4, 8, 10, 999, "A10", "A10", 2.0),
        (5, 8, 10, None, "A10", "A10", 2.0),
    ]
    articles = [
        (*keys, *"abcd", 1.0) for keys in ((100, 1), (100, None), (200, 2), (None, 1))
    ]
    data = OrderData(
        create_small_df(
            spark,
            lines,
            "line_id bigint, cust_no bigint, pharm_no bigint, official_pharmacode bigint,"
            " product_atc_who string, product_atc_ephmra string, product_dot_unit_pcg double",
        ),
        create_small_df(
            spark,
            articles,
            "pharmacode bigint, art_anr bigint, art_basename string, art_fullname string,"
            " art_form string, conct string, art_multipl double",
        ),
        create_small_df(
            spark,
            [(1, "zinc", "COMBI"), (1, "Zinc", "COMBI"), (None, "Iron", "MONO")],
            "art_anr bigint, moltext string, mono_combi string",
        ),
    )
    selected_cols = (
        "line_id",
        "match_no",
        "art_anr",
        "moltext",
        "product_atc",
        "product_dot_unit_pcg",
    )
    assert [
        tuple(row)
        for row in enrich_orders(data)
        .select(*selected_cols)
        .orderBy(*selected_cols)
        .collect()
    ] == [
        (1, 1, None, None, "a10 b1", 1.0),
        (1, 2, 1, "Zinc", "a10 b1", 1.0),
        (1, 3, 1, "zinc", "a10 b1", 1.0),
        (2, 1, 2, None, "", 2.0),
    ]
    audit = columns(audit_enrichment_stages(data), "stage_no")
    assert audit["row_count"] == [5, 5, 7, 4, 3, 3]
    assert audit["line_count"] == [5, 3, 3, 2, 1, 1]


def test_segment_filter_matches_exactly_unless_disabled(spark):
    lines_df = create_small_df(
        spark, zip(["Skin", "skin", "Skin ", None]), "product_segment string"
    )
    row_counts = {
        segment: cohorts.filter_by_segment(lines_df, segment).count()
        for segment in ("Skin", None, "", "aLL")
    }
    assert row_counts == {"Skin": 1, None: 4, "": 4, "aLL": 4}


def test_only_numeric_nulls_are_filled(spark):
    schema = "a int, b double, c double, d string, e bigint"
    df = create_small_df(spark, [(None, None, math.nan, None, None)], schema)
    filled_df = fill_numeric_nulls(df, exempt=["e"])
    assert filled_df.dtypes == df.dtypes
    assert list(filled_df.first()) == approx([0, 0, math.nan, None, None], nan_ok=True)


def test_stored_feature_table_has_all_columns_and_fills_numeric_nulls(
    spark, rough_dir, tmp_path
):
    refill_jobs.order_features(spark, rough_dir, str(tmp_path))
    feature_table = load(tmp_path, "order_features")
    expected_cols = {
        *load(rough_dir, "order_lines").column_names,
        *risk_scores(),
        *prevailing_trend(),
    }
    assert expected_cols <= set(feature_table.column_names)
    numeric_cols = feature_table.to_pandas().select_dtypes("number").columns
    assert {name for name in numeric_cols if feature_table[name].null_count} <= {
        "days_since_last_order"
    }


def test_sorted_history_preserves_order_across_part_files(
    spark, rough_dir, tmp_path, as_if_large
):
    line_jobs.sort_history(spark, rough_dir, str(tmp_path))
    assert len(list(get_latest_output_path(tmp_path, "history").glob("part-*"))) > 1
    positions = load(tmp_path, "history")["position"].to_pylist()
    assert positions == list(range(1, load(rough_dir, "order_lines").num_rows + 1))


def test_profile_plan_prunes_columns_and_avoids_python_udfs(spark, rough_dir, capsys):
    customer_jobs.customer_profile_extended(spark, rough_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "IsNotNull(product_atc_who)" in plan
    for forbidden in (
        "fault_",
        "product_company",
        "Python",
        "NestedLoop",
        "SinglePartition",
    ):
        assert forbidden not in plan
