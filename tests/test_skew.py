"""Test that skew-aware operators match the standard ones while splitting hot keys across tasks."""

import itertools
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rxcadence.operators import ordering
from rxcadence.operators.history import with_previous_purchase
from rxcadence.operators.skew import BROADCAST_BYTES_SETTING, LookupTable
from rxcadence.sources.tables import create_small_df
from tests.building import (
    PURCHASE_SCHEMA,
    parse_date,
    make_random_purchases,
    session_settings,
)
from tests.comparing import assert_same_rows


def largest_task_share(df) -> float:
    partition_ids = df.select("*", F.spark_partition_id().alias("task")).toPandas()[
        "task"
    ]
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, at_any_size, how):
    keys = [1] * 40 + [None] * 20 + [9] * 20 + [2, 3, 4]
    df = create_small_df(spark, enumerate(keys), "line_id bigint, key int")
    lookup_df = create_small_df(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key int, text string"
    )
    assert_same_rows(
        LookupTable(lookup_df, ["key"]).attach(df, how), df.join(lookup_df, "key", how)
    )


def test_skewed_join_key_is_split_across_partitions(spark, as_if_large):
    df = spark.range(900).selectExpr("id AS line_id", "if(id < 600, 0, id) AS key")
    joined_df = LookupTable(spark.range(900).toDF("key"), ["key"]).attach(df)
    assert largest_task_share(joined_df) < 0.25


def test_broadcast_threshold_applies_to_uncompressed_size(spark):
    df = spark.range(0, 2_000, 1, 1).withColumn("text", F.repeat(F.lit("x"), 1_000))
    assert LookupTable(df, ["id"]).is_small
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "1000000"}):
        assert not LookupTable(df, ["id"]).is_small


def test_compressible_table_over_default_threshold_is_not_broadcast(spark):
    df = spark.range(0, 20_000, 1, 1).withColumn("text", F.repeat(F.lit("x"), 10_000))
    assert not LookupTable(df, ["id"]).is_small


@pytest.mark.parametrize("seed", [1, 2])
def test_previous_purchase_matches_sequential_reference(spark, at_any_size, seed):
    purchases = make_random_purchases(300, seed)
    expected = {}
    last_purchase = {}
    last_known_product = {}
    sorted_purchases = sorted(
        purchases, key=lambda row: (row[3] or parse_date("0001-01-01"), row[:2])
    )
    for line_id, match_no, customer, date, product, drug_class, _ in sorted_purchases:
        previous = last_purchase.get(customer, (None, None, None))
        gap_days = (date - previous[2]).days if date and previous[2] else None
        expected[line_id, match_no] = (
            *previous,
            *last_known_product.get(customer, (None, None)),
            gap_days,
        )
        last_purchase[customer] = (product, drug_class, date)
        if product is not None:
            last_known_product[customer] = (product, drug_class)

    actual = with_previous_purchase(
        create_small_df(spark, purchases, PURCHASE_SCHEMA)
    ).collect()
    assert len(actual) == len(purchases)
    assert {row[:2]: row[7:] for row in actual} == expected


def test_single_customer_day_is_split_across_partitions(spark, as_if_large):
    purchases = [
        (line_id, 1, 1, parse_date("2023-03-01"), 10, "A10", 30.0)
        for line_id in range(700)
    ]
    history_df = with_previous_purchase(
        create_small_df(spark, purchases, PURCHASE_SCHEMA)
    )
    assert largest_task_share(history_df) < 0.25
    assert history_df.where("days_since_prev = 0").count() == 699


def test_positions_are_consecutive_in_sort_order(spark, at_any_size):
    values = [None, *random.Random(1).sample(range(10_000), 500)]
    numbered_df = ordering.with_position(
        create_small_df(spark, zip(values), "value int"), ["value"]
    )
    assert [tuple(row) for row in numbered_df.collect()] == list(
        zip([None, *sorted(values[1:])], itertools.count(1))
    )


def test_positions_restart_in_each_group(spark, at_any_size):
    rows = [((None, "a", "a", "a", "b")[step % 5], step) for step in range(200)]
    df = create_small_df(spark, rows, "name string, step int")
    for name, step, position in ordering.with_group_position(
        df, ["name"], ["step"]
    ).collect():
        assert position == sum(other_name == name for other_name, _ in rows[: step + 1])


def test_running_totals_continue_across_range_partitions(spark, at_any_size):
    rng = random.Random(2)
    groups = ["heavy"] * 5 + [None, None, "a", "b"]
    rows = [(rng.choice(groups), step, rng.randrange(-3, 9)) for step in range(400)]
    df = create_small_df(spark, rows, "name string, step int, amount int")
    actual = ordering.with_running_totals(
        df, ["name"], [F.desc("step")], ["amount"]
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        group = [(step, amount) for name, step, amount in rows if name == row.name]
        assert row.running_amount == sum(
            amount for step, amount in group if step >= row.step
        )
        assert row.total_amount == sum(amount for _, amount in group)


def test_medians_are_exact(spark, at_any_size):
    rng = random.Random(3)
    rows = [("distinct", rng.gauss(0, 1)) for _ in range(300)]
    rows += [("tied", float(rng.randrange(3))) for _ in range(101)]
    rows += [
        ("pair", 60.0),
        ("pair", 90.0),
        ("pair", None),
        ("single", -1.0),
        ("unknown", None),
    ]
    values_by_group = defaultdict(list)
    for name, value in rows:
        values_by_group[name] += [] if value is None else [value]

    counts_df = ordering.value_counts(
        create_small_df(spark, rows, "name string, x double"), ["name"], "x"
    )
    actual = {
        row.name: row
        for row in ordering.compute_median_and_mean(counts_df, ["name"]).collect()
    }
    assert actual.pop("unknown")[1:] == (None, None)
    for name, row in actual.items():
        assert row["median"] == statistics.median(values_by_group[name])
        assert row["mean"] == pytest.approx(statistics.fmean(values_by_group[name]))


def test_near_ties_are_ranked_by_name(spark):
    rows = [("c", 0.5 + 1e-12), ("b", 0.5), ("a", 0.4), ("d", 0.6)]
    df = create_small_df(spark, rows, "name string, size double")
    ranked_df = ordering.with_tolerant_rank(df, [], F.col("size"), "name", "place")
    assert [row.name for row in ranked_df.orderBy("place").collect()] == [
        "d",
        "b",
        "c",
        "a",
    ]
