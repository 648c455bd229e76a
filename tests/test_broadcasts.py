"""Check that broadcast tables stay small regardless of the number of customers and purchases."""

import re
from functools import partial

import pytest

from rxcadence.operators import customers, skew
from rxcadence.operators.history import with_previous_purchase
from rxcadence.operators.lapses import observed_lapses
from rxcadence.operators.ordering import with_running_totals
from rxcadence.sources.tables import create_small_df
from tests.building import (
    PURCHASE_SCHEMA,
    parse_date,
    make_random_purchases,
    session_settings,
)


@pytest.fixture
def bought(spark):
    return create_small_df(spark, make_random_purchases(200, seed=1), PURCHASE_SCHEMA)


def get_broadcast_join_keys(df, capsys) -> list[str]:
    """Execute `df` and return the keys of each broadcast hash join in its initial or final plan."""
    assert df.collect()
    df.explain()
    plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    return re.findall(r"BroadcastHashJoin \[(.*?)\]", plan)


@pytest.mark.parametrize(
    "profile",
    [
        customers.basic_profile,
        customers.extended_profile,
        customers.full_profile,
        partial(observed_lapses, as_of=parse_date("2024-01-01"), horizon=180),
    ],
)
def test_customer_tables_are_not_broadcast(bought, capsys, profile):
    assert "cust_no" not in get_broadcast_join_keys(profile(bought), capsys)


def test_skewed_history_broadcast_joins_only_on_hashed_key(spark, bought, capsys):
    with session_settings(spark, {skew.SLICE_ROWS_SETTING: "7"}):
        join_keys = get_broadcast_join_keys(with_previous_purchase(bought), capsys)
    assert set(join_keys) == {"xxhash64(_key, 42)"}


def test_running_totals_broadcast_join_offsets_on_hashed_key(
    spark, as_if_large, capsys
):
    df = spark.range(1_000).selectExpr("id % 3 AS name", "id AS step")
    totals_df = with_running_totals(df, ["name"], ["step"], ["step"])
    assert set(get_broadcast_join_keys(totals_df, capsys)) == {"xxhash64(_piece, 42)"}


def test_hash_collisions_do_not_cause_false_matches(spark):
    # xxhash64 skips nulls, so the first three keys collide.
    keys = [
        (1, None, None),
        (None, 1, None),
        (None, None, 1),
        (None, None, None),
        (1, 1, 1),
    ]
    rows = [(row_id, *key) for row_id, key in enumerate(keys)]
    df = create_small_df(spark, rows, "id int, a int, b int, c int").selectExpr(
        "id", "struct(a, b, c) AS key"
    )
    assert df.selectExpr("xxhash64(key)").distinct().count() == 3
    lookup_df = df.filter("id IN (0, 1, 3)").withColumnRenamed("id", "found")
    joined_rows = (
        skew.broadcast_left_join(df, lookup_df, "key").select("id", "found").collect()
    )
    assert sorted(joined_rows) == [(0, 0), (1, 1), (2, None), (3, 3), (4, None)]
