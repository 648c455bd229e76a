"""Test the training table's shuffle and write volume when summaries are too large to broadcast."""

import pytest

from rxcadence.operators.features import LineFeatures, _pack_columns
from rxcadence.operators.skew import SLICE_ROWS_SETTING, CoPartitioner
from rxcadence.plans import training, training_sql
from rxcadence.sources.outputs import OutputFolder
from tests.building import get_latest_output_path, session_settings
from tests.comparing import assert_same_rows, run_sql
from tests.test_plans import filter_nodes_by_name, get_plan_nodes


@pytest.fixture
def large_summaries(spark, monkeypatch):
    original_build = LineFeatures.of

    def build_without_broadcast(*args):
        features = original_build(*args)
        features.summaries.is_small = False
        return features

    monkeypatch.setattr(LineFeatures, "of", build_without_broadcast)
    with session_settings(spark, {SLICE_ROWS_SETTING: "7"}):
        yield


def test_summaries_fan_out_only_after_shuffle(
    spark, rough_dir, large_summaries, capsys
):
    df = training.training_table(spark, rough_dir)
    shuffles = filter_nodes_by_name(get_plan_nodes(df, capsys), "Exchange")
    (summary_shuffle,) = (node for node in shuffles if "mean_adherence_score#" in node)
    assert "line_id#" not in summary_shuffle
    assert len(shuffles) == 3
    assert_same_rows(df, run_sql(training_sql.TRAINING_TABLE_SQL, rough_dir))


def test_copartitioner_splits_only_skewed_keys(spark, as_if_large):
    df = spark.range(900).selectExpr(
        "id",
        "if(id < 300, 0, id DIV 5) AS customer",
        "if(id < 200, 0, id % 50) AS product",
    )
    join_keys = ["customer", "product"]
    partitioner = CoPartitioner(df, join_keys, "id")
    lookup_df = partitioner.of_table(df.select(join_keys).distinct())
    joined_pdf = (
        partitioner.of_rows(df).join(lookup_df, ["_part", *join_keys]).toPandas()
    )
    assert sorted(joined_pdf.id) == list(range(900))
    assert (
        joined_pdf[joined_pdf.customer > 0].groupby("customer")["_part"].nunique().max()
        == 1
    )
    assert (
        joined_pdf[joined_pdf.id < 200]["_part"].nunique()
        > min(partitioner.count, 20) / 2
    )


def test_saved_splits_are_gzipped_csv_with_a_header(spark, tmp_path):
    df = spark.range(100).selectExpr("id", "id / 7 AS dose", "'train' AS split")
    OutputFolder(spark, str(tmp_path)).write_splits(df)
    file_glob = get_latest_output_path(tmp_path, "splits") / "sets/split=train/*.csv.gz"
    assert_same_rows(
        df, run_sql(f"SELECT id, dose, split FROM '{file_glob}'", tmp_path)
    )


def test_stored_rows_are_clustered_by_customer(spark, rough_dir, large_summaries):
    spark.conf.set(SLICE_ROWS_SETTING, "100000")
    customer_ids = (
        training.pca_project(spark, rough_dir).select("cust_no").toPandas().cust_no
    )
    assert (customer_ids != customer_ids.shift()).sum() == customer_ids.nunique()


def test_codes_are_bit_packed_and_unpacked_losslessly(spark):
    bit_widths = {"a": 31, "b": 32, "c": 1, "d": 0, "e": 40, "f": 5}
    code_exprs = (
        f"if(id = 0, {2**n - 1}, pmod(xxhash64(id), {2**n})) AS {c}"
        for c, n in bit_widths.items()
    )
    df = spark.range(50).selectExpr("id", "nullif(id, 3) / 7 AS dose", *code_exprs)
    packed_df, unpack_exprs = _pack_columns(df, "_line", ["id"], bit_widths)
    assert len(packed_df.schema["_line"].dataType) == 3
    assert_same_rows(packed_df.selectExpr("id", *unpack_exprs), df)
