from rxcadence.operators import training
from rxcadence.operators.training import TrainingTable


def test_only_multi_chunk_histories_get_row_numbers(spark, monkeypatch):
    df = spark.range(12).selectExpr(
        "id DIV 2 AS line_id",
        "int(id % 2 + 1) AS match_no",
        "CASE WHEN id < 8 THEN 1L WHEN id < 11 THEN 2L ELSE 3L END AS cust_no",
        "1 AS active_flag",
        "date_sub(DATE '2023-01-31', int(nullif(id DIV 2, 1))) AS transaction_dte",
        "id AS packs",
    )
    original_with_group_position = training.with_group_position
    row_counts = []

    def spy_with_group_position(keys_df, *args):
        row_counts.append(keys_df.count())
        return original_with_group_position(keys_df, *args)

    monkeypatch.setattr(training, "with_group_position", spy_with_group_position)
    chunks = TrainingTable.of(df).sequences(chunk_rows=3).collect()
    assert row_counts == [8]
    assert {(row.cust_no, row.chunk_no): row.integer_features[0] for row in chunks} == {
        (1, 0): [2, 3, 6],
        (1, 1): [7, 4, 5],
        (1, 2): [0, 1],
        (2, 0): [10, 8, 9],
        (3, 0): [11],
    }
