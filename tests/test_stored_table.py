from rxcadence.operators.training import TrainingTable
from rxcadence.sources.workspace import materialize
from tests.comparing import assert_same_rows


def bytes_on_disk(df) -> int:
    files_df = df.select("_metadata.file_path", "_metadata.file_size").distinct()
    return sum(file.file_size for file in files_df.collect())


def test_stored_training_table_is_smaller_than_default_scratch_table(spark):
    skewed_exprs = (f"bit_count(xxhash64(id, {i})) AS x{i}" for i in range(10))
    df = spark.range(0, 20_000, 1, 1).selectExpr("id AS line_id", *skewed_exprs)
    stored_df = TrainingTable.of(df).stored().rows
    assert_same_rows(stored_df, df)
    assert bytes_on_disk(stored_df) < 0.85 * bytes_on_disk(materialize(df))
