"""Test that streaming jobs match batch results regardless of arrival order or interruptions."""

from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rxcadence.operators.adherence import build_supply_lookup
from rxcadence.operators.enrichment import build_product_catalog
from rxcadence.plans import customers_sql, exports_sql, lines_sql, refills_sql
from rxcadence.sources import batches
from rxcadence.sources.batches import BatchTable, CustomerTable, UpsertTable
from rxcadence.sources.outputs import OutputFolder
from rxcadence.sources.tables import read_order_data, create_small_df
from rxcadence.streaming import activity, ingest, profiles, verdicts
from rxcadence.streaming.history import ProductMedians
from tests.building import PURCHASE_SCHEMA, copy_tables, parse_date, load
from tests.comparing import assert_same_rows, run_sql


class IncrementalSource:
    """A source directory where one table arrives in three files, each spanning all dates."""

    def __init__(self, source: str, target_dir: Path, name: str):
        self.data_dir = copy_tables(source, target_dir, **{name: None})
        self.table = load(source, name)
        self.folder = target_dir / f"{name}.parquet"
        self.folder.mkdir()

    def deliver(self, *file_indices: int) -> None:
        for file_index in file_indices:
            row_indices = list(range(file_index, self.table.num_rows, 3))
            self.deliver_rows(self.table.take(row_indices), file_index)

    def deliver_rows(self, table: pa.Table, file_index: int) -> None:
        pq.write_table(table, self.folder / f"delivery-{file_index}.parquet")


def inject_failure_after_write(monkeypatch, table_name: str, batch: int) -> None:
    """Make the job fail after writing a batch but before checkpointing its progress."""
    original_add = BatchTable.add

    def add_then_fail(self, batch_id, df):
        result = original_add(self, batch_id, df)
        if self.path.endswith(table_name) and batch_id == batch:
            raise InterruptedError("stopped by the test")
        return result

    monkeypatch.setattr(BatchTable, "add", add_then_fail)


@pytest.mark.parametrize(
    "job, table, sql",
    [
        (ingest.stream_order_exports, "order_csv", exports_sql.ORDERS_WITH_FILE_SQL),
        (ingest.stream_enriched_lines, "order_lines", lines_sql.ENRICHED_LINES_SQL),
    ],
    ids=["exports", "enriched"],
)
def test_append_streams_resume_from_checkpoint(
    spark, rough_dir, tmp_path, job, table, sql
):
    source = IncrementalSource(rough_dir, tmp_path / "data", table)
    for file_indices in ([2], [0, 1], []):
        source.deliver(*file_indices)
        result_df = job(
            spark, source.data_dir, str(tmp_path / "out"), files_per_batch=1
        )
    assert_same_rows(result_df, run_sql(sql, rough_dir))


@pytest.mark.parametrize(
    "job, table, sql",
    [
        (
            activity.stream_customer_activity,
            "customer_activity",
            activity.CUSTOMER_ACTIVITY_SQL,
        ),
        (
            verdicts.stream_refill_adherence,
            "refill_history",
            refills_sql.REFILL_ADHERENCE_SQL,
        ),
    ],
    ids=["activity", "refills"],
)
def test_upsert_streams_recover_from_failure(
    spark, rough_dir, tmp_path, monkeypatch, job, table, sql
):
    source = IncrementalSource(rough_dir, tmp_path / "data", "order_lines")
    source.deliver(0, 1, 2)
    job_args = (spark, source.data_dir, str(tmp_path / "out"), 1)
    inject_failure_after_write(monkeypatch, table, batch=1)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job(*job_args)
    monkeypatch.undo()
    assert_same_rows(job(*job_args), run_sql(sql, rough_dir))


def test_late_arriving_line_updates_only_dependent_refills(spark):
    def make_purchases_df(*rows):
        full_rows = (
            (line_id, 1, 7, parse_date(date), product, "A10", 30.0)
            for line_id, date, product in rows
        )
        return create_small_df(spark, full_rows, PURCHASE_SCHEMA)

    history_df = make_purchases_df(
        (1, "2023-01-01", 10),
        (2, "2023-01-21", None),
        (3, "2023-03-01", None),
        (4, "2023-03-31", 10),
        (5, "2023-04-30", 10),
    )
    late_df = make_purchases_df((6, "2023-02-05", 20))
    updated_df = verdicts.compute_updated_refills(
        history_df, late_df, build_supply_lookup(history_df)
    )
    actual = {
        row.line_id: (row.days_since_prev, row.prev_median_dot)
        for row in updated_df.collect()
    }
    assert actual == {6: (15, 30.0), 4: (30, None)}


def test_profiles_update_incrementally_and_recover_from_failure(
    spark, rough_dir, tmp_path, monkeypatch
):
    job_args = (spark, rough_dir, str(tmp_path), parse_date("2023-12-10"))
    inject_failure_after_write(monkeypatch, "product_medians", batch=1)
    with pytest.raises(InterruptedError):
        profiles.incremental_customer_profile(*job_args)
    monkeypatch.undo()

    data = read_order_data(spark, rough_dir)
    catalog = build_product_catalog(data.articles, data.molecules)
    store = profiles.ProfileStore(OutputFolder(spark, str(tmp_path)), catalog)
    first_load = run_sql("FROM order_lines WHERE loaded_at < '2023-12-10'", rough_dir)
    first_load_dir = copy_tables(rough_dir, tmp_path / "first", order_lines=first_load)
    assert_same_rows(
        store.profiles.read(), run_sql(customers_sql.BASIC_PROFILE_SQL, first_load_dir)
    )
    with pytest.raises(ValueError, match="was stopped"):
        store.apply(data.lines)

    expected = run_sql(customers_sql.BASIC_PROFILE_SQL, rough_dir)
    assert_same_rows(profiles.incremental_customer_profile(*job_args), expected)
    files_before = sorted(tmp_path.rglob("*"))
    store.apply(data.lines)
    profiles.incremental_customer_profile(*job_args[:3], parse_date("2023-11-01"))
    assert sorted(tmp_path.rglob("*")) == files_before
    upserted = load(tmp_path, "customer_profiles/changes/1")
    assert 0 < upserted.num_rows < expected.num_rows


RESUMABLE_JOBS = [
    pytest.param(
        verdicts.stream_refill_adherence, refills_sql.REFILL_ADHERENCE_SQL, id="refills"
    ),
    pytest.param(
        partial(
            profiles.incremental_customer_profile, first_before=parse_date("2023-12-01")
        ),
        customers_sql.BASIC_PROFILE_SQL,
        id="profiles",
    ),
]


@pytest.mark.parametrize("job, sql", RESUMABLE_JOBS)
def test_rerun_ingests_rest_of_month_and_new_product(
    spark, rough_dir, tmp_path, job, sql
):
    source = IncrementalSource(rough_dir, tmp_path / "data", "order_lines")
    is_early = "loaded_at < '2023-12-15' AND pharm_no IS DISTINCT FROM 5100000"
    for file_index, predicate in enumerate(
        [is_early, f"NOT ({is_early}) AND loaded_at < '2024-01-01'"]
    ):
        source.deliver_rows(
            run_sql(f"FROM order_lines WHERE {predicate}", rough_dir), file_index
        )
        result_df = job(spark, source.data_dir, str(tmp_path / "out"))
        assert_same_rows(result_df, run_sql(sql, source.data_dir))


@pytest.mark.parametrize("job, sql", RESUMABLE_JOBS)
def test_in_order_arrivals_do_not_scan_old_history(
    spark, rough_dir, tmp_path, job, sql
):
    source = IncrementalSource(rough_dir, tmp_path / "data", "order_lines")
    output_dir = tmp_path / "out"
    source.deliver_rows(
        run_sql("FROM order_lines WHERE loaded_at < '2023-12-01'", rough_dir), 0
    )
    job(spark, source.data_dir, str(output_dir))
    old_files = list(output_dir.glob("*_history/**/*.parquet"))
    for file in old_files:
        # Corrupt the file with dummy content so that any attempt to read it fails.
        file.write_text("spoiled")
    next_orders_sql = """
        SELECT * REPLACE (-line_id AS line_id, DATE '2023-12-20' AS transaction_dte,
                          TIMESTAMP '2023-12-21' AS loaded_at, -pharm_no AS pharm_no)
        FROM order_lines WHERE line_id % 40 = 1"""
    source.deliver_rows(run_sql(next_orders_sql, rough_dir), 1)
    assert old_files
    assert_same_rows(
        job(spark, source.data_dir, str(output_dir)), run_sql(sql, source.data_dir)
    )


def test_median_update_can_be_limited_to_new_products(spark, tmp_path):
    medians = ProductMedians(OutputFolder(spark, str(tmp_path)))
    for batch, purchases in enumerate([[(10, 30.0)], [(10, 90.0), (20, 28.0)]]):
        rows = ((1, 1, 7, None, product, "A10", days) for product, days in purchases)
        medians.count(batch, create_small_df(spark, rows, PURCHASE_SCHEMA))
        supply_lookup, _ = medians.update(batch, only_new=True)
    assert sorted(supply_lookup.table.collect()) == [
        (10, "A10", 30.0),
        (20, "A10", 28.0),
    ]
    assert medians.update(2)[1].collect() == [(10, "A10", 60.0)]


def test_histories_use_tiered_compaction_and_bucket_pruning(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "BATCHES_PER_MERGE", 2)
    table = CustomerTable(
        OutputFolder(spark, str(tmp_path)), "table", "cust_no bigint, n int"
    )
    for i in range(5):
        table.add(10 * i, spark.range(4).selectExpr("id AS cust_no", f"{i} AS n"))
    assert sorted(table.read().collect()) == [
        (c, n) for c in range(4) for n in range(5)
    ]
    assert table.read(before=30).count() == 12
    bucket_df = table.read_buckets_of(spark.range(1).toDF("cust_no"))
    assert bucket_df.filter("cust_no = 0").count() == 5
    assert len(bucket_df.inputFiles()) == 2 < len(table.read().inputFiles())


def test_later_batches_upsert_rows_across_snapshots(spark, tmp_path):
    schema = "key int, value string"
    table = UpsertTable(OutputFolder(spark, str(tmp_path)), "table", schema, ["key"], 2)
    assert table.read().count() == 0
    changes = {0: [(1, "a"), (2, "a")], 5: [(2, "b")], 7: [(1, None), (3, "c")]}
    for batch_id, rows in changes.items():
        table.add(batch_id, create_small_df(spark, rows, schema))
    table.add(5, create_small_df(spark, [(2, "replayed")], schema))
    (tmp_path / "table/changes/9/v000001").mkdir(parents=True)
    assert table.batches() == [0, 5, 7]
    assert (tmp_path / "table/snapshots/5").is_dir()
    assert dict(table.read(before=5).collect()) == {1: "a", 2: "a"}
    assert sorted(map(tuple, table.read().collect())) == [(1, None), (2, "b"), (3, "c")]
