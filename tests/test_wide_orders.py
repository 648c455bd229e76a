"""Test wide order CSV ingestion. All CSV data here, including malformed fields, is synthetic."""

import csv
import io
import random

import pytest

from rxcadence.cli import main
from rxcadence.plans import exports, exports_sql
from rxcadence.sources.exports import ExportLocations, read_raw_lines
from rxcadence.sources.outputs import CSV_OPTIONS
from rxcadence.sources.tables import read_table, table_path
from rxcadence.sources.wide_orders import WIDE_ORDER_FIELDS, HeaderError, WideOrders
from tests.building import (
    parse_date,
    load,
    make_raw_lines_df,
    read_report,
    session_settings,
    write_csv_files,
)
from tests.comparing import assert_same_rows, run_sql


def test_csv_round_trip_preserves_all_columns(spark, rough_dir, tmp_path):
    writer = read_table(spark, rough_dir, "order_lines").drop("line_id").write
    writer.options(**CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss").csv(
        f"{tmp_path}/csv"
    )
    master_data_paths = (
        table_path(rough_dir, name) for name in ("articles", "molecules")
    )
    loaded_df = exports.load_wide_exports(
        spark, ExportLocations(f"{tmp_path}/csv", *master_data_paths)
    )
    # CSV cannot distinguish empty strings from nulls.
    string_exprs = (
        f"nullif({n}, '') AS {n}"
        for n, dtype in WIDE_ORDER_FIELDS.items()
        if dtype == "string"
    )
    expected_sql = f"SELECT * EXCLUDE (line_id) REPLACE ({', '.join(string_exprs)}) FROM order_lines"
    assert_same_rows(loaded_df.drop("line_id"), run_sql(expected_sql, rough_dir))


def test_load_keeps_all_columns_and_writes_report(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    loaded_df = exports.load_wide_exports(spark, data_dir, output_dir=str(tmp_path))
    expected = run_sql(exports_sql.WIDE_ORDERS_SQL, data_dir)
    assert_same_rows(loaded_df.select(*expected.column_names), expected)
    report = read_report(spark, tmp_path, "order_files")
    unknown_cols = {
        name for row in report for name in (row.unknown_columns or "").split()
    }
    assert loaded_df.columns[expected.num_columns :] == sorted(unknown_cols) != []
    assert sum(row.records for row in report) == expected.num_rows


def test_codes_stay_strings_when_non_numeric_values_appear_late(spark):
    raw_df = make_raw_lines_df(
        spark, *["007,01.10"] * 5_000, *["A7,x"] * 3_000, header="hp_cde,Own Code"
    )
    lines_df = WideOrders(raw_df, required=[]).lines(as_exported=True)
    actual = lines_df.groupBy("hp_cde", "own_code").count().collect()
    assert sorted(actual) == [("007", "01.10", 5_000), ("A7", "x", 3_000)]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, at_any_size):
    (tmp_path / "a.csv").write_text(
        "Mixed DOT,cust_no,inv.dte,fault_descr_1,unused\n"
        '30,n/a,03.02.2021,"late,\nand ""wet"" \\",,surplus\n'
        "28,7\n"
    )
    (tmp_path / "b.csv").write_text(
        '"LOADED_AT",CUST_NO\n2024-01-31 02:15:00,8\n\n2024,1\'200\n'
    )
    orders = WideOrders(
        read_raw_lines(spark, str(tmp_path), True), ["cust_no"], "dd.MM.yyyy"
    )
    select_exprs = (
        "line_id",
        "mixed_dot",
        "cust_no",
        "inv_dte",
        "fault_descr_1",
        "string(loaded_at)",
    )
    assert sorted(orders.lines().selectExpr(*select_exprs).collect()) == [
        (2, 30.0, None, parse_date("2021-02-03"), 'late,\nand "wet" \\', None),
        (4, 28.0, 7, None, None, None),
        (6, None, 8, None, None, "2024-01-31 02:15:00"),
        (8, None, None, None, None, None),
    ]
    report = sorted(orders.report().collect())
    assert [row[2:] for row in report] == [("unused", 2, 1), ("", 2, 2)]
    assert ["mixed_dot" in row.absent_columns.split() for row in report] == [
        False,
        True,
    ]


@pytest.mark.parametrize(
    "header, fault",
    [("pharm_no,x", "lacks cust_no"), ("cust_no,Cust No", "names a column twice")],
)
def test_rejects_invalid_header(spark, header, fault):
    with pytest.raises(HeaderError, match=f"export.csv {fault}"):
        WideOrders(make_raw_lines_df(spark, "1,2", header=header), ["cust_no"])


def test_multiline_reader_handles_input_splits_and_unbalanced_quotes(spark, tmp_path):
    rng, records = random.Random(4), []
    for _ in range(300):
        buffer = io.StringIO()
        fields = ("".join(rng.choices('ab,"\n\r', k=rng.randrange(5))) for _ in "123")
        csv.writer(buffer).writerow(fields)
        records += [buffer.getvalue()[:-2]] + ['1,5" needle,x'] * (rng.random() < 0.1)
    records.append('1,"never closed')
    (tmp_path / "orders.csv").write_bytes(
        "".join(f"{record}\r\n" for record in records).encode()
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        raw_df = read_raw_lines(spark, str(tmp_path), multi_line=True)
    assert [row.raw_line for row in raw_df.orderBy("line_id").collect()] == records


def test_features_command_accepts_quoted_line_breaks(spark, rough_dir, tmp_path):
    orders_dir = write_csv_files(
        rough_dir, "later_order_csv", tmp_path / "orders", "\n"
    )
    master_data_args = [
        f"--{name}={table_path(rough_dir, name)}" for name in ("articles", "molecules")
    ]
    main(
        [
            "features",
            f"--orders={orders_dir}",
            *master_data_args,
            f"--output={tmp_path}",
        ]
    )
    selected_cols = [
        "cust_no",
        "transaction_dte",
        "moltext",
        "district_cde",
        "fault_descr_1",
        "loaded_at",
    ]
    expected = run_sql(exports_sql.WIDE_ORDER_FEATURES_SQL, rough_dir)
    assert_same_rows(
        load(tmp_path, "order_features").select(selected_cols),
        expected.select(selected_cols),
    )


def test_preprocess_command_maps_columns_by_header(spark, rough_dir, tmp_path):
    cli_args = ["preprocess", f"--output={tmp_path}"]
    for export in ("order", "article", "molecule"):
        export_dir = write_csv_files(rough_dir, f"{export}_csv", tmp_path / export)
        cli_args += [f"--{export}s", export_dir]
    for file in (tmp_path / "order").iterdir():
        with file.open(newline="") as csv_file:
            reversed_records = [
                (record + [""] * 15)[14::-1] for record in csv.reader(csv_file)
            ]
        with file.open("w", newline="") as csv_file:
            csv.writer(csv_file).writerows(reversed_records)
    main(cli_args)
    expected = run_sql(exports_sql.SEGMENT_CUSTOMER_FEATURES_SQL, rough_dir)
    assert_same_rows(load(tmp_path, "customer_features"), expected)
