"""Tests for CSV export ingestion. All records, including the malformed ones, are synthetic."""

import csv
import io

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rxcadence.cli import main
from rxcadence.functions.cells import field_count, parse_csv_struct
from rxcadence.operators.customers import BASIC_PROFILE_COLUMNS
from rxcadence.plans import exports, exports_sql
from rxcadence.sources.exports import (
    RejectedRecordError,
    count_parse_errors_per_file,
    infer_fields,
    parse_articles,
    parse_molecules,
    parse_orders,
    read_raw_lines,
)
from tests.building import (
    parse_date,
    load,
    make_raw_lines_df,
    read_report,
    session_settings,
    write_csv_files,
)
from tests.comparing import assert_same_rows, run_sql

FIELDS = st.lists(st.text(alphabet='a ,"\\#é\t', max_size=6), min_size=1, max_size=6)


@given(st.lists(st.tuples(FIELDS, st.booleans()), min_size=60))
def test_csv_round_trip_preserves_fields(spark, records):
    def to_csv_line(fields, quote_all):
        buffer = io.StringIO()
        quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        return buffer.getvalue()

    raw_df = make_raw_lines_df(
        spark, *(to_csv_line(*record) for record in records)
    ).filter("line_no > 1")
    parsed_rows = raw_df.select(
        parse_csv_struct("raw_line", "abcd"), field_count("raw_line")
    ).collect()
    for (parsed_fields, count), (fields, _) in zip(parsed_rows, records, strict=True):
        assert list(parsed_fields) == [
            field or None for field in (fields + [""] * 4)[:4]
        ]
        assert count == len(fields)


def test_malformed_fields_become_null_without_dropping_record(spark):
    raw_df = make_raw_lines_df(
        spark,
        "1,2024-01-01,+007,,,,-1.5" + "," * 12,
        "",
        "n/a,2022-02-30,9223372036854775808,,,,1'200",
        '"3",02.01.2024,1.0,,,,NaN',
        "4,2022",
    )
    columns = ("line_id", "cust_no", "transaction_dte", "pharm_no", "mixed_dot")
    assert [tuple(row) for row in parse_orders(raw_df).select(*columns).collect()] == [
        (2, 1, parse_date("2024-01-01"), 7, -1.5),
        (4, None, None, None, None),
        (5, 3, None, None, None),
        (6, 4, None, None, None),
    ]
    assert tuple(count_parse_errors_per_file(raw_df).first()) == (
        "export.csv",
        4,
        3,
        1,
        5,
        3,
        4,
    )


def test_parses_custom_date_format_alongside_iso(spark):
    raw_df = make_raw_lines_df(spark, "1,03.02.2021", "1,2021-02-04", "1,31.02.2021")
    dates = [
        row.transaction_dte
        for row in parse_orders(raw_df, date_format="dd.MM.yyyy").collect()
    ]
    assert dates == [parse_date("2021-02-03"), parse_date("2021-02-04"), None]


def test_file_without_records_has_no_parse_errors(spark):
    assert (
        tuple(count_parse_errors_per_file(make_raw_lines_df(spark, "")).first())[1:]
        == (0,) * 6
    )


def test_rejects_malformed_master_data_records(spark):
    raw_df = make_raw_lines_df(
        spark, '1,002,A,"x, ""y"""', "x1,2", "1,2,A,b,c,d,e,n/a", "1,2,A,b,c,d,e,1.0,"
    )
    export = parse_articles(raw_df)
    assert [tuple(row)[:4] for row in export.accepted.collect()] == [
        (2, 2, 1, 'x, "y"')
    ]
    assert [(row.line_no, row.reason) for row in export.rejected.collect()] == [
        (3, "art_anr is not a bigint"),
        (4, "art_multipl is not a double"),
        (5, "more than 8 fields"),
    ]


def test_strict_mode_raises_on_rejected_record(spark):
    assert (
        parse_molecules(
            make_raw_lines_df(spark, ",de,Zinc"), strict=True
        ).accepted.count()
        == 1
    )
    with pytest.raises(RejectedRecordError, match="export.csv, line 3"):
        parse_molecules(
            make_raw_lines_df(spark, "1,de,Zinc,MONO", "1.5,de,Zinc,MONO"), strict=True
        )


def test_infers_schema_from_first_records_only(spark):
    records = [
        "1,1,2024-01-01,,1",
        "",
        "2,2.5,2024-01-02,,2024-01-01",
        "3,3",
        "x,x,x,x,x",
    ]
    raw_df = make_raw_lines_df(
        spark, *records, header='No.,"Mixed, DOT",Day,Blank,Both'
    )
    assert [
        row[1:] for row in infer_fields(raw_df, records=3).orderBy("position").collect()
    ] == [
        (1, "no", "bigint", 3),
        (2, "mixed_dot", "double", 3),
        (3, "day", "date", 2),
        (4, "blank", "string", 0),
        (5, "both", "string", 2),
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, rough_dir, tmp_path):
    csv_dir = write_csv_files(rough_dir, "order_csv", tmp_path / "orders")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        raw_lines = read_raw_lines(spark, csv_dir).toArrow()
    source_lines = load(rough_dir, "order_csv")
    assert_same_rows(
        raw_lines.drop_columns("line_id"), source_lines.drop_columns("line_id")
    )
    assert sorted(raw_lines["line_id"].to_pylist()) == list(
        range(1, source_lines.num_rows + 1)
    )
    expected = run_sql(exports_sql.ORDERS_SQL, rough_dir).drop_columns("line_id")
    assert_same_rows(exports.scan_orders(spark, csv_dir).drop("line_id"), expected)


def test_load_sorts_orders_and_writes_accepted_and_rejected_records(
    spark, rough_dir, tmp_path
):
    lines = exports.load_order_exports(
        spark, rough_dir, "ALL", None, str(tmp_path)
    ).collect()
    sort_keys = [
        (row.cust_no or 0, row.transaction_dte or parse_date("0001-01-01"))
        for row in lines
    ]
    assert sort_keys == sorted(sort_keys)
    assert len(lines) == run_sql(exports_sql.ORDERS_SQL, rough_dir).num_rows
    assert_same_rows(
        load(tmp_path, "articles"), run_sql(exports_sql.ARTICLES_SQL, rough_dir)
    )
    n_records = run_sql(
        "FROM article_csv WHERE line_no > 1 AND raw_line <> ''", rough_dir
    ).num_rows
    rejected = read_report(spark, tmp_path, "rejected_articles")
    assert len(rejected) == n_records - load(tmp_path, "articles").num_rows > 0


def test_preprocess_command_overwrites_existing_table(spark, rough_dir, tmp_path):
    args = ["preprocess", "--output", str(tmp_path / "new" / "folder")]
    for export in ("order", "article", "molecule"):
        csv_dir = write_csv_files(rough_dir, f"{export}_csv", tmp_path / export)
        args += [f"--{export}s", csv_dir]
    main([*args, "--preset", "less"])
    assert load(args[2], "customer_features").column_names == list(
        BASIC_PROFILE_COLUMNS
    )
    main(args)
    expected = run_sql(exports_sql.SEGMENT_CUSTOMER_FEATURES_SQL, rough_dir)
    assert_same_rows(load(args[2], "customer_features"), expected)


def test_load_command_applies_cohort_filters(spark, rough_dir, tmp_path):
    args = ["load", "--output", str(tmp_path / "tables")]
    for export in ("order", "article", "molecule"):
        csv_dir = write_csv_files(rough_dir, f"{export}_csv", tmp_path / export)
        args += [f"--{export}s", csv_dir]
    args += ["--segment", "140:Diabetes", "--start-date", "2022-01-01"]
    main([*args, "--address-type", "HOME", "--exclude-type", "Device"])
    cohort_sql = f"""
        WITH cohort AS (
            SELECT * EXCLUDE (line_id) FROM ({exports_sql.ORDERS_SQL})
            WHERE product_segment = '140:Diabetes' AND transaction_dte >= DATE '2022-01-01'
              AND adr_typ = 'HOME' AND cust_no IS NOT NULL)
        FROM cohort ANTI JOIN (FROM cohort WHERE product_type = 'Device') USING (cust_no)"""
    expected = run_sql(cohort_sql, rough_dir)
    assert expected.num_rows > 0
    assert_same_rows(load(args[2], "order_lines").drop_columns("line_id"), expected)
