import pytest

from rxcadence.sources.tables import create_small_df
from rxcadence.sources.wide_orders import WideOrders


@pytest.mark.parametrize("as_exported", [False, True])
def test_order_lines_and_report_reuse_parsed_data(spark, as_exported):
    # Synthetic data with two deliberately malformed fields.
    csv_lines = ["cust_no,mixed_dot,File Name", "7,1.5,a", "x,,b", "8,y,c"]
    records = [
        (line_no, "orders.csv", line_no, line)
        for line_no, line in enumerate(csv_lines, start=1)
    ]
    schema = "line_id long, file_name string, line_no long, raw_line string"
    orders = WideOrders(create_small_df(spark, records, schema), required=["cust_no"])
    lines_df = orders.lines(as_exported)
    report_df = orders.report(as_exported)
    assert [row.cust_no for row in lines_df.orderBy("line_id").collect()] == [
        7,
        None,
        8,
    ]
    counts_df = report_df.select("file_name", "records", "unparsable_cells")
    assert counts_df.collect() == [("orders.csv", 3, 2)]
    assert set() < set(lines_df.inputFiles()) < set(report_df.inputFiles())
