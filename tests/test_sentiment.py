from pytest import approx
from rxcadence.plans import complaints, complaints_sql
from tests.building import load
from tests.comparing import run_sql


def test_every_customer_has_a_sentiment(spark, rough_dir):
    sql = rf"""
        SELECT cust_no, count(DISTINCT fault_descr) FILTER (WHERE fault_descr ~ '(?s).*\S.*') AS n
        FROM (SELECT DISTINCT cust_no FROM order_lines WHERE cust_no IS NOT NULL)
        LEFT JOIN ({complaints_sql.COMPLAINT_ROWS_SQL}) USING (cust_no) GROUP BY cust_no"""
    expected = {row["cust_no"]: row["n"] for row in run_sql(sql, rough_dir).to_pylist()}
    actual = complaints.complaint_sentiment(spark, rough_dir).collect()
    assert {row.cust_no: row.complaint_texts for row in actual} == expected
    assert {row.sentiment for row in actual if row.complaint_texts == 0} == {"neutral"}
