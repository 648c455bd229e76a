"""DuckDB reference query for the `complaint_rows` job."""

_SLOTS_SQL = " UNION ALL ".join(
    f"""SELECT line_id, {slot} AS slot, cust_no, fault_cat_{slot} AS fault_cat,
               fault_dte_{slot} AS fault_dte, fault_descr_{slot} AS fault_descr,
               fault_src_{slot} AS fault_src, fault_corrt_{slot} AS fault_corrt
        FROM order_lines""" for slot in range(1, 18)
)

COMPLAINT_ROWS_SQL = f"""
SELECT * FROM ({_SLOTS_SQL})
WHERE coalesce(fault_cat, fault_dte::VARCHAR, fault_descr, fault_src, fault_corrt) IS NOT NULL
"""
