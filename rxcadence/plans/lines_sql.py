"""DuckDB reference queries for the order line jobs."""

from rxcadence.functions.names import LEGAL_FORMS

_WORD_CHARS = r"\pL\pM\p{Nd}\p{Pc}"
_WHITESPACE_CHARS = r"\t-\r\x{85}\pZ"
_LEGAL_FORMS = "|".join(LEGAL_FORMS)
_HISTORY_ORDER = "cust_no NULLS FIRST, transaction_dte NULLS FIRST, line_id"


def company_key_sql(column: str) -> str:
    filled = (
        f"regexp_replace(coalesce({column}, 'Unknown'),"
        rf" '(^|[^{_WORD_CHARS}])[nN][aA]($|[^{_WORD_CHARS}])', '\1Unknown\2')"
    )
    cleaned = f"regexp_replace(lower({filled}), '[^{_WORD_CHARS}{_WHITESPACE_CHARS}&]', '', 'g')"
    tokens = f"regexp_split_to_array(replace({cleaned}, '&', 'and'), '[{_WHITESPACE_CHARS}]+')"
    without_legal_forms = (
        f"[regexp_replace(word, '^({_LEGAL_FORMS})$', '') FOR word IN {tokens}]"
    )
    return f"replace(trim(array_to_string({without_legal_forms}, ' '), ' '), ' ', '_')"


def product_key_sql(column: str) -> str:
    normalized = f"regexp_replace(lower(trim(coalesce({column}, 'Unknown'), '_')), '[ -+.]', '_', 'g')"
    return f"trim(regexp_replace({normalized}, '__+', '_'), '_')"


PRUNED_LINES_SQL = """
SELECT COLUMNS(lambda name: NOT regexp_matches(
    name, '^(fault_|pipeline_|iqvia_stop|inv_dte|actual_dot|standard_dot)'))
FROM order_lines
"""

COHORT_SQL = """
SELECT line_id, cust_no, transaction_dte, adr_typ, product_segment, pharm_no, mixed_dot
FROM order_lines WHERE transaction_dte >= DATE '2022-01-01' AND adr_typ = 'HOME'
"""

WITHOUT_DEVICE_BUYERS_SQL = """
SELECT line_id, cust_no, transaction_dte, pharm_no, product_type, mixed_dot
FROM order_lines l
WHERE cust_no IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM order_lines d WHERE d.cust_no = l.cust_no AND d.product_type = 'Device')
"""

SORTED_HISTORY_SQL = f"""
SELECT line_id, row_number() OVER (ORDER BY {_HISTORY_ORDER}) AS position,
       cust_no, transaction_dte, pharm_no, mixed_dot
FROM order_lines
"""

HEAD_ROWS_SQL = f"""
SELECT line_id, cust_no, transaction_dte, pharm_no, mixed_dot
FROM order_lines ORDER BY {_HISTORY_ORDER} LIMIT 10000
"""

ENRICHED_LINES_SQL = """
SELECT l.line_id,
       row_number() OVER (
           PARTITION BY l.line_id
           ORDER BY a.art_anr NULLS FIRST, art_basename NULLS FIRST, art_fullname NULLS FIRST,
                    art_form NULLS FIRST, conct NULLS FIRST, art_multipl NULLS FIRST,
                    moltext NULLS FIRST, mono_combi NULLS FIRST)::INT AS match_no,
       cust_no, transaction_dte, pharm_no, substr(product_atc_ephmra, 1, 6) AS product_atc,
       mixed_dot, coalesce(l.product_dot_unit_pcg, 1) AS product_dot_unit_pcg,
       a.art_anr, art_basename, art_fullname, art_form, conct, art_multipl, moltext, mono_combi
FROM order_lines l
JOIN articles a ON a.pharmacode = l.official_pharmacode
LEFT JOIN molecules m ON m.art_anr = a.art_anr
WHERE product_atc_who IS NOT NULL AND product_atc_ephmra IS NOT NULL
"""

ENRICHMENT_AUDIT_SQL = """
WITH s1 AS (FROM order_lines),
     s2 AS (FROM s1 JOIN articles ON pharmacode = official_pharmacode),
     s3 AS (FROM s2 LEFT JOIN molecules USING (art_anr)),
     s4 AS (FROM s3 WHERE product_atc_who IS NOT NULL AND product_atc_ephmra IS NOT NULL),
     s5 AS (FROM s4 WHERE cust_no IS NOT NULL),
     s6 AS (FROM s5 WHERE pharm_no IS NOT NULL)
""" + " UNION ALL ".join(
    f"""SELECT {stage_no} AS stage_no, '{stage}' AS stage, count(*) AS row_count,
               count(DISTINCT line_id) AS line_count, count(DISTINCT cust_no) AS customers
        FROM s{stage_no}"""
    for stage_no, stage in enumerate(
        ("loaded", "articles", "molecules", "classes", "customer", "product"), start=1
    )
)

COMPANY_KEYS_SQL = f"""
SELECT line_id, {company_key_sql("l.product_company")} AS product_company,
       {company_key_sql("l.main_supplier")} AS main_supplier
FROM order_lines l
"""

PRODUCT_KEYS_SQL = f"""
SELECT line_id, match_no, {product_key_sql("l.product_basename")} AS product_basename,
       {product_key_sql("e.moltext")} AS moltext
FROM ({ENRICHED_LINES_SQL}) e JOIN order_lines l USING (line_id)
"""
