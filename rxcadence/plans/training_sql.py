"""DuckDB SQL equivalents of the training data jobs."""

from rxcadence.plans.refills_sql import REFILL_CTES_SQL

# String columns of the order table in schema order, excluding the complaint columns.
_LINE_CATEGORIES = """
    product_atc_who product_atc_ephmra product_type product_segment product_company main_supplier
    product_basename adr_typ title_txt district_cde sex_cde language_cde action_desc
    orig_ord_type_cde ord_type_cde ord_line_type_id hp_cde shp_type_cde cool_class_cde doc_type_cde
    line_discount_cde interact_cde pay_rspbl pay_rspbl_type product_unit_container product_unit
    product_availability product_dispension_type product_dispension_type_class product_class_pcg
    product_description product_generics_code product_category_management
    product_therapeutic_index_code atc_who_level_1 atc_who_level_2 atc_who_level_3 atc_who_level_4
    atc_who_level_5 category_management_level_1 category_management_level_2
    category_management_level_3 category_management_level_4 category_management_level_5
    iqvia_stop pipeline_actual pipeline_history pipeline_start pipeline_end
""".split()
# Feature columns of the training table, grouped by type.
_CATEGORIES = sorted(
    _LINE_CATEGORIES
    + "art_basename art_fullname art_form conct moltext mono_combi prev_product_atc".split()
)
_INTEGER_FEATURES = """
    art_anr atc_similarity_factor declining declining_flag dominant_refill_trend_count
    early_refill_flag improving improving_flag late_refill_flag num_declining_products
    num_improving_products num_stable_products official_pharmacode pharm_no prev_pharm_no
    product_change_factor refill_trend stable stable_flag total_early_refills total_late_refills
    total_products total_products_bought unique_therapeutic_classes
""".split()
_DOUBLE_FEATURES = """
    actual_dot actual_dot_unit adherence_risk_score adherence_score art_multipl
    avg_adherence_risk_score composite_adherence_score itd_ratio mean_adherence_score
    mean_composite_adherence_score mean_dot_per_product mean_refill_gap_overall
    mean_refill_gap_recent median_dot_per_product median_refill_ratio mixed_dot mixed_mean_dot
    normalized_mixed_dot prev_median_dot product_affinity_score product_dot_unit_pcg
    product_switch_affinity proportion_declining proportion_improving proportion_stable
    refill_ratio standard_dot standard_dot_unit std_dev_refill_ratio time_factor
""".split()
_FEATURES = sorted(_CATEGORIES + _INTEGER_FEATURES + _DOUBLE_FEATURES)


def _expand_template(template: str, columns: list[str]) -> str:
    return ", ".join(template.replace("#", column) for column in columns)


def _cells(condition: str) -> str:
    return f"""(
        UNPIVOT (SELECT line_id, {_expand_template("coalesce(l.#, 'Unknown') AS #", _LINE_CATEGORIES)}
                 FROM order_lines l WHERE {condition})
        ON COLUMNS(* EXCLUDE (line_id)) INTO NAME column_name VALUE value)"""


def _category_codes_sql(condition: str) -> str:
    return f"""
        SELECT column_name, value,
               row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS code
        FROM {_cells(condition)} GROUP BY column_name, value"""


CATEGORY_CODES_SQL = _category_codes_sql("true")

UNSEEN_CATEGORIES_SQL = f"""
SELECT column_name, value, count(*) AS row_count
FROM {_cells("true")}
ANTI JOIN ({_category_codes_sql("transaction_dte < DATE '2023-01-01'")}) USING (column_name, value)
GROUP BY column_name, value
"""

_COLUMN_CODE_TEMPLATE = (
    "max(coalesce(code, spare, 0)) FILTER (WHERE column_name = '#') AS #"
)

ENCODED_LINES_SQL = f"""
WITH codes AS ({_category_codes_sql("transaction_dte < DATE '2023-01-01'")}),
spares AS (SELECT column_name, count(*) AS spare FROM codes GROUP BY column_name)
SELECT line_id, {_expand_template(_COLUMN_CODE_TEMPLATE, _LINE_CATEGORIES)}
FROM {_cells("true")}
LEFT JOIN codes USING (column_name, value) LEFT JOIN spares USING (column_name)
GROUP BY line_id
"""

_TRAINING_CTES = f"""{REFILL_CTES_SQL},
training AS (
    SELECT line_id, match_no, cust_no, active_flag, transaction_dte,
           {_expand_template("dense_rank() OVER (ORDER BY coalesce(j.#, 'Unknown')) - 1 AS #", _CATEGORIES)},
           {_expand_template("coalesce(j.#, 0)::BIGINT AS #", _INTEGER_FEATURES)},
           {_expand_template("coalesce(j.#, 0) AS #", _DOUBLE_FEATURES)}
    FROM (FROM features JOIN risk USING (cust_no) JOIN dominant USING (cust_no)
          JOIN labels USING (cust_no) JOIN order_lines USING (line_id)) j)
"""

TRAINING_TABLE_SQL = f"""{_TRAINING_CTES}
SELECT line_id, match_no, cust_no, active_flag, [{_expand_template("#", _CATEGORIES)}] AS category_codes,
       [{_expand_template("#", _INTEGER_FEATURES)}] AS integer_features, [{_expand_template("#", _DOUBLE_FEATURES)}] AS double_features
FROM training
"""

FEATURE_VECTORS_SQL = f"""{_TRAINING_CTES}
SELECT line_id, match_no, cust_no, active_flag, [{_expand_template("#::DOUBLE", _FEATURES)}] AS features
FROM training
"""

_Z_SCORE_TEMPLATE = (
    "coalesce((# - avg(#) OVER ()) / nullif(stddev_pop(#) OVER (), 0), 0)"
)

STANDARDIZED_VECTORS_SQL = f"""{_TRAINING_CTES}
SELECT line_id, match_no, cust_no, active_flag, [{_expand_template(_Z_SCORE_TEMPLATE, _FEATURES)}] AS features
FROM training
"""

CUSTOMER_SEQUENCES_SQL = f"""{_TRAINING_CTES}
SELECT cust_no, (place // 1000)::INT AS chunk_no, active_flag,
       list(t.line_id ORDER BY place) AS line_id, list(t.match_no ORDER BY place) AS match_no,
       [{_expand_template("list(# ORDER BY place)", _CATEGORIES)}] AS category_codes,
       [{_expand_template("list(# ORDER BY place)", _INTEGER_FEATURES)}] AS integer_features,
       [{_expand_template("list(# ORDER BY place)", _DOUBLE_FEATURES)}] AS double_features
FROM (SELECT *, row_number() OVER (
          PARTITION BY cust_no ORDER BY transaction_dte NULLS FIRST, line_id, match_no) - 1 AS place
      FROM training) t
GROUP BY 1, 2, 3
"""
