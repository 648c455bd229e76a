"""DuckDB reference queries for the refill jobs, using plain windows partitioned by customer."""

from rxcadence.plans.lines_sql import (
    ENRICHED_LINES_SQL,
    company_key_sql,
    product_key_sql,
)

_HISTORY_WINDOW = (
    "PARTITION BY cust_no ORDER BY transaction_dte NULLS FIRST, line_id, match_no"
)


def _fill_nulls_sql(column_names: str) -> str:
    return ", ".join(
        f"coalesce(j.{name}, 0) AS {name}" for name in column_names.split()
    )


# One CTE per analysis step. Each query appends a SELECT that references the CTEs it needs.
REFILL_CTES_SQL = f"""
WITH enriched AS ({ENRICHED_LINES_SQL}),
known AS (FROM enriched WHERE cust_no IS NOT NULL AND pharm_no IS NOT NULL),
previous AS (
    SELECT line_id, match_no, cust_no, transaction_dte, pharm_no, product_atc,
           lag(pharm_no) OVER history AS prev_pharm_no,
           lag(product_atc) OVER history AS prev_product_atc,
           lag(transaction_dte) OVER history AS prev_transaction_dte,
           transaction_dte - prev_transaction_dte AS days_since_prev, mixed_dot
    FROM enriched WHERE cust_no IS NOT NULL WINDOW history AS ({_HISTORY_WINDOW})),
switching AS (
    SELECT line_id, match_no, cust_no,
           avg(mixed_dot) OVER (PARTITION BY cust_no) AS mixed_mean_dot,
           coalesce(mixed_dot, 0) - coalesce(mixed_mean_dot, 0) AS normalized_mixed_dot,
           coalesce(days_since_prev / nullif(mixed_mean_dot, 0), 0) AS time_factor,
           CASE WHEN product_atc <> prev_product_atc THEN 1 ELSE 0 END AS atc_similarity_factor,
           CASE WHEN pharm_no <> prev_pharm_no THEN 1 ELSE 0 END AS product_change_factor,
           time_factor + atc_similarity_factor + product_change_factor AS product_switch_affinity
    FROM previous),
supply AS (
    SELECT pharm_no, product_atc, median(mixed_dot) AS median_dot_per_product,
           avg(mixed_dot) AS mean_dot_per_product
    FROM known GROUP BY ALL),
refills AS (
    SELECT line_id, match_no, cust_no, transaction_dte, pharm_no, product_atc, days_since_prev,
           lag(median_dot_per_product) OVER ({_HISTORY_WINDOW}) AS prev_median_dot,
           days_since_prev / nullif(prev_median_dot, 0) AS refill_ratio,
           CASE WHEN refill_ratio < 0.9::DOUBLE THEN 1 ELSE 0 END AS early_refill_flag,
           CASE WHEN refill_ratio > 1.1::DOUBLE THEN 1 ELSE 0 END AS late_refill_flag,
           1 / (1 + abs(refill_ratio - 1)) AS adherence_score, mixed_dot
    FROM previous JOIN supply USING (pharm_no, product_atc)),
summary AS (
    SELECT cust_no, avg(adherence_score) AS mean_adherence_score,
           sum(early_refill_flag)::BIGINT AS total_early_refills,
           sum(late_refill_flag)::BIGINT AS total_late_refills,
           median(refill_ratio) AS median_refill_ratio,
           stddev_samp(refill_ratio) AS std_dev_refill_ratio
    FROM refills GROUP BY cust_no),
affinity AS (
    SELECT cust_no, count(DISTINCT (product_atc, pharm_no)) AS total_products,
           count(DISTINCT product_atc) AS unique_therapeutic_classes,
           count(*) AS total_products_bought,
           1 - 1 / unique_therapeutic_classes AS product_affinity_score
    FROM enriched WHERE cust_no IS NOT NULL GROUP BY cust_no),
trends AS (
    SELECT cust_no, pharm_no, product_atc, count(*) AS row_count,
           sum(days_since_prev)::DOUBLE / count(days_since_prev) AS mean_refill_gap_overall,
           sum(recent_gap)::DOUBLE / count(recent_gap) AS mean_refill_gap_recent,
           CASE WHEN mean_refill_gap_recent < mean_refill_gap_overall THEN 1
                WHEN mean_refill_gap_recent > mean_refill_gap_overall THEN -1
                ELSE 0 END AS refill_trend,
           ['Declining', 'Stable', 'Improving'][refill_trend + 2] AS trend_label
    FROM (SELECT *, CASE WHEN transaction_dte >= max(transaction_dte) OVER () - 240
                         THEN days_since_prev END AS recent_gap
          FROM refills)
    GROUP BY cust_no, pharm_no, product_atc),
composite AS (
    SELECT cust_no, pharm_no, product_atc, score AS composite_adherence_score,
           weighted_avg AS mean_composite_adherence_score
    FROM (SELECT *, sum(score * row_count) OVER customer
                    / sum(CASE WHEN score IS NOT NULL THEN row_count END) OVER customer
                    AS weighted_avg
          FROM (SELECT *, mean_adherence_score
                          / (1 + abs(mean_refill_gap_recent - mean_refill_gap_overall)) AS score
                FROM trends JOIN summary USING (cust_no))
          WINDOW customer AS (PARTITION BY cust_no))),
risk AS (
    SELECT cust_no,
           sum((refill_trend = 1)::INT * row_count)::BIGINT AS improving,
           sum((refill_trend = 0)::INT * row_count)::BIGINT AS stable,
           sum((refill_trend = -1)::INT * row_count)::BIGINT AS declining,
           improving / sum(row_count) AS proportion_improving,
           stable / sum(row_count) AS proportion_stable,
           declining / sum(row_count) AS proportion_declining,
           improving / (declining + 1) AS itd_ratio,
           proportion_declining + 0.5 * proportion_stable - 0.5 * proportion_improving
               AS adherence_risk_score
    FROM trends GROUP BY cust_no),
dominant AS (
    SELECT cust_no,
           CASE WHEN improving > stable AND improving > declining THEN 'Improving'
                WHEN declining > stable THEN 'Declining' ELSE 'Stable' END AS dominant_refill_trend,
           CASE dominant_refill_trend WHEN 'Improving' THEN improving
                WHEN 'Declining' THEN declining ELSE stable END AS dominant_refill_trend_count,
           (dominant_refill_trend = 'Improving')::INT AS improving_flag,
           (dominant_refill_trend = 'Declining')::INT AS declining_flag,
           (dominant_refill_trend = 'Stable')::INT AS stable_flag,
           improving_flag * (improving + stable + declining) AS num_improving_products,
           declining_flag * (improving + stable + declining) AS num_declining_products,
           stable_flag * (improving + stable + declining) AS num_stable_products,
           adherence_risk_score AS avg_adherence_risk_score
    FROM risk),
labels AS (
    SELECT cust_no, days_since_last_order,
           CASE WHEN days_since_last_order <= 180 THEN 1 ELSE 0 END AS active_flag,
           CASE WHEN days_since_last_order > 365 THEN 1 ELSE 0 END AS inactive_flag
    FROM order_lines WHERE cust_no IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cust_no ORDER BY transaction_dte DESC NULLS LAST, line_id DESC) = 1),
features AS (
    SELECT line_id, match_no, cust_no, transaction_dte, pharm_no, product_atc,
           {_fill_nulls_sql("mixed_dot product_dot_unit_pcg art_anr")},
           art_basename, art_fullname, art_form, conct, {_fill_nulls_sql("art_multipl")},
           {product_key_sql("j.moltext")} AS moltext, mono_combi,
           official_pharmacode, days_since_last_order,
           {company_key_sql("j.product_company")} AS product_company,
           {company_key_sql("j.main_supplier")} AS main_supplier,
           {product_key_sql("j.product_basename")} AS product_basename,
           {_fill_nulls_sql("prev_pharm_no")}, prev_product_atc, prev_transaction_dte,
           {_fill_nulls_sql("days_since_prev mixed_mean_dot")}, normalized_mixed_dot, time_factor,
           atc_similarity_factor, product_change_factor, product_switch_affinity,
           total_products, unique_therapeutic_classes, total_products_bought,
           product_affinity_score,
           {_fill_nulls_sql("median_dot_per_product mean_dot_per_product prev_median_dot refill_ratio")},
           early_refill_flag, late_refill_flag, {_fill_nulls_sql("adherence_score mean_adherence_score")},
           total_early_refills, total_late_refills,
           {_fill_nulls_sql("median_refill_ratio std_dev_refill_ratio")},
           {_fill_nulls_sql("mean_refill_gap_overall mean_refill_gap_recent")}, refill_trend,
           {_fill_nulls_sql("composite_adherence_score mean_composite_adherence_score")},
           adherence_risk_score
    FROM (FROM enriched
          JOIN supply USING (pharm_no, product_atc)
          JOIN trends USING (cust_no, pharm_no, product_atc)
          JOIN composite USING (cust_no, pharm_no, product_atc)
          JOIN affinity USING (cust_no) JOIN summary USING (cust_no) JOIN risk USING (cust_no)
          JOIN previous USING (line_id, match_no) JOIN switching USING (line_id, match_no)
          JOIN refills USING (line_id, match_no) JOIN order_lines USING (line_id)) j)
"""

PREVIOUS_PURCHASE_SQL = f"{REFILL_CTES_SQL} SELECT * EXCLUDE (mixed_dot) FROM previous"
SWITCH_AFFINITY_SQL = f"{REFILL_CTES_SQL} SELECT * FROM switching"
PRODUCT_SUPPLY_SQL = f"{REFILL_CTES_SQL} SELECT * FROM supply"
REFILL_ADHERENCE_SQL = f"{REFILL_CTES_SQL} SELECT * EXCLUDE (mixed_dot) FROM refills"
ADHERENCE_SUMMARY_SQL = f"{REFILL_CTES_SQL} SELECT * FROM summary"
REFILL_TREND_SQL = f"{REFILL_CTES_SQL} SELECT * FROM trends"
COMPOSITE_ADHERENCE_SQL = f"{REFILL_CTES_SQL} SELECT * FROM composite"
ADHERENCE_RISK_SQL = f"{REFILL_CTES_SQL} SELECT * FROM risk"
DOMINANT_TREND_SQL = f"{REFILL_CTES_SQL} SELECT * FROM dominant"
ORDER_FEATURES_SQL = f"{REFILL_CTES_SQL} SELECT * FROM features"

RECENT_PURCHASES_SQL = f"""{REFILL_CTES_SQL}
SELECT line_id, match_no, cust_no, transaction_dte, pharm_no, product_atc,
       max(transaction_dte) OVER () AS latest_date
FROM known QUALIFY transaction_dte >= latest_date - 240
"""

TREND_COUNTS_SQL = f"""{REFILL_CTES_SQL}
SELECT cust_no, refill_trend, trend_label, sum(row_count)::BIGINT AS "count"
FROM trends GROUP BY ALL
"""

TREND_HISTOGRAM_SQL = f"""
SELECT cust_no, list({{'refill_trend': refill_trend, 'count': "count"}} ORDER BY refill_trend)
           AS refill_trend_summary
FROM ({TREND_COUNTS_SQL}) GROUP BY cust_no
"""
