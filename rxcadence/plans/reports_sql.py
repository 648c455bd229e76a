"""DuckDB SQL equivalents of the adherence reports."""

from rxcadence.plans.lines_sql import company_key_sql
from rxcadence.plans.refills_sql import REFILL_CTES_SQL

_REFILL_AGGREGATES = """
count(*) AS row_count, count(DISTINCT r.cust_no) AS customers,
sum(early_refill_flag)::BIGINT AS early_refills, sum(late_refill_flag)::BIGINT AS late_refills,
avg(adherence_score) AS mean_adherence_score
"""
_SEGMENT_HISTORY_WINDOW = "PARTITION BY product_segment, cust_no ORDER BY transaction_dte NULLS FIRST, line_id, match_no"

LEAST_ADHERENT_SQL = f"""{REFILL_CTES_SQL}
SELECT cust_no,
       row_number() OVER (ORDER BY round(mean_adherence_score, 9), cust_no)::INT AS adherence_rank,
       mean_adherence_score, total_early_refills, total_late_refills
FROM summary WHERE mean_adherence_score IS NOT NULL QUALIFY adherence_rank <= 100
"""

SEGMENT_ADHERENCE_SQL = f"""{REFILL_CTES_SQL},
segment_gaps AS (
    SELECT *, transaction_dte - lag(transaction_dte) OVER ({_SEGMENT_HISTORY_WINDOW}) AS gap,
           median(mixed_dot) OVER (PARTITION BY product_segment, pharm_no, product_atc) AS typical
    FROM enriched JOIN (SELECT line_id, product_segment FROM order_lines) USING (line_id)
    WHERE cust_no IS NOT NULL AND product_segment IS NOT NULL),
segment_ratios AS (
    SELECT *, gap / nullif(lag(typical) OVER ({_SEGMENT_HISTORY_WINDOW}), 0) AS ratio
    FROM segment_gaps WHERE pharm_no IS NOT NULL)
SELECT product_segment, cust_no, avg(1 / (1 + abs(ratio - 1))) AS mean_adherence_score,
       count(*) FILTER (WHERE ratio < 0.9::DOUBLE) AS total_early_refills,
       count(*) FILTER (WHERE ratio > 1.1::DOUBLE) AS total_late_refills,
       median(ratio) AS median_refill_ratio, stddev_samp(ratio) AS std_dev_refill_ratio
FROM segment_ratios GROUP BY ALL
"""

CLASS_SWITCHES_SQL = f"""{REFILL_CTES_SQL}
SELECT prev_product_atc, product_atc, count(*) AS switches, count(DISTINCT cust_no) AS customers,
       avg(days_since_prev) AS mean_gap_days,
       count(*) / sum(count(*)) OVER (PARTITION BY prev_product_atc) AS switch_share
FROM previous WHERE prev_product_atc <> product_atc GROUP BY prev_product_atc, product_atc
"""

COMPANY_ADHERENCE_SQL = f"""{REFILL_CTES_SQL}
SELECT {company_key_sql("l.product_company")} AS product_company,
       count(DISTINCT l.product_company) AS spellings, {_REFILL_AGGREGATES}
FROM refills r JOIN order_lines l USING (line_id) GROUP BY 1
"""

MONTHLY_CLASS_ADHERENCE_SQL = f"""{REFILL_CTES_SQL}
SELECT date_trunc('month', transaction_dte)::DATE AS order_month, product_atc, {_REFILL_AGGREGATES},
       median(refill_ratio) AS median_refill_ratio
FROM refills r WHERE transaction_dte IS NOT NULL GROUP BY ALL
"""

RISK_BY_ACTIVITY_SQL = f"""{REFILL_CTES_SQL}
SELECT dominant_refill_trend,
       CASE WHEN active_flag = 1 THEN 'active' WHEN inactive_flag = 1 THEN 'inactive'
            ELSE 'neither' END AS activity,
       count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY dominant_refill_trend) AS share_of_trend,
       avg(avg_adherence_risk_score) AS mean_risk_score,
       avg(summary.mean_adherence_score) AS mean_adherence_score
FROM dominant JOIN labels USING (cust_no) JOIN summary USING (cust_no) GROUP BY 1, 2
"""

OVERDUE_REFILLS_SQL = f"""{REFILL_CTES_SQL},
waiting AS (
    SELECT cust_no, pharm_no, product_atc, max(transaction_dte) AS last_purchase_date,
           DATE '2024-01-01' - last_purchase_date AS days_waiting
    FROM known WHERE transaction_dte IS NOT NULL GROUP BY cust_no, pharm_no, product_atc)
SELECT waiting.*, median_dot_per_product,
       days_waiting / nullif(median_dot_per_product, 0) AS refill_ratio
FROM waiting JOIN supply USING (pharm_no, product_atc)
WHERE median_dot_per_product > 0 AND refill_ratio > 1.1::DOUBLE
  AND cust_no IN (SELECT cust_no FROM waiting WHERE days_waiting <= 180)
"""
