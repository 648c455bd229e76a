"""DuckDB reference queries for the customer jobs."""

from rxcadence.plans.refills_sql import REFILL_CTES_SQL

_CUSTOMER_CTES = f"""{REFILL_CTES_SQL},
favourites AS (
    SELECT cust_no, count(*) AS unique_products,
           list(product_atc ORDER BY product_atc) FILTER (WHERE is_top) AS most_purchased_product
    FROM (SELECT cust_no, product_atc,
                 count(*) = max(count(*)) OVER (PARTITION BY cust_no) AS is_top
          FROM refills GROUP BY cust_no, product_atc)
    GROUP BY cust_no),
filled AS (
    SELECT cust_no, avg(adherence_score) AS mean_adherence_score,
           sum(early_refill_flag)::BIGINT AS total_early_refills,
           sum(late_refill_flag)::BIGINT AS total_late_refills,
           median(refill_ratio) AS median_refill_ratio,
           stddev_samp(refill_ratio) AS std_dev_refill_ratio,
           min(transaction_dte) AS first_order_date, max(transaction_dte) AS last_order_date,
           last_order_date - first_order_date AS customer_lifetime_days,
           count(transaction_dte) AS frequency,
           avg(mixed_dot) AS avg_mixed_dot, stddev_samp(mixed_dot) AS std_mixed_dot,
           avg(days_since_prev) AS avg_days_between_orders,
           median(days_since_prev) AS median_days_between_orders,
           stddev_samp(days_since_prev) AS std_days_between_orders,
           avg(product_switch_affinity) AS avg_switch_affinity,
           stddev_samp(product_switch_affinity) AS std_switch_affinity,
           avg(f.mean_adherence_score) AS overall_adherence_score,
           avg(early_refill_flag) AS avg_early_refill_flag,
           avg(late_refill_flag) AS avg_late_refill_flag, avg(refill_ratio) AS avg_refill_ratio,
           avg(f.std_dev_refill_ratio) AS avg_std_dev_refill_ratio
    FROM features f GROUP BY cust_no)
"""

PRODUCT_AFFINITY_SQL = f"{REFILL_CTES_SQL} SELECT * FROM affinity"
FAVOURITE_CLASSES_SQL = f"{_CUSTOMER_CTES} SELECT * FROM favourites"
ACTIVITY_LABELS_SQL = f"{REFILL_CTES_SQL} SELECT * FROM labels"

RECENCY_TARGET_SQL = f"""{REFILL_CTES_SQL}
SELECT cust_no, max(transaction_dte) AS last_order_date,
       DATE '2024-01-01' - last_order_date AS days_since_last_order
FROM known GROUP BY cust_no
"""

BASIC_PROFILE_SQL = f"""{_CUSTOMER_CTES}
SELECT cust_no, min(transaction_dte) AS first_order_date, max(transaction_dte) AS last_order_date,
       unique_products, most_purchased_product,
       avg(mixed_dot) AS avg_mixed_dot, stddev_samp(mixed_dot) AS std_mixed_dot,
       avg(days_since_prev) AS avg_days_between_orders,
       avg(adherence_score) AS overall_adherence_score,
       unique_therapeutic_classes, total_products_bought, product_affinity_score
FROM refills JOIN favourites USING (cust_no) JOIN affinity USING (cust_no) GROUP BY ALL
"""

EXTENDED_PROFILE_SQL = f"""{_CUSTOMER_CTES}
SELECT cust_no, first_order_date, last_order_date, unique_products, most_purchased_product,
       avg_mixed_dot, std_mixed_dot, avg_days_between_orders, overall_adherence_score,
       unique_therapeutic_classes, total_products_bought, product_affinity_score,
       avg_early_refill_flag, avg_late_refill_flag, avg_refill_ratio, median_refill_ratio,
       avg_std_dev_refill_ratio, customer_lifetime_days, frequency, avg_switch_affinity,
       median_days_between_orders, std_days_between_orders
FROM filled JOIN favourites USING (cust_no) JOIN affinity USING (cust_no)
"""

CUSTOMER_FEATURES_SQL = f"""{_CUSTOMER_CTES}
SELECT cust_no, mean_adherence_score, total_early_refills, total_late_refills, median_refill_ratio,
       std_dev_refill_ratio, first_order_date, last_order_date, customer_lifetime_days, frequency,
       avg_mixed_dot AS avg_order_value, std_mixed_dot AS std_order_value,
       avg_days_between_orders, std_days_between_orders, unique_products, most_purchased_product,
       unique_therapeutic_classes, total_products_bought, product_affinity_score,
       avg_switch_affinity, std_switch_affinity, risk.* EXCLUDE (cust_no)
FROM filled JOIN favourites USING (cust_no) JOIN affinity USING (cust_no) JOIN risk USING (cust_no)
"""

_CUTOFF_DATE = "(DATE '2024-01-01' - 180)"

LAPSE_EXAMPLES_SQL = f"""
WITH returned AS (
        {REFILL_CTES_SQL}
        SELECT DISTINCT cust_no FROM known
        WHERE transaction_dte >= {_CUTOFF_DATE} AND transaction_dte < DATE '2024-01-01'),
     earlier_lines AS (FROM order_lines WHERE transaction_dte < {_CUTOFF_DATE}),
     profiles AS (WITH order_lines AS (FROM earlier_lines) FROM ({CUSTOMER_FEATURES_SQL}))
SELECT profiles.*, {_CUTOFF_DATE} - last_order_date AS idle_days,
       (returned.cust_no IS NULL)::INTEGER AS lapse_flag
FROM profiles LEFT JOIN returned ON profiles.cust_no = returned.cust_no
WHERE idle_days <= 180
"""
