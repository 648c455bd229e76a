"""DuckDB reference queries for the evaluation jobs."""

_SCORED_CTES = """
WITH events AS (SELECT DISTINCT * FROM baseline_scores),
scored AS (
    SELECT *, (days_since_last_order <= 180)::INT AS truth, (probability > 0.5)::INT AS predicted
    FROM events WHERE probability IS NOT NULL AND days_since_last_order IS NOT NULL)
"""

# Compute the AUC with the rank-sum (Mann-Whitney U) formula. Tied scores get their average rank.
_MIDRANK = """
(rank() OVER (PARTITION BY model_name, set_name ORDER BY probability)
 + count(*) OVER (PARTITION BY model_name, set_name ORDER BY probability)) / 2 AS midrank
"""
_AUC = """
(sum(truth * midrank) - sum(truth) * (sum(truth) + 1) / 2)
/ nullif(sum(truth) * sum(1 - truth), 0) AS roc_auc
"""

REORDER_FLAGS_SQL = f"""{_SCORED_CTES}
SELECT score_id, model_name, cust_no, probability AS probability_reorder,
       (probability >= 0.7::DOUBLE)::INT AS flag_reorder,
       predicted_days, (predicted_days <= 180)::INT AS predicted_flag
FROM events
"""

ROC_AUC_SQL = f"""{_SCORED_CTES}
SELECT model_name, set_name, sum(truth)::BIGINT AS active_scores,
       sum(1 - truth)::BIGINT AS other_scores, {_AUC}
FROM (SELECT *, {_MIDRANK} FROM scored) GROUP BY model_name, set_name
"""

CLASS_METRICS_SQL = f"""{_SCORED_CTES},
classes AS (
    SELECT model_name, set_name, class::VARCHAR AS class_label,
           count(*) FILTER (WHERE truth = class AND predicted = class) AS hits,
           count(*) FILTER (WHERE predicted = class) AS flagged,
           count(*) FILTER (WHERE truth = class) AS members,
           coalesce(hits / nullif(flagged, 0), 0) AS p, coalesce(hits / nullif(members, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
           avg((truth = predicted)::INT) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS class FROM scored) GROUP BY model_name, set_name, class)
SELECT model_name, set_name, class_label, p AS "precision", r AS recall, f AS f1,
       members AS support, accuracy
FROM classes
UNION ALL
SELECT model_name, set_name, 'macro avg', avg(p), avg(r), avg(f),
       sum(members)::BIGINT, max(accuracy)
FROM classes WHERE flagged + members > 0 GROUP BY model_name, set_name
UNION ALL
SELECT model_name, set_name, 'weighted avg', weighted_avg(p, members), weighted_avg(r, members),
       weighted_avg(f, members), sum(members)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name, set_name
"""

IDLE_DAYS_METRICS_SQL = f"""{_SCORED_CTES}
SELECT model_name, set_name, count(*) AS scores,
       avg(abs(days_since_last_order - predicted_days)) AS mean_absolute_error,
       avg(((days_since_last_order <= 180) = (predicted_days <= 180))::INT) AS flag_accuracy,
       (avg((predicted_days <= 180)::INT) FILTER (WHERE days_since_last_order <= 180)
        + avg((predicted_days > 180)::INT) FILTER (WHERE days_since_last_order > 180)
       ) / 2 AS flag_auc
FROM events WHERE predicted_days IS NOT NULL AND days_since_last_order IS NOT NULL GROUP BY ALL
"""

THRESHOLD_OUTCOMES_SQL = f"""{_SCORED_CTES}
SELECT DISTINCT model_name, dense_rank() OVER falling AS threshold_no, probability AS threshold,
       count(*) OVER falling AS flagged, (sum(truth) OVER falling)::BIGINT AS true_positives,
       true_positives / flagged AS "precision",
       coalesce(true_positives / nullif(sum(truth) OVER model, 0), 0) AS recall,
       1 - (flagged + sum(truth) OVER model - 2 * true_positives) / count(*) OVER model AS accuracy
FROM scored WHERE set_name = 'validation'
WINDOW model AS (PARTITION BY model_name),
       falling AS (PARTITION BY model_name ORDER BY probability DESC)
"""

SEGMENT_TEST_REPORT_SQL = f"""{_SCORED_CTES}
SELECT model_name, count(*) AS scores, sum(truth)::BIGINT AS active_scores, {_AUC},
       avg((truth = predicted)::INT) AS accuracy,
       avg((truth = (probability >= 0.7::DOUBLE)::INT)::INT) AS reorder_accuracy
FROM (SELECT *, {_MIDRANK} FROM scored
      WHERE set_name = 'test'
        AND cust_no IN (SELECT cust_no FROM order_lines WHERE product_segment = '140:Diabetes'))
GROUP BY model_name
"""
