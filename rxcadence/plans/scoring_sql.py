"""DuckDB SQL for a saved model's predictions and gain-based feature importance."""

from rxcadence.plans.refills_sql import ORDER_FEATURES_SQL

_NODES_SQL = "SELECT tree_id, unnest(nodes, recursive := true) FROM saved_trees"
_NON_NUMERIC_PATTERN = (
    "^(line_id|match_no|cust_no|.*_dte|.*product_atc|art_.*name|art_form|conct|moltext|mono_combi"
    "|product_company|main_supplier|product_basename)$"
)

SAVED_MODEL_SCORES_SQL = f"""
WITH RECURSIVE nodes AS ({_NODES_SQL}),
purchases AS MATERIALIZED ({ORDER_FEATURES_SQL}),
cells AS MATERIALIZED (
    FROM (UNPIVOT (SELECT line_id, match_no,
                          COLUMNS(lambda name: NOT regexp_matches(name, '{_NON_NUMERIC_PATTERN}'))::DOUBLE
                   FROM purchases)
          ON COLUMNS(* EXCLUDE (line_id, match_no)) INTO NAME feature VALUE cell)
    WHERE feature IN (SELECT feature FROM nodes)),
visits AS (
    SELECT line_id, match_no, unnest((SELECT list(tree_id) FROM saved_trees)) AS tree_id,
           0 AS node_no
    FROM purchases
    UNION ALL
    SELECT line_id, match_no, tree_id, CASE WHEN cell < threshold THEN left_no ELSE right_no END
    FROM visits JOIN nodes USING (tree_id, node_no) JOIN cells USING (line_id, match_no, feature))
SELECT line_id, match_no, cust_no, sum(leaf_value) AS margin,
       1 / (1 + exp(-margin)) AS probability_reorder,
       (probability_reorder > 0.5)::INT AS prediction,
       (probability_reorder >= 0.7::DOUBLE)::INT AS flag_reorder
FROM visits JOIN nodes USING (tree_id, node_no) JOIN purchases USING (line_id, match_no)
GROUP BY line_id, match_no, cust_no
"""

TOP_FEATURES_SQL = f"""
SELECT feature, row_number() OVER (ORDER BY avg(gain) DESC, feature)::INT AS importance_rank,
       count(*) AS splits, avg(gain) AS mean_gain, avg(gain) / sum(avg(gain)) OVER () AS importance
FROM ({_NODES_SQL}) WHERE feature IS NOT NULL GROUP BY feature QUALIFY importance_rank <= 10
"""
