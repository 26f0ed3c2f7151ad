"""DuckDB SQL reference queries for `plans.decisions`."""

from reachmill.defaults import RUN_DATE
from reachmill.plans.campaigns_sql import MEAN_SCORES

VALID_PREDICTIONS = """
SELECT *, CASE task WHEN 'gender' THEN 2 WHEN 'age' THEN 6 END AS k FROM class_scores
WHERE len(probs) = k AND len(list_filter(probs, lambda x: x >= 0 AND x <= 1)) = k
"""

ENSEMBLE_SCORES = f"SELECT *, CAST(p > 0.5 AS INTEGER) AS decision FROM ({MEAN_SCORES})"

DECIDE_ARGMAX = f"""
SELECT user_id, task, CAST(list_position(probs, list_max(probs)) - 1 AS INTEGER) AS predicted, list_max(probs) AS p
FROM ({VALID_PREDICTIONS})
"""

SCORE_BAND = f"""
WITH activity AS (
    SELECT DISTINCT user_id, if(isnan(td_read_doc), NULL, td_read_doc) AS td_read_doc,
           if(isnan(aff_num_g), NULL, aff_num_g) AS aff_num_g,
           if(isnan(aff_num_a), NULL, aff_num_a) AS aff_num_a
    FROM user_features WHERE snapshot_date = DATE '{RUN_DATE}' AND snapshot_role = 'demographic'
)
SELECT user_id, probs[2] AS p, td_read_doc, aff_num_g, aff_num_a
FROM ({VALID_PREDICTIONS}) LEFT JOIN activity USING (user_id) WHERE task = 'gender' AND p > 0.4 AND p < 0.6
"""

SHADOW_SPLIT = f"""
WITH cuts (task, cut) AS (
    VALUES ('gender', [0.62, 0.5]::DOUBLE[]), ('age', [0.34, 0.4, 0.44, 0.4, 0.36, 0.5]::DOUBLE[])
)
SELECT user_id, task, CAST(len(list_filter(probs, lambda x, i: x > cut[i])) AS INTEGER) AS classes_above,
       classes_above = 0 AS is_shadow
FROM ({VALID_PREDICTIONS}) JOIN cuts USING (task)
"""
