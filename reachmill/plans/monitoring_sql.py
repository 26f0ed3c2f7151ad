"""DuckDB SQL reference queries for `plans.monitoring`."""

from reachmill.plans.campaign_quality_sql import LABELLED_SCORES
from reachmill.plans.features_sql import FEATURE_CELLS
from reachmill.plans.labels_sql import DEMOGRAPHIC_LABELS, USER_AGES

FEATURE_DRIFT = f"""
WITH dates AS (SELECT DISTINCT snapshot_date, snapshot_role FROM user_features), pairs AS (
    SELECT p.snapshot_date AS population_date, max(t.snapshot_date) AS training_date
    FROM dates p JOIN dates t ON t.snapshot_date <= p.snapshot_date
    WHERE p.snapshot_role = 'demographic' AND t.snapshot_role = 'training' GROUP BY ALL
), cells AS (
    SELECT DISTINCT population_date, training_date, feature, user_id, snapshot_role = 'training' AS trains,
           CASE WHEN isfinite(cell) THEN cell END AS x
    FROM ({FEATURE_CELLS}) JOIN pairs
    ON snapshot_date = CASE snapshot_role WHEN 'training' THEN training_date WHEN 'demographic' THEN population_date END
), shares AS (
    SELECT *, count(x) FILTER (trains) OVER below / nullif(count(x) FILTER (trains) OVER whole, 0)
              - count(x) FILTER (NOT trains) OVER below / nullif(count(x) FILTER (NOT trains) OVER whole, 0) AS gap
    FROM cells WINDOW whole AS (PARTITION BY population_date, feature),
                      below AS (PARTITION BY population_date, feature ORDER BY x)
)
SELECT population_date, training_date, feature,
       count(*) FILTER (trains) AS training_users, count(*) FILTER (NOT trains) AS population_users,
       count(*) FILTER (trains AND x IS NULL) AS training_missing,
       count(*) FILTER (NOT trains AND x IS NULL) AS population_missing,
       avg(x) FILTER (trains) AS training_mean, avg(x) FILTER (NOT trains) AS population_mean,
       max(abs(gap)) AS ks_distance
FROM shares GROUP BY ALL
"""

SCORE_CALIBRATION = f"""
WITH scores AS (FROM ({LABELLED_SCORES}) WHERE snapshot_role IN ('training', 'testing')), bands AS (
    SELECT campaign, snapshot_role, CAST(range AS INTEGER) AS band,
           p >= range / 10 AND (range = 9 OR p < (range + 1) / 10) AS inside, p, label
    FROM scores, range(10)
), rates AS (
    SELECT campaign, snapshot_role, band, count(*) FILTER (inside) AS row_count,
           count(*) FILTER (inside AND label = 1) AS positives,
           avg(p) FILTER (inside) AS predicted_rate, avg(label) FILTER (inside) AS observed_rate
    FROM bands GROUP BY ALL
)
SELECT *, sum(row_count * abs(predicted_rate - observed_rate)) OVER own / sum(row_count) OVER own AS calibration_error
FROM rates WINDOW own AS (PARTITION BY campaign, snapshot_role)
"""

SUPPLIER_LABEL_AGREEMENT = f"""
WITH users AS (
    SELECT DISTINCT snapshot_date, snapshot_role, user_id, gender, age_group FROM user_features
    WHERE snapshot_role IN ('training', 'testing')
), compared AS (
    SELECT snapshot_date, snapshot_role, unnest(['gender', 'age_group']) AS attribute,
           unnest([users.gender, users.age_group]) AS supplier_value,
           unnest([truth.gender, CASE WHEN ages.age <= 17 THEN 0 WHEN ages.age <= 24 THEN 1 WHEN ages.age <= 34 THEN 2
                   WHEN ages.age <= 44 THEN 3 WHEN ages.age <= 54 THEN 4 WHEN ages.age > 54 THEN 5 END]) AS true_value
    FROM users LEFT JOIN ({DEMOGRAPHIC_LABELS}) truth USING (user_id) LEFT JOIN ({USER_AGES}) ages USING (user_id)
)
SELECT *, user_count / sum(user_count) OVER (PARTITION BY snapshot_date, snapshot_role, attribute) AS share,
       supplier_value = true_value AS agrees
FROM (SELECT *, count(*) AS user_count FROM compared GROUP BY ALL)
"""
