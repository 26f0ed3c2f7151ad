"""DuckDB SQL reference queries for `plans.features`."""

from reachmill.defaults import RUN_DATE
from reachmill.functions.features import FEATURES
from reachmill.plans.labels_sql import CAMPAIGN_LABELS, DEMOGRAPHIC_LABELS

# Collect each row's features into the list column `cells`, replacing NaN with null.
FEATURE_ARRAYS = f"""
SELECT user_id, snapshot_date, snapshot_role, gender, age_group,
       list_transform([{", ".join(FEATURES)}], lambda x: CASE WHEN NOT isnan(x) THEN x END) AS cells,
       list_count(cells) = {len(FEATURES)} AS is_complete
FROM user_features
"""

FEATURE_CELLS = f"""
SELECT user_id, snapshot_date, snapshot_role, is_complete,
       cells[{FEATURES.index("td_read_doc") + 1}] AS documents,
       cells[{FEATURES.index("aff_num_g") + 1}] AS gender_visits,
       cells[{FEATURES.index("aff_num_a") + 1}] AS age_visits,
       unnest({list(FEATURES)}) AS feature, unnest(cells) AS cell
FROM ({FEATURE_ARRAYS})
"""

SCAN_FEATURE_SHARDS = f"""
SELECT snapshot_date, snapshot_role, feature, count(*) AS row_count, count(*) - count(cell) AS missing_count,
       count(*) FILTER (cell <> 0) AS nonzero_count, sum(cell) AS value_sum, max(cell) AS value_max
FROM ({FEATURE_CELLS}) GROUP BY ALL
"""

SCAN_FEATURES_AUTO = f"""
SELECT user_id, snapshot_date, snapshot_role,
       CASE WHEN snapshot_role IN ('training', 'testing') THEN gender END AS gender,
       CASE WHEN snapshot_role IN ('training', 'testing') THEN age_group END AS age_group,
       CAST(list_count(cells) AS INTEGER) AS present_count, coalesce(list_sum(cells), 0) AS feature_sum
FROM ({FEATURE_ARRAYS})
"""

SNAPSHOT_READINESS = f"""
SELECT calendar_date, calendar_date - 2 AS run_date,
       count(*) FILTER (snapshot_role = 'training') AS training_rows,
       count(*) FILTER (snapshot_role = 'testing') AS testing_rows,
       count(*) FILTER (snapshot_role = 'demographic') AS demographic_rows,
       training_rows > 0 AND testing_rows > 0 AS will_train, demographic_rows > 0 AS will_score
FROM (SELECT DATE '{RUN_DATE}' + CAST(range AS INTEGER) AS calendar_date FROM range(-6, 5))
LEFT JOIN user_features ON snapshot_date = calendar_date - 2
GROUP BY calendar_date
"""

NORMALIZE_TOPICS = f"""
SELECT user_id, snapshot_date, snapshot_role, CAST(feature[6:] AS INTEGER) AS topic,
       CASE WHEN documents > 0 THEN cell / documents ELSE cell END AS value
FROM ({FEATURE_CELLS}) WHERE is_complete AND starts_with(feature, 'td_t_') AND value <> 0
"""

NORMALIZE_AFFINITY = f"""
SELECT user_id, snapshot_date, snapshot_role, feature,
       CASE WHEN feature IN ('aff_mal', 'aff_fem') THEN if(gender_visits > 0, cell / gender_visits, cell)
            ELSE if(age_visits > 0, cell / age_visits, cell) END AS value
FROM ({FEATURE_CELLS})
WHERE feature IN ('aff_mal', 'aff_fem') OR (starts_with(feature, 'aff_a_') AND value <> 0)
"""

MATCH_LABELS = f"""
SELECT user_id, labels.gender, labels.age_group, list_sum(cells) AS feature_sum,
       list_sum(list_transform(cells, lambda x, i: x * i)) AS position_sum
FROM ({FEATURE_ARRAYS}) JOIN ({DEMOGRAPHIC_LABELS}) labels USING (user_id)
WHERE snapshot_date = DATE '{RUN_DATE}' AND snapshot_role = 'demographic' AND is_complete
"""

LABELLED_SNAPSHOTS = f"""
SELECT snapshot_role, user_id, is_complete, list_sum(cells) AS feature_sum FROM ({FEATURE_ARRAYS})
WHERE snapshot_date = DATE '{RUN_DATE}' AND snapshot_role IN ('training', 'testing')
"""

RELABEL_SNAPSHOTS = f"""
SELECT campaign, snapshot_role, user_id, label, feature_sum
FROM ({LABELLED_SNAPSHOTS}) JOIN ({CAMPAIGN_LABELS}) USING (user_id) WHERE is_complete
"""

TRAINING_FUNNEL = f"""
WITH labels AS ({CAMPAIGN_LABELS}), offered AS (
    SELECT * FROM ({LABELLED_SNAPSHOTS}), (SELECT DISTINCT campaign FROM labels)
)
SELECT campaign, snapshot_role, count(*) AS snapshot_rows, count(label) AS labelled_rows,
       count(label) FILTER (is_complete) AS complete_rows, count(*) FILTER (is_complete AND label = 1) AS positive_rows
FROM offered LEFT JOIN labels USING (campaign, user_id) GROUP BY ALL
"""
