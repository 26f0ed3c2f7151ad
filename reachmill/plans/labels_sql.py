"""DuckDB SQL reference queries for `plans.labels`."""

from datetime import date

from reachmill.defaults import GROUND_TRUTH_DATE, POPULATION_SHARES, RUN_DATE
from reachmill.plans.campaigns_sql import CAMPAIGN_RANGES, active_campaigns, strict_date


def age_on(as_of_date: date) -> str:
    """Build a SQL expression for the age on `as_of_date`, where the `birth` column holds a year or a date."""
    return f"""CAST(CASE WHEN regexp_full_match(birth, '[0-9]{{4}}') THEN {as_of_date.year} - try_cast(birth AS INTEGER)
        ELSE floor((DATE '{as_of_date}' - {strict_date("birth")}) / 365.2425::DOUBLE) END AS INTEGER)"""


LINES_WITH_AGE = f"""
SELECT line_no, user_id, {age_on(RUN_DATE)} AS age FROM demographics WHERE user_id IS NOT NULL AND age IS NOT NULL
"""

USER_AGES = f"SELECT user_id, arg_min(age, line_no) AS age FROM ({LINES_WITH_AGE}) GROUP BY user_id"

LABELLED_LINES = f"""
WITH ranges AS ({CAMPAIGN_RANGES}), lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY user_id) AS is_first FROM ({LINES_WITH_AGE})
)
SELECT campaign, user_id, is_first,
       CAST(EXISTS (FROM ranges r WHERE r.campaign = c.campaign AND age BETWEEN r.low_age AND r.high_age)
            AS INTEGER) AS label
FROM lines, ({active_campaigns()}) c
WHERE is_runnable AND campaign NOT IN (SELECT campaign FROM ranges WHERE low_age IS NULL)
"""

CAMPAIGN_LABELS = (
    f"SELECT campaign, user_id, label FROM ({LABELLED_LINES}) WHERE is_first"
)

LABEL_DISTRIBUTION = f"""
SELECT campaign, label, count(*) AS line_count, count(*) / (SELECT count(*) FROM ({LINES_WITH_AGE})) AS share,
       count(*) FILTER (is_first) AS user_count
FROM ({LABELLED_LINES}) GROUP BY campaign, label
"""

LABEL_AGE_RANGE = f"SELECT line_no, user_id, CAST(age >= 22 AS INTEGER) AS label FROM ({LINES_WITH_AGE})"

SCAN_DEMOGRAPHICS = f"""
SELECT line_no, nullif(user_id, '') AS user_id, gender,
       CASE WHEN regexp_full_match(birth, '[0-9]{{4}}') THEN 'year'
            WHEN {strict_date("birth")} IS NOT NULL THEN 'date' ELSE 'invalid' END AS birth_kind,
       {age_on(RUN_DATE)} AS age
FROM demographics
"""

FIRST_VALID_LINES = f"""
SELECT user_id, line_no, gender - 1 AS gender, age,
       CASE WHEN age <= 17 THEN 0 WHEN age <= 24 THEN 1 WHEN age <= 34 THEN 2
            WHEN age <= 44 THEN 3 WHEN age <= 54 THEN 4 ELSE 5 END AS age_group,
       CASE WHEN age <= 17 THEN 0 WHEN age <= 29 THEN 1 WHEN age <= 40 THEN 2
            WHEN age <= 54 THEN 3 ELSE 4 END AS coarse_group
FROM (SELECT *, {age_on(GROUND_TRUTH_DATE)} AS age FROM demographics WHERE gender > 0)
WHERE user_id IS NOT NULL AND age IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no) = 1
"""

DEMOGRAPHIC_LABELS = (
    f"SELECT user_id, gender, age, age_group, coarse_group FROM ({FIRST_VALID_LINES})"
)

GENDER_AGE_COUNTS = f"""
SELECT gender, age_group, count(*) AS user_count, count(*) / sum(count(*)) OVER () AS share
FROM ({DEMOGRAPHIC_LABELS}) GROUP BY gender, age_group
"""

SAMPLE_WEIGHTS = f"""
WITH taken AS (
    SELECT snapshot_date, snapshot_role, user_id, age_group FROM user_features
    WHERE snapshot_role IN ('training', 'testing') AND age_group BETWEEN 0 AND 5
), groups AS (
    SELECT snapshot_date, snapshot_role, age_group,
           {list(POPULATION_SHARES["age"])}[age_group + 1]::DOUBLE
           * sum(count(*)) OVER (PARTITION BY snapshot_date, snapshot_role) / count(*) AS raw
    FROM taken GROUP BY snapshot_date, snapshot_role, age_group
), weights AS (
    SELECT *, raw / sum(raw) OVER (PARTITION BY snapshot_date, snapshot_role) AS weight FROM groups
)
SELECT taken.*, weight FROM taken JOIN weights USING (snapshot_date, snapshot_role, age_group)
"""

LABEL_CONFLICTS = f"""
SELECT user_id, len(ages) AS line_count, ages[1] AS age, list_min(ages) AS lowest_age, list_max(ages) AS highest_age
FROM (SELECT user_id, list(age ORDER BY line_no) AS ages FROM ({LINES_WITH_AGE}) GROUP BY user_id)
WHERE list_unique(ages) > 1
"""
