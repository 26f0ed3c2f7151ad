"""DuckDB SQL equivalents of the plans in `plans.reach`."""

from datetime import timedelta

from reachmill.defaults import RUN_DATE
from reachmill.plans.audiences_sql import (
    USER_BROWSERS,
    URGENT_REPUBLISH,
    built_audiences,
    population_scores,
    campaign_tiers,
)
from reachmill.plans.clicks_sql import SITE_CLICKS
from reachmill.plans.decisions_sql import VALID_PREDICTIONS
from reachmill.plans.labels_sql import CAMPAIGN_LABELS

MEMBERS = f"SELECT DISTINCT category_id, browser_id FROM ({URGENT_REPUBLISH})"

AUDIENCE_FUNNEL = f"""
SELECT campaign, tier, category_id, count(p) AS scored_rows, count(*) FILTER (p > cut) AS selected_rows,
       count(browser_id) FILTER (p > cut) AS resolved_rows,
       count(DISTINCT browser_id) FILTER (p > cut) AS browser_count,
       100 * selected_rows / nullif(scored_rows, 0) AS coverage_pct
FROM ({campaign_tiers()}) LEFT JOIN ({population_scores()}) USING (campaign) LEFT JOIN ({USER_BROWSERS}) USING (user_id)
GROUP BY campaign, tier, category_id
"""

AUDIENCE_CHURN = f"""
SELECT campaign, category_id, count(*) FILTER (was_in AND is_in) AS kept,
       count(*) FILTER (was_in IS NULL) AS added, count(*) FILTER (is_in IS NULL) AS dropped
FROM (SELECT DISTINCT *, true AS was_in FROM ({built_audiences(RUN_DATE - timedelta(days=1))}))
FULL JOIN (SELECT DISTINCT *, true AS is_in FROM ({built_audiences()})) USING (campaign, category_id, browser_id)
GROUP BY ALL
"""

AUDIENCE_COVERAGE_REPORT = f"""
WITH older AS (SELECT user_id, flags[3] = 1 OR flags[4] = 1 AS is_member FROM class_scores WHERE task = 'age'),
segment AS (SELECT count(*) FILTER (is_member) AS old_rows, 100 * old_rows / nullif(count(*), 0) AS old_pct FROM older)
SELECT campaign, old_rows, old_pct, count(*) FILTER (p > 0.5) AS new_rows, 100 * new_rows / count(*) AS new_pct,
       count(DISTINCT user_id) FILTER (p > 0.5 AND in_segment) AS shared_users,
       100 * shared_users / nullif(new_rows, 0) AS shared_pct
FROM (SELECT *, user_id IN (SELECT user_id FROM older WHERE is_member) AS in_segment FROM ({population_scores()})),
     segment
GROUP BY campaign, old_rows, old_pct
"""

AUDIENCE_OVERLAP_MATRIX = f"""
WITH categories AS (
    SELECT category_id, count(*) AS lines, list(DISTINCT browser_id) AS browsers FROM ({URGENT_REPUBLISH}) GROUP BY ALL
)
SELECT a.category_id AS first_category, b.category_id AS second_category,
       len(list_intersect(a.browsers, b.browsers)) AS shared_browsers, b.lines AS second_rows,
       100 * shared_browsers / second_rows AS shared_pct
FROM categories a JOIN categories b ON a.category_id <> b.category_id
"""

AUDIENCE_ON_TARGET_RATE = f"""
WITH labels AS ({CAMPAIGN_LABELS}), base AS (SELECT campaign, avg(label) AS base_rate FROM labels GROUP BY campaign)
SELECT campaign, category_id, count(DISTINCT user_id) FILTER (label IS NOT NULL) AS known_users,
       count(DISTINCT user_id) FILTER (label = 1) AS on_target_users,
       on_target_users / nullif(known_users, 0) AS on_target_rate, base_rate
FROM ({URGENT_REPUBLISH}) JOIN base USING (campaign) LEFT JOIN ({USER_BROWSERS}) USING (browser_id)
LEFT JOIN labels USING (campaign, user_id)
GROUP BY campaign, category_id, base_rate
"""

AUDIENCE_CLICK_REACH = f"""
SELECT category_id, event_date, count(DISTINCT browser_id) AS active_browsers, count(*) AS click_count,
       active_browsers / any_value(members) AS active_share
FROM (SELECT *, count(*) OVER (PARTITION BY category_id) AS members FROM ({MEMBERS})) JOIN click_log USING (browser_id)
GROUP BY category_id, event_date
"""

AUDIENCE_TOP_SITES = f"""
SELECT category_id,
       CAST(row_number() OVER (PARTITION BY category_id ORDER BY browser_count DESC, click_count DESC, site)
            AS INTEGER) AS place,
       site, browser_count, click_count
FROM (SELECT category_id, site, count(DISTINCT browser_id) AS browser_count, count(*) AS click_count
      FROM ({MEMBERS}) JOIN ({SITE_CLICKS}) USING (browser_id) WHERE site <> '' GROUP BY ALL)
QUALIFY place <= 10
"""

SEGMENT_COVERAGE = f"""
WITH memberships AS (
    SELECT task, CAST(range AS INTEGER) AS cls, flags[range + 1] = 1 AS is_old,
           list_position(probs, list_max(probs)) = range + 1 AS is_new
    FROM ({VALID_PREDICTIONS}) JOIN range(6) ON range < k
)
SELECT task, cls, count(*) FILTER (is_old) AS old_rows, 100 * old_rows / count(*) AS old_pct,
       count(*) FILTER (is_new) AS new_rows, 100 * new_rows / count(*) AS new_pct,
       100 * count(*) FILTER (is_old AND is_new) / nullif(new_rows, 0) AS shared_pct
FROM memberships GROUP BY task, cls
"""

IDENTITY_COVERAGE = f"""
WITH users AS (
    SELECT *, count(browser_id) OVER (PARTITION BY snapshot_date, browser_id) AS sharing
    FROM (SELECT DISTINCT snapshot_date, user_id FROM user_features WHERE snapshot_role = 'demographic')
    LEFT JOIN ({USER_BROWSERS}) USING (user_id)
)
SELECT snapshot_date, count(*) AS user_count, count(browser_id) AS resolved_users,
       count(DISTINCT browser_id) AS browser_count, max(sharing) AS most_users_on_a_browser
FROM users GROUP BY snapshot_date
"""
