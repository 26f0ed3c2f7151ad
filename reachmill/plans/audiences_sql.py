"""DuckDB reference queries for `plans.audiences`."""

from collections.abc import Callable
from datetime import date, timedelta

from reachmill.defaults import RUN_DATE
from reachmill.plans.campaigns_sql import (
    MEAN_SCORES,
    active_campaigns,
    latest_model,
    strict_int,
)
from reachmill.plans.decisions_sql import DECIDE_ARGMAX
from reachmill.plans.staged_files_sql import ACCEPTED_LINES, audience_freshness

USER_BROWSERS = "SELECT user_id, split_part(mapped_to, '|', 1) AS browser_id FROM identity_map WHERE browser_id <> ''"


def population_scores(day: date = RUN_DATE) -> str:
    """Return SQL for the mean scores of the population snapshot on `day`."""
    return f"SELECT * FROM ({MEAN_SCORES}) WHERE snapshot_date = DATE '{day}' AND snapshot_role = 'demographic'"


def campaign_tiers(day: date = RUN_DATE) -> str:
    """Return SQL for the category and cutoff of each tier of the campaigns that can run on `day`."""
    return f"""
    WITH usable AS (
        SELECT campaign, threshold, {strict_int("cate_id")} AS narrow, {strict_int("cate_id2")} AS wide
        FROM ({active_campaigns(day)}) JOIN ({latest_model(day)}) USING (campaign)
        WHERE is_runnable AND narrow IS NOT NULL
    )
    SELECT campaign, 1 AS tier, narrow AS category_id, threshold AS cut FROM usable
    UNION ALL
    SELECT campaign, 2, wide, threshold - 0.05::DOUBLE FROM usable WHERE wide <> 0
    """


def built_audiences(day: date = RUN_DATE) -> str:
    """Return SQL for the audience rows built from the scores for `day`."""
    return f"""
    SELECT campaign, browser_id, category_id
    FROM ({population_scores(day)}) JOIN ({campaign_tiers(day)}) USING (campaign) JOIN ({USER_BROWSERS}) USING (user_id)
    WHERE p > cut
    """


def successes(day: date = RUN_DATE) -> str:
    """Return SQL for the campaigns that succeed on `day`, including those with an empty audience."""
    return f"SELECT DISTINCT campaign FROM ({campaign_tiers(day)}) SEMI JOIN ({population_scores(day)}) USING (campaign)"


BUILD_AUDIENCE = built_audiences()

STAGED_LINES = f"""
SELECT campaign, file_date AS audience_date, browser_id, category_id
FROM ({audience_freshness()}) JOIN ({ACCEPTED_LINES}) USING (folder, file_date)
"""

URGENT_REPUBLISH = f"SELECT campaign, browser_id, category_id FROM ({STAGED_LINES})"

DAILY_PUBLISH_FROM_SCORES = f"""
SELECT campaign, DATE '{RUN_DATE}' AS audience_date, browser_id, category_id FROM ({BUILD_AUDIENCE})
UNION ALL
SELECT * FROM ({STAGED_LINES}) WHERE campaign NOT IN ({successes()})
"""


def _union_backfill_days(build_query: Callable[[date], str]) -> str:
    days = (RUN_DATE + timedelta(days=offset) for offset in range(-2, 2))
    return " UNION ALL ".join(
        f"SELECT DATE '{day}' AS day, * FROM ({build_query(day)})" for day in days
    )


BACKFILL_CAMPAIGN_RUNS = f"""
WITH succeeded AS ({_union_backfill_days(successes)}), sources AS (
    SELECT files.day AS run_date, campaign, folder, file_date,
           (SELECT max(s.day) FROM succeeded s WHERE s.campaign = files.campaign AND s.day <= files.day) AS built_on
    FROM ({_union_backfill_days(audience_freshness)}) files
), published AS (
    SELECT run_date, campaign, built_on AS audience_date, browser_id, category_id
    FROM sources JOIN ({_union_backfill_days(built_audiences)}) built USING (campaign)
    WHERE built.day = built_on AND (file_date IS NULL OR built_on >= file_date)
    UNION ALL
    SELECT run_date, campaign, file_date, browser_id, category_id
    FROM sources JOIN ({ACCEPTED_LINES}) USING (folder, file_date) WHERE built_on IS NULL OR built_on < file_date
)
SELECT run_date, campaign, category_id, audience_date, count(*) AS line_count,
       count(DISTINCT browser_id) AS browser_count
FROM published GROUP BY ALL
"""

MULTICLASS_AUDIENCE = f"""
SELECT browser_id, 45001 AS category_id FROM ({DECIDE_ARGMAX}) JOIN ({USER_BROWSERS}) USING (user_id)
WHERE task = 'age' AND predicted = 1
"""

TAG_ID_LISTS = """
SELECT list_name, browser_id,
       CASE list_name WHEN 'profile_panel' THEN 44001 WHEN 'newsletter' THEN 44002 WHEN 'loyalty_cards' THEN 44003
                      WHEN 'prize_draw' THEN 44004 WHEN 'lapsed_buyers' THEN 44005 ELSE 44000 END AS category_id
FROM uid_lists WHERE browser_id <> '' AND NOT contains(browser_id, ' ')
"""
