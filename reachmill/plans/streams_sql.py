"""DuckDB SQL equivalents of the final results of `plans.streams`."""

from reachmill.plans.audiences_sql import BUILD_AUDIENCE
from reachmill.plans.labels_sql import FIRST_VALID_LINES
from reachmill.plans.staged_files_sql import ACCEPTED_LINES

STREAM_ACTIVE_LISTED_USERS = """
SELECT list_name, browser_id, min(event_date) AS first_seen, max(event_date) AS last_seen, count(*) AS click_count
FROM (SELECT DISTINCT * FROM uid_lists WHERE browser_id <> '') JOIN click_log USING (browser_id) GROUP BY ALL
"""

STREAM_DAILY_ACTIVE_BROWSERS = """
SELECT event_date, count(*) AS click_count, count(DISTINCT browser_id) AS browser_count,
       count(*) FILTER (CAST(logged_at AS DATE) - event_date >= 2) AS late_count
FROM (SELECT DISTINCT * FROM click_log WHERE browser_id <> '') GROUP BY event_date
"""

STREAM_DEMOGRAPHIC_LABELS = (
    f"SELECT user_id, line_no, gender, age_group FROM ({FIRST_VALID_LINES})"
)

STREAM_STAGED_AUDIENCES = f"""
SELECT folder AS campaign, file_date, browser_id, category_id
FROM ({ACCEPTED_LINES})
JOIN (SELECT campaign AS folder, max(file_date) AS file_date FROM audience_lines GROUP BY ALL) USING (folder, file_date)
"""

STREAM_BUILD_AUDIENCE = BUILD_AUDIENCE
