"""DuckDB SQL equivalents of the plans in `plans.staged_files`."""

from datetime import date

from reachmill.defaults import RUN_DATE
from reachmill.plans.campaigns_sql import active_campaigns

AUDIT_AUDIENCE_FILES = """
SELECT campaign, file_date, count(*) FILTER (line_text <> '') AS line_count, count(*) FILTER (is_bad) AS bad_lines,
       min(line_no) FILTER (is_bad) AS first_bad_line,
       if(bad_lines > 0, 0, count(*) FILTER (regexp_full_match(line_text, '[^ ]+ [0-9]{1,9}'))) AS row_count,
       CASE WHEN bad_lines > 0 THEN 'rejected' WHEN row_count = 0 THEN 'empty' ELSE 'ok' END AS verdict
FROM (SELECT *, line_text <> '' AND NOT regexp_full_match(line_text, '[^ ]* [0-9]{1,9}') AS is_bad FROM audience_lines)
GROUP BY campaign, file_date
"""

ACCEPTED_LINES = f"""
SELECT campaign AS folder, file_date, split_part(line_text, ' ', 1) AS browser_id,
       try_cast(split_part(line_text, ' ', 2) AS INTEGER) AS category_id
FROM audience_lines JOIN ({AUDIT_AUDIENCE_FILES}) USING (campaign, file_date)
WHERE verdict = 'ok' AND browser_id <> ''
"""

MERGE_AUDIENCE_FILES = f"SELECT browser_id, category_id FROM ({ACCEPTED_LINES})"


def audience_freshness(day: date = RUN_DATE) -> str:
    """Build the query for the file each active campaign would publish on `day`."""
    return rf"""
    WITH files AS (
        SELECT campaign AS folder, file_date, verdict, row_count FROM ({AUDIT_AUDIENCE_FILES})
        WHERE file_date <= DATE '{day}' QUALIFY file_date = max(file_date) OVER (PARTITION BY campaign)
    ), folders AS (
        SELECT campaign,
               CASE WHEN campaign IN (SELECT folder FROM files) OR NOT contains(ltrim(campaign, '.'), '.')
                    THEN campaign ELSE regexp_replace(campaign, '\.[^.]*$', '') END AS folder
        FROM ({active_campaigns(day)})
    )
    SELECT campaign, folder, file_date, CAST(DATE '{day}' - file_date AS INTEGER) AS age_days,
           coalesce(verdict, 'missing') AS verdict, coalesce(row_count, 0) AS row_count
    FROM folders LEFT JOIN files USING (folder)
    """


AUDIENCE_FRESHNESS = audience_freshness()

CONVERT_LEGACY_AUDIENCES = r"""
WITH headed AS (
    SELECT *, first_value(line_text) OVER (PARTITION BY campaign, file_date ORDER BY line_no) AS first_text
    FROM audience_lines
)
SELECT campaign, file_date, split_part(line_text, chr(9), 1) AS browser_id,
       try_cast(split_part(line_text, chr(9), 2) AS INTEGER) AS category_id
FROM headed
WHERE first_text = 'browser_id' || chr(9) || 'category_id' AND regexp_full_match(line_text, '[^ \t]+\t[0-9]{1,9}')
"""
