"""DuckDB SQL reference queries for `plans.clicks`. Hashed ids are omitted because DuckDB lacks Spark's hash function."""

SITE_CLICKS = """
SELECT *, CASE WHEN len(parts) >= 3 AND regexp_full_match(parts[1], 'www[0-9]*')
               THEN hostname[length(parts[1]) + 2:] ELSE hostname END AS site
FROM (SELECT *, string_split(hostname, '.') AS parts FROM click_log WHERE hostname IS NOT NULL)
"""

NORMALIZE_HOSTS = f"""
SELECT site, count(*) AS click_count, count(DISTINCT nullif(browser_id, '')) AS browser_count,
       count(DISTINCT hostname) AS variant_count
FROM ({SITE_CLICKS}) GROUP BY site
"""

ACTIVE_LISTED_BROWSERS = """
SELECT DISTINCT list_name, browser_id FROM uid_lists
WHERE browser_id <> ''
  AND browser_id IN (SELECT browser_id FROM click_log WHERE event_date BETWEEN DATE '2019-04-01' AND DATE '2019-04-14')
"""

BROWSERS_SEEN = """
SELECT browser_id, min(event_date) AS first_seen, max(event_date) AS last_seen
FROM click_log WHERE browser_id <> '' GROUP BY browser_id
"""
