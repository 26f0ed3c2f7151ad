"""DuckDB reference queries for `plans.campaigns`."""

from datetime import date

from reachmill.defaults import RUN_DATE


def strict_date(column: str) -> str:
    """Return a SQL expression that parses a strict yyyy-MM-dd date, or is null for any other input."""
    return (
        f"CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN try_cast({column} AS DATE) END"
    )


def strict_int(column: str, max_digits: int = 9) -> str:
    """Return a SQL expression that parses up to `max_digits` ASCII digits, or is null for any other input."""
    return f"CASE WHEN regexp_full_match({column}, '[0-9]{{1,{max_digits}}}') THEN try_cast({column} AS INTEGER) END"


def active_campaigns(day: date = RUN_DATE) -> str:
    """Return SQL for the campaigns that end on or after `day`."""
    return f"SELECT * FROM campaigns WHERE {strict_date('end_date')} >= DATE '{day}'"


def latest_model(day: date = RUN_DATE) -> str:
    """Return SQL for each campaign's latest completed model version as of `day`."""
    return f"""
    SELECT campaign, version_date, threshold, CAST(DATE '{day}' - version_date AS INTEGER) AS age_days
    FROM model_versions
    WHERE version_date <= DATE '{day}' AND fold_count = 5 AND threshold BETWEEN 0 AND 1 AND NOT isnan(threshold)
    QUALIFY row_number() OVER (PARTITION BY campaign ORDER BY version_date DESC) = 1
    """


MEAN_SCORES = """
SELECT campaign, snapshot_date, snapshot_role, user_id,
       CAST(len(usable) AS INTEGER) AS model_count, list_reduce(usable, lambda a, b: a + b) / len(usable) AS p
FROM (SELECT *, list_filter(fold_probs, lambda x: x >= 0 AND x <= 1) AS usable FROM fold_scores)
WHERE len(usable) > 0
"""

LATEST_MODEL = latest_model()

CAMPAIGN_RANGES = f"""
WITH entries AS (
    SELECT campaign, generate_subscripts(age_range, 1) - 1 AS entry_no, string_split(unnest(age_range), ':')[-1] AS text
    FROM campaigns WHERE is_runnable
    UNION ALL
    SELECT campaign, 0, low_age || '-' || high_age FROM campaigns WHERE is_runnable AND age_range IS NULL
), readable AS (
    SELECT campaign, entry_no, CASE WHEN regexp_full_match(text, '[0-9]{{1,3}}-[0-9]{{1,3}}') THEN text END AS text
    FROM entries
)
SELECT campaign, CAST(entry_no AS INTEGER) AS entry_no,
       {strict_int("split_part(text, '-', 1)")} AS low_age, {strict_int("split_part(text, '-', 2)")} AS high_age
FROM readable
"""

SCAN_CAMPAIGNS = f"""
SELECT campaign, CASE WHEN is_runnable THEN 'Model' ELSE 'Direct' END AS campaign_type,
       coalesce({strict_date("end_date")} >= DATE '{RUN_DATE}', false) AS active,
       CASE WHEN {strict_date("start_date")} IS NULL OR {strict_date("end_date")} IS NULL THEN 'dates'
            WHEN is_runnable IS NOT TRUE THEN NULL
            WHEN campaign IN (SELECT campaign FROM ({CAMPAIGN_RANGES}) WHERE low_age IS NULL) THEN 'ranges'
            WHEN {strict_int("cate_id")} IS NULL THEN 'category'
            WHEN coalesce(metric, '') NOT IN ('f1_score', 'precision', 'recall', 'accuracy') THEN 'metric'
       END AS problem
FROM campaigns
"""

BEST_PARAMS = """
WITH best AS (
    SELECT campaign, experiment_id,
           json_extract(CASE WHEN json_valid(description) THEN description END,
                        '$.hyperparameters.model_init_params') AS params
    FROM tuning_trials WHERE NOT isnan(cv_auc)
    QUALIFY row_number() OVER (PARTITION BY campaign ORDER BY cv_auc DESC, experiment_id) = 1
), readable AS (
    SELECT * FROM best
    WHERE json_type(params, '$.learning_rate') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
      AND json_type(params, '$.num_leaves') IN ('BIGINT', 'UBIGINT')
      AND json_type(params, '$.min_data_in_leaf') IN ('BIGINT', 'UBIGINT')
)
SELECT campaign, experiment_id,
       coalesce(CAST(params ->> 'learning_rate' AS DOUBLE), 0.005) AS learning_rate,
       coalesce(CAST(params ->> 'num_leaves' AS INTEGER), 8) AS num_leaves,
       coalesce(CAST(params ->> 'min_data_in_leaf' AS INTEGER), 42) AS min_data_in_leaf
FROM campaigns LEFT JOIN readable USING (campaign) WHERE is_runnable
"""

CAMPAIGN_STATUS = f"""
WITH dated AS (
    SELECT campaign, is_runnable, {strict_int("cate_id")} AS category_id,
           {strict_date("start_date")} AS starts, {strict_date("end_date")} AS ends
    FROM campaigns
), scored AS (
    SELECT campaign FROM ({MEAN_SCORES}) WHERE snapshot_date = DATE '{RUN_DATE}' AND snapshot_role = 'demographic'
)
SELECT campaign, CASE WHEN is_runnable THEN 'Model' ELSE 'Direct' END AS campaign_type,
       CASE WHEN is_runnable AND ends >= DATE '{RUN_DATE}'
             AND (category_id IS NULL OR campaign NOT IN (SELECT campaign FROM ({LATEST_MODEL}))
                  OR campaign NOT IN (SELECT campaign FROM scored))
            THEN 0 ELSE 1 END AS status,
       starts AS start_date, ends AS end_date,
       CASE WHEN ends >= DATE '{RUN_DATE}' THEN DATE '{RUN_DATE}' END AS last_updated,
       CASE WHEN ends >= DATE '{RUN_DATE}' THEN 1 ELSE 0 END AS active
FROM dated
"""

STATUS_LOG_UPSERT = f"""
SELECT * FROM (
    SELECT campaign, run_date, status, active FROM status_log WHERE run_date <> DATE '{RUN_DATE}'
    QUALIFY row_number() OVER (
        PARTITION BY campaign, run_date ORDER BY logged_at DESC, status NULLS LAST, active DESC) = 1
)
UNION ALL
SELECT campaign, DATE '{RUN_DATE}', status, active FROM ({CAMPAIGN_STATUS})
"""

CAMPAIGN_HEALTH = """
WITH latest AS (
    SELECT * FROM status_log QUALIFY logged_at = max(logged_at) OVER (PARTITION BY campaign, run_date)
), days AS (
    SELECT campaign, run_date, bool_or(active = 1) AS active, coalesce(bool_or(status = 0), false) AS failed
    FROM latest GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY campaign ORDER BY run_date)
              - row_number() OVER (PARTITION BY campaign, failed ORDER BY run_date) AS island
    FROM days
), runs AS (
    SELECT *, count(*) FILTER (failed) OVER (PARTITION BY campaign, failed, island) AS run_length FROM islands
)
SELECT campaign, count(*) AS logged_days, count(*) FILTER (active) AS active_days,
       count(*) FILTER (failed) AS failed_days, max(run_length) AS longest_failure,
       max(run_date) FILTER (active AND NOT failed) AS last_success
FROM runs GROUP BY campaign
"""
