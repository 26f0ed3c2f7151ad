"""DuckDB reference queries for `plans.campaign_quality`."""

from reachmill.defaults import RUN_DATE
from reachmill.plans.audiences_sql import USER_BROWSERS, population_scores
from reachmill.plans.campaigns_sql import LATEST_MODEL, MEAN_SCORES
from reachmill.plans.labels_sql import CAMPAIGN_LABELS


def safe_divide(numerator: str, denominator: str) -> str:
    """Return a SQL division expression that evaluates to 0 when the denominator is 0."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


LABELLED_SCORES = f"""
SELECT campaign, snapshot_role, p, label FROM ({MEAN_SCORES}) JOIN ({CAMPAIGN_LABELS}) USING (campaign, user_id)
WHERE snapshot_date = DATE '{RUN_DATE}'
"""

HOLDOUT = f"SELECT * FROM ({LABELLED_SCORES}) WHERE snapshot_role = 'testing'"

CANDIDATE_THRESHOLDS = "SELECT CAST(range AS INTEGER) AS threshold_pct, range / 100 AS threshold FROM range(20, 73)"

CONFUSION_COUNTS = """
count(*) FILTER (p > threshold AND label = 1) AS tp, count(*) FILTER (p > threshold AND label = 0) AS fp,
count(*) FILTER (p <= threshold AND label = 1) AS fn, count(*) FILTER (p <= threshold AND label = 0) AS tn
"""

MEASURES = f"""
{safe_divide("tp", "tp + fp")} AS precision, {safe_divide("tp", "tp + fn")} AS recall,
{safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1, (tp + tn) / (tp + fp + fn + tn) AS accuracy
"""

BINARY_METRICS = f"""
SELECT campaign, threshold, {CONFUSION_COUNTS}, {MEASURES},
       (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS decision_auc
FROM ({HOLDOUT}) JOIN ({LATEST_MODEL}) USING (campaign) GROUP BY campaign, threshold
"""

ROC_AUC = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY campaign, snapshot_role ORDER BY p)
              + (count(*) OVER (PARTITION BY campaign, snapshot_role, p) - 1) / 2 AS mid_rank
    FROM ({LABELLED_SCORES}) WHERE snapshot_role IN ('training', 'testing')
)
SELECT campaign, snapshot_role, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (sum(mid_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY campaign, snapshot_role
"""

CURVE_PER_ROW = f"""
SELECT campaign, p, label, count(*) OVER above AS selected_rows, avg(label) OVER above AS precision,
       sum(label) OVER above / nullif(sum(label) OVER (PARTITION BY campaign), 0) AS recall,
       min(p) FILTER (label = 1) OVER (PARTITION BY campaign) AS lowest_positive
FROM ({HOLDOUT}) WINDOW above AS (PARTITION BY campaign ORDER BY p DESC)
"""

PR_CURVE = f"""
WITH points AS (
    SELECT DISTINCT campaign, selected_rows, p AS threshold, precision, recall
    FROM ({CURVE_PER_ROW}) WHERE p >= lowest_positive
)
SELECT * FROM points UNION ALL SELECT DISTINCT campaign, 0, NULL, 1, 0 FROM points
"""

AVERAGE_PRECISION = f"""
SELECT campaign, count(*) AS row_count, count(*) FILTER (label = 1) AS positives,
       avg(precision) FILTER (label = 1) AS average_precision
FROM ({CURVE_PER_ROW}) GROUP BY campaign
"""

BEST_BINARY_THRESHOLD = f"""
WITH measured AS (
    SELECT campaign, threshold, {CONFUSION_COUNTS}, {MEASURES}
    FROM ({LABELLED_SCORES}), ({CANDIDATE_THRESHOLDS}) WHERE snapshot_role = 'training' GROUP BY campaign, threshold
), scored AS (
    SELECT campaign, threshold AS candidate, unnest(['f1_score', 'precision', 'recall', 'accuracy']) AS name,
           unnest([f1, precision, recall, accuracy]) AS score
    FROM measured
)
SELECT campaign, name AS metric, if(score > 0, candidate, 0) AS threshold, score,
       name IS NOT DISTINCT FROM campaigns.metric AS is_configured
FROM scored JOIN campaigns USING (campaign)
QUALIFY row_number() OVER (PARTITION BY campaign, name ORDER BY score DESC, candidate) = 1
"""

THRESHOLD_INVENTORY_TRADEOFF = f"""
WITH quality AS (
    SELECT campaign, threshold_pct, {CONFUSION_COUNTS}, {MEASURES}
    FROM ({HOLDOUT}), ({CANDIDATE_THRESHOLDS}) GROUP BY campaign, threshold_pct
), inventory AS (
    SELECT campaign, threshold_pct, count(DISTINCT browser_id) AS browsers
    FROM ({population_scores()}) JOIN ({USER_BROWSERS}) USING (user_id) JOIN ({CANDIDATE_THRESHOLDS}) ON p > threshold GROUP BY ALL
)
SELECT campaign, threshold_pct, precision, recall, coalesce(browsers, 0) AS browser_count
FROM quality LEFT JOIN inventory USING (campaign, threshold_pct)
"""

THRESHOLD_GAIN_REPORT = f"""
WITH cut_offs AS (
    SELECT campaign, metric, unnest(['tuned', 'balanced']) AS cut_off, unnest([threshold, 0.5]) AS threshold
    FROM ({BEST_BINARY_THRESHOLD}) WHERE is_configured
), counted AS (
    SELECT campaign, cut_off, threshold, {CONFUSION_COUNTS}, {MEASURES}, count(*) AS n,
           CASE metric WHEN 'f1_score' THEN f1 WHEN 'precision' THEN precision WHEN 'recall' THEN recall
                ELSE accuracy END AS metric_score
    FROM ({LABELLED_SCORES}) JOIN cut_offs USING (campaign) WHERE snapshot_role = 'training'
    GROUP BY campaign, cut_off, threshold, metric
), classes AS (
    SELECT campaign, cut_off, '1' AS row_name, precision, recall, f1, tp + fn AS support FROM counted
    UNION ALL SELECT campaign, cut_off, '0', {safe_divide("tn", "tn + fn")}, {safe_divide("tn", "tn + fp")},
                     {safe_divide("2 * tn", "2 * tn + fp + fn")}, tn + fp FROM counted
), lines AS (
    FROM classes
    UNION ALL SELECT campaign, cut_off, 'micro', accuracy, accuracy, accuracy, n FROM counted
    UNION ALL SELECT campaign, cut_off, 'macro', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
              FROM classes GROUP BY ALL
    UNION ALL SELECT campaign, cut_off, 'weighted', weighted_avg(precision, support), weighted_avg(recall, support),
                     weighted_avg(f1, support), sum(support)::BIGINT FROM classes GROUP BY campaign, cut_off
)
SELECT campaign, cut_off, row_name, threshold, lines.precision, lines.recall, lines.f1, support, metric_score
FROM lines JOIN counted USING (campaign, cut_off)
"""
