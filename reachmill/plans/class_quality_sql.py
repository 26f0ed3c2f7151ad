"""DuckDB SQL reference queries for `plans.class_quality`."""

from reachmill.defaults import POPULATION_SHARES
from reachmill.plans.campaign_quality_sql import safe_divide
from reachmill.plans.decisions_sql import VALID_PREDICTIONS

LABELLED_PREDICTIONS = f"""
SELECT task, k, probs, true_class, list_position(probs, list_max(probs)) - 1 AS predicted,
       CASE WHEN weight >= 0 AND isfinite(weight) THEN weight ELSE 1 END AS w,
       if(task = 'gender', {list(POPULATION_SHARES["gender"])}, {list(POPULATION_SHARES["age"])})::DOUBLE[] AS shares
FROM ({VALID_PREDICTIONS}) WHERE true_class >= 0 AND true_class < k
"""

# Cast weights to DECIMAL so that their sums do not depend on row order.
REWEIGHTED_PREDICTIONS = f"""
SELECT * REPLACE (
    CAST(shares[true_class + 1] / count(*) OVER (PARTITION BY task, true_class) AS DECIMAL(38, 30)) AS w)
FROM ({LABELLED_PREDICTIONS})
"""


def class_rows(predictions_sql: str = LABELLED_PREDICTIONS) -> str:
    """Build a query that explodes each weighted prediction into one row per class."""
    return f"""
    SELECT *, probs[cls + 1] AS p, true_class = cls AS is_positive, shares[cls + 1] AS share
    FROM (SELECT *, CAST(unnest(range(k)) AS INTEGER) AS cls FROM ({predictions_sql}))
    """


def curves(predictions_sql: str = LABELLED_PREDICTIONS) -> str:
    """Build a query that computes all curve metrics by cross joining the rows with the threshold grid."""
    return f"""
    WITH sums AS (
        SELECT task, k, cls, share, CAST(range AS INTEGER) AS threshold_pct, range / 100 AS t, count(*) AS n,
               sum(w)::DOUBLE AS everyone, sum(if(p >= range / 100, w, 0))::DOUBLE AS selected,
               sum(if(is_positive, w, 0))::DOUBLE AS positive,
               sum(if(p >= range / 100 AND is_positive, w, 0))::DOUBLE AS hits,
               count(*) FILTER ((p >= range / 100) = is_positive) AS correct_rows
        FROM ({class_rows(predictions_sql)}), range(0, 101, 2) GROUP BY task, k, cls, share, range
    )
    SELECT *, {safe_divide("selected", "everyone")} AS volume, {safe_divide("hits", "selected")} AS precision,
           {safe_divide("hits", "positive")} AS recall, {safe_divide("2 * hits", "selected + positive")} AS f1,
           volume * (precision - share) / share AS business_value
    FROM sums
    """


def value_thresholds(predictions_sql: str = LABELLED_PREDICTIONS) -> str:
    """Build a query for the per-class and global thresholds that maximise business value."""
    return f"""
    WITH curve AS ({curves(predictions_sql)}), overall AS (
        SELECT task, t AS global_threshold, sum(business_value ORDER BY cls) AS total_value FROM curve
        GROUP BY task, t QUALIFY row_number() OVER (PARTITION BY task ORDER BY total_value DESC, t) = 1
    ), own AS (
        SELECT task, cls, greatest(1 / k, t) AS threshold FROM curve
        QUALIFY row_number() OVER (PARTITION BY task, cls ORDER BY business_value DESC, t) = 1
    )
    SELECT task, cls, threshold, precision, recall, volume, business_value, global_threshold, total_value
    FROM curve JOIN own USING (task, cls) JOIN overall USING (task)
    QUALIFY row_number() OVER (PARTITION BY task, cls ORDER BY abs(t - threshold), t) = 1
    """


CONFUSION_MATRIX = f"""
WITH answered AS ({LABELLED_PREDICTIONS}), classes AS (SELECT DISTINCT task, cls FROM ({class_rows()}))
SELECT task, truth.cls AS true_class, guess.cls AS predicted,
       (SELECT count(*) FROM answered a
        WHERE a.task = truth.task AND a.true_class = truth.cls AND a.predicted = guess.cls) AS row_count
FROM classes truth JOIN classes guess USING (task)
"""

CLASSIFICATION_REPORT = f"""
WITH counts AS (
    SELECT task, CAST(cls AS VARCHAR) AS row_name, sum(if(is_positive AND predicted = cls, w, 0)) AS tp,
           sum(if(NOT is_positive AND predicted = cls, w, 0)) AS fp,
           sum(if(is_positive AND predicted <> cls, w, 0)) AS fn
    FROM ({class_rows()}) GROUP BY ALL
), measured AS (
    SELECT task, row_name, {safe_divide("tp", "tp + fp")} AS precision, {safe_divide("tp", "tp + fn")} AS recall,
           {safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1, tp + fn AS support
    FROM (FROM counts UNION ALL SELECT task, 'micro', sum(tp), sum(fp), sum(fn) FROM counts GROUP BY task)
), classes AS (FROM measured WHERE row_name <> 'micro')
FROM measured
UNION ALL
SELECT task, 'macro', avg(precision), avg(recall), avg(f1), sum(support) FROM classes GROUP BY task
UNION ALL
SELECT task, 'weighted', {safe_divide("sum(precision * support)", "sum(support)")},
       {safe_divide("sum(recall * support)", "sum(support)")}, {safe_divide("sum(f1 * support)", "sum(support)")}, sum(support)
FROM classes GROUP BY task
"""

CONFUSION_BY_THRESHOLD = f"""
WITH outcomes (outcome, selects, positive) AS (
    VALUES ('tp', true, true), ('fp', true, false), ('fn', false, true), ('tn', false, false)
)
SELECT task, cls, CAST(range AS INTEGER) AS threshold_pct, outcome,
       count(*) FILTER ((p >= range / 100) = selects AND is_positive = positive) AS row_count
FROM ({class_rows()}), range(0, 101, 5), outcomes GROUP BY ALL
"""

PR_CURVE_BY_CLASS = f"""
WITH at_each_row AS (
    SELECT task, cls, p, w, is_positive, count(*) OVER above AS selected_rows,
           sum(if(is_positive, w, 0)) OVER above / sum(w) OVER above AS precision,
           sum(if(is_positive, w, 0)) OVER above / sum(w) FILTER (is_positive) OVER own_class AS recall,
           min(p) FILTER (is_positive) OVER own_class AS lowest_positive
    FROM ({class_rows()}) WHERE w > 0
    WINDOW own_class AS (PARTITION BY task, cls), above AS (PARTITION BY task, cls ORDER BY p DESC)
), averages AS (
    SELECT task, cls, sum(w * precision) / sum(w) AS average_precision FROM at_each_row WHERE is_positive GROUP BY ALL
), points AS (
    SELECT task, cls, selected_rows, p AS threshold, any_value(precision) AS precision, any_value(recall) AS recall
    FROM at_each_row WHERE p >= lowest_positive GROUP BY task, cls, selected_rows, p
    UNION ALL
    SELECT task, cls, 0, NULL, 1, 0 FROM averages
)
FROM points JOIN averages USING (task, cls)
"""

BUSINESS_VALUE_CURVE = f"""
SELECT task, cls, threshold_pct, volume, precision, recall, business_value, correct_rows FROM ({curves()})
"""


def _wilson_bound(measure: str, sign: str) -> str:
    margin = f"z * sqrt(({measure} * (1 - {measure}) + z * z / (4 * n)) / n)"
    return f"least(1, greatest(0, ({measure} + z * z / (2 * n) {sign} {margin}) / (1 + z * z / n)))"


WILSON_BANDS = f"""
SELECT task, cls, threshold_pct, n AS row_count,
       if(precision = 0, 0, {_wilson_bound("precision", "-")}) AS precision_low,
       if(precision = 1, 1, {_wilson_bound("precision", "+")}) AS precision_high,
       if(recall = 0, 0, {_wilson_bound("recall", "-")}) AS recall_low,
       if(recall = 1, 1, {_wilson_bound("recall", "+")}) AS recall_high
FROM (SELECT *, 1.96::DOUBLE AS z FROM ({curves()}))
"""

OPERATING_POINTS = f"""
SELECT task, cls, known_type, t AS threshold, precision, recall, volume
FROM (SELECT *, unnest(['threshold', 'precision', 'recall', 'volume']) AS known_type,
             unnest([t, precision, recall, volume]) AS known FROM ({curves()}))
QUALIFY row_number() OVER (PARTITION BY task, cls, known_type ORDER BY abs(known - 0.4::DOUBLE), t) = 1
"""

BEST_F1_THRESHOLDS = f"""
SELECT task, cls, t AS threshold, f1 FROM ({curves()})
QUALIFY row_number() OVER (PARTITION BY task, cls ORDER BY f1 DESC, t) = 1
"""

BEST_VALUE_THRESHOLDS = value_thresholds()

REWEIGHTED_VALUE_THRESHOLDS = value_thresholds(REWEIGHTED_PREDICTIONS)

THRESHOLD_STORE = f"""
SELECT task, cls, task || '_model' AS model_name, main.threshold AS main_threshold, by_f1.threshold AS f1_threshold,
       count(*) FILTER (probs[cls + 1] > main.threshold) AS rows_above
FROM ({BEST_VALUE_THRESHOLDS}) main JOIN ({BEST_F1_THRESHOLDS}) by_f1 USING (task, cls)
JOIN ({VALID_PREDICTIONS}) USING (task)
GROUP BY task, cls, main.threshold, by_f1.threshold
"""
