"""Column expressions for classification and business value metrics."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, least, lit, sqrt, try_divide

# z-score for a two-sided 95% confidence interval.
Z_95 = 1.96

# A binary classification metric computed from the confusion matrix counts (tp, fp, fn, tn).
Metric = Callable[[Column, Column, Column, Column], Column]


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(value: Column, total: Column) -> Column:
    """Return `value` as a percentage of `total`, or null if `total` is zero or null."""
    return try_divide(value * 100.0, total)


def precision(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    """Return the fraction of predicted positives that are true positives."""
    return safe_divide(tp, tp + fp)


def recall(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    """Return the fraction of actual positives that are predicted positive."""
    return safe_divide(tp, tp + fn)


def f1_score(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    """Return the harmonic mean of precision and recall."""
    return safe_divide(2 * tp, 2 * tp + fp + fn)


def accuracy(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    """Return the fraction of correct predictions."""
    return safe_divide(tp + tn, tp + fp + fn + tn)


def decision_auc(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    """Return the ROC AUC of hard 0/1 predictions, or null unless both classes are present."""
    return (try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2


# Metrics available for threshold selection, keyed by the name used in campaign settings.
METRICS: dict[str, Metric] = {
    "f1_score": f1_score,
    "precision": precision,
    "recall": recall,
    "accuracy": accuracy,
}


def business_value(
    volume: Column, hit_rate: Column, base_rate: Column, conversion: float = 1.0
) -> Column:
    """Return a segment's volume multiplied by its relative lift over random sampling from the population."""
    return volume * (conversion * hit_rate - base_rate) / base_rate


def wilson_bounds(
    proportion: Column, n: Column, z: float = Z_95
) -> tuple[Column, Column]:
    """Return the Wilson score interval for a proportion observed in `n` rows.

    The lower bound is clamped to [0, proportion] and the upper bound to [proportion, 1], so the interval
    still contains a proportion of exactly 0 or 1 despite floating-point error.
    """
    centre = proportion + z * z / (2 * n)
    margin = z * sqrt((proportion * (1 - proportion) + z * z / (4 * n)) / n)
    denominator = 1 + z * z / n
    lower = greatest(lit(0.0), least((centre - margin) / denominator, proportion))
    upper = least(lit(1.0), greatest((centre + margin) / denominator, proportion))
    return lower, upper
