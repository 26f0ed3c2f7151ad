"""Decision threshold tuning by classification metric or business value."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    inline,
    lit,
    max_by,
    size,
    struct,
    when,
)

from reachmill.defaults import POPULATION_SHARES
from reachmill.functions.measures import (
    METRICS,
    Metric,
    business_value,
    safe_divide,
    wilson_bounds,
)
from reachmill.operators.grids import (
    CAMPAIGN_GRID,
    CLASS_GRID,
    sweep_confusion_counts,
    sweep_thresholds,
)
from reachmill.operators.metrics import (
    CUTOFF_KEY,
    OUTCOMES,
    classification_report,
    compute_cutoff_confusion_matrices,
)
from reachmill.operators.scaling import broadcast_if_small, materialize_if_small
from reachmill.operators.scores import (
    explode_class_probabilities,
    explode_one_vs_rest,
    task_shares,
)

CLASS_KEY = ("task", "cls")
CURVE_MEASURES = ("threshold", "precision", "recall", "volume")


def _argmax_key(value: Column) -> Column:
    """Return a `max_by` ordering key that selects the highest value, breaking ties by lowest threshold."""
    return struct(value, -col("threshold_pct"))


def find_best_binary_thresholds(
    scores: DataFrame,
    group_cols: Sequence[str],
    metrics: Mapping[str, Metric] = METRICS,
) -> DataFrame:
    """Find the best `score` on the campaign grid and the lowest `threshold` achieving it, per group and `metric`.

    A best score of 0 means that no threshold is useful, and is reported with threshold 0.
    """
    confusion_counts = [col(name) for name in OUTCOMES]
    metric_scores = array(
        *(
            struct(lit(name).alias("metric"), metric(*confusion_counts).alias("score"))
            for name, metric in metrics.items()
        )
    )
    best_pct = max_by("threshold_pct", _argmax_key(col("score")))
    return (
        sweep_confusion_counts(scores, group_cols, CAMPAIGN_GRID)
        .select(*group_cols, "threshold_pct", inline(metric_scores))
        .groupBy(*group_cols, "metric")
        .agg(
            when(F.max("score") > 0, best_pct / 100.0)
            .otherwise(0.0)
            .alias("threshold"),
            F.max("score").alias("score"),
        )
    )


def compute_threshold_gains(scores: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute the classification report for labelled scores at each campaign's best threshold and at 0.5.

    `metric_score` is the campaign's configured `metric` at each cutoff. Campaigns without a known metric are excluded.
    """
    tuned_thresholds = find_best_binary_thresholds(scores, ["campaign"]).join(
        campaigns, ["campaign", "metric"], "left_semi"
    )
    scores_with_thresholds = scores.join(
        broadcast_if_small(tuned_thresholds), "campaign"
    )
    matrices = materialize_if_small(
        compute_cutoff_confusion_matrices(
            scores_with_thresholds, ["campaign", "metric"]
        )
    )
    group_cols = ["campaign", *CUTOFF_KEY]
    cell = array("true_class", "predicted")
    confusion_counts = [
        F.sum(when(cell == lit(pair), col("row_count")))
        for pair in ([1, 1], [0, 1], [1, 0], [0, 0])
    ]
    configured_metric = coalesce(
        *(
            when(col("metric") == name, metric(*confusion_counts))
            for name, metric in METRICS.items()
        )
    )
    metric_scores = (
        matrices.groupBy(*group_cols, "metric")
        .agg(configured_metric.alias("metric_score"))
        .drop("metric")
    )
    return classification_report(matrices, group_cols).join(metric_scores, group_cols)


def compute_class_curves(
    labelled_predictions: DataFrame,
    shares: Mapping[str, Sequence[float]] = POPULATION_SHARES,
    conversion: float = 1.0,
) -> DataFrame:
    """Compute weighted volume, precision, recall, F1 and business value per class at each class grid threshold.

    `correct_rows` and `row_count` are unweighted. The result is the input to the other class threshold operators.
    """
    weight, label = col("weight"), col("label")
    measures = {
        "weight": weight,
        "hits": weight * label,
        "rows": lit(1),
        "positives": label,
    }
    threshold_sums = sweep_thresholds(
        explode_one_vs_rest(labelled_predictions), CLASS_KEY, CLASS_GRID, measures
    )
    tp_weight = col("selected_hits")
    selected_weight = col("selected_weight")
    volume = safe_divide(selected_weight, col("total_weight"))
    precision = safe_divide(tp_weight, selected_weight)
    misclassified_rows = (
        col("selected_rows") + col("total_positives") - 2 * col("selected_positives")
    )
    return threshold_sums.select(
        *CLASS_KEY,
        "threshold_pct",
        (col("threshold_pct") / 100.0).alias("threshold"),
        volume.alias("volume"),
        precision.alias("precision"),
        safe_divide(tp_weight, col("total_hits")).alias("recall"),
        safe_divide(2 * tp_weight, selected_weight + col("total_hits")).alias("f1"),
        business_value(
            volume, precision, get(task_shares(shares), "cls"), conversion
        ).alias("business_value"),
        (col("total_rows") - misclassified_rows).alias("correct_rows"),
        col("total_rows").alias("row_count"),
        "total_weight",
        size(task_shares(shares)).alias("class_count"),
    )


def with_wilson_intervals(
    curves: DataFrame, sample_size: Column | None = None
) -> DataFrame:
    """Add 95% Wilson intervals for precision and recall. `sample_size` defaults to the task's total row count."""
    bounds = {}
    for name in ("precision", "recall"):
        low, high = wilson_bounds(
            col(name), col("row_count") if sample_size is None else sample_size
        )
        bounds |= {f"{name}_low": low, f"{name}_high": high}
    return curves.withColumns(bounds)


def best_f1_thresholds(curves: DataFrame) -> DataFrame:
    """Return each class's best weighted `f1` and the lowest `threshold` that achieves it."""
    return curves.groupBy(*CLASS_KEY).agg(
        max_by("threshold", _argmax_key(col("f1"))).alias("threshold"),
        F.max("f1").alias("f1"),
    )


def best_value_thresholds(curves: DataFrame) -> DataFrame:
    """Return the thresholds that maximise business value: one per class and one global threshold per task.

    Per-class thresholds have a lower bound of 1/K, the chance level for K classes. Their metrics come
    from the nearest grid point. Each window partition holds at most one task's grid.
    """
    value = col("business_value")
    all_classes_window = (
        Window.partitionBy("task", "threshold_pct")
        .orderBy("cls")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    best_class_threshold = max_by("threshold", _argmax_key(value)).over(
        Window.partitionBy(*CLASS_KEY)
    )
    grid_points = curves.repartition("task").withColumns(
        {
            "summed": F.sum(value).over(all_classes_window),
            "chosen": greatest(best_class_threshold, 1 / col("class_count")),
        }
    )
    nearest_key = _argmax_key(-F.abs(col("threshold") - col("chosen")))
    return grid_points.groupBy(*CLASS_KEY).agg(
        F.max("chosen").alias("threshold"),
        *(
            max_by(name, nearest_key).alias(name)
            for name in ("precision", "recall", "volume", "business_value")
        ),
        max_by("threshold", _argmax_key(col("summed"))).alias("global_threshold"),
        F.max("summed").alias("total_value"),
    )


def operating_points(curves: DataFrame, targets: Mapping[str, float]) -> DataFrame:
    """Return each class's nearest grid point to each target value. `targets` is keyed by names in `CURVE_MEASURES`."""
    distances = array(
        *(
            struct(lit(name).alias("known_type"), F.abs(col(name) - value).alias("gap"))
            for name, value in targets.items()
        )
    )
    nearest_point = max_by(struct(*CURVE_MEASURES), _argmax_key(-col("gap")))
    return (
        curves.select("*", inline(distances))
        .groupBy(*CLASS_KEY, "known_type")
        .agg(nearest_point.alias("point"))
        .select(*CLASS_KEY, "known_type", "point.*")
    )


def count_rows_above(
    predictions: DataFrame, thresholds: DataFrame, threshold_col: str
) -> DataFrame:
    """Add `rows_above` to the class thresholds: the number of predictions strictly above `threshold_col`."""
    probs_with_thresholds = explode_class_probabilities(predictions).join(
        broadcast_if_small(thresholds), list(CLASS_KEY)
    )
    return probs_with_thresholds.groupBy(*thresholds.columns).agg(
        count_if(col("p") > col(threshold_col)).alias("rows_above")
    )
