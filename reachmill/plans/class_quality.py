"""Plans that evaluate the general gender and age model and select its per-class thresholds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from reachmill.jobs.segments import release_segments
from reachmill.jobs.workspace import Workspace
from reachmill.operators import competition, metrics, ranking, thresholds
from reachmill.operators.grids import COARSE_GRID, sweep_confusion_counts
from reachmill.operators.labels import reweight
from reachmill.operators.scaling import materialize_if_small
from reachmill.operators.scores import (
    filter_labelled_predictions,
    explode_one_vs_rest,
    task_shares,
    filter_valid_predictions,
    with_predicted_class,
)
from reachmill.operators.thresholds import CLASS_KEY, CURVE_MEASURES
from reachmill.sources.tables import TableCatalog
from reachmill.sources.threshold_store import ThresholdStore


def _load_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled_predictions(TableCatalog(spark, data_dir)["class_scores"])


def _load_class_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return thresholds.compute_class_curves(_load_labelled_predictions(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by true and predicted class for each task."""
    return metrics.confusion_matrix(
        with_predicted_class(_load_labelled_predictions(spark, data_dir)), ["task"]
    ).drop("weight")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted precision, recall and F1 per class, with their micro, macro and weighted averages."""
    matrix = metrics.confusion_matrix(
        with_predicted_class(_load_labelled_predictions(spark, data_dir)),
        ["task"],
        col("weight"),
    )
    return metrics.classification_report(matrix, ["task"])


def confusion_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each class's true and false positives and negatives at every threshold of the coarse grid."""
    counts = sweep_confusion_counts(
        explode_one_vs_rest(_load_labelled_predictions(spark, data_dir)),
        CLASS_KEY,
        COARSE_GRID,
    )
    return counts.unpivot(
        [*CLASS_KEY, "threshold_pct"], list(metrics.OUTCOMES), "outcome", "row_count"
    )


def pr_curve_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted one-vs-rest precision-recall curve and average precision for each class."""
    return ranking.compute_pr_curve(
        explode_one_vs_rest(_load_labelled_predictions(spark, data_dir)),
        CLASS_KEY,
        col("weight"),
        with_average=True,
    )


def approx_class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each class's one-vs-rest ROC AUC to within 0.005."""
    return ranking.approx_roc_auc(
        explode_one_vs_rest(_load_labelled_predictions(spark, data_dir)), CLASS_KEY
    )


def business_value_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's weighted volume, precision, recall and business value at every grid threshold."""
    measures = ("volume", "precision", "recall", "business_value", "correct_rows")
    return _load_class_curves(spark, data_dir).select(
        *CLASS_KEY, "threshold_pct", *measures
    )


def wilson_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% Wilson confidence intervals for the precision and recall curves."""
    bound_columns = ("precision_low", "precision_high", "recall_low", "recall_high")
    return thresholds.with_wilson_intervals(_load_class_curves(spark, data_dir)).select(
        *CLASS_KEY, "threshold_pct", "row_count", *bound_columns
    )


def operating_points(
    spark: SparkSession, data_dir: str, *, known_value: float = 0.4
) -> DataFrame:
    """Find each class's operating point closest to `known_value` for each of threshold, precision, recall and volume."""
    return thresholds.operating_points(
        _load_class_curves(spark, data_dir), dict.fromkeys(CURVE_MEASURES, known_value)
    )


def best_f1_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximises weighted F1 for each class."""
    return thresholds.best_f1_thresholds(_load_class_curves(spark, data_dir))


def best_value_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-class and global thresholds that maximise business value."""
    return thresholds.best_value_thresholds(_load_class_curves(spark, data_dir))


def reweighted_value_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `best_value_thresholds` after reweighting the sample to the population's class shares."""
    reweighted_df = reweight(
        _load_labelled_predictions(spark, data_dir),
        ["task"],
        "true_class",
        task_shares(),
    )
    return thresholds.best_value_thresholds(
        thresholds.compute_class_curves(reweighted_df)
    )


def competing_thresholds(
    spark: SparkSession, data_dir: str, *, conversion: float = 1.0
) -> DataFrame:
    """Compute per-class thresholds, discounting each class for users assigned to a higher-value class."""
    return competition.compute_competing_thresholds(
        _load_labelled_predictions(spark, data_dir), conversion=conversion
    ).drop("value_curve")


def release_demographic_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    conversion: float = 1.0,
    output_dir: str | None = None
) -> DataFrame:
    """Release gender and age segments: each scored user's highest-value segment, if any, and browser id."""
    tables = TableCatalog(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    return release_segments(
        tables["class_scores"], tables["identity_map"], workspace, conversion=conversion
    )


def threshold_store(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Save the business value and F1 thresholds, then count all scored users above the reloaded value thresholds."""
    curves = materialize_if_small(_load_class_curves(spark, data_dir))
    main_thresholds = thresholds.best_value_thresholds(curves).withColumnRenamed(
        "threshold", "main_threshold"
    )
    f1_thresholds = thresholds.best_f1_thresholds(curves).withColumnRenamed(
        "threshold", "f1_threshold"
    )
    store = ThresholdStore(spark, Workspace(spark, output_dir).path("class_thresholds"))
    store.save(
        main_thresholds.join(f1_thresholds, list(CLASS_KEY)).withColumn(
            "model_name", concat("task", lit("_model"))
        )
    )
    predictions = filter_valid_predictions(
        TableCatalog(spark, data_dir)["class_scores"]
    )
    return thresholds.count_rows_above(predictions, store.load(), "main_threshold")
