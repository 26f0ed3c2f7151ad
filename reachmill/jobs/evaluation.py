"""Jobs that evaluate ensembles on a labelled holdout snapshot."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, get, lit, when

from reachmill.concurrency import run_concurrently
from reachmill.functions.features import missing_count
from reachmill.models.ensemble import (
    Ensemble,
    classify,
    group_campaigns_by_scan,
    score_campaigns,
    with_thresholds,
)
from reachmill.models.training import select_complete_users
from reachmill.operators.metrics import (
    CUTOFF_KEY,
    binary_metrics,
    classification_report,
    confusion_matrix,
    compute_cutoff_confusion_matrices,
)
from reachmill.operators.scaling import prevent_broadcast, materialize_if_small
from reachmill.operators.snapshots import with_user_id
from reachmill.scratch import checkpoint
from reachmill.sources.stored_tables import ReportStore


def score_holdout(
    snapshot: DataFrame, labels: DataFrame, ensembles: Mapping[str, Ensemble]
) -> DataFrame:
    """Return `(campaign, user_id, label, p)` for the snapshot's labelled users with complete features.

    The ensembles must have been trained together, so that they share the same features.
    """
    users = select_complete_users(snapshot, next(iter(ensembles.values())).features)

    def score_group(group: Mapping[str, Ensemble]) -> DataFrame:
        labelled_df = with_thresholds(labels, group).join(
            prevent_broadcast(score_campaigns(users, group)), "user_id"
        )
        return labelled_df.select(
            "campaign", "user_id", "label", get("scores", "position").alias("p")
        )

    return reduce(DataFrame.union, map(score_group, group_campaigns_by_scan(ensembles)))


def build_threshold_report(
    scores: DataFrame, ensembles: Mapping[str, Ensemble]
) -> DataFrame:
    """Build a classification report per `campaign` and `sample`, at both the tuned and balanced thresholds."""
    group_cols = ["campaign", "sample"]
    return classification_report(
        compute_cutoff_confusion_matrices(
            with_thresholds(scores, ensembles), group_cols
        ),
        [*group_cols, *CUTOFF_KEY],
    )


def build_confusion_matrix(predictions: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Build the ensemble's confusion matrix from the `label` and `predicted` columns."""
    class_cols = {"true_class": col("label"), "class_count": lit(ensemble.class_count)}
    return confusion_matrix(predictions.withColumns(class_cols), [])


def _classify_users(snapshot: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Return one prediction per user, with its snapshot row count (`copies`) and an `is_complete` flag."""
    features = ensemble.features
    features.check(snapshot)
    flagged_df = with_user_id(snapshot).withColumn(
        "is_complete", missing_count(features.names) == 0
    )
    predictions = classify(
        features.vectors(flagged_df, keep=("user_id", "is_complete")), ensemble
    )
    return predictions.groupBy(*predictions.columns).agg(count("*").alias("copies"))


def _summarize_row_counts(users: DataFrame) -> DataFrame:
    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("copies"))), lit(0))

    is_labelled = col("label").isNotNull()
    return users.agg(
        count_rows_where(lit(True)).alias("snapshot_rows"),
        count_rows_where(is_labelled).alias("labelled_rows"),
        count_rows_where(is_labelled & col("is_complete")).alias("complete_rows"),
        count_if(is_labelled & col("is_complete")).alias("evaluated_users"),
    )


def evaluate(
    snapshot: DataFrame,
    labels: DataFrame,
    ensemble: Ensemble,
    reports: ReportStore,
    report_prefix: str,
) -> DataFrame:
    """Classify and return labelled users with complete features, writing quality reports under `report_prefix`.

    The reports are the row counts before and after cleaning, the confusion matrix, the classification
    report and, for a binary ensemble, the binary metrics including AUC. The wide snapshot is scanned
    only once for all reports. Labels outside the ensemble's class range are treated as missing.
    """
    valid_labels = labels.filter(
        col("label").between(0, ensemble.class_count - 1)
    ).select("user_id", "label")
    users = checkpoint(
        _classify_users(snapshot, ensemble).join(valid_labels, "user_id", "left")
    )
    evaluated_df = (
        users.filter("is_complete")
        .select("user_id", "label", "probs", "predicted")
        .dropna(subset="label")
    )
    matrix = materialize_if_small(build_confusion_matrix(evaluated_df, ensemble))
    report_dfs = {
        "row_counts": _summarize_row_counts(users),
        "confusion_matrix": matrix.drop("weight"),
        "classification_report": classification_report(matrix, []),
    }
    if ensemble.is_binary:
        report_dfs["binary_metrics"] = binary_metrics(
            evaluated_df.withColumnRenamed("predicted", "decision"), []
        )
    run_concurrently(
        snapshot.sparkSession,
        lambda name: reports.write(f"{report_prefix}/{name}", report_dfs[name]),
        report_dfs,
    )
    return evaluated_df
