"""Plans that evaluate the campaign models' stored scores and derive thresholds from them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reachmill.defaults import RUN_DATE
from reachmill.functions.probabilities import decide
from reachmill.operators import metrics, ranking
from reachmill.operators.audiences import compute_inventory_tradeoff
from reachmill.operators.scaling import broadcast_if_small
from reachmill.operators.scores import (
    get_labelled_scores,
    filter_scored,
    with_fold_mean,
)
from reachmill.operators.snapshots import POPULATION, TESTING, TRAINING
from reachmill.operators.thresholds import (
    find_best_binary_thresholds,
    compute_threshold_gains,
)
from reachmill.scratch import checkpoint
from reachmill.sources.tables import TableCatalog


def _load_labelled_scores(
    tables: TableCatalog, run_date: date, *roles: str
) -> DataFrame:
    scores = tables.scores(run_date, *roles)
    return get_labelled_scores(
        scores, tables["demographics"], tables.settings(run_date), run_date
    )


def binary_metrics(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each campaign's holdout classification metrics at its stored threshold."""
    tables = TableCatalog(spark, data_dir)
    thresholds = broadcast_if_small(tables.thresholds(run_date))
    holdout = _load_labelled_scores(tables, run_date, TESTING).join(
        thresholds, "campaign"
    )
    predictions = holdout.withColumn("decision", decide(col("p"), col("threshold")))
    return metrics.binary_metrics(predictions, ["campaign", "threshold"])


def roc_auc(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each campaign's exact ROC AUC on out-of-fold and holdout scores."""
    scores = _load_labelled_scores(
        TableCatalog(spark, data_dir), run_date, TRAINING, TESTING
    )
    return ranking.compute_roc_auc(scores, ["campaign", "snapshot_role"])


def pr_curve(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each campaign's holdout precision and recall at every distinct score."""
    return ranking.compute_pr_curve(
        _load_labelled_scores(TableCatalog(spark, data_dir), run_date, TESTING),
        ["campaign"],
    )


def average_precision(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each campaign's average precision on the holdout set."""
    return ranking.average_precision(
        _load_labelled_scores(TableCatalog(spark, data_dir), run_date, TESTING),
        ["campaign"],
    )


def best_binary_threshold(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Find each campaign's best threshold per metric on out-of-fold scores, flagging its configured metric."""
    tables = TableCatalog(spark, data_dir)
    best_thresholds = find_best_binary_thresholds(
        _load_labelled_scores(tables, run_date, TRAINING), ["campaign"]
    )
    configured_metrics = tables["campaigns"].select(
        "campaign", col("metric").alias("configured")
    )
    is_configured = col("metric").eqNullSafe(col("configured")).alias("is_configured")
    return best_thresholds.join(configured_metrics, "campaign").select(
        *best_thresholds.columns, is_configured
    )


def threshold_gain_report(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare each campaign's out-of-fold metrics at its tuned threshold and at 0.5."""
    tables = TableCatalog(spark, data_dir)
    scores = checkpoint(
        _load_labelled_scores(tables, run_date, TRAINING).select(
            "campaign", "label", "p"
        )
    )
    return compute_threshold_gains(scores, tables["campaigns"]).select(
        *("campaign", "cut_off", "row_name", "threshold", "precision", "recall", "f1"),
        col("support").cast("bigint"),
        "metric_score",
    )


def threshold_inventory_tradeoff(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each campaign's holdout precision, recall and browser reach at every candidate threshold."""
    tables = TableCatalog(spark, data_dir)
    population = tables.scores(run_date, POPULATION)
    return compute_inventory_tradeoff(
        _load_labelled_scores(tables, run_date, TESTING),
        population,
        tables["identity_map"],
    )


def approx_volume_thresholds(
    spark: SparkSession,
    data_dir: str,
    *,
    volumes_pct: Sequence[int] = (1, 5, 10, 25, 50)
) -> DataFrame:
    """Estimate the score cutoff that selects each target percentage of the population, per campaign and day."""
    population = TableCatalog(spark, data_dir)["fold_scores"].filter(
        col("snapshot_role") == POPULATION
    )
    return ranking.compute_volume_cutoffs(
        filter_scored(with_fold_mean(population)),
        ["campaign", "snapshot_date"],
        volumes_pct,
    )
