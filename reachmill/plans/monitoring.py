"""Plans that monitor model inputs and scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reachmill.defaults import RUN_DATE
from reachmill.operators import monitoring
from reachmill.operators.labels import build_demographic_labels, get_user_ages
from reachmill.operators.scores import get_labelled_scores
from reachmill.operators.snapshots import TESTING, TRAINING
from reachmill.sources.tables import TableCatalog


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between each population snapshot and its models' training snapshot."""
    return monitoring.feature_drift(TableCatalog(spark, data_dir)["user_features"])


def score_calibration(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare each campaign's predicted and observed positive rates by score band.

    Training on balanced classes inflates the predicted rate.
    """
    tables = TableCatalog(spark, data_dir)
    scores = tables.scores(run_date, TRAINING, TESTING)
    labelled_scores = get_labelled_scores(
        scores, tables["demographics"], tables.settings(run_date), run_date
    )
    return monitoring.compute_calibration(
        labelled_scores, ["campaign", "snapshot_role"]
    )


def supplier_label_agreement(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare the supplier's gender and age group labels in the snapshots with the ground truth that replaces them."""
    tables = TableCatalog(spark, data_dir)
    labelled_snapshots = tables["user_features"].filter(
        col("snapshot_role").isin(TRAINING, TESTING)
    )
    ground_truth = tables["demographics"]
    return monitoring.compute_label_agreement(
        labelled_snapshots,
        build_demographic_labels(ground_truth),
        get_user_ages(ground_truth, run_date),
    )
