"""Plans that derive classification decisions from stored scores."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get

from reachmill.defaults import BALANCED_THRESHOLD, RUN_DATE
from reachmill.functions.features import SNAPSHOT_KEY
from reachmill.functions.probabilities import decide, valid_count
from reachmill.jobs.workspace import Workspace
from reachmill.operators import scores
from reachmill.operators.snapshots import POPULATION
from reachmill.sources.tables import TableCatalog

# The per-class thresholds at which the general model's segments are sold.
SEGMENT_THRESHOLDS = {"gender": (0.62, 0.5), "age": (0.34, 0.4, 0.44, 0.4, 0.36, 0.5)}


def ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each row's fold probabilities and apply the balanced threshold to get a binary decision."""
    return scores.filter_scored(
        scores.with_fold_mean(TableCatalog(spark, data_dir)["fold_scores"])
    ).select(
        "campaign",
        *SNAPSHOT_KEY,
        "user_id",
        valid_count("fold_probs").alias("model_count"),
        "p",
        decide(col("p"), BALANCED_THRESHOLD).alias("decision"),
    )


def decide_argmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored user's most probable gender and age class."""
    predictions = scores.filter_valid_predictions(
        TableCatalog(spark, data_dir)["class_scores"]
    )
    return scores.with_predicted_class(predictions).select(
        "user_id", "task", "predicted", "p"
    )


def score_band(
    spark: SparkSession,
    data_dir: str,
    *,
    low: float = 0.4,
    high: float = 0.6,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return users whose probability of being female is strictly between `low` and `high`, with their activity."""
    tables = TableCatalog(spark, data_dir)
    gender_predictions = scores.filter_valid_predictions(
        tables["class_scores"].filter(col("task") == "gender")
    )
    female_scores = gender_predictions.select("user_id", get("probs", 1).alias("p"))
    return scores.filter_score_band(
        female_scores, tables.snapshot(run_date, POPULATION), low, high
    )


def shadow_split(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: Mapping[str, Sequence[float]] = SEGMENT_THRESHOLDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Flag shadow users (no class above its threshold) and write a report of shadow and non-shadow counts."""
    flagged_df = scores.flag_shadow_users(
        scores.filter_valid_predictions(TableCatalog(spark, data_dir)["class_scores"]),
        thresholds,
    )
    group_sizes = flagged_df.groupBy("task", "is_shadow").agg(
        count("*").alias("row_count")
    )
    Workspace(spark, output_dir).reports.write("shadows/group_sizes", group_sizes)
    return flagged_df.select("user_id", "task", "classes_above", "is_shadow")
