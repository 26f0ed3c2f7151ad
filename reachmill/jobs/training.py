"""Weekly model training jobs."""

import logging
from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, struct, when

from reachmill.concurrency import try_concurrently
from reachmill.defaults import BALANCED_THRESHOLD, FOLD_COUNT, POPULATION_SHARES
from reachmill.errors import InsufficientTrainingDataError, SchemaMismatchError
from reachmill.functions.ids import split_bucket, split_side
from reachmill.jobs.evaluation import (
    build_confusion_matrix,
    build_threshold_report,
    score_holdout,
)
from reachmill.jobs.workspace import Workspace
from reachmill.models.boosting import TreeSettings, fit_trees
from reachmill.models.ensemble import Ensemble, FeatureSpec, classify
from reachmill.models.training import (
    OUT_OF_FOLD_SCHEMA,
    TrainingConfig,
    TrainingResult,
    TrainingSet,
    classify_held_out,
    select_complete_users,
    train_binary,
    train_multiclass,
)
from reachmill.models.tuning import get_tuned_settings
from reachmill.operators.campaigns import (
    filter_active_model_campaigns,
    model_settings_error,
)
from reachmill.operators.labels import build_campaign_labels
from reachmill.operators.metrics import classification_report
from reachmill.operators.scaling import (
    collect_bounded,
    create_local_table,
    prevent_broadcast,
)
from reachmill.operators.snapshots import TESTING, TRAINING, feature_columns
from reachmill.operators.status import OUTCOME_SCHEMA
from reachmill.scratch import checkpoint
from reachmill.sources.tables import TableCatalog

log = logging.getLogger(__name__)

_SINGLE_CAMPAIGN_NAME = "the model"

# Early stopping patience for learning curves: the number of rounds to continue after the best one.
LEARNING_CURVE_PATIENCE = 300


def has_labelled_snapshots(tables: TableCatalog, snapshot_date: date) -> bool:
    """Return whether the date has both a training and a testing snapshot. Training requires both."""
    return not any(
        tables.snapshot(snapshot_date, role).isEmpty() for role in (TRAINING, TESTING)
    )


def train_campaigns(
    tables: TableCatalog,
    settings: DataFrame,
    workspace: Workspace,
    run_date: date,
    tree_settings: TreeSettings = TreeSettings(),
    tuned_settings: Mapping[str, TreeSettings] | None = None,
    labels: DataFrame | None = None,
) -> TrainingResult:
    """Train, save and evaluate an ensemble per active model campaign, if the date has both labelled snapshots.

    `tuned_settings` overrides `tree_settings` per campaign and defaults to the best trials on the workspace's
    leaderboard. Pass `labels` to avoid recomputing them. A campaign that is misconfigured, has too few users,
    or fails during fitting or saving is listed in the errors and does not affect the others.
    """
    spark = workspace.spark
    train_df = tables.snapshot(run_date, TRAINING)
    test_df = tables.snapshot(run_date, TESTING)
    if not has_labelled_snapshots(tables, run_date):
        log.info("no training on %s: a labelled snapshot is missing", run_date)
        return TrainingResult(
            {}, {}, create_local_table(spark, [], OUT_OF_FOLD_SCHEMA), {}
        )

    campaigns = collect_bounded(
        filter_active_model_campaigns(settings).select(
            "campaign", "metric", model_settings_error().alias("problem")
        )
    )
    errors = {
        row.campaign: f"unusable setting: {row.problem}"
        for row in campaigns
        if row.problem
    }
    if tuned_settings is None:
        tuned_settings = get_tuned_settings(workspace.leaderboard.read(), tree_settings)
    configs = {
        row.campaign: TrainingConfig(
            row.metric, tuned_settings.get(row.campaign, tree_settings)
        )
        for row in campaigns
        if not row.problem
    }
    if labels is None:
        labels = build_campaign_labels(tables["demographics"], settings, run_date)
    labels = labels.filter(col("campaign").isin(*configs))
    result = train_binary(TrainingSet.build(train_df, labels, sorted(configs)), configs)
    saved, save_errors = try_concurrently(
        spark,
        lambda name: workspace.models.save(name, run_date, result.ensembles[name]),
        result.ensembles,
    )
    ensembles = {name: result.ensembles[name] for name in saved}
    errors |= {**result.errors, **save_errors}

    for campaign, error in errors.items():
        log.warning("%s was not trained: %s", campaign, error)
    workspace.reports.write(
        f"training_errors/{run_date}",
        create_local_table(spark, errors.items(), OUTCOME_SCHEMA),
    )
    if ensembles:
        out_of_fold = result.out_of_fold.drop("fold").withColumn(
            "sample", lit("out_of_fold")
        )
        holdout = score_holdout(test_df, labels, ensembles).withColumn(
            "sample", lit(TESTING)
        )
        report = build_threshold_report(out_of_fold.unionByName(holdout), ensembles)
        workspace.reports.write(f"training_quality/{run_date}", report)
    return TrainingResult(
        ensembles,
        errors,
        result.out_of_fold.filter(col("campaign").isin(*saved)),
        result.fits,
    )


def compute_learning_curves(
    snapshot: DataFrame,
    labels: DataFrame,
    workspace: Workspace,
    campaign: str,
    version_date: date,
    tree_settings: TreeSettings = TreeSettings(),
    patience: int = LEARNING_CURVE_PATIENCE,
) -> DataFrame:
    """Train and save a binary ensemble with high patience, and return the unweighted log loss per fold and round.

    The campaign's best leaderboard trial, if any, overrides `tree_settings`. `saved_loss` is recomputed
    from the reloaded models, to verify that each one was saved at its best round.
    """
    tree_settings = get_tuned_settings(workspace.leaderboard.read(), tree_settings).get(
        campaign, tree_settings
    )
    config = TrainingConfig(
        trees=replace(tree_settings, patience=patience, min_gain=0.0),
        weigh_held_out=False,
    )
    training_set = TrainingSet.for_campaign(snapshot, labels, campaign)
    result = train_binary(training_set, {campaign: config}, isolate=False)
    if result.errors:
        raise InsufficientTrainingDataError(result.errors[campaign])
    workspace.models.save(campaign, version_date, result.ensembles[campaign])

    scores = training_set.out_of_fold(
        {campaign: workspace.models.load(campaign, version_date).members[1]}
    )
    log_loss = -F.log(when(col("label") == 1, col("p")).otherwise(1 - col("p")))
    saved_losses = scores.groupBy("fold").agg(
        count("*").alias("held_out_users"), avg(log_loss).alias("saved_loss")
    )
    curve_rows = [
        (fold, round_no, loss, round_no == fit.best_round)
        for (_, fold), fit in result.fits.items()
        for round_no, loss in enumerate(fit.losses, start=1)
    ]
    schema = "fold int, round_no int, log_loss double, is_best boolean"
    return create_local_table(workspace.spark, curve_rows, schema).join(
        saved_losses, "fold"
    )


class TrainedModel(NamedTuple):
    """An ensemble and its single-campaign training set."""

    ensemble: Ensemble
    examples: TrainingSet

    def out_of_fold_report(self) -> DataFrame:
        """Return the classification report for the training users' out-of-fold predictions.

        `cut_off` is 'balanced' for the most probable class, and 'tuned' for a binary ensemble's threshold.
        """

        def build_report(cutoff_name: str, ensemble: Ensemble) -> DataFrame:
            matrix = build_confusion_matrix(
                classify_held_out(self.examples, _SINGLE_CAMPAIGN_NAME, ensemble),
                ensemble,
            )
            return classification_report(
                matrix.withColumn("cut_off", lit(cutoff_name)), ["cut_off"]
            )

        balanced_report = build_report(
            "balanced", replace(self.ensemble, threshold=BALANCED_THRESHOLD)
        )
        return (
            balanced_report.union(build_report("tuned", self.ensemble))
            if self.ensemble.is_binary
            else balanced_report
        )


def train_on_labels(
    snapshot: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    class_count: int | None = None,
) -> TrainedModel:
    """Train one ensemble on `(user_id, label)`: binary with a tuned threshold, or multiclass.

    Labels are zero-based. If `class_count` is omitted, it is inferred from the highest training label.
    """
    name = _SINGLE_CAMPAIGN_NAME
    training_set = TrainingSet.for_campaign(snapshot, labels, name)
    class_count = class_count or max(training_set.class_sizes[name], default=0) + 1
    if invalid_labels := [
        label
        for label in training_set.class_sizes[name]
        if not 0 <= label < class_count
    ]:
        raise SchemaMismatchError(
            f"labels must lie between 0 and {class_count - 1}, but some are {invalid_labels[0]}"
        )
    if class_count > 2:
        return TrainedModel(
            train_multiclass(training_set, name, class_count, config.trees),
            training_set,
        )
    result = train_binary(training_set, {name: config}, isolate=False)
    if name in result.errors:
        raise InsufficientTrainingDataError(result.errors[name])
    return TrainedModel(result.ensembles[name], training_set)


def train_gender_model(
    snapshot: DataFrame, labels: DataFrame, tree_settings: TreeSettings = TreeSettings()
) -> tuple[Ensemble, DataFrame]:
    """Train a `gender` classifier on normalized features, using the ID-based train split weighted to the population.

    Returns the ensemble of five fold models and its predictions on the test split.
    """
    features = FeatureSpec(feature_columns(snapshot), normalized=True)
    valid_labels = labels.filter(col("gender").isin(0, 1)).select("user_id", "gender")
    users = checkpoint(
        prevent_broadcast(select_complete_users(snapshot, features)).join(
            valid_labels, "user_id"
        )
    )
    is_train = split_side(split_bucket(col("user_id"))) == "train"
    name = _SINGLE_CAMPAIGN_NAME
    female_share = POPULATION_SHARES["gender"][1]
    labels_col = array(
        struct(lit(name).alias("campaign"), col("gender").alias("label"))
    )
    training_set = TrainingSet.of_vectors(
        features, users.filter(is_train).withColumn("labels", labels_col), [name]
    )
    if not training_set.class_sizes[name]:
        raise InsufficientTrainingDataError(
            "no user with complete features has a known gender"
        )
    folds = {
        fold: training_set.problem(name, fold, tree_settings, target_share=female_share)
        for fold in range(FOLD_COUNT)
    }
    ensemble = Ensemble(
        features,
        {1: [fit.model for fit in fit_trees(training_set.users, folds).values()]},
    )
    return ensemble, classify(users.filter(~is_train), ensemble)
