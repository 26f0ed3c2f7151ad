"""Cross-validated training of multiple campaigns from one shared training set."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    inline_outer,
    lit,
    map_from_entries,
    posexplode,
    struct,
    transform,
    when,
)

from reachmill.concurrency import try_concurrently
from reachmill.defaults import FOLD_COUNT, SEED
from reachmill.errors import InsufficientTrainingDataError
from reachmill.models.boosting import FitResult, BoostingTask, TreeSettings, fit_trees
from reachmill.models.ensemble import (
    Ensemble,
    FeatureSpec,
    Scorer,
    classify,
    group_campaigns_by_scan,
)
from reachmill.operators.ordered import assign_stratified_folds
from reachmill.operators.scaling import (
    collect_bounded,
    create_local_table,
    prevent_broadcast,
)
from reachmill.operators.snapshots import drop_incomplete, feature_columns, with_user_id
from reachmill.operators.thresholds import find_best_binary_thresholds
from reachmill.scratch import checkpoint

log = logging.getLogger(__name__)

# Training scans every partition once per tree level. Below the minimum, task overhead dominates;
# above the maximum, a partition's binned copy is too large to cache efficiently.
MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 100_000

OUT_OF_FOLD_SCHEMA = "campaign string, user_id string, label int, fold int, p double"
TOO_FEW_USERS_MESSAGE = f"a label has fewer than {FOLD_COUNT} training users"


def select_complete_users(snapshot: DataFrame, features: FeatureSpec) -> DataFrame:
    """Return `(user_id, features)` for users with no missing features, deduplicated by `user_id`."""
    features.check(snapshot)
    return features.vectors(
        drop_incomplete(with_user_id(snapshot), features.names)
    ).dropDuplicates(["user_id"])


def repartition_for_training(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition and checkpoint the training data, sorting each partition so that training is reproducible."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    partition_count = max(
        1,
        min(cores, row_count // MIN_ROWS_PER_TASK),
        math.ceil(row_count / MAX_ROWS_PER_TASK),
    )
    return checkpoint(
        df.repartition(partition_count, "user_id").sortWithinPartitions("user_id")
    )


@dataclass(frozen=True)
class TrainingSet:
    """Training data for multiple campaigns, with each campaign's user count per label.

    `users` has one row per user: `user_id`, `features`, and the arrays `labels` and `folds` with one element
    per campaign. Each additional campaign therefore costs five bytes per user instead of a copy of the vectors.
    """

    features: FeatureSpec
    campaigns: Sequence[str]
    users: DataFrame
    class_sizes: Mapping[str, Mapping[int, int]]

    @classmethod
    def build(
        cls, snapshot: DataFrame, labels: DataFrame, campaigns: Sequence[str]
    ) -> "TrainingSet":
        """Join users with no missing features to `(campaign, user_id, label)` and assign stratified folds."""
        features = FeatureSpec(feature_columns(snapshot))
        labels_by_user = labels.groupBy("user_id").agg(
            collect_list(struct("campaign", "label")).alias("labels")
        )
        labelled_df = prevent_broadcast(select_complete_users(snapshot, features)).join(
            labels_by_user, "user_id"
        )
        return cls.of_vectors(features, checkpoint(labelled_df), campaigns)

    @classmethod
    def of_vectors(
        cls, features: FeatureSpec, labelled_df: DataFrame, campaigns: Sequence[str]
    ) -> "TrainingSet":
        """Build from materialized rows of `user_id`, `features` and `labels`, an array of `(campaign, label)`."""
        folds = assign_stratified_folds(
            labelled_df.select("user_id", inline("labels")), ["campaign", "label"]
        )
        vectors = prevent_broadcast(labelled_df.select("user_id", "features"))
        users = repartition_for_training(
            vectors.join(_pivot_by_user(folds, campaigns), "user_id"),
            labelled_df.count(),
        )
        label_counts = (
            users.select(posexplode("labels")).dropna().groupBy("pos", "col").count()
        )
        class_sizes: dict[str, dict[int, int]] = {
            campaign: {} for campaign in campaigns
        }
        for position, label, user_count in collect_bounded(label_counts):
            class_sizes[campaigns[position]][label] = user_count
        return cls(features, campaigns, users, class_sizes)

    @classmethod
    def for_campaign(
        cls, snapshot: DataFrame, labels: DataFrame, campaign: str
    ) -> "TrainingSet":
        """Build a training set from a single campaign's `(user_id, label)` rows."""
        return cls.build(
            snapshot, labels.withColumn("campaign", lit(campaign)), [campaign]
        )

    def _label_and_fold(self, campaign: str) -> tuple[Column, Column]:
        position = self.campaigns.index(campaign)
        return get("labels", position).alias("label"), get("folds", position).cast(
            "int"
        ).alias("fold")

    def rows(self, campaign: str) -> DataFrame:
        """Return `(user_id, features, label, fold)` for the campaign's labelled users."""
        return self.users.select(
            "user_id", "features", *self._label_and_fold(campaign)
        ).dropna(subset="label")

    def can_fill_folds(self, campaign: str) -> bool:
        """Return whether there are enough users for every fold to contain both labels."""
        class_sizes = self.class_sizes[campaign]
        return min(class_sizes.get(0, 0), class_sizes.get(1, 0)) >= FOLD_COUNT

    def problem(
        self,
        campaign: str,
        fold: int,
        settings: TreeSettings,
        target: int = 1,
        target_share: float | None = 0.5,
        weigh_held_out: bool = True,
    ) -> BoostingTask:
        """Build a one-vs-rest boosting task for the `target` label, with one fold held out for validation.

        Class weights give the target `target_share` of the total weight; None disables weighting. Labels with
        fewer users than there are folds are never held out, so every fit trains on every label. If all labels
        are that rare, the model is validated on its training data.
        """
        class_sizes = self.class_sizes[campaign]
        positive_rate = class_sizes.get(target, 0) / sum(class_sizes.values())
        weights = unit_weights = (1.0, 1.0)
        if target_share is not None and 0 < positive_rate < 1:
            weights = (
                (1 - target_share) / (1 - positive_rate),
                target_share / positive_rate,
            )

        label_col, fold_col = self._label_and_fold(campaign)
        frequent_labels = [
            label
            for label, user_count in class_sizes.items()
            if user_count >= FOLD_COUNT
        ]
        is_held_out = (fold_col == fold) & label_col.isin(frequent_labels)
        is_training = label_col.isNotNull() & ~is_held_out
        return BoostingTask(
            is_positive=label_col == target,
            is_learning=is_training,
            is_held_out=is_held_out if frequent_labels else is_training,
            weights=weights,
            held_out_weights=(
                unit_weights if frequent_labels and not weigh_held_out else weights
            ),
            settings=settings,
            seed=SEED + fold,
        )

    def fit(
        self, campaign: str, fold: int, settings: TreeSettings, **options: Any
    ) -> FitResult:
        """Fit a single task built by `problem`. Batching multiple tasks in one `fit_trees` call is much faster."""
        return fit_trees(
            self.users, {fold: self.problem(campaign, fold, settings, **options)}
        )[fold]

    def out_of_fold(
        self, fold_models: Mapping[str, Sequence[GBTClassificationModel]]
    ) -> DataFrame:
        """Return each campaign's users with their out-of-fold probability `p`, from the model that held them out."""
        empty_df = create_local_table(self.users.sparkSession, [], OUT_OF_FOLD_SCHEMA)
        return reduce(
            DataFrame.union,
            map(self._score_held_out, group_campaigns_by_scan(fold_models)),
            empty_df,
        )

    def _score_held_out(
        self, fold_models: Mapping[str, Sequence[GBTClassificationModel]]
    ) -> DataFrame:
        scorer = Scorer(self.users)

        def score_campaign(campaign: str) -> Column:
            label, fold = self._label_and_fold(campaign)
            fold_scores = [
                when(fold == k, scorer.probability(model))
                for k, model in enumerate(fold_models[campaign])
            ]
            return struct(
                lit(campaign).alias("campaign"),
                "user_id",
                label,
                fold,
                coalesce(*fold_scores).alias("p"),
            )

        scored_df = scorer.select(
            array(*map(score_campaign, fold_models)).alias("scores")
        )
        return scored_df.select(inline_outer("scores")).dropna(subset="label")


def _pivot_by_user(folds: DataFrame, campaigns: Sequence[str]) -> DataFrame:
    """Pivot to per-user `labels` and `folds` arrays in campaign order, with null where a campaign has no label."""
    entries = collect_list(
        struct("campaign", struct("label", col("fold").cast("tinyint").alias("fold")))
    )
    ordered_targets = transform(
        lit(list(campaigns)).cast("array<string>"), lambda name: col("targets")[name]
    )
    return (
        folds.groupBy("user_id")
        .agg(map_from_entries(entries).alias("targets"))
        .withColumn("targets", ordered_targets)
        .select(
            "user_id",
            col("targets.label").alias("labels"),
            col("targets.fold").alias("folds"),
        )
    )


@dataclass(frozen=True)
class TrainingConfig:
    """A campaign's threshold selection metric, tree settings, and whether validation loss is class-weighted."""

    metric: str = "f1_score"
    trees: TreeSettings = TreeSettings()
    weigh_held_out: bool = True


@dataclass(frozen=True)
class TrainingResult:
    """Ensembles, out-of-fold scores and per-fold fit results of trained campaigns, plus errors for failed ones."""

    ensembles: Mapping[str, Ensemble]
    errors: Mapping[str, str]
    out_of_fold: DataFrame
    fits: Mapping[tuple[str, int], FitResult]


def train_binary(
    training_set: TrainingSet,
    configs: Mapping[str, TrainingConfig],
    isolate: bool = True,
) -> TrainingResult:
    """Fit each campaign's fold models and select its threshold from their out-of-fold scores.

    All campaigns are fitted in one batch. If the batch fails and `isolate` is set, each campaign is retried separately,
    so a failing campaign is reported in `errors` without blocking the others. Otherwise the exception is re-raised.
    """

    def fit_campaigns(*campaigns: str) -> dict[tuple[str, int], FitResult]:
        tasks = {
            (name, fold): training_set.problem(
                name,
                fold,
                configs[name].trees,
                weigh_held_out=configs[name].weigh_held_out,
            )
            for name in campaigns
            for fold in range(FOLD_COUNT)
        }
        return fit_trees(training_set.users, tasks)

    errors = {
        campaign: TOO_FEW_USERS_MESSAGE
        for campaign in configs
        if not training_set.can_fill_folds(campaign)
    }
    trainable = [campaign for campaign in configs if campaign not in errors]
    try:
        fits = fit_campaigns(*trainable)
    except Exception:
        if not isolate:
            raise
        fits_by_campaign, failures = try_concurrently(
            training_set.users.sparkSession, fit_campaigns, trainable
        )
        fits = {
            key: result
            for campaign_fits in fits_by_campaign.values()
            for key, result in campaign_fits.items()
        }
        errors |= failures
    fold_models = {
        campaign: [fits[campaign, fold].model for fold in range(FOLD_COUNT)]
        for campaign in configs
        if campaign not in errors
    }
    scores = checkpoint(training_set.out_of_fold(fold_models))
    ensembles = {}
    for best in collect_bounded(
        find_best_binary_thresholds(scores, ["campaign"]).orderBy("campaign")
    ):
        if best.metric == configs[best.campaign].metric:
            if best.score == 0:
                log.warning(
                    "no threshold gives %s any %s; it will select everyone",
                    best.campaign,
                    best.metric,
                )
            members = {1: fold_models[best.campaign]}
            ensembles[best.campaign] = Ensemble(
                training_set.features, members, threshold=best.threshold
            )
    return TrainingResult(ensembles, errors, scores, fits)


def train_multiclass(
    training_set: TrainingSet, campaign: str, class_count: int, settings: TreeSettings
) -> Ensemble:
    """Fit a one-vs-rest model for each observed class and each fold.

    Classes are not reweighted, so their predicted probabilities remain comparable.
    """
    classes = sorted(training_set.class_sizes[campaign])
    folds = range(FOLD_COUNT)
    if not classes:
        raise InsufficientTrainingDataError(
            f"{campaign} has no labelled training users"
        )
    tasks = {
        (cls, fold): training_set.problem(
            campaign, fold, settings, target=cls, target_share=None
        )
        for cls in classes
        for fold in folds
    }
    fits = fit_trees(training_set.users, tasks)
    members = {cls: [fits[cls, fold].model for fold in folds] for cls in classes}
    return Ensemble(training_set.features, members, class_count)


def classify_held_out(
    training_set: TrainingSet, campaign: str, ensemble: Ensemble
) -> DataFrame:
    """Return out-of-fold predictions by running `classify` on each fold with the models that held it out."""
    df = training_set.rows(campaign)
    fold_dfs = (
        classify(df.filter(col("fold") == fold), ensemble.of_fold(fold))
        for fold in range(ensemble.fold_count)
    )
    return reduce(DataFrame.union, fold_dfs)
