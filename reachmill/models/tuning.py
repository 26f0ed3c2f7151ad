"""Random search over tree hyperparameters, resumable from a persisted leaderboard."""

import json
import random
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from reachmill.concurrency import run_concurrently
from reachmill.defaults import FOLD_COUNT, SEED
from reachmill.errors import InsufficientTrainingDataError
from reachmill.models.boosting import TreeSettings, fit_trees
from reachmill.models.training import TOO_FEW_USERS_MESSAGE, TrainingSet
from reachmill.operators.campaigns import DEFAULT_PARAMS, get_best_trials
from reachmill.operators.ranking import compute_roc_auc
from reachmill.operators.scaling import collect_bounded, create_local_table
from reachmill.sources.stored_tables import StoredTable
from reachmill.sources.tables import SCHEMAS

DEFAULT_TRIALS = 200

# Trials in a batch share their passes over the data and finish together, so an interruption loses at most one batch.
MAX_CONCURRENT_TRIALS = 4


@dataclass(frozen=True)
class SearchSpace:
    """The learning rate range and the candidate values for leaves per tree and minimum leaf size.

    Trees grow level-wise, so leaf limits must be different powers of two to produce different trees. Learning
    rates this small need more early-stopping patience than the default to show an improvement.
    """

    learning_rate: tuple[float, float] = (0.005, 0.01)
    num_leaves: tuple[int, ...] = (8, 16)
    min_data_in_leaf: tuple[int, ...] = (42, 52, 62, 72, 82)
    patience: int = 6

    def propose(
        self, base: TreeSettings, trial_count: int, seed: int = SEED
    ) -> list[TreeSettings]:
        """Generate candidates by cycling through the discrete values and sampling seeded learning rates.

        Increasing `trial_count` appends candidates without changing the earlier ones.
        """
        rng, base = random.Random(seed), replace(
            base, patience=max(base.patience, self.patience)
        )
        combinations = zip(
            range(trial_count), cycle(self.num_leaves), cycle(self.min_data_in_leaf)
        )
        return [
            replace(
                base,
                learning_rate=rng.uniform(*self.learning_rate),
                num_leaves=num_leaves,
                min_data_in_leaf=leaf_size,
            )
            for _, num_leaves, leaf_size in combinations
        ]


class Leaderboard:
    """Stores the completed trials of all searches, using the `tuning_trials` schema."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = StoredTable(
            spark, root, SCHEMAS["tuning_trials"], part_column="campaign"
        )

    def add(
        self, experiment_id: str, campaign: str, settings: TreeSettings, cv_auc: float
    ) -> None:
        params = asdict(settings) | {"max_depth": settings.max_depth}
        params_json = json.dumps({"hyperparameters": {"model_init_params": params}})
        trial = (experiment_id, campaign, cv_auc, params_json)
        self.table.write(
            create_local_table(self.table.spark, [trial], self.table.schema)
        )

    def scores(self, campaign: str) -> dict[str, float]:
        return dict(
            collect_bounded(
                self.table.read([campaign]).select("experiment_id", "cv_auc")
            )
        )

    def read(self) -> DataFrame:
        return self.table.read()


def get_tuned_settings(
    trials: DataFrame, base: TreeSettings
) -> dict[str, TreeSettings]:
    """For each campaign with a parseable best trial, return `base` with its parameters and the search's patience."""
    base = replace(base, patience=max(base.patience, SearchSpace.patience))
    return {
        row.campaign: replace(base, **{name: row[name] for name in DEFAULT_PARAMS})
        for row in collect_bounded(get_best_trials(trials))
    }


def cross_validate(
    training_set: TrainingSet, campaign: str, trials: Mapping[str, TreeSettings]
) -> dict[str, float]:
    """Return each trial's mean ROC AUC over the held-out folds. All trials and folds are fitted in one batch."""
    folds = range(FOLD_COUNT)
    tasks = {
        (name, fold): training_set.problem(campaign, fold, trials[name])
        for name in trials
        for fold in folds
    }
    fits = fit_trees(training_set.users, tasks)

    def compute_mean_auc(name: str) -> float:
        scores = training_set.out_of_fold(
            {campaign: [fits[name, fold].model for fold in folds]}
        )
        return compute_roc_auc(scores, ["fold"]).agg(avg("auc")).first()[0]

    return run_concurrently(training_set.users.sparkSession, compute_mean_auc, trials)


def search(
    training_set: TrainingSet,
    campaign: str,
    candidates: list[TreeSettings],
    leaderboard: Leaderboard,
    name: str,
) -> list[float]:
    """Return the cross-validated AUC of each candidate, evaluated on the same folds.

    Trials are written to the leaderboard as they complete. Rerunning a search with the same `name`
    reuses the completed trials and runs only the remaining ones.
    """
    if not training_set.can_fill_folds(campaign):
        raise InsufficientTrainingDataError(
            f"cannot tune {campaign}: {TOO_FEW_USERS_MESSAGE}"
        )
    trials = {
        f"{campaign}/{name}/{number:04d}": settings
        for number, settings in enumerate(candidates, start=1)
    }
    scores = leaderboard.scores(campaign)
    pending = [experiment_id for experiment_id in trials if experiment_id not in scores]
    for start in range(0, len(pending), MAX_CONCURRENT_TRIALS):
        batch = {
            experiment_id: trials[experiment_id]
            for experiment_id in pending[start : start + MAX_CONCURRENT_TRIALS]
        }
        scores |= cross_validate(training_set, campaign, batch)
        for experiment_id, settings in batch.items():
            leaderboard.add(experiment_id, campaign, settings, scores[experiment_id])
    return [scores[experiment_id] for experiment_id in trials]
