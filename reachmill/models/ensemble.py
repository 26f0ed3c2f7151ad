"""Ensembles of cross-validation fold models, and batch scoring of multiple models in a single scan."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import TypeVar

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

from reachmill.defaults import BALANCED_THRESHOLD
from reachmill.errors import SchemaMismatchError
from reachmill.functions.features import FEATURE_FAMILIES, dense_values, missing_as_zero
from reachmill.functions.probabilities import decide, most_probable
from reachmill.models.batch_scoring import mean_probabilities
from reachmill.models.mllib import export_trees
from reachmill.operators.scaling import broadcast_if_small, create_local_table
from reachmill.operators.snapshots import assemble_features, normalize

# Every model deepens the query plan, and analysing a plan with a few hundred models takes minutes. At this
# many campaigns the scan is already a small fraction of the total cost.
MAX_CAMPAIGNS_PER_SCAN = 20

Models = TypeVar("Models")


@dataclass(frozen=True)
class FeatureSpec:
    """A model's ordered feature columns, and whether it expects their sums to be normalized to proportions."""

    names: tuple[str, ...]
    normalized: bool = False

    def check(self, snapshot: DataFrame) -> None:
        missing = sorted(set(self.names) - set(snapshot.columns))
        if missing:
            raise SchemaMismatchError(
                f"the snapshot lacks {len(missing)} of the model's features, such as {missing[0]}"
            )

    def vectors(
        self, snapshot: DataFrame, keep: Sequence[str] = ("user_id",)
    ) -> DataFrame:
        """Return the `keep` columns and an assembled `features` vector. Columns are matched by name, not position."""
        return assemble_features(self.prepared(snapshot), self.names, keep)

    def prepared(self, snapshot: DataFrame) -> DataFrame:
        """Validate the snapshot's columns and normalize it if the model requires it."""
        self.check(snapshot)
        return normalize(snapshot, *FEATURE_FAMILIES) if self.normalized else snapshot


@dataclass(frozen=True)
class Ensemble:
    """One-vs-rest fold models for each class. A binary ensemble only needs models for class 1."""

    features: FeatureSpec
    members: Mapping[int, Sequence[GBTClassificationModel]]
    class_count: int = 2
    threshold: float = BALANCED_THRESHOLD

    @property
    def is_binary(self) -> bool:
        return self.class_count == 2

    @property
    def fold_count(self) -> int:
        return min(map(len, self.members.values()))

    def of_fold(self, fold: int) -> "Ensemble":
        """Return an ensemble of only the models that were trained with the given fold held out."""
        return replace(
            self, members={cls: [models[fold]] for cls, models in self.members.items()}
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's normalized impurity-based importance, averaged over all models."""
        per_model = [
            model.featureImportances.toArray()
            for models in self.members.values()
            for model in models
        ]
        return dict(
            zip(self.features.names, np.mean(per_model, axis=0).tolist(), strict=True)
        )


class Scorer:
    """Applies multiple models to the same DataFrame in a single projection, without a shuffle."""

    def __init__(self, vectors: DataFrame) -> None:
        self.rows = vectors
        self._kept = [name for name in vectors.columns if name != "features"]
        self._applied = 0

    def probability(self, model: GBTClassificationModel) -> Column:
        """Apply the model and return a column with its predicted probability of label 1."""
        self._applied += 1
        column_name = f"probability_{self._applied}"
        self.rows = model.transform(self.rows).withColumnRenamed(
            "probability", column_name
        )
        return dense_values(col(column_name))[1]

    def mean(self, models: Sequence[GBTClassificationModel]) -> Column:
        return sum((self.probability(model) for model in models), lit(0.0)) / len(
            models
        )

    def select(self, *scores: Column) -> DataFrame:
        """Select the input columns except `features`, followed by the given score columns."""
        return self.rows.select(*self._kept, *scores)


def group_campaigns_by_scan(
    by_campaign: Mapping[str, Models],
) -> list[dict[str, Models]]:
    """Split the campaigns into batches that can each be scored in a single scan."""
    items = list(by_campaign.items())
    batch_size = MAX_CAMPAIGNS_PER_SCAN
    return [
        dict(items[start : start + batch_size])
        for start in range(0, len(items), batch_size)
    ]


def score_binary(vectors: DataFrame, ensembles: Mapping[str, Ensemble]) -> DataFrame:
    """Replace `features` with one column per binary ensemble, holding the mean probability of its fold models."""
    scorer = Scorer(vectors)
    return scorer.select(
        *[
            scorer.mean(ensemble.members[1]).alias(name)
            for name, ensemble in ensembles.items()
        ]
    )


def score_campaigns(vectors: DataFrame, ensembles: Mapping[str, Ensemble]) -> DataFrame:
    """Replace `features` with `scores`, an array of per-campaign probabilities in the order of `ensembles`."""
    scorer = Scorer(vectors)
    return scorer.select(
        array(
            *[scorer.mean(ensemble.members[1]) for ensemble in ensembles.values()]
        ).alias("scores")
    )


def score_snapshot(snapshot: DataFrame, ensembles: Mapping[str, Ensemble]) -> DataFrame:
    """Return `user_id` and `scores` for every row, as in `score_campaigns`. The ensembles must share their features.

    Reads only the features used in a tree split, and avoids assembling vectors and unpacking them for each model.
    """
    features = next(iter(ensembles.values())).features
    exported = [
        [export_trees(model) for model in ensemble.members[1]]
        for ensemble in ensembles.values()
    ]
    used_features = {
        feature
        for models in exported
        for model in models
        for splits, _ in model
        for feature, _ in splits.values()
    }
    feature_exprs = (
        f"{missing_as_zero(features.names[feature])} as `{feature}`"
        for feature in sorted(used_features)
    )
    input_df = features.prepared(snapshot).selectExpr("user_id", *feature_exprs)
    schema = f"user_id {input_df.schema['user_id'].dataType.simpleString()}, scores array<double>"
    return input_df.mapInArrow(partial(mean_probabilities, ensembles=exported), schema)


def with_thresholds(scores: DataFrame, ensembles: Mapping[str, Ensemble]) -> DataFrame:
    """Inner join the scores with each campaign's `threshold` and its `position` in `ensembles`."""
    rows = [
        (campaign, position, ensemble.threshold)
        for position, (campaign, ensemble) in enumerate(ensembles.items())
    ]
    thresholds_df = create_local_table(
        scores.sparkSession, rows, "campaign string, position int, threshold double"
    )
    return scores.join(broadcast_if_small(thresholds_df), "campaign")


def classify(vectors: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Replace `features` with the class probabilities `probs` and the `predicted` class.

    A binary ensemble applies its threshold, and a multiclass ensemble predicts the most probable class.
    Classes missing from the training data have probability 0.
    """
    scorer = Scorer(vectors)
    if ensemble.is_binary:
        raw = scorer.mean(ensemble.members[1])
        probs = array(1 - col("raw"), "raw")
        predicted = decide(col("raw"), ensemble.threshold)
    else:
        class_means = {
            cls: scorer.mean(models) for cls, models in ensemble.members.items()
        }
        raw = array(
            *(class_means.get(cls, lit(0.0)) for cls in range(ensemble.class_count))
        )
        class_scores = [col("raw")[cls] for cls in range(ensemble.class_count)]
        probs = array(*(score / sum(class_scores, lit(0.0)) for score in class_scores))
        predicted = most_probable(col("probs"))
    return (
        scorer.select(raw.alias("raw"))
        .withColumn("probs", probs)
        .withColumn("predicted", predicted)
        .drop("raw")
    )
