"""Cleaning stored model scores and deriving predictions from them."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, col, posexplode, when

from reachmill.defaults import CLASS_COUNTS, POPULATION_SHARES
from reachmill.functions.features import FEATURE_FAMILIES, nan_as_null
from reachmill.functions.probabilities import (
    count_above,
    is_probability_vector,
    most_probable,
    value_for_task,
    valid_mean,
)
from reachmill.operators.labels import (
    attach_labels,
    build_age_label_lookup,
    get_user_ages,
)
from reachmill.operators.scaling import lookup, prevent_broadcast


def with_fold_mean(fold_scores: DataFrame) -> DataFrame:
    """Add `p`, the mean of the valid fold probabilities; it is null if there are none."""
    return fold_scores.withColumn("p", valid_mean("fold_probs"))


def filter_scored(scores: DataFrame) -> DataFrame:
    """Return the rows with a non-null `p`."""
    return scores.filter(col("p").isNotNull())


def get_labelled_scores(
    scores: DataFrame, demographics: DataFrame, settings: DataFrame, run_date: date
) -> DataFrame:
    """Return the scored rows of users whose age is known, with the campaign's `label`.

    The large join is against one age per user, not one label per user and campaign.
    """
    with_age = lookup(
        filter_scored(scores),
        get_user_ages(demographics, run_date),
        "user_id",
        source=scores,
    )
    return attach_labels(with_age, build_age_label_lookup(settings))


def task_shares(shares: Mapping[str, Sequence[float]] = POPULATION_SHARES) -> Column:
    """Return the population shares for the row's task, as an array indexed by class."""
    return value_for_task({task: list(values) for task, values in shares.items()})


def filter_valid_predictions(
    class_scores: DataFrame, class_counts: Mapping[str, int] = CLASS_COUNTS
) -> DataFrame:
    """Keep the rows that have a known task and a probability for each class, and add the task's `class_count`."""
    with_class_count = class_scores.withColumn(
        "class_count", value_for_task(class_counts)
    )
    return with_class_count.filter(
        is_probability_vector(col("probs"), col("class_count"))
    )


def filter_labelled_predictions(
    class_scores: DataFrame, class_counts: Mapping[str, int] = CLASS_COUNTS
) -> DataFrame:
    """Keep the valid predictions whose true class is known. Null, negative or infinite weights default to 1."""
    weight = col("weight")
    return (
        filter_valid_predictions(class_scores, class_counts)
        .filter((col("true_class") >= 0) & (col("true_class") < col("class_count")))
        .withColumn(
            "weight",
            when((weight >= 0) & (weight < float("inf")), weight).otherwise(1.0),
        )
    )


def with_predicted_class(predictions: DataFrame) -> DataFrame:
    """Add the most probable class as `predicted`, and its probability as `p`."""
    return predictions.withColumns(
        {"predicted": most_probable(col("probs")), "p": array_max("probs")}
    )


def explode_class_probabilities(predictions: DataFrame) -> DataFrame:
    """Explode `probs` into one row per prediction and class `cls`, with that class's probability `p`."""
    return predictions.select("*", posexplode("probs").alias("cls", "p")).drop("probs")


def explode_one_vs_rest(labelled_predictions: DataFrame) -> DataFrame:
    """Apply `explode_class_probabilities` and add a `label` that is 1 for the true class and 0 otherwise."""
    return explode_class_probabilities(labelled_predictions).withColumn(
        "label", (col("true_class") == col("cls")).cast("int")
    )


def flag_shadow_users(
    predictions: DataFrame, thresholds: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Add `classes_above` and `is_shadow`. A shadow user is above no class threshold and cannot be targeted."""
    classes_above = value_for_task(
        {task: count_above(col("probs"), values) for task, values in thresholds.items()}
    )
    return predictions.withColumn("classes_above", classes_above).withColumn(
        "is_shadow", col("classes_above") == 0
    )


def filter_score_band(
    scores: DataFrame, snapshot: DataFrame, low: float, high: float
) -> DataFrame:
    """Keep the scores strictly between `low` and `high`, and left join each user's activity counters."""
    counter_exprs = (
        f"{nan_as_null(family.counter)} as {family.counter}"
        for family in FEATURE_FAMILIES
    )
    activity = snapshot.selectExpr("user_id", *counter_exprs).dropDuplicates(
        ["user_id"]
    )
    scores_in_band = scores.filter((col("p") > low) & (col("p") < high))
    return lookup(scores_in_band, prevent_broadcast(activity), "user_id", "left")
