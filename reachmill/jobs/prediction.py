"""Batch inference jobs that score the full population and build audiences from the scores."""

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode_outer, when

from reachmill.models.ensemble import (
    Ensemble,
    FeatureSpec,
    classify,
    group_campaigns_by_scan,
    score_binary,
    score_snapshot,
    with_thresholds,
)
from reachmill.operators.audiences import (
    build_class_audience,
    expand_tiers,
    is_in_first_tier,
    is_in_second_tier,
    select_users,
)
from reachmill.operators.identity import resolve_browsers, get_user_browsers
from reachmill.operators.scaling import create_local_table, prevent_broadcast, spread
from reachmill.operators.snapshots import with_user_id
from reachmill.scratch import checkpoint
from reachmill.sources.audience_files import write_audience
from reachmill.sources.versioned import VersionedDataset


def _predict_group_audiences(
    population: DataFrame,
    group: Mapping[str, Ensemble],
    settings: DataFrame,
    identity_map: DataFrame,
) -> DataFrame:
    scored_df = prevent_broadcast(score_snapshot(spread(population), group))
    resolved_df = resolve_browsers(scored_df, identity_map, source=population)
    scores = resolved_df.select(
        "browser_id", posexplode_outer("scores").alias("position", "p")
    )
    cutoffs = with_thresholds(
        settings.select("campaign", "category_id", "wider_category_id"), group
    )
    return expand_tiers(select_users(scores, cutoffs, on=["position"]))


def predict_audiences(
    population: DataFrame,
    ensembles: Mapping[str, Ensemble],
    settings: DataFrame,
    identity_map: DataFrame,
) -> DataFrame:
    """Return `(campaign, browser_id, category_id)` for all campaigns in `ensembles`, scoring incomplete rows too.

    Campaigns that use the same features are batched with `group_campaigns_by_scan`. Each group shares one
    scan of the population and one identity join, with a single row per user.
    """
    by_features: dict[FeatureSpec, dict[str, Ensemble]] = defaultdict(dict)
    for campaign, ensemble in ensembles.items():
        by_features[ensemble.features][campaign] = ensemble
    groups = [
        group
        for feature_group in by_features.values()
        for group in group_campaigns_by_scan(feature_group)
    ]
    audiences = (
        _predict_group_audiences(population, group, settings, identity_map)
        for group in groups
    )
    empty_df = create_local_table(
        population.sparkSession,
        [],
        "campaign string, browser_id string, category_id int",
    )
    return reduce(DataFrame.unionByName, audiences, empty_df)


def predict_campaign_audience(
    population: DataFrame,
    ensemble: Ensemble,
    identity_map: DataFrame,
    output: VersionedDataset,
    category_id: int,
    wider_category_id: int | None = None,
) -> DataFrame:
    """Write one binary ensemble's audience, and return every user with their browser ID and tier flags.

    Duplicate snapshot rows count once, so the file has exactly one line per returned user and qualifying tier.
    """
    scores = score_binary(
        ensemble.features.vectors(spread(with_user_id(population))), {"p": ensemble}
    )
    resolved_df = checkpoint(
        prevent_broadcast(scores.distinct()).join(
            get_user_browsers(identity_map), "user_id", "left"
        )
    )
    tiered_df = resolved_df.select(
        "user_id", "browser_id", "p", lit(ensemble.threshold).alias("threshold")
    ).withColumns({"tier_one": is_in_first_tier(), "tier_two": is_in_second_tier()})
    audience_df = tiered_df.filter(col("browser_id").isNotNull()).withColumns(
        {
            "category_id": when(col("tier_one"), category_id),
            "wider_category_id": when(
                col("tier_two"), lit(wider_category_id or None).cast("int")
            ),
        }
    )
    with output.replacing(str(category_id)) as path:
        write_audience(expand_tiers(audience_df, keep=()), path)
    return tiered_df


def predict_class_audience(
    population: DataFrame,
    ensemble: Ensemble,
    identity_map: DataFrame,
    output: VersionedDataset,
    category_id: int,
    target_class: int,
) -> None:
    """Write the audience of users that a multiclass ensemble classifies as `target_class`."""
    predictions = checkpoint(
        classify(ensemble.features.vectors(spread(with_user_id(population))), ensemble)
    )
    with output.replacing(str(category_id)) as path:
        write_audience(
            build_class_audience(predictions, identity_map, target_class, category_id),
            path,
        )
