"""Build audiences, as `(browser_id, category_id)` rows that may contain duplicates, from scores and id lists."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    posexplode,
    try_element_at,
    when,
)

from reachmill.defaults import SECOND_TIER_GAP
from reachmill.functions.measures import percent, precision, recall
from reachmill.functions.probabilities import most_probable
from reachmill.functions.text import is_non_empty
from reachmill.operators.campaigns import filter_active_model_campaigns
from reachmill.operators.grids import (
    CAMPAIGN_GRID,
    sweep_confusion_counts,
    sweep_thresholds,
)
from reachmill.operators.identity import resolve_browsers
from reachmill.operators.metrics import OUTCOMES
from reachmill.operators.scaling import broadcast_if_small, materialize_if_small
from reachmill.operators.scores import filter_scored

CUTOFF_SCHEMA = (
    "campaign string, threshold double, category_id int, wider_category_id int"
)


def is_in_first_tier() -> Column:
    """Return whether a row's `p` is strictly above its `threshold`."""
    return col("p") > col("threshold")


def is_in_second_tier() -> Column:
    """Return whether `p` is above `threshold - SECOND_TIER_GAP`. The second tier is a superset of the first."""
    return col("p") > col("threshold") - SECOND_TIER_GAP


def get_campaign_cutoffs(settings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return the active model campaigns that have both a category and a threshold, in `CUTOFF_SCHEMA`."""
    eligible_df = filter_active_model_campaigns(settings).filter(
        col("category_id").isNotNull()
    )
    return eligible_df.join(thresholds, "campaign").select(
        "campaign", "threshold", "category_id", "wider_category_id"
    )


def select_users(
    scores: DataFrame, cutoffs: DataFrame, on: Sequence[str] = ("campaign",)
) -> DataFrame:
    """Return the rows that qualify for at least one tier, with a null category for a tier they do not qualify for."""
    joined_df = scores.join(broadcast_if_small(cutoffs), list(on))
    return (
        joined_df.filter(
            is_in_first_tier()
            | (is_in_second_tier() & col("wider_category_id").isNotNull())
        )
        .withColumn("category_id", when(is_in_first_tier(), col("category_id")))
        .drop("p", "threshold")
    )


def expand_tiers(
    selected_df: DataFrame, keep: Sequence[str] = ("campaign",)
) -> DataFrame:
    """Explode selected, resolved users into one `(browser_id, category_id)` row per tier they qualify for."""
    categories = explode(array("category_id", "wider_category_id")).alias("category_id")
    return selected_df.select(*keep, "browser_id", categories).filter(
        col("category_id").isNotNull()
    )


def build_audiences(
    scores: DataFrame,
    cutoffs: DataFrame,
    identity_map: DataFrame,
    on: Sequence[str] = ("campaign",),
) -> DataFrame:
    """Build the audiences of all campaigns in `cutoffs` from rows with `user_id` and `p`. Duplicates are kept.

    The identity join is the only shuffle. It runs after users are filtered and before tiers are exploded,
    so each selected user is joined once for both tiers.
    """
    return expand_tiers(
        resolve_browsers(
            select_users(scores, cutoffs, on), identity_map, source=scores
        ),
        on,
    )


def build_class_audience(
    predictions: DataFrame, identity_map: DataFrame, target_class: int, category_id: int
) -> DataFrame:
    """Build the audience of users whose most probable class is `target_class`."""
    selected_df = predictions.filter(
        most_probable(col("probs")) == target_class
    ).select("user_id")
    return resolve_browsers(selected_df, identity_map).select(
        "browser_id", lit(category_id).alias("category_id")
    )


def is_publishable(browser_id: Column) -> Column:
    """Return whether an id is non-empty and contains no spaces, as the space-delimited output requires."""
    return is_non_empty(browser_id) & ~browser_id.contains(" ")


def tag_id_lists(
    uid_lists: DataFrame, categories: Mapping[str, int], default_category: int
) -> DataFrame:
    """Convert id lists to audiences by assigning each publishable id its list's category."""
    category_map = create_map(
        *(lit(value) for pair in categories.items() for value in pair)
    ).cast("map<string, int>")
    category = coalesce(
        try_element_at(category_map, "list_name"), lit(default_category)
    )
    valid_df = uid_lists.filter(is_publishable(col("browser_id")))
    return valid_df.select("list_name", "browser_id", category.alias("category_id"))


def lost_ids(uid_lists: DataFrame) -> DataFrame:
    """Count the total and unpublishable ids in each list."""
    return uid_lists.groupBy("list_name").agg(
        count("*").alias("listed_ids"),
        count_if(~is_publishable(col("browser_id"))).alias("lost_ids"),
    )


def audience_funnel(
    scores: DataFrame, cutoffs: DataFrame, identity_map: DataFrame
) -> DataFrame:
    """Count the scored, selected and resolved rows and the distinct browsers per campaign and tier."""
    cutoffs = materialize_if_small(cutoffs)
    selected_df = select_users(scores.select("campaign", "user_id", "p"), cutoffs)
    browser_counts = (
        resolve_browsers(selected_df, identity_map, keep_unresolved=True, source=scores)
        .groupBy("campaign", "browser_id")
        .agg(array(count("category_id"), count("wider_category_id")).alias("tier_rows"))
    )
    tier_counts = (
        browser_counts.select(
            "campaign", "browser_id", posexplode("tier_rows").alias("position", "rows")
        )
        .filter(col("rows") > 0)
        .groupBy("campaign", "position")
        .agg(
            F.sum("rows").alias("selected_rows"),
            F.sum(when(col("browser_id").isNotNull(), col("rows"))).alias(
                "resolved_rows"
            ),
            count("browser_id").alias("browser_count"),
        )
    )
    scored_counts = scores.groupBy("campaign").agg(count("p").alias("scored_rows"))
    categories = posexplode(array("category_id", "wider_category_id")).alias(
        "position", "category_id"
    )
    tiers = cutoffs.select("campaign", categories).filter(
        col("category_id").isNotNull()
    )
    count_cols = ["scored_rows", "selected_rows", "resolved_rows", "browser_count"]
    funnel = (
        tiers.join(scored_counts, "campaign", "left")
        .join(tier_counts, ["campaign", "position"], "left")
        .fillna(0, count_cols)
    )
    return funnel.select(
        "campaign",
        (col("position") + 1).alias("tier"),
        "category_id",
        *count_cols,
        percent(col("selected_rows"), col("scored_rows")).alias("coverage_pct"),
    )


def compute_inventory_tradeoff(
    holdout: DataFrame, population: DataFrame, identity_map: DataFrame
) -> DataFrame:
    """Compute holdout precision and recall and the distinct browser count at every candidate threshold.

    A browser is selected whenever its highest-scoring user is, so taking the maximum score per browser
    gives the exact distinct count at all thresholds.
    """
    resolved_df = resolve_browsers(
        filter_scored(population), identity_map, source=population
    )
    browser_scores = resolved_df.groupBy("campaign", "browser_id").agg(
        F.max("p").alias("p")
    )
    inventory = sweep_thresholds(
        browser_scores, ["campaign"], CAMPAIGN_GRID, {"browsers": lit(1)}
    )
    confusion_counts = sweep_confusion_counts(holdout, ["campaign"], CAMPAIGN_GRID)
    count_cols = [col(name) for name in OUTCOMES]
    return confusion_counts.join(
        inventory, ["campaign", "threshold_pct"], "left"
    ).select(
        "campaign",
        "threshold_pct",
        precision(*count_cols).alias("precision"),
        recall(*count_cols).alias("recall"),
        coalesce("selected_browsers", lit(0)).alias("browser_count"),
    )
