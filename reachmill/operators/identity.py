"""Identity resolution between raw browser ids and hashed user ids."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from reachmill.functions.ids import hashed_id, parse_mapped_browser_id
from reachmill.functions.text import is_non_empty
from reachmill.operators.scaling import lookup


def get_user_browsers(identity_map: DataFrame) -> DataFrame:
    """Return `(user_id, browser_id)` for users that have a browser, dropping the long `mapped_to` values."""
    browsers = identity_map.select(
        "user_id", parse_mapped_browser_id(col("mapped_to")).alias("browser_id")
    )
    return browsers.filter(col("browser_id") != "")


def resolve_browsers(
    df: DataFrame,
    identity_map: DataFrame,
    keep_unresolved: bool = False,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add `browser_id` using `lookup`. Unmatched users are dropped, or kept with null if `keep_unresolved` is set."""
    return lookup(
        df,
        get_user_browsers(identity_map),
        "user_id",
        "left" if keep_unresolved else "inner",
        source,
    )


def identity_coverage(snapshots: DataFrame, identity_map: DataFrame) -> DataFrame:
    """Count the users, resolved users, distinct browsers and maximum users per browser for each snapshot date."""
    users = snapshots.select("snapshot_date", "user_id").distinct()
    joined_df = users.join(get_user_browsers(identity_map), "user_id", "left")
    browser_counts = joined_df.groupBy("snapshot_date", "browser_id").agg(
        count("*").alias("users")
    )
    resolved_users = when(col("browser_id").isNotNull(), col("users")).otherwise(0)
    return browser_counts.groupBy("snapshot_date").agg(
        F.sum("users").alias("user_count"),
        F.sum(resolved_users).alias("resolved_users"),
        count("browser_id").alias("browser_count"),
        F.max(resolved_users).alias("most_users_on_a_browser"),
    )


def aggregate_browser_activity(clicks: DataFrame) -> DataFrame:
    """Aggregate clicks into `first_seen`, `last_seen` and `click_count` per browser."""
    return (
        clicks.filter(is_non_empty(col("browser_id")))
        .groupBy("browser_id")
        .agg(
            F.min("event_date").alias("first_seen"),
            F.max("event_date").alias("last_seen"),
            count("*").alias("click_count"),
        )
    )


def merge_browser_activity(activity: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial activity aggregates from multiple loads into one row per key."""
    agg_funcs = {"first_seen": F.min, "last_seen": F.max, "click_count": F.sum}
    return activity.groupBy(*keys).agg(
        *(
            agg_funcs[name](name).alias(name)
            for name in activity.columns
            if name in agg_funcs
        )
    )


def hashed_ids(clicks: DataFrame) -> DataFrame:
    """`(browser_id, user_id, first_seen, last_seen)` for every browser in the clicks."""
    user_id = hashed_id(col("browser_id")).alias("user_id")
    return aggregate_browser_activity(clicks).select(
        "browser_id", user_id, "first_seen", "last_seen"
    )


def get_listed_browser_activity(uid_lists: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return the activity of each list's browsers. Both sides are aggregated before the join to avoid key skew."""
    listed_browsers = uid_lists.select("list_name", "browser_id").distinct()
    activity = listed_browsers.join(aggregate_browser_activity(clicks), "browser_id")
    return activity.select(
        "list_name", "browser_id", "first_seen", "last_seen", "click_count"
    )


def get_active_listed_users(
    uid_lists: DataFrame, clicks: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Return the listed browsers that clicked in an inclusive date range, each with its hashed `user_id`."""
    activity = get_listed_browser_activity(
        uid_lists, clicks.filter(col("event_date").between(first_date, last_date))
    )
    return activity.select(
        "list_name", "browser_id", hashed_id(col("browser_id")).alias("user_id")
    )
