"""Site traffic and per-category inventory metrics from the click log.

Clicks are pre-aggregated per browser before joining to an audience, which reduces a bot's millions of rows to a few.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    stack,
    when,
)

from reachmill.functions.text import is_non_empty, site_of
from reachmill.operators.scaling import lookup
from reachmill.scratch import checkpoint


def aggregate_site_traffic(clicks: DataFrame) -> DataFrame:
    """Count clicks, distinct browsers and distinct hostname variants per site.

    The clicks are scanned once. Each is unpivoted into a browser row and a hostname row, and partial aggregation
    collapses the low-cardinality hostname rows before the shuffle.
    """
    unpivoted_cols = stack(
        lit(2), lit(True), "hostname", lit(False), "browser_id"
    ).alias("is_spelling", "value")
    is_hostname = col("is_spelling")
    return (
        clicks.filter(col("hostname").isNotNull())
        .withColumn("site", site_of(col("hostname")))
        .select("site", unpivoted_cols)
        .groupBy("site", "is_spelling", "value")
        .count()
        .groupBy("site")
        .agg(
            F.sum(when(is_hostname, col("count"))).alias("click_count"),
            count_if(~is_hostname & is_non_empty(col("value"))).alias("browser_count"),
            count_if(is_hostname).alias("variant_count"),
        )
    )


def _get_distinct_members(audience: DataFrame) -> DataFrame:
    """Deduplicate audience members. Applying the joins' implied null filter here lets all uses share one shuffle."""
    has_join_keys = col("category_id").isNotNull() & col("browser_id").isNotNull()
    return audience.filter(has_join_keys).select("category_id", "browser_id").distinct()


def compute_click_reach(audience: DataFrame, clicks: DataFrame) -> DataFrame:
    """Compute the number of members who clicked, their clicks and their share of all members, per category and day."""
    members = _get_distinct_members(audience)
    daily_browser_clicks = clicks.groupBy("browser_id", "event_date").agg(
        count("*").alias("clicks")
    )
    daily_reach = (
        daily_browser_clicks.join(members, "browser_id")
        .groupBy("category_id", "event_date")
        .agg(count("*").alias("active_browsers"), F.sum("clicks").alias("click_count"))
    )
    audience_sizes = members.groupBy("category_id").agg(count("*").alias("members"))
    active_share = (col("active_browsers") / col("members")).alias("active_share")
    return daily_reach.join(audience_sizes, "category_id").select(
        *daily_reach.columns, active_share
    )


def get_top_sites(audience: DataFrame, clicks: DataFrame, top_n: int) -> DataFrame:
    """Return each category's top sites by members reached, breaking ties by click count and then site name.

    Spark pushes the window limit below the shuffle, so each task shuffles at most `top_n` rows per category.
    """
    browser_site_clicks = checkpoint(
        clicks.filter(is_non_empty(col("hostname")) & col("browser_id").isNotNull())
        .groupBy("browser_id", site_of(col("hostname")).alias("site"))
        .agg(count("*").alias("clicks"))
    )
    site_counts = (
        lookup(
            browser_site_clicks,
            _get_distinct_members(audience),
            "browser_id",
            salt_by=["site"],
        )
        .groupBy("category_id", "site")
        .agg(count("*").alias("browser_count"), F.sum("clicks").alias("click_count"))
    )
    rank_window = Window.partitionBy("category_id").orderBy(
        desc("browser_count"), desc("click_count"), "site"
    )
    top_sites = site_counts.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    return top_sites.select(
        "category_id", "place", "site", "browser_count", "click_count"
    )
