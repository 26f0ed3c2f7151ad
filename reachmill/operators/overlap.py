"""Exact overlap, churn and coverage metrics for audiences."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    from_json,
    get,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
)

from reachmill.functions.measures import percent
from reachmill.operators.identity import get_user_browsers
from reachmill.operators.labels import attach_labels
from reachmill.operators.scaling import collect_bounded, materialize_if_small
from reachmill.operators.scores import explode_class_probabilities, with_predicted_class


def build_category_pairs(categories: DataFrame) -> DataFrame:
    """Return all ordered pairs of distinct categories from a control table with one row per `category_id`."""
    ids_json = json.dumps([row.category_id for row in collect_bounded(categories)])
    second_category = explode(from_json(lit(ids_json), "array<int>")).alias(
        "second_category"
    )
    pairs = categories.select(
        col("category_id").alias("first_category"), second_category
    )
    return pairs.filter(col("first_category") != col("second_category"))


def compute_overlap_matrix(audience: DataFrame) -> DataFrame:
    """Count the browsers shared by each category pair, also as a percentage of the second category's rows.

    Browsers are grouped by the set of categories they belong to. Only those distinct sets are exploded
    into pairs, which avoids a self-join of the audience.
    """
    category_sizes = materialize_if_small(
        audience.groupBy("category_id").agg(count("*").alias("second_rows"))
    )
    category_sets = (
        audience.groupBy("browser_id")
        .agg(sort_array(collect_set("category_id")).alias("categories"))
        .filter(size("categories") > 1)
        .groupBy("categories")
        .agg(count("*").alias("browsers"))
    )
    shared_counts = (
        category_sets.withColumn("first_category", explode("categories"))
        .withColumn("second_category", explode("categories"))
        .groupBy("first_category", "second_category")
        .agg(F.sum("browsers").alias("shared_browsers"))
    )
    matrix = (
        build_category_pairs(category_sizes)
        .join(
            category_sizes.withColumnRenamed("category_id", "second_category"),
            "second_category",
        )
        .join(shared_counts, ["first_category", "second_category"], "left")
        .fillna(0, ["shared_browsers"])
    )
    shared_pct = percent(col("shared_browsers"), col("second_rows")).alias("shared_pct")
    return matrix.select(
        "first_category",
        "second_category",
        "shared_browsers",
        "second_rows",
        shared_pct,
    )


def compute_churn(lines: DataFrame, is_new: Column) -> DataFrame:
    """Count the browsers `kept`, `added` and `dropped` between the old and new lines, per campaign and category."""
    browsers = lines.groupBy("campaign", "category_id", "browser_id").agg(
        bool_or(~is_new).alias("before"), bool_or(is_new).alias("after")
    )
    in_old, in_new = col("before"), col("after")
    return browsers.groupBy("campaign", "category_id").agg(
        count_if(in_old & in_new).alias("kept"),
        count_if(~in_old).alias("added"),
        count_if(~in_new).alias("dropped"),
    )


def _coverage_columns(is_member: Column, prefix: str) -> list[Column]:
    member_count = count_if(is_member)
    return [
        member_count.alias(f"{prefix}_rows"),
        percent(member_count, count("*")).alias(f"{prefix}_pct"),
    ]


def build_coverage_report(old_segment: DataFrame, new_segments: DataFrame) -> DataFrame:
    """Report the population share of an old segment and of each campaign's new one, and count the users in both.

    Both inputs list a full population as `(user_id, is_member)`; `new_segments` does so for each `campaign`.
    """
    is_member = col("is_member")
    old_coverage = (
        old_segment.agg(*_coverage_columns(is_member, "old"))
        .select(struct("old_rows", "old_pct"))
        .scalar()
    )
    old_users = old_segment.filter(is_member).select("user_id").distinct()
    shared_users = (
        new_segments.filter(is_member)
        .select("campaign", "user_id")
        .distinct()
        .join(old_users, "user_id")
    )
    shared_counts = shared_users.groupBy("campaign").agg(
        count("*").alias("shared_users")
    )
    report = (
        new_segments.groupBy("campaign")
        .agg(*_coverage_columns(is_member, "new"))
        .join(shared_counts, "campaign", "left")
        .fillna(0, ["shared_users"])
        .withColumn("old", old_coverage)
    )
    shared_pct = percent(col("shared_users"), col("new_rows")).alias("shared_pct")
    return report.select(
        "campaign", "old.*", "new_rows", "new_pct", "shared_users", shared_pct
    )


def segment_coverage(predictions: DataFrame) -> DataFrame:
    """Compute, per class, the population share of the older release's segment and of the predicted-class segment.

    `shared_pct` is the percentage of the new segment that the older release also flagged.
    """
    is_old = get("flags", col("cls")).eqNullSafe(1)
    is_new = col("predicted") == col("cls")
    shared_pct = percent(count_if(is_old & is_new), count_if(is_new)).alias(
        "shared_pct"
    )
    exploded = explode_class_probabilities(with_predicted_class(predictions).drop("p"))
    return exploded.groupBy("task", "cls").agg(
        *_coverage_columns(is_old, "old"), *_coverage_columns(is_new, "new"), shared_pct
    )


def compute_on_target_rates(
    audience: DataFrame, ages: DataFrame, age_labels: DataFrame, identity_map: DataFrame
) -> DataFrame:
    """Compute the share of reached users of known age who are in the campaign's age ranges.

    `base_rate` is the same share among all users of known age. Users are pre-aggregated by browser and
    age, so a browser shared by millions of users contributes only a few rows to the join.
    """
    group_cols = ["campaign", "category_id"]
    user_count = F.sum("users")
    on_target_count = F.sum(col("users") * col("label"))
    browser_ages = ages.join(get_user_browsers(identity_map), "user_id")
    browser_age_counts = browser_ages.groupBy("browser_id", "age").agg(
        count("*").alias("users")
    )
    members = audience.select(*group_cols, "browser_id").distinct()
    reached = (
        attach_labels(members.join(browser_age_counts, "browser_id"), age_labels)
        .groupBy(*group_cols)
        .agg(user_count.alias("known_users"), on_target_count.alias("on_target_users"))
    )
    base_rates = (
        attach_labels(ages.groupBy("age").agg(count("*").alias("users")), age_labels)
        .groupBy("campaign")
        .agg((on_target_count / user_count).alias("base_rate"))
    )
    count_cols = ["known_users", "on_target_users"]
    report = (
        audience.select(*group_cols)
        .distinct()
        .join(base_rates, "campaign")
        .join(reached, group_cols, "left")
        .fillna(0, count_cols)
    )
    on_target_rate = try_divide("on_target_users", "known_users").alias(
        "on_target_rate"
    )
    return report.select(*group_cols, *count_cols, on_target_rate, "base_rate")
