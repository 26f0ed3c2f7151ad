"""Build labels and class weights from self-reported user demographics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exists,
    explode,
    get,
    lit,
    min_by,
    sequence,
    when,
)

from reachmill.defaults import GROUND_TRUTH_DATE
from reachmill.functions.ages import (
    COARSE_GROUP_BOUNDS,
    MAX_RANGE_BOUND,
    age_group,
    age_as_of,
    in_age_range,
)
from reachmill.operators.campaigns import (
    filter_active_model_campaigns,
    has_invalid_range,
)
from reachmill.operators.scaling import broadcast_if_small

# `build_age_label_lookup` returns about a thousand rows per campaign; the lookup is broadcast up to this many campaigns.
MAX_BROADCAST_CAMPAIGNS = 1_000


def parse_ages(demographics: DataFrame, as_of: date) -> DataFrame:
    """Return `(line_no, user_id, gender, age)` for ground-truth lines with a user id and a parseable `birth`."""
    age = age_as_of(col("birth"), as_of).alias("age")
    lines = demographics.select("line_no", "user_id", "gender", age)
    return lines.filter(col("user_id").isNotNull() & col("age").isNotNull())


def filter_known_gender(lines: DataFrame) -> DataFrame:
    """Drop rows with unknown gender (code 0) and recode the rest to start at 0 for male and 1 for female."""
    return lines.filter(col("gender") > 0).withColumn("gender", col("gender") - 1)


def first_line_per_user(lines: DataFrame) -> DataFrame:
    """Deduplicate by user, keeping the lowest `line_no`. Aggregating reduces hot keys before the shuffle."""
    value_cols = [name for name in lines.columns if name not in ("user_id", "line_no")]
    return lines.groupBy("user_id").agg(
        F.min("line_no").alias("line_no"),
        *(min_by(name, "line_no").alias(name) for name in value_cols),
    )


def get_user_ages(demographics: DataFrame, as_of: date) -> DataFrame:
    """Return `(user_id, age)` for every user whose age is known."""
    return first_line_per_user(parse_ages(demographics, as_of)).select("user_id", "age")


def build_demographic_labels(
    demographics: DataFrame, as_of: date = GROUND_TRUTH_DATE
) -> DataFrame:
    """Return each user's gender, age and age groups, with the source `line_no`."""
    users = first_line_per_user(filter_known_gender(parse_ages(demographics, as_of)))
    age = col("age")
    return users.withColumns(
        {
            "age_group": age_group(age),
            "coarse_group": age_group(age, COARSE_GROUP_BOUNDS),
        }
    )


def label_conflicts(demographics: DataFrame, as_of: date) -> DataFrame:
    """Return users whose valid lines have conflicting ages, with the retained, lowest and highest age."""
    users = (
        parse_ages(demographics, as_of)
        .groupBy("user_id")
        .agg(
            count("*").alias("line_count"),
            min_by("age", "line_no").alias("age"),
            F.min("age").alias("lowest_age"),
            F.max("age").alias("highest_age"),
        )
    )
    return users.filter(col("lowest_age") < col("highest_age"))


def build_range_labels(
    demographics: DataFrame, as_of: date, low_age: int, high_age: int | None = None
) -> DataFrame:
    """Label every valid line as inside or outside the given age range."""
    label = in_age_range(col("age"), low_age, high_age).alias("label")
    return parse_ages(demographics, as_of).select("line_no", "user_id", label)


def build_age_label_lookup(settings: DataFrame) -> DataFrame:
    """Build a `(campaign, label_age, label)` lookup table for active model campaigns with valid age ranges.

    A label depends only on age, so this table labels any number of users for all campaigns in one
    equi-join. Its lowest and highest ages are sentinels for all ages outside the supported range bounds.
    """
    campaign_ranges = (
        filter_active_model_campaigns(settings)
        .filter(~has_invalid_range())
        .select("campaign", "ranges")
    )
    ages = explode(sequence(lit(-1), lit(MAX_RANGE_BOUND + 1)))
    is_in_range = exists(
        "ranges",
        lambda bounds: col("label_age").between(bounds.low_age, bounds.high_age),
    )
    return (
        broadcast_if_small(campaign_ranges, MAX_BROADCAST_CAMPAIGNS)
        .withColumn("label_age", ages)
        .select("campaign", "label_age", is_in_range.cast("int").alias("label"))
    )


def attach_labels(df: DataFrame, age_labels: DataFrame) -> DataFrame:
    """Add `label` by joining on age and campaign. Without a `campaign` column, each row is labeled once per campaign."""
    age = col("age")
    label_age = (
        when(age < 0, -1)
        .when(age > MAX_RANGE_BOUND, MAX_RANGE_BOUND + 1)
        .otherwise(age)
    )
    join_keys = ["label_age", "campaign"] if "campaign" in df.columns else ["label_age"]
    return (
        df.withColumn("label_age", label_age)
        .join(age_labels, join_keys)
        .drop("label_age")
    )


def build_campaign_labels(
    demographics: DataFrame, settings: DataFrame, run_date: date
) -> DataFrame:
    """Return `(campaign, user_id, label)`, with label 1 for users in any of the campaign's age ranges, else 0."""
    labeled_df = attach_labels(
        get_user_ages(demographics, run_date), build_age_label_lookup(settings)
    )
    return labeled_df.select("campaign", "user_id", "label")


def label_distribution(
    demographics: DataFrame, settings: DataFrame, run_date: date
) -> DataFrame:
    """Count the lines and users per campaign and label, using an age histogram."""
    lines = parse_ages(demographics, run_date)
    flagged_df = lines.select("age", lit(False).alias("is_user")).unionByName(
        first_line_per_user(lines).select("age", lit(True).alias("is_user"))
    )
    age_histogram = flagged_df.groupBy("age").agg(
        count_if(~col("is_user")).alias("line_count"),
        count_if("is_user").alias("user_count"),
    )
    counts = (
        attach_labels(age_histogram, build_age_label_lookup(settings))
        .groupBy("campaign", "label")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("user_count").alias("user_count"),
        )
    )
    share = col("line_count") / F.sum("line_count").over(Window.partitionBy("campaign"))
    return counts.select(
        "campaign", "label", "line_count", share.alias("share"), "user_count"
    )


def compute_value_shares(
    df: DataFrame, columns: Sequence[str], count_col: str = "row_count"
) -> DataFrame:
    """Count each combination of values and compute its `share` of all rows."""
    counts = df.groupBy(*columns).agg(count("*").alias(count_col))
    return counts.withColumn(
        "share", col(count_col) / counts.select(F.sum(count_col)).scalar()
    )


def compute_class_weights(
    df: DataFrame, group_cols: Sequence[str], label_col: str, shares: Column
) -> DataFrame:
    """Compute the `weight` that scales each class to its population share. Class weights sum to 1 per group.

    `shares` is an array indexed by class, and may depend on the group.
    """
    counts = df.groupBy(*group_cols, label_col).count()
    raw_weight = get(shares, col(label_col)) / col("count")
    total_weight = (
        F.sum(raw_weight).over(Window.partitionBy(*group_cols))
        if group_cols
        else counts.select(F.sum(raw_weight)).scalar()
    )
    return counts.select(
        *group_cols, label_col, (raw_weight / total_weight).alias("weight")
    )


def reweight(
    df: DataFrame, group_cols: Sequence[str], label_col: str, shares: Column
) -> DataFrame:
    """Set each row's `weight` to its class weight, so the weighted sample matches the population distribution."""
    weights = broadcast_if_small(
        compute_class_weights(df, group_cols, label_col, shares)
    )
    return df.drop("weight").join(weights, [*group_cols, label_col])
