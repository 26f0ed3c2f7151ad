"""Parse and validate campaign settings, and select each campaign's model version and tuning trial."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    datediff,
    exists,
    from_json,
    get,
    isnan,
    lit,
    max_by,
    md5,
    posexplode,
    schema_of_variant,
    struct,
    transform,
    try_variant_get,
    when,
)

from reachmill.defaults import FOLD_COUNT
from reachmill.functions.ages import parse_age_range, parse_range_bounds
from reachmill.functions.measures import METRICS
from reachmill.functions.text import parse_category, parse_date

# Default tree hyperparameters, reported for campaigns without a parseable tuning trial.
DEFAULT_PARAMS = {"learning_rate": 0.005, "num_leaves": 8, "min_data_in_leaf": 42}


def parse_settings(
    campaigns: DataFrame, run_date: date, wait_for_start: bool = False
) -> DataFrame:
    """Parse hand-written settings into typed columns and flag active campaigns. Invalid values become null.

    A campaign is active through its end date. Its audience is also built before the start date,
    unless `wait_for_start` is set. `config` preserves the raw settings.
    """
    start_date = parse_date(col("start_date"))
    end_date = parse_date(col("end_date"))
    is_active = end_date >= lit(run_date)
    if wait_for_start:
        is_active &= start_date <= lit(run_date)
    single_range = array(parse_range_bounds(col("low_age"), col("high_age")))
    wider_category = parse_category(col("cate_id2"))
    return campaigns.select(
        "campaign",
        when(col("is_runnable"), "Model").otherwise("Direct").alias("campaign_type"),
        start_date.alias("start_date"),
        end_date.alias("end_date"),
        coalesce(is_active, lit(False)).alias("active"),
        parse_category(col("cate_id")).alias("category_id"),
        when(wider_category != 0, wider_category).alias("wider_category_id"),
        "metric",
        coalesce(transform("age_range", parse_age_range), single_range).alias("ranges"),
        struct(*campaigns.columns).alias("config"),
    )


def is_model_campaign() -> Column:
    """Return whether the audience comes from a model rather than from an upload."""
    return col("campaign_type") == "Model"


def has_invalid_range() -> Column:
    """Return whether any age range failed to parse."""
    return exists("ranges", lambda bounds: bounds["low_age"].isNull())


def filter_active_model_campaigns(settings: DataFrame) -> DataFrame:
    """Return the active model campaigns, for which the daily run must build an audience."""
    return settings.filter(col("active") & is_model_campaign())


def model_settings_error() -> Column:
    """Return the first invalid setting that prevents a model campaign from training, or null."""
    is_valid_metric = col("metric").isin(*METRICS).eqNullSafe(True)
    return (
        when(has_invalid_range(), "ranges")
        .when(col("category_id").isNull(), "category")
        .when(~is_valid_metric, "metric")
    )


def validate_settings(settings: DataFrame) -> DataFrame:
    """Add a `problem` column naming the first invalid setting: 'dates', 'ranges', 'category' or 'metric'."""
    has_invalid_dates = col("start_date").isNull() | col("end_date").isNull()
    return settings.withColumn(
        "problem",
        when(has_invalid_dates, "dates").when(
            is_model_campaign(), model_settings_error()
        ),
    )


def explode_age_ranges(settings: DataFrame) -> DataFrame:
    """Return one row per model campaign and age range, with null bounds for ranges that failed to parse."""
    exploded_df = settings.filter(is_model_campaign()).select(
        "campaign", posexplode("ranges").alias("entry_no", "bounds")
    )
    return exploded_df.select("campaign", "entry_no", "bounds.*")


def get_latest_versions(model_versions: DataFrame, run_date: date) -> DataFrame:
    """Return each campaign's latest complete model version as of the run date."""
    valid_df = model_versions.filter(
        (col("version_date") <= lit(run_date))
        & (col("fold_count") == FOLD_COUNT)
        & col("threshold").between(0.0, 1.0)
    )
    latest_df = valid_df.groupBy("campaign").agg(
        F.max("version_date").alias("version_date"),
        max_by("threshold", "version_date").alias("threshold"),
    )
    return latest_df.withColumn("age_days", datediff(lit(run_date), "version_date"))


def get_best_trials(trials: DataFrame) -> DataFrame:
    """Return the hyperparameters of each campaign's best trial, dropping campaigns whose best trial is malformed."""
    scored_df = trials.filter(col("cv_auc").isNotNull() & ~isnan("cv_auc"))
    sort_key = struct((-col("cv_auc")).alias("loss"), "experiment_id", "description")
    best_trials = (
        scored_df.groupBy("campaign")
        .agg(F.min(sort_key).alias("trial"))
        .select("campaign", "trial.*")
    )

    # The JSON parser ignores trailing text, so wrap the description in an array and check that the next item is its MD5.
    checksum = md5("description")
    wrapped_json = concat(
        lit("["), "description", lit(',{"seal":"'), checksum, lit('"}]')
    )
    param_fields = ", ".join(f"{name}: variant" for name in DEFAULT_PARAMS)
    schema = f"array<struct<hyperparameters: struct<model_init_params: struct<{param_fields}>>, seal: string>>"
    items = from_json(
        wrapped_json,
        schema,
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    parsed_df = best_trials.withColumn("items", items).filter(
        get("items", 1)["seal"] == checksum
    )

    def extract_numeric_param(name: str, type_pattern: str, data_type: str) -> Column:
        value = get("items", 0)["hyperparameters"]["model_init_params"][name]
        is_number = schema_of_variant(value).rlike(f"^({type_pattern})")
        return when(is_number, try_variant_get(value, "$", data_type)).alias(name)

    return parsed_df.select(
        "campaign",
        "experiment_id",
        extract_numeric_param("learning_rate", "BIGINT|DECIMAL|DOUBLE", "double"),
        extract_numeric_param("num_leaves", "BIGINT", "int"),
        extract_numeric_param("min_data_in_leaf", "BIGINT", "int"),
    ).dropna()


def get_best_params(settings: DataFrame, trials: DataFrame) -> DataFrame:
    """Return every model campaign with its best trial's hyperparameters, falling back to `DEFAULT_PARAMS`."""
    campaigns = settings.filter(is_model_campaign()).select("campaign")
    return campaigns.join(get_best_trials(trials), "campaign", "left").fillna(
        DEFAULT_PARAMS
    )
