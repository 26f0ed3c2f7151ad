"""Daily run status per campaign and aggregations over the status log."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, struct, when

from reachmill.operators.campaigns import filter_active_model_campaigns

# Outcomes have one row per active model campaign; `error` is null if the campaign succeeded.
OUTCOME_SCHEMA = "campaign string, error string"
NO_CATEGORY_ERROR = "unusable setting: category"
NO_MODEL_ERROR = "no finished model version"
NO_SCORES_ERROR = "no population scores for the run date"


def get_scoring_outcomes(
    settings: DataFrame, thresholds: DataFrame, scored_rows: DataFrame
) -> DataFrame:
    """Check that each active model campaign has the category, threshold and scores needed to build an audience."""
    scored_campaigns = scored_rows.groupBy("campaign").agg(lit(True).alias("is_scored"))
    error = (
        when(col("category_id").isNull(), NO_CATEGORY_ERROR)
        .when(col("threshold").isNull(), NO_MODEL_ERROR)
        .when(col("is_scored").isNull(), NO_SCORES_ERROR)
    )
    campaigns = (
        filter_active_model_campaigns(settings)
        .join(thresholds, "campaign", "left")
        .join(scored_campaigns, "campaign", "left")
    )
    return campaigns.select("campaign", error.alias("error"))


def build_status_records(
    settings: DataFrame, outcomes: DataFrame, run_date: date
) -> DataFrame:
    """Build one status record per campaign. Only active model campaigns can fail (`status` 0)."""
    return settings.join(outcomes, "campaign", "left").select(
        "campaign",
        lit(run_date).alias("run_date"),
        lit(f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}")
        .cast("timestamp_ntz")
        .alias("logged_at"),
        "campaign_type",
        col("error").isNull().cast("int").alias("status"),
        "start_date",
        "end_date",
        when(col("active"), lit(run_date)).alias("last_updated"),
        col("active").cast("int").alias("active"),
        "config",
        "error",
    )


def get_latest_records(status_log: DataFrame) -> DataFrame:
    """Return the latest record per campaign and run date. Ties prefer failed records, then active ones."""
    precedence = struct("logged_at", -col("status").cast("bigint"), "active")
    latest = status_log.groupBy("campaign", "run_date").agg(
        max_by(struct(*status_log.columns), precedence).alias("record")
    )
    return latest.select("record.*")


def campaign_health(status_log: DataFrame) -> DataFrame:
    """Return each campaign's logged, active and failed day counts, longest failure streak and last success date."""
    daily_status = status_log.groupBy("campaign", "run_date").agg(
        F.max(struct("logged_at", col("active").eqNullSafe(1).alias("flag")))[
            "flag"
        ].alias("active"),
        F.max(struct("logged_at", col("status").eqNullSafe(0).alias("flag")))[
            "flag"
        ].alias("failed"),
    )
    active, failed = col("active"), col("failed")
    cumulative_window = (
        Window.partitionBy("campaign")
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered_days = daily_status.withColumn(
        "day_no", count("*").over(cumulative_window)
    )
    last_non_failed_day = F.max(when(failed, 0).otherwise(col("day_no"))).over(
        cumulative_window
    )
    return (
        numbered_days.withColumn("failing_for", col("day_no") - last_non_failed_day)
        .groupBy("campaign")
        .agg(
            count("*").alias("logged_days"),
            count_if(active).alias("active_days"),
            count_if(failed).alias("failed_days"),
            F.max("failing_for").alias("longest_failure"),
            F.max(when(active & ~failed, col("run_date"))).alias("last_success"),
        )
    )
