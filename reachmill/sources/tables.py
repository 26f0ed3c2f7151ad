"""Input tables and their declared schemas."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reachmill.functions.features import FEATURES
from reachmill.operators.audiences import get_campaign_cutoffs
from reachmill.operators.campaigns import get_latest_versions, parse_settings
from reachmill.operators.scores import with_fold_mean
from reachmill.operators.snapshots import select_snapshot

CAMPAIGN_FIELDS = (
    "campaign string, start_date string, end_date string, is_runnable boolean, cate_id string, "
    "cate_id2 string, metric string, age_range array<string>, low_age string, high_age string"
)

SCHEMAS = {
    "audience_lines": "campaign string, file_date date, line_no bigint, line_text string",
    "campaigns": CAMPAIGN_FIELDS,
    "class_scores": (
        "user_id string, task string, probs array<double>, flags array<int>, true_class int, weight double"
    ),
    "click_log": "browser_id string, event_date date, logged_at timestamp_ntz, hostname string, request string",
    "demographics": "line_no bigint, user_id string, gender int, birth string",
    "fold_scores": (
        "campaign string, snapshot_date date, snapshot_role string, user_id string, fold_probs array<double>"
    ),
    "identity_map": "user_id string, mapped_to string",
    "model_versions": "campaign string, version_date date, fold_count int, threshold double",
    "status_log": (
        "campaign string, run_date date, logged_at timestamp_ntz, campaign_type string, status int, "
        f"start_date date, end_date date, last_updated date, active int, config struct<{CAMPAIGN_FIELDS}>"
    ),
    "tuning_trials": "experiment_id string, campaign string, cv_auc double, description string",
    "uid_lists": "list_name string, browser_id string",
    "user_features": "user_id string, snapshot_date date, snapshot_role string, gender int, age_group int, "
    + ", ".join(f"{name} double" for name in FEATURES),
}


@dataclass
class TableCatalog:
    """A catalog of input tables, each stored as a `<name>.parquet` file or (partitioned) directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name == "user_features":
            return self._user_features
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    @cached_property
    def _user_features(self) -> DataFrame:
        """Read with the inferred schema, so a missing feature raises an error instead of becoming a null column."""
        return self.spark.read.parquet(self.path("user_features"))

    def snapshot(self, snapshot_date: date, *roles: str) -> DataFrame:
        """Return the user features for the given snapshot date and roles."""
        return select_snapshot(self["user_features"], snapshot_date, *roles)

    def scores(self, snapshot_date: date, *roles: str) -> DataFrame:
        """Return the stored campaign scores for the given date and roles, with a nullable mean probability `p`."""
        return with_fold_mean(
            select_snapshot(self["fold_scores"], snapshot_date, *roles)
        ).drop("fold_probs")

    def settings(self, run_date: date) -> DataFrame:
        """Return the parsed campaign settings for a run date."""
        return parse_settings(self["campaigns"], run_date)

    def thresholds(self, run_date: date) -> DataFrame:
        """Return the `threshold` of each campaign's latest model version."""
        return get_latest_versions(self["model_versions"], run_date).select(
            "campaign", "threshold"
        )

    def cutoffs(self, run_date: date) -> DataFrame:
        """Return the threshold and categories of each campaign eligible to build an audience from stored scores."""
        return get_campaign_cutoffs(self.settings(run_date), self.thresholds(run_date))
