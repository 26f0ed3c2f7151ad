"""Plans for campaign settings, model versions and run status."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reachmill.defaults import RUN_DATE
from reachmill.jobs.daily import DailyRun
from reachmill.jobs.workspace import Workspace
from reachmill.operators import campaigns, status
from reachmill.sources.campaign_files import read_campaign_files, write_campaign_files
from reachmill.sources.tables import TableCatalog

log = logging.getLogger(__name__)


def scan_campaigns(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None
) -> DataFrame:
    """Round-trip the settings through JSON files and return each campaign's active flag and any validation error."""
    with Workspace(spark, output_dir).output("campaign_files").replacing() as path:
        write_campaign_files(TableCatalog(spark, data_dir)["campaigns"], path)
    campaign_files = read_campaign_files(spark, path)
    for file_name in campaign_files.unreadable:
        log.warning("cannot read campaign file %s", file_name)
    validated_settings = campaigns.validate_settings(
        campaigns.parse_settings(campaign_files.campaigns, run_date)
    )
    return validated_settings.select("campaign", "campaign_type", "active", "problem")


def campaign_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model campaign's age ranges as integer bounds."""
    return campaigns.explode_age_ranges(
        TableCatalog(spark, data_dir).settings(RUN_DATE)
    )


def latest_model(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each campaign's latest completed model version with its threshold and age in days."""
    return campaigns.get_latest_versions(
        TableCatalog(spark, data_dir)["model_versions"], run_date
    )


def best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tree hyperparameters of each model campaign's best tuning trial, falling back to the defaults."""
    tables = TableCatalog(spark, data_dir)
    return campaigns.get_best_params(tables.settings(RUN_DATE), tables["tuning_trials"])


def campaign_status(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None
) -> DataFrame:
    """Record whether each campaign is active and whether an audience can be built from its stored scores."""
    run = DailyRun(
        TableCatalog(spark, data_dir), Workspace(spark, output_dir), run_date
    )
    run.record_status(run.stored_outcomes())
    records = run.workspace.status.read(run_date)
    return records.select(
        "campaign",
        "campaign_type",
        "status",
        "start_date",
        "end_date",
        "last_updated",
        "active",
    )


def status_log_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None
) -> DataFrame:
    """Import the status history, deduplicated by campaign and date, then upsert the records for `run_date`."""
    run = DailyRun(
        TableCatalog(spark, data_dir), Workspace(spark, output_dir), run_date
    )
    run.workspace.status.import_history(run.tables["status_log"])
    run.record_status(run.stored_outcomes())
    return run.workspace.status.read().select(
        "campaign", "run_date", "status", "active"
    )


def campaign_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each campaign's failed days, longest failure streak and last successful run."""
    return status.campaign_health(TableCatalog(spark, data_dir)["status_log"])
