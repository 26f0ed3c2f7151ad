"""Jobs that write label files."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reachmill.jobs.workspace import Workspace
from reachmill.operators.campaigns import (
    filter_active_model_campaigns,
    has_invalid_range,
)
from reachmill.operators.labels import (
    build_campaign_labels,
    build_range_labels,
    compute_value_shares,
)
from reachmill.sources.label_files import read_labels, write_labels


def label_campaigns(
    demographics: DataFrame, settings: DataFrame, workspace: Workspace, run_date: date
) -> DataFrame:
    """Write the run date's labels partitioned by campaign, and report campaigns with invalid age ranges."""
    with workspace.labels.replacing(run_date.isoformat()) as path:
        write_labels(
            build_campaign_labels(demographics, settings, run_date),
            path,
            by=["campaign"],
        )
    invalid_campaigns = filter_active_model_campaigns(settings).filter(
        has_invalid_range()
    )
    raw_range_cols = [
        col("config")[name].alias(name) for name in ("age_range", "low_age", "high_age")
    ]
    workspace.reports.write(
        f"unreadable_ranges/{run_date}",
        invalid_campaigns.select("campaign", *raw_range_cols),
    )
    return read_labels(workspace.spark, path, by=["campaign"])


def label_range(
    demographics: DataFrame,
    workspace: Workspace,
    run_date: date,
    low_age: int,
    high_age: int | None = None,
) -> DataFrame:
    """Write and return the labels for one inclusive age range, and report the label distribution."""
    labels = build_range_labels(demographics, run_date, low_age, high_age)
    name = f"{run_date}/ages {low_age}-{'' if high_age is None else high_age}"
    with workspace.labels.replacing(name) as path:
        write_labels(labels, path, compression="none")
    workspace.reports.write(
        f"label_shares/{name}", compute_value_shares(labels, ["label"])
    )
    return labels
