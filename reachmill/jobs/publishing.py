"""Merge campaign audiences into the single list that the ad server loads."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from reachmill.jobs.workspace import Workspace
from reachmill.operators.scaling import collect_bounded, materialize_if_small
from reachmill.operators.staged_files import audit_latest_files, build_file_audiences
from reachmill.sources.audience_files import write_audience

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Publication:
    """The published `lines` and their output `path`. If `lines` is empty, nothing is published and `path` is None.

    In addition to `browser_id` and `category_id`, each line has its `campaign`, the `audience_date` of its
    source, and a `fresh` flag that is true if the source was built by this date's run.
    """

    run_date: date
    lines: DataFrame
    path: str | None

    def summary(self) -> DataFrame:
        """Return the line count and distinct browser count per campaign and category."""
        run_date = lit(self.run_date).alias("run_date")
        return self.lines.groupBy(
            run_date, "campaign", "category_id", "audience_date"
        ).agg(
            count("*").alias("line_count"),
            count_distinct("browser_id").alias("browser_count"),
        )


def publish_audiences(
    settings: DataFrame, audience_lines: DataFrame, workspace: Workspace, run_date: date
) -> Publication:
    """Publish the latest audience of every active campaign, without training or scoring.

    Each campaign uses the more recent of its last successfully staged audience and its latest supplied file,
    preferring the staged audience on a tie. An empty or rejected source contributes no lines, with no fallback
    to an older one. Unusable files are reported. If no lines remain, the previous publication is kept.
    """
    last_success_dates = workspace.staged.last_successes(run_date)
    built_today = col("campaign").isin(
        *(name for name, day in last_success_dates.items() if day == run_date)
    )
    files = materialize_if_small(
        audit_latest_files(settings.filter(~built_today), audience_lines, run_date)
    )
    file_dates = {
        row.campaign: row.file_date for row in collect_bounded(files) if row.file_date
    }
    staged_dates = {
        row.campaign: last_success_dates[row.campaign]
        for row in collect_bounded(settings.filter("active").select("campaign"))
        if row.campaign in last_success_dates
        and last_success_dates[row.campaign] >= file_dates.get(row.campaign, date.min)
    }

    files = files.filter(~col("campaign").isin(*staged_dates))
    lines = build_file_audiences(files, audience_lines).withColumn("fresh", lit(False))
    for day in sorted(set(staged_dates.values())):
        campaigns = [
            name for name, staged_date in staged_dates.items() if staged_date == day
        ]
        staged_df = workspace.staged.read(day).filter(col("campaign").isin(*campaigns))
        lines = lines.unionByName(
            staged_df.withColumns(
                {"audience_date": lit(day), "fresh": lit(day == run_date)}
            )
        )

    workspace.reports.write(
        f"unusable_files/{run_date}", files.filter(col("verdict") != "ok")
    )
    if files.filter(col("verdict") == "ok").isEmpty() and lines.isEmpty():
        log.warning(
            "no usable audience on %s; the previous publication stays", run_date
        )
        return Publication(run_date, lines, None)
    with workspace.published.replacing(run_date.isoformat()) as path:
        write_audience(lines, path)
    return Publication(run_date, lines, path)
