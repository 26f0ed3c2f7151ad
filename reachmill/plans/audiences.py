"""Plans that build and publish audiences."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reachmill.defaults import RUN_DATE
from reachmill.jobs import files
from reachmill.jobs.daily import DailyRun, backfill
from reachmill.jobs.workspace import Workspace
from reachmill.models.boosting import TreeSettings
from reachmill.operators.audiences import build_class_audience
from reachmill.operators.scores import filter_valid_predictions
from reachmill.sources.audience_files import read_audience, write_audience
from reachmill.sources.tables import TableCatalog

# The category ID under which each supplied ID list is published, and the default for all other lists.
LIST_CATEGORIES = {
    "profile_panel": 44001,
    "newsletter": 44002,
    "loyalty_cards": 44003,
    "prize_draw": 44004,
    "lapsed_buyers": 44005,
}
OTHER_LIST_CATEGORY = 44000


def _create_daily_run(
    spark: SparkSession, data_dir: str, run_date: date, output_dir: str | None
) -> DailyRun:
    return DailyRun(
        TableCatalog(spark, data_dir), Workspace(spark, output_dir), run_date
    )


def daily_campaign_run(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: TreeSettings = TreeSettings(),
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full daily job, from labelling and training to status logging, and return the published rows."""
    publication = _create_daily_run(
        spark, data_dir, run_date, output_dir
    ).from_features(trees)
    return publication.lines.select("campaign", "browser_id", "category_id", "fresh")


def daily_publish_from_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the daily job from stored scores and return the published rows with their source audience date."""
    publication = _create_daily_run(spark, data_dir, run_date, output_dir).from_scores()
    return publication.lines.select(
        "campaign", "audience_date", "browser_id", "category_id"
    )


def backfill_campaign_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: date = RUN_DATE - timedelta(days=2),
    last_date: date = RUN_DATE + timedelta(days=1),
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill missed runs in date order and return the size of each published audience per run date."""
    return backfill(
        TableCatalog(spark, data_dir),
        Workspace(spark, output_dir),
        first_date,
        last_date,
    )


def urgent_republish(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Republish the active campaigns' staged audiences without rebuilding them."""
    publication = _create_daily_run(spark, data_dir, run_date, output_dir).republish()
    return publication.lines.select("campaign", "browser_id", "category_id")


def build_audience(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Build, stage and return each model campaign's one- or two-tier audience from stored scores."""
    run = _create_daily_run(spark, data_dir, run_date, output_dir)
    run.stage_stored_scores()
    return run.workspace.staged.read(run_date)


def multiclass_audience(
    spark: SparkSession,
    data_dir: str,
    *,
    task: str = "age",
    target_class: int = 1,
    category_id: int = 45001,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the browsers whose most probable class under the general model is `target_class`."""
    tables = TableCatalog(spark, data_dir)
    predictions = filter_valid_predictions(
        tables["class_scores"].filter(col("task") == task)
    )
    with Workspace(spark, output_dir).output("class_audiences").replacing(
        str(category_id)
    ) as path:
        write_audience(
            build_class_audience(
                predictions, tables["identity_map"], target_class, category_id
            ),
            path,
        )
    return read_audience(spark, path)


def tag_id_lists(
    spark: SparkSession,
    data_dir: str,
    *,
    categories: Mapping[str, int] = LIST_CATEGORIES,
    other_category: int = OTHER_LIST_CATEGORY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the supplied ID lists as direct audiences."""
    uid_lists = TableCatalog(spark, data_dir)["uid_lists"]
    return files.tag_uid_lists(
        uid_lists, Workspace(spark, output_dir), categories, other_category
    )
