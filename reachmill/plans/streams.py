"""Plans that replay a stored table through an incremental job, as in an initial backfill."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reachmill.defaults import RUN_DATE
from reachmill.errors import InsufficientTrainingDataError
from reachmill.jobs.workspace import Workspace
from reachmill.operators.scaling import spread
from reachmill.plans.models import TRAINING_INTERVAL, AgeTarget
from reachmill.plans.outcomes import no_rows_on
from reachmill.scratch import new_scratch_path
from reachmill.sources.tables import TableCatalog
from reachmill.streaming.audiences import (
    LatestUploadsJob,
    IncrementalAudiencesJob,
    PopulationScoresJob,
)
from reachmill.streaming.clicks import DailyActiveBrowsersJob, ListedUserActivityJob
from reachmill.streaming.feeds import IncrementalJob, replay_as_stream
from reachmill.streaming.labels import UserLabelsJob


def _replay_and_catch_up(job: IncrementalJob, table: DataFrame) -> DataFrame:
    return job.catch_up(replay_as_stream(table, f"{job.root}/landing"))


def stream_active_listed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream clicks and maintain each listed user's first-seen date, last-seen date and click count."""
    tables = TableCatalog(spark, data_dir)
    job = ListedUserActivityJob(
        spark, new_scratch_path(spark, "listed-users"), tables["uid_lists"]
    )
    return _replay_and_catch_up(
        job, tables["click_log"].select("browser_id", "event_date")
    )


def stream_daily_active_browsers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream clicks and maintain daily active browser counts, handling late and duplicate rows."""
    job = DailyActiveBrowsersJob(spark, new_scratch_path(spark, "active-browsers"))
    return _replay_and_catch_up(job, TableCatalog(spark, data_dir)["click_log"])


def stream_demographic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ground truth and maintain each user's labels from their earliest valid line."""
    return _replay_and_catch_up(
        UserLabelsJob(spark, new_scratch_path(spark, "user-labels")),
        TableCatalog(spark, data_dir)["demographics"],
    )


def stream_staged_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream uploads and maintain each folder's audience from its latest file."""
    return _replay_and_catch_up(
        LatestUploadsJob(spark, new_scratch_path(spark, "uploads")),
        TableCatalog(spark, data_dir)["audience_lines"],
    )


def stream_build_audience(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Stream scores and build campaign audiences incrementally, without waiting for the full day's data."""
    tables = TableCatalog(spark, data_dir)
    root = new_scratch_path(spark, "audiences")
    job = IncrementalAudiencesJob(
        spark, root, tables.cutoffs(run_date), tables["identity_map"], run_date
    )
    return _replay_and_catch_up(job, tables["fold_scores"])


@no_rows_on(
    InsufficientTrainingDataError,
    "snapshot_date date, user_id string, p double, threshold double, decision int",
)
def stream_score_population(
    spark: SparkSession,
    data_dir: str,
    *,
    target: AgeTarget = AgeTarget(),
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Train and save the previous week's ensemble, then load it and score feature shards as they arrive."""
    tables = TableCatalog(spark, data_dir)
    workspace = Workspace(spark)
    target.train_and_save(tables, workspace, run_date - TRAINING_INTERVAL, run_date)
    job = PopulationScoresJob(
        spark, workspace.path("population_scores"), workspace.models.load(target.name)
    )
    return _replay_and_catch_up(job, spread(tables["user_features"]))
