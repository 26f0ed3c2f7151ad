"""Output directory layout for the jobs."""

from pyspark.sql import SparkSession

from reachmill.models.registry import ModelRegistry
from reachmill.models.tuning import Leaderboard
from reachmill.scratch import new_scratch_path
from reachmill.sources.audience_files import StagedAudiences
from reachmill.sources.status_log import StatusLog
from reachmill.sources.stored_tables import ReportStore
from reachmill.sources.versioned import VersionedDataset


class Workspace:
    """Job outputs and state persisted between runs. `root` defaults to a new path in the shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "workspace")).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def output(self, name: str) -> VersionedDataset:
        return VersionedDataset(self.spark, self.path(name))

    @property
    def labels(self) -> VersionedDataset:
        return self.output("labels")

    @property
    def leaderboard(self) -> Leaderboard:
        return Leaderboard(self.spark, self.path("leaderboard"))

    @property
    def models(self) -> ModelRegistry:
        return ModelRegistry(self.spark, self.path("models"))

    @property
    def staged(self) -> StagedAudiences:
        return StagedAudiences(self.spark, self.path("staged"))

    @property
    def published(self) -> VersionedDataset:
        return self.output("published")

    @property
    def status(self) -> StatusLog:
        return StatusLog(self.spark, self.path("status"))

    @property
    def reports(self) -> ReportStore:
        return ReportStore(self.spark, self.path("reports"))

    def current_publication(self) -> str | None:
        """Return the path that the ad server should load: the latest run date's publication, if any."""
        dates = self.published.head().parts
        return self.published.path(max(dates)) if dates else None
