"""A registry of date-versioned models in a shared directory."""

from datetime import date
from urllib.parse import quote, unquote

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession

from reachmill.concurrency import run_concurrently
from reachmill.errors import ModelNotFoundError
from reachmill.models.ensemble import Ensemble, FeatureSpec
from reachmill.operators.scaling import create_local_table
from reachmill.sources import storage
from reachmill.sources.tables import SCHEMAS
from reachmill.sources.versioned import VersionedDataset

_CAMPAIGN_PARTITION_PREFIX = "campaign="


class ModelRegistry:
    """Stores ensembles by campaign and date. A version becomes visible only after all of its files are written."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def _folder(self, campaign: str) -> VersionedDataset:
        return VersionedDataset(
            self.spark,
            f"{self.root}/{_CAMPAIGN_PARTITION_PREFIX}{quote(campaign, safe='')}",
        )

    def save(self, campaign: str, version_date: date, ensemble: Ensemble) -> None:
        """Save the models with their feature order and threshold, overwriting any version with the same date."""
        partition = version_date.isoformat()
        summary = {"fold_count": ensemble.fold_count, "threshold": ensemble.threshold}
        with self._folder(campaign).replacing(
            partition, notes={partition: summary}
        ) as path:
            run_concurrently(
                self.spark,
                lambda key: ensemble.members[key[0]][key[1]].save(
                    _fold_model_path(path, *key)
                ),
                [
                    (cls, fold)
                    for cls in ensemble.members
                    for fold in range(ensemble.fold_count)
                ],
            )
            metadata = {
                **summary,
                "class_count": ensemble.class_count,
                "classes": sorted(ensemble.members),
                "normalized": ensemble.features.normalized,
                "features": ensemble.features.names,
            }
            storage.create_json(self.spark, f"{path}/ensemble.json", metadata)

    def dates(self, campaign: str) -> list[date]:
        return sorted(map(date.fromisoformat, self._folder(campaign).head().parts))

    def load(self, campaign: str, as_of: date = date.max) -> Ensemble:
        """Load the campaign's latest version dated on or before `as_of`."""
        latest_date = max(
            (day for day in self.dates(campaign) if day <= as_of), default=None
        )
        if latest_date is None:
            as_of_suffix = "" if as_of == date.max else f" up to {as_of}"
            raise ModelNotFoundError(
                f"no finished model version of {campaign}{as_of_suffix} in {self.root}"
            )
        path = self._folder(campaign).path(latest_date.isoformat())
        metadata = storage.read_json(self.spark, f"{path}/ensemble.json")
        folds = range(metadata["fold_count"])
        models = run_concurrently(
            self.spark,
            lambda key: GBTClassificationModel.load(_fold_model_path(path, *key)),
            [(cls, fold) for cls in metadata["classes"] for fold in folds],
        )
        return Ensemble(
            FeatureSpec(tuple(metadata["features"]), metadata["normalized"]),
            {cls: [models[cls, fold] for fold in folds] for cls in metadata["classes"]},
            metadata["class_count"],
            metadata["threshold"],
        )

    def versions(self) -> DataFrame:
        """Return all committed versions, using the `model_versions` schema."""
        campaign_dirs = [
            name
            for name in storage.list_names(self.spark, self.root)
            if name.startswith(_CAMPAIGN_PARTITION_PREFIX)
        ]
        rows = [
            (
                campaign,
                date.fromisoformat(partition),
                summary["fold_count"],
                summary["threshold"],
            )
            for campaign in (
                unquote(name.removeprefix(_CAMPAIGN_PARTITION_PREFIX))
                for name in campaign_dirs
            )
            for partition, summary in self._folder(campaign).head().notes.items()
        ]
        return create_local_table(self.spark, rows, SCHEMAS["model_versions"])


def _fold_model_path(version_path: str, cls: int, fold: int) -> str:
    return f"{version_path}/class-{cls}-fold-{fold}"
