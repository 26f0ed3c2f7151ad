"""Job inputs that allow raw files to override individual tables."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reachmill.operators.scaling import create_local_table
from reachmill.sources import storage
from reachmill.sources.audience_files import read_id_lists, read_uploads
from reachmill.sources.campaign_files import read_campaign_files
from reachmill.sources.label_files import read_ground_truth
from reachmill.sources.snapshot_files import read_snapshot
from reachmill.sources.tables import SCHEMAS, TableCatalog

log = logging.getLogger(__name__)


@dataclass
class Inputs(TableCatalog):
    """A `TableCatalog` that reads a table from raw files when a path is given for it.

    `snapshot_files` is a path template with `{role}` and `{date}` placeholders.
    Uploads already superseded as of `first_run_date` are skipped.
    """

    campaign_files: str | None = None
    ground_truth: str | None = None
    uploads: str | None = None
    id_lists: str | None = None
    snapshot_files: str | None = None
    first_run_date: date = date.min

    def __getitem__(self, name: str) -> DataFrame:
        if name == "campaigns" and self.campaign_files:
            return self._campaigns
        if name == "demographics" and self.ground_truth:
            return read_ground_truth(self.spark, self.ground_truth)
        if name == "audience_lines" and self.uploads:
            return self._audience_lines
        if name == "uid_lists" and self.id_lists:
            return read_id_lists(self.spark, self.id_lists)
        return super().__getitem__(name)

    @cached_property
    def _campaigns(self) -> DataFrame:
        folder = read_campaign_files(self.spark, self.campaign_files)
        for name in folder.unreadable:
            log.warning("cannot read campaign file %s", name)
        return folder.campaigns

    @cached_property
    def _audience_lines(self) -> DataFrame:
        return read_uploads(self.spark, self.uploads, self.first_run_date)

    def snapshot(self, snapshot_date: date, *roles: str) -> DataFrame:
        if not self.snapshot_files:
            return super().snapshot(snapshot_date, *roles)
        paths = {
            role: self.snapshot_files.format(role=role, date=snapshot_date)
            for role in roles
        }
        snapshot_dfs = [
            read_snapshot(self.spark, path).withColumns(
                {"snapshot_date": lit(snapshot_date), "snapshot_role": lit(role)}
            )
            for role, path in paths.items()
            if storage.exists(self.spark, path)
        ]
        if not snapshot_dfs:
            return create_local_table(self.spark, [], SCHEMAS["user_features"])
        return reduce(DataFrame.unionByName, snapshot_dfs)
