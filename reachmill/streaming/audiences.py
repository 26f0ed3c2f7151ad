"""Streaming jobs that process incoming features, scores and uploads."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reachmill.functions.probabilities import decide
from reachmill.models.ensemble import Ensemble, score_binary
from reachmill.operators.audiences import build_audiences
from reachmill.operators.scaling import (
    collect_bounded,
    broadcast_if_small,
    prefilter_by_keys,
    materialize_if_small,
)
from reachmill.operators.scores import with_fold_mean
from reachmill.operators.snapshots import POPULATION, select_snapshot
from reachmill.operators.staged_files import (
    FILE_KEY,
    merge_line_counts,
    has_browser_id,
    with_file_verdict,
    parse_line_fields,
    count_file_lines,
)
from reachmill.sources.stored_tables import StoredTable
from reachmill.sources.versioned import UNPARTITIONED_KEY
from reachmill.streaming.feeds import IncrementalJob

log = logging.getLogger(__name__)


class PopulationScoresJob(IncrementalJob):
    """Scores feature shards as they arrive, storing one score per snapshot date and user."""

    key = ("snapshot_date", "user_id")
    rereads_batch = True

    def __init__(self, spark: SparkSession, root: str, ensemble: Ensemble) -> None:
        super().__init__(spark, root)
        self.ensemble = ensemble
        schema = "snapshot_date date, user_id string, p double, threshold double, decision int"
        self.table = StoredTable(
            spark, f"{self.root}/scores", schema, part_column="snapshot_date"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        population_df = stream_df.filter(col("snapshot_role") == POPULATION)
        threshold = lit(self.ensemble.threshold)
        scores_df = score_binary(
            self.ensemble.features.vectors(population_df, self.key),
            {"p": self.ensemble},
        )
        return scores_df.withColumns(
            {"threshold": threshold, "decision": decide(col("p"), threshold)}
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = prefilter_by_keys(
            self.table.read(self.table.parts_of(batch_df)), batch_df, "user_id"
        )
        self.table.append_new(batch_df, self.key, existing_df)

    def result(self) -> DataFrame:
        return self.table.read()


class IncrementalAudiencesJob(IncrementalJob):
    """Builds the campaign audiences for one run date incrementally as its population scores arrive."""

    rereads_batch = True

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        cutoffs: DataFrame,
        identity_map: DataFrame,
        run_date: date,
    ) -> None:
        super().__init__(spark, root)
        self.cutoffs = materialize_if_small(cutoffs)
        self.identity_map = identity_map
        self.run_date = run_date
        schema = "campaign string, browser_id string, category_id int"
        self.table = StoredTable(
            spark, f"{self.root}/audiences", schema, part_column="campaign"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_fold_mean(
            select_snapshot(stream_df, self.run_date, POPULATION)
        ).select("campaign", "user_id", "p")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.has_batch(batch_id):
            identities_df = prefilter_by_keys(self.identity_map, batch_df, "user_id")
            self.table.write(
                build_audiences(batch_df, self.cutoffs, identities_df),
                batch_id=batch_id,
            )

    def result(self) -> DataFrame:
        return self.table.read()


class LatestUploadsJob(IncrementalJob):
    """Maintains each campaign's audience from its latest file, whose lines may arrive in any order and any batch.

    Audience rows are committed before the per-file line counts, each with the batch ID. A batch that fails
    between the two commits sees the old counts on replay, so it produces the same validation results.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        key_ddl = "campaign string, file_date date"
        counts_ddl = "line_count bigint, bad_lines bigint, first_bad_line bigint, id_lines bigint"
        self.tallies = StoredTable(
            spark, f"{self.root}/files", f"{key_ddl}, {counts_ddl}"
        )
        self.rows = StoredTable(
            spark,
            f"{self.root}/audiences",
            f"{key_ddl}, browser_id string, category_id int",
            part_column="campaign",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.tallies.has_batch(batch_id):
            return
        counts_df = merge_line_counts(
            self.tallies.read().unionByName(count_file_lines(batch_df))
        )
        is_latest = col("file_date") == F.max("file_date").over(
            Window.partitionBy("campaign")
        )
        latest_df = materialize_if_small(
            counts_df.withColumn("is_newest", is_latest)
            .filter("is_newest")
            .drop("is_newest")
        )
        if not self.rows.has_batch(batch_id):
            self._store_rows(batch_df, batch_id, latest_df)
        self.tallies.write(latest_df, replacing=[UNPARTITIONED_KEY], batch_id=batch_id)

    def _store_rows(
        self, batch_df: DataFrame, batch_id: int, latest_df: DataFrame
    ) -> None:
        """Append the batch's lines from valid files, and drop the rows of superseded or rejected files."""
        previous_state = {
            file.campaign: (file.file_date, file.bad_lines > 0)
            for file in collect_bounded(self.tallies.read())
        }
        latest_files = collect_bounded(latest_df)
        changed_files = [
            file
            for file in latest_files
            if previous_state.get(file.campaign) != (file.file_date, file.bad_lines > 0)
        ]
        for file in changed_files:
            if file.bad_lines:
                log.warning(
                    "%s of %s is rejected at line %s",
                    file.campaign,
                    file.file_date,
                    file.first_bad_line,
                )
        valid_files_df = broadcast_if_small(
            latest_df.filter(col("bad_lines") == 0).select(*FILE_KEY)
        )
        lines_df = batch_df.join(valid_files_df, list(FILE_KEY), "left_semi").filter(
            has_browser_id()
        )
        self.rows.write(
            lines_df.select(*FILE_KEY, *parse_line_fields()),
            [file.campaign for file in changed_files],
            batch_id,
        )

    def files(self) -> DataFrame:
        """Return each campaign's latest file with its validation result and, if rejected, its first invalid line."""
        return with_file_verdict(self.tallies.read())

    def result(self) -> DataFrame:
        return self.rows.read()
