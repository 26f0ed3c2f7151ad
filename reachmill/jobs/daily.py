"""Daily pipeline: build model audiences, publish them with direct audiences, and record campaign statuses.

Each step atomically overwrites its own output for the run date, so the pipeline is idempotent and can
be rerun after a failure at any point.
"""

import logging
from collections.abc import Callable, Mapping
from datetime import date, timedelta
from functools import reduce
from itertools import dropwhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reachmill.concurrency import try_concurrently
from reachmill.defaults import SNAPSHOT_LAG_DAYS
from reachmill.errors import ModelNotFoundError, ReachmillError
from reachmill.jobs.labelling import label_campaigns
from reachmill.jobs.prediction import predict_audiences
from reachmill.jobs.publishing import Publication, publish_audiences
from reachmill.jobs.training import train_campaigns
from reachmill.jobs.workspace import Workspace
from reachmill.models.boosting import TreeSettings
from reachmill.models.ensemble import Ensemble
from reachmill.operators.audiences import build_audiences, get_campaign_cutoffs
from reachmill.operators.campaigns import filter_active_model_campaigns, parse_settings
from reachmill.operators.scaling import (
    collect_bounded,
    create_local_table,
    materialize_if_small,
)
from reachmill.operators.scores import filter_scored
from reachmill.operators.snapshots import POPULATION
from reachmill.operators.status import (
    NO_CATEGORY_ERROR,
    NO_SCORES_ERROR,
    OUTCOME_SCHEMA,
    get_scoring_outcomes,
    build_status_records,
)
from reachmill.sources.tables import TableCatalog

log = logging.getLogger(__name__)


def default_run_date() -> date:
    """Return the latest snapshot date available today, allowing for the delivery lag."""
    return date.today() - timedelta(days=SNAPSHOT_LAG_DAYS)


class DailyRun:
    """Pipeline for a single run date. Campaign settings are read once and shared by all steps."""

    def __init__(
        self,
        tables: TableCatalog,
        workspace: Workspace,
        run_date: date | None = None,
        wait_for_start: bool = False,
    ) -> None:
        self.tables = tables
        self.workspace = workspace
        self.run_date = run_date or default_run_date()
        self.settings = materialize_if_small(
            parse_settings(tables["campaigns"], self.run_date, wait_for_start)
        )

    def from_features(
        self,
        tree_settings: TreeSettings = TreeSettings(),
        tuned_settings: Mapping[str, TreeSettings] | None = None,
    ) -> Publication:
        """Build labels, train if labelled snapshots exist, score the population, publish and record statuses."""
        labels = label_campaigns(
            self.tables["demographics"], self.settings, self.workspace, self.run_date
        )
        result = train_campaigns(
            self.tables,
            self.settings,
            self.workspace,
            self.run_date,
            tree_settings,
            tuned_settings,
            labels,
        )
        return self._finish(self.stage_predictions(result.ensembles, result.errors))

    def from_scores(self) -> Publication:
        """Build audiences from stored scores and thresholds, publish them and record statuses."""
        return self._finish(self.stage_stored_scores())

    def republish(self) -> Publication:
        """Publish existing audiences without recording statuses."""
        return publish_audiences(
            self.settings, self.tables["audience_lines"], self.workspace, self.run_date
        )

    def stage_predictions(
        self,
        trained_ensembles: Mapping[str, Ensemble],
        training_errors: Mapping[str, str],
    ) -> DataFrame:
        """Score the population, stage the audiences and return each campaign's outcome.

        Campaigns not trained in this run use their saved ensemble. A campaign whose training failed in this
        run is not scored, and falls back to its previous audience.
        """
        spark = self.workspace.spark
        population = self.tables.snapshot(self.run_date, POPULATION)
        has_population = not population.isEmpty()
        category_ids = dict(
            collect_bounded(
                filter_active_model_campaigns(self.settings).select(
                    "campaign", "category_id"
                )
            )
        )

        def resolve_ensemble(campaign: str) -> Ensemble:
            if campaign in training_errors or category_ids[campaign] is None:
                raise ModelNotFoundError(
                    training_errors.get(campaign, NO_CATEGORY_ERROR)
                )
            if not has_population:
                raise ModelNotFoundError(NO_SCORES_ERROR)
            ensemble = trained_ensembles.get(campaign) or self.workspace.models.load(
                campaign, self.run_date
            )
            if not ensemble.is_binary:
                raise ModelNotFoundError("the newest model version is multiclass")
            ensemble.features.check(population)
            return ensemble

        ensembles, errors = try_concurrently(spark, resolve_ensemble, category_ids)
        audiences = predict_audiences(
            population, ensembles, self.settings, self.tables["identity_map"]
        )
        self.workspace.staged.commit(
            self.run_date, self.workspace.staged.write(audiences), ensembles
        )
        return create_local_table(
            spark,
            [(campaign, errors.get(campaign)) for campaign in category_ids],
            OUTCOME_SCHEMA,
        )

    def stored_outcomes(self) -> DataFrame:
        """Return whether each campaign can build an audience from the stored scores and thresholds."""
        scores = self.tables.scores(self.run_date, POPULATION)
        return get_scoring_outcomes(
            self.settings, self.tables.thresholds(self.run_date), filter_scored(scores)
        )

    def stage_stored_scores(self) -> DataFrame:
        """Stage an audience for every campaign that has the required inputs, and return the outcomes.

        Scores are rescanned only for campaigns with no output rows, to distinguish an empty audience
        from missing scores.
        """
        thresholds = materialize_if_small(self.tables.thresholds(self.run_date))
        cutoffs = materialize_if_small(get_campaign_cutoffs(self.settings, thresholds))
        scores = self.tables.scores(self.run_date, POPULATION)
        pending_write = self.workspace.staged.write(
            build_audiences(scores, cutoffs, self.tables["identity_map"])
        )

        campaign = col("campaign")
        empty_campaigns = {row.campaign for row in collect_bounded(cutoffs)} - set(
            pending_write.campaigns
        )
        with_lines = cutoffs.filter(campaign.isin(pending_write.campaigns)).select(
            campaign
        )
        with_scores = (
            filter_scored(scores)
            .filter(campaign.isin(empty_campaigns))
            .select(campaign)
        )
        outcomes = materialize_if_small(
            get_scoring_outcomes(
                self.settings, thresholds, with_lines.union(with_scores)
            )
        )
        succeeded = [
            row.campaign for row in collect_bounded(outcomes) if row.error is None
        ]
        self.workspace.staged.commit(self.run_date, pending_write, succeeded)
        return outcomes

    def record_status(self, outcomes: DataFrame) -> None:
        self.workspace.status.record(
            self.run_date, build_status_records(self.settings, outcomes, self.run_date)
        )

    def _finish(self, outcomes: DataFrame) -> Publication:
        publication = self.republish()
        self.record_status(outcomes)
        return publication


def backfill(
    tables: TableCatalog,
    workspace: Workspace,
    start_date: date,
    end_date: date,
    redo: bool = False,
    run_fn: Callable[[DailyRun], Publication] = DailyRun.from_scores,
) -> DataFrame:
    """Run each date in order, from stored scores by default, and return the publication summaries.

    Each date's summary is written last and serves as its completion marker. Unless `redo` is set, a restarted
    backfill resumes at the first incomplete date. All later dates are rerun too, as they may fall back on it.
    """
    if end_date < start_date:
        raise ReachmillError(
            f"the last date, {end_date}, is before the first, {start_date}"
        )
    days = [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    report_names = {day: f"backfill/{day}" for day in days}
    existing_reports = set() if redo else set(workspace.reports.names())
    pending_days = list(
        dropwhile(lambda day: report_names[day] in existing_reports, days)
    )
    workspace.reports.withdraw(report_names[day] for day in pending_days)
    for day in pending_days:
        log.info("backfilling %s", day)
        workspace.reports.write(
            report_names[day], run_fn(DailyRun(tables, workspace, day)).summary()
        )
    return reduce(
        DataFrame.unionByName, map(workspace.reports.read, report_names.values())
    )
