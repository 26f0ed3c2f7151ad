"""Command-line interface with one subcommand per job. Run `python -m reachmill --help` to list them."""

import argparse
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from reachmill.defaults import BALANCED_THRESHOLD, POPULATION_SHARES
from reachmill.errors import EmptyAudienceError, ReachmillError
from reachmill.functions.measures import METRICS
from reachmill.jobs import (
    daily,
    evaluation,
    files,
    identity,
    labelling,
    prediction,
    segments,
    training,
)
from reachmill.jobs.publishing import Publication
from reachmill.jobs.workspace import Workspace
from reachmill.models import tuning
from reachmill.models.boosting import TreeSettings
from reachmill.models.ensemble import Ensemble
from reachmill.models.registry import ModelRegistry
from reachmill.models.training import TrainingConfig, TrainingSet
from reachmill.plans.catalog import get_all_plans
from reachmill.scratch import temporary_checkpoints
from reachmill.session import build_session
from reachmill.sources.inputs import Inputs
from reachmill.sources.label_files import read_supplied_labels
from reachmill.sources.snapshot_files import read_snapshot
from reachmill.sources.tables import SCHEMAS
from reachmill.streaming.audiences import (
    LatestUploadsJob,
    IncrementalAudiencesJob,
    PopulationScoresJob,
)
from reachmill.streaming.clicks import DailyActiveBrowsersJob, ListedUserActivityJob
from reachmill.streaming.feeds import IncrementalJob, read_parquet_stream
from reachmill.streaming.labels import UserLabelsJob

log = logging.getLogger(__name__)

Handler = Callable[[SparkSession, Namespace], None]
Option = tuple[str, dict]


def option(flag: str, description: str, **settings) -> Option:
    """Return a flag and its keyword arguments for `add_argument`."""
    return flag, {"help": description, **settings}


def date_option(flag: str, description: str, **settings) -> Option:
    """Return an `option` whose value is parsed as an ISO date."""
    return option(
        flag, description, type=date.fromisoformat, metavar="YYYY-MM-DD", **settings
    )


INPUT_OPTIONS = (
    option("--input", "folder of the input tables", required=True),
    option(
        "--campaign-files",
        "folder of JSON settings files, instead of the campaigns table",
    ),
    option(
        "--ground-truth",
        "file of 'user_id gender birth' lines, instead of the demographics table",
    ),
    option(
        "--uploads",
        "folder of <campaign>/<date>.gz files, instead of the audience_lines table",
    ),
    option(
        "--id-lists",
        "folder of files with one browser id per line, instead of the uid_lists table",
    ),
    option(
        "--snapshot-files",
        "path with {role} and {date} in it, instead of the user_features table",
    ),
)
OUTPUT_OPTION = option(
    "--output", "folder in which the jobs keep their outputs", required=True
)
RUN_DATE_OPTION = date_option(
    "--date", "run date (default: two days ago)", default=daily.default_run_date()
)
DATE_RANGE_OPTIONS = (
    date_option("--first-date", "first date, inclusive", required=True),
    date_option("--last-date", "last date, inclusive", required=True),
)
FROM_SCORES_OPTION = option(
    "--from-scores",
    "start from stored scores and thresholds, without models",
    action="store_true",
)
CAMPAIGN_OPTION = option(
    "--campaign", "name under which the models are kept", required=True
)
MODELS_OPTION = option(
    "--models", "model folder (default: models in the output folder)"
)
SNAPSHOT_OPTION = option(
    "--snapshot", "feature snapshot: Parquet, or gzip CSV with a header", required=True
)
LABELS_OPTION = option(
    "--labels", "CSV with the header user_id,age_group", required=True
)
TUNING_OPTIONS = (
    option(
        "--tuned",
        "take each campaign's best trial from this table (default: the leaderboard)",
        metavar="PATH",
    ),
    option(
        "--untuned",
        "ignore all trials and use the tree settings as given",
        action="store_true",
    ),
)
TREE_OPTIONS = tuple(
    option(
        f"--{field.name.replace('_', '-')}",
        "tree setting (default: %(default)s)",
        type=field.type,
        default=field.default,
    )
    for field in fields(TreeSettings)
)

# Source table for each streaming job.
STREAM_TABLES = {
    "listed-users": "click_log",
    "active-browsers": "click_log",
    "user-labels": "demographics",
    "uploads": "audience_lines",
    "audiences": "fold_scores",
    "scores": "user_features",
}

COMMANDS: dict[str, tuple[Handler, Sequence[Option]]] = {}


def command(name: str, *options: Option) -> Callable[[Handler], Handler]:
    """Register a subcommand, using the handler's docstring as its help text."""

    def register(handler: Handler) -> Handler:
        COMMANDS[name] = (handler, options)
        return handler

    return register


def _build_inputs(spark: SparkSession, args: Namespace) -> Inputs:
    override_names = (
        "campaign_files",
        "ground_truth",
        "uploads",
        "id_lists",
        "snapshot_files",
    )
    first_run_date = getattr(args, "date", None) or getattr(
        args, "first_date", date.min
    )
    return Inputs(
        spark,
        args.input,
        first_run_date=first_run_date,
        **{name: getattr(args, name) for name in override_names},
    )


def _build_daily_run(spark: SparkSession, args: Namespace) -> daily.DailyRun:
    wait_for_start = getattr(args, "wait_for_start", False)
    return daily.DailyRun(
        _build_inputs(spark, args),
        Workspace(spark, args.output),
        args.date,
        wait_for_start,
    )


def _build_tree_settings(args: Namespace) -> TreeSettings:
    return TreeSettings(
        **{field.name: getattr(args, field.name) for field in fields(TreeSettings)}
    )


def _load_tuned_settings(
    workspace: Workspace, args: Namespace
) -> dict[str, TreeSettings]:
    if args.untuned:
        return {}
    trials_df = (
        workspace.spark.read.parquet(args.tuned)
        if args.tuned
        else workspace.leaderboard.read()
    )
    return tuning.get_tuned_settings(trials_df, _build_tree_settings(args))


def _load_ensemble(spark: SparkSession, args: Namespace) -> Ensemble:
    registry = (
        ModelRegistry(spark, args.models)
        if args.models
        else Workspace(spark, args.output).models
    )
    return registry.load(args.campaign, args.date)


def _run_daily_pipeline(run: daily.DailyRun, args: Namespace) -> Publication:
    return (
        run.from_scores()
        if args.from_scores
        else run.from_features(
            _build_tree_settings(args), _load_tuned_settings(run.workspace, args)
        )
    )


def _print_rows(df: DataFrame) -> None:
    """Print the header and all rows as tab-separated lines, fetching one partition at a time."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*row, sep="\t")


def _print_publication(publication: Publication) -> None:
    if publication.path is None:
        raise EmptyAudienceError(
            f"nothing to publish on {publication.run_date}; the previous publication stays"
        )
    print(publication.path)


@command(
    "daily",
    *INPUT_OPTIONS,
    OUTPUT_OPTION,
    RUN_DATE_OPTION,
    FROM_SCORES_OPTION,
    option(
        "--wait-for-start",
        "leave out campaigns that have not started yet",
        action="store_true",
    ),
    *TUNING_OPTIONS,
    *TREE_OPTIONS,
)
def run_daily(spark: SparkSession, args: Namespace) -> None:
    """Label, train, score and publish all active campaigns, and record their status."""
    _print_publication(_run_daily_pipeline(_build_daily_run(spark, args), args))


@command(
    "backfill",
    *INPUT_OPTIONS,
    OUTPUT_OPTION,
    *DATE_RANGE_OPTIONS,
    option("--redo", "run finished dates again", action="store_true"),
    FROM_SCORES_OPTION,
    *TUNING_OPTIONS,
    *TREE_OPTIONS,
)
def run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the daily pipeline over a date range, resuming where a previous backfill stopped."""
    workspace = Workspace(spark, args.output)
    date_range = (args.first_date, args.last_date)
    daily.backfill(
        _build_inputs(spark, args),
        workspace,
        *date_range,
        args.redo,
        lambda run: _run_daily_pipeline(run, args),
    )
    print(workspace.current_publication())


@command("republish", *INPUT_OPTIONS, OUTPUT_OPTION, RUN_DATE_OPTION)
def run_republish(spark: SparkSession, args: Namespace) -> None:
    """Publish immediately from the existing audiences."""
    _print_publication(_build_daily_run(spark, args).republish())


@command(
    "label",
    *INPUT_OPTIONS,
    OUTPUT_OPTION,
    RUN_DATE_OPTION,
    option("--low-age", "label this range instead of the campaigns'", type=int),
    option("--high-age", "its inclusive upper end (default: open)", type=int),
)
def run_label(spark: SparkSession, args: Namespace) -> None:
    """Write label files for all active model campaigns, or for a single age range."""
    run = _build_daily_run(spark, args)
    if args.low_age is None and args.high_age is None:
        labelling.label_campaigns(
            run.tables["demographics"], run.settings, run.workspace, args.date
        )
    else:
        labelling.label_range(
            run.tables["demographics"],
            run.workspace,
            args.date,
            args.low_age or 0,
            args.high_age,
        )


@command(
    "train",
    *INPUT_OPTIONS,
    OUTPUT_OPTION,
    RUN_DATE_OPTION,
    *TUNING_OPTIONS,
    *TREE_OPTIONS,
)
def run_train(spark: SparkSession, args: Namespace) -> None:
    """Train and save the ensembles of all active model campaigns."""
    run = _build_daily_run(spark, args)
    tuned_settings = _load_tuned_settings(run.workspace, args)
    result = training.train_campaigns(
        run.tables,
        run.settings,
        run.workspace,
        args.date,
        _build_tree_settings(args),
        tuned_settings,
    )
    for campaign, ensemble in result.ensembles.items():
        print(f"{campaign}\t{ensemble.threshold}")


@command(
    "fit",
    SNAPSHOT_OPTION,
    LABELS_OPTION,
    CAMPAIGN_OPTION,
    OUTPUT_OPTION,
    RUN_DATE_OPTION,
    option(
        "--metric",
        "picks a binary model's threshold",
        choices=list(METRICS),
        default="f1_score",
    ),
    *TUNING_OPTIONS,
    *TREE_OPTIONS,
)
def run_fit(spark: SparkSession, args: Namespace) -> None:
    """Train and save one ensemble from a label file (multiclass if there are more than two distinct labels)."""
    workspace = Workspace(spark, args.output)
    config = TrainingConfig(
        args.metric,
        _load_tuned_settings(workspace, args).get(
            args.campaign, _build_tree_settings(args)
        ),
    )
    labels_df = read_supplied_labels(spark, args.labels)
    result = training.train_on_labels(
        read_snapshot(spark, args.snapshot), labels_df, config
    )
    workspace.models.save(args.campaign, args.date, result.ensemble)
    workspace.reports.write(
        f"out_of_fold/{args.campaign}/{args.date}", result.out_of_fold_report()
    )


@command(
    "tune",
    SNAPSHOT_OPTION,
    LABELS_OPTION,
    CAMPAIGN_OPTION,
    OUTPUT_OPTION,
    RUN_DATE_OPTION,
    option(
        "--trials",
        "length of the search (default: %(default)s)",
        type=int,
        default=tuning.DEFAULT_TRIALS,
    ),
    *TREE_OPTIONS,
)
def run_tune(spark: SparkSession, args: Namespace) -> None:
    """Tune tree hyperparameters by cross-validated AUC, resuming any search with the same campaign and date."""
    labels_df = read_supplied_labels(spark, args.labels)
    training_set = TrainingSet.for_campaign(
        read_snapshot(spark, args.snapshot), labels_df, args.campaign
    )
    candidates = tuning.SearchSpace().propose(_build_tree_settings(args), args.trials)
    leaderboard = Workspace(spark, args.output).leaderboard
    scores = tuning.search(
        training_set, args.campaign, candidates, leaderboard, str(args.date)
    )
    print(f"{max(scores)}\t{candidates[scores.index(max(scores))]}")


@command(
    "evaluate",
    SNAPSHOT_OPTION,
    LABELS_OPTION,
    CAMPAIGN_OPTION,
    MODELS_OPTION,
    OUTPUT_OPTION,
    RUN_DATE_OPTION,
)
def run_evaluate(spark: SparkSession, args: Namespace) -> None:
    """Evaluate the latest saved ensemble on a labelled snapshot and write its evaluation reports."""
    reports = Workspace(spark, args.output).reports
    report_prefix = f"holdout/{args.campaign}/{args.date}"
    labels_df = read_supplied_labels(spark, args.labels)
    evaluation.evaluate(
        read_snapshot(spark, args.snapshot),
        labels_df,
        _load_ensemble(spark, args),
        reports,
        report_prefix,
    )
    reports.read(f"{report_prefix}/classification_report").orderBy("row_name").show()


@command(
    "predict",
    SNAPSHOT_OPTION,
    option("--identity-map", "Parquet table of user_id and mapped_to", required=True),
    CAMPAIGN_OPTION,
    MODELS_OPTION,
    OUTPUT_OPTION,
    RUN_DATE_OPTION,
    option("--category", "category of the audience", type=int, required=True),
    option("--wider-category", "category of a binary model's second tier", type=int),
    option(
        "--balanced",
        "decide at 0.5 instead of the saved threshold",
        action="store_true",
    ),
    option(
        "--target-class", "the wanted class of a multiclass model", type=int, default=1
    ),
)
def run_predict(spark: SparkSession, args: Namespace) -> None:
    """Score a population with the latest saved ensemble and write the resulting audience."""
    ensemble = _load_ensemble(spark, args)
    if args.balanced:
        ensemble = replace(ensemble, threshold=BALANCED_THRESHOLD)
    population_df = read_snapshot(spark, args.snapshot)
    output = Workspace(spark, args.output).output("prediction")
    identity_map_df = spark.read.schema(SCHEMAS["identity_map"]).parquet(
        args.identity_map
    )
    if ensemble.is_binary:
        prediction.predict_campaign_audience(
            population_df,
            ensemble,
            identity_map_df,
            output,
            args.category,
            args.wider_category,
        )
    else:
        prediction.predict_class_audience(
            population_df,
            ensemble,
            identity_map_df,
            output,
            args.category,
            args.target_class,
        )
    print(output.path(str(args.category)))


@command(
    "release",
    *INPUT_OPTIONS,
    OUTPUT_OPTION,
    option(
        "--shares",
        "JSON of each task's population shares by class",
        type=json.loads,
        default=POPULATION_SHARES,
    ),
    option(
        "--conversion",
        "factor on precision in the business value",
        type=float,
        default=1.0,
    ),
)
def run_release(spark: SparkSession, args: Namespace) -> None:
    """Assign each scored user to their highest-value gender and age segment, and write browser ids per segment."""
    inputs = _build_inputs(spark, args)
    workspace = Workspace(spark, args.output)
    segments.release_segments(
        inputs["class_scores"],
        inputs["identity_map"],
        workspace,
        args.shares,
        args.conversion,
    )
    print(workspace.output("segments").path())


@command(
    "merge",
    option("paths", "gzip audience files, or folders of them", nargs="+"),
    OUTPUT_OPTION,
    option("--single-file", "write one file instead of shards", action="store_true"),
)
def run_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge audience files into one list, skipping missing, empty or malformed files."""
    workspace = Workspace(spark, args.output)
    files.merge_files(args.paths, workspace, args.single_file)
    print(workspace.output("merged").path())


@command("convert", *INPUT_OPTIONS, OUTPUT_OPTION)
def run_convert(spark: SparkSession, args: Namespace) -> None:
    """Convert legacy tab-separated audience files to the current format."""
    workspace = Workspace(spark, args.output)
    files.convert_legacy(_build_inputs(spark, args)["audience_lines"], workspace)
    print(workspace.output("converted").path())


@command(
    "tag",
    *INPUT_OPTIONS,
    OUTPUT_OPTION,
    option(
        "--list",
        "a list and its category",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "CATEGORY"),
    ),
    option("--category", "category of all other lists", type=int, required=True),
)
def run_tag(spark: SparkSession, args: Namespace) -> None:
    """Tag plain id lists with categories to create direct audiences."""
    workspace = Workspace(spark, args.output)
    categories = {name: int(category) for name, category in args.list}
    files.tag_uid_lists(
        _build_inputs(spark, args)["uid_lists"], workspace, categories, args.category
    )
    print(workspace.output("tagged").path())


@command("export-ids", *INPUT_OPTIONS, OUTPUT_OPTION, *DATE_RANGE_OPTIONS)
def run_export_ids(spark: SparkSession, args: Namespace) -> None:
    """Export the listed browsers that clicked in a date range, with their hashed ids."""
    inputs = _build_inputs(spark, args)
    workspace = Workspace(spark, args.output)
    identity.export_listed_users(
        inputs["uid_lists"],
        inputs["click_log"],
        args.first_date,
        args.last_date,
        workspace,
    )
    print(workspace.output("listed_users").path())


@command(
    "hash-ids",
    *INPUT_OPTIONS,
    OUTPUT_OPTION,
    date_option("--since", "take only the clicks logged from this date on"),
    option(
        "--save",
        "also write the whole table, one row per browser, to this new Parquet folder",
    ),
)
def run_hash_ids(spark: SparkSession, args: Namespace) -> None:
    """Create or update the lookup table that maps raw ids to hashed ids."""
    workspace = Workspace(spark, args.output)
    clicks_df = _build_inputs(spark, args)["click_log"]
    if args.since:
        clicks_df = clicks_df.filter(
            col("logged_at") >= lit(args.since).cast("timestamp_ntz")
        )
    hashed_ids_df = identity.update_hashed_ids(clicks_df, workspace)
    if args.save:
        hashed_ids_df.write.parquet(args.save)
    print(*workspace.output("hashed_ids").paths(), sep="\n")


@command(
    "follow",
    option("job", "what to keep current", choices=list(STREAM_TABLES)),
    option(
        "--landing", "folder in which the stream's Parquet files arrive", required=True
    ),
    *INPUT_OPTIONS,
    OUTPUT_OPTION,
    RUN_DATE_OPTION,
    option("--campaign", "whose model the 'scores' job applies", default=""),
    MODELS_OPTION,
    option("--files-per-batch", "the most files in one batch", type=int),
    option(
        "--interval",
        "keep running at this pace, such as '5 minutes' (default: catch up and stop)",
    ),
)
def run_follow(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from a file stream, resuming where the last run stopped."""
    inputs = _build_inputs(spark, args)
    root = Workspace(spark, args.output).path(f"streams/{args.job}")
    job_factories: dict[str, Callable[[], IncrementalJob]] = {
        "listed-users": lambda: ListedUserActivityJob(spark, root, inputs["uid_lists"]),
        "active-browsers": lambda: DailyActiveBrowsersJob(spark, root),
        "user-labels": lambda: UserLabelsJob(spark, root),
        "uploads": lambda: LatestUploadsJob(spark, root),
        "audiences": lambda: IncrementalAudiencesJob(
            spark,
            f"{root}/{args.date}",
            inputs.cutoffs(args.date),
            inputs["identity_map"],
            args.date,
        ),
        "scores": lambda: PopulationScoresJob(spark, root, _load_ensemble(spark, args)),
    }
    stream_df = read_parquet_stream(
        spark, args.landing, SCHEMAS[STREAM_TABLES[args.job]], args.files_per_batch
    )
    job_factories[args.job]().start(stream_df, args.interval).awaitTermination()


@command(
    "status",
    OUTPUT_OPTION,
    date_option("--date", "list this run date only"),
    option("--clear", "empty the log instead", action="store_true"),
)
def run_status(spark: SparkSession, args: Namespace) -> None:
    """List or clear the status log."""
    status_log = Workspace(spark, args.output).status
    if args.clear:
        status_log.clear()
    else:
        _print_rows(
            status_log.read(args.date)
            .drop("config")
            .orderBy(desc("run_date"), "campaign")
        )


@command(
    "report",
    OUTPUT_OPTION,
    option("name", "the report to show (default: list the names)", nargs="?"),
)
def run_report(spark: SparkSession, args: Namespace) -> None:
    """List the available reports, or print one by name."""
    reports = Workspace(spark, args.output).reports
    if args.name:
        _print_rows(reports.read(args.name))
    else:
        print(*reports.names(), sep="\n")


@command(
    "paths",
    OUTPUT_OPTION,
    option("name", "an output, such as published or labels"),
    option(
        "--superseded",
        "list the folders that are no longer in use instead",
        action="store_true",
    ),
)
def run_paths(spark: SparkSession, args: Namespace) -> None:
    """List the directories in the current version of an output."""
    output = Workspace(spark, args.output).output(args.name)
    current_paths = (
        f"{partition}\t{path}"
        for partition in sorted(output.head().parts)
        for path in output.paths([partition])
    )
    print(*(output.superseded() if args.superseded else current_paths), sep="\n")


@command(
    "plan",
    option(
        "name", "one of: %(choices)s", choices=list(get_all_plans()), metavar="NAME"
    ),
    INPUT_OPTIONS[0],
    date_option("--date", "run date, for a query that has one"),
    option(
        "--output",
        "output folder, for a query that writes (default: a new folder in the shared one)",
    ),
    option(
        "--save",
        "write the result to this new Parquet folder (default: show its first rows)",
    ),
)
def run_plan(spark: SparkSession, args: Namespace) -> None:
    """Run a named query."""
    plan = get_all_plans()[args.name]
    plan_kwargs = {
        name: value
        for name, value in (("run_date", args.date), ("output_dir", args.output))
        if value
    }
    if unsupported_args := sorted(
        set(plan_kwargs) - set(inspect.signature(plan).parameters)
    ):
        raise ReachmillError(
            f"{args.name} takes no {' and no '.join(unsupported_args)}"
        )
    result_df = plan(spark, args.input, **plan_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered subcommands."""
    parser = argparse.ArgumentParser(
        prog="reachmill", description="Build, publish and measure ad audiences."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for flag, settings in options:
            subparser.add_argument(flag, **settings)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, or 1 if it raises a `ReachmillError`."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reachmill").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with temporary_checkpoints(spark):
            args.handler(spark, args)
    except ReachmillError as exc:
        log.error("%s", exc)
        return 1
    return 0
