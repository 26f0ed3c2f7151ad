"""Plans that measure audience size, overlap, churn and accuracy."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reachmill.defaults import BALANCED_THRESHOLD, RUN_DATE
from reachmill.functions.probabilities import any_flag_set
from reachmill.jobs.workspace import Workspace
from reachmill.operators import audiences, identity, overlap, sketches, traffic
from reachmill.operators.labels import build_age_label_lookup, get_user_ages
from reachmill.operators.scores import filter_scored, filter_valid_predictions
from reachmill.operators.snapshots import POPULATION
from reachmill.operators.staged_files import audit_latest_files, build_file_audiences
from reachmill.sources.stored_tables import StoredTable
from reachmill.sources.tables import TableCatalog
from reachmill.sources.versioned import UNPARTITIONED_KEY


def _load_staged_audiences(tables: TableCatalog, run_date: date) -> DataFrame:
    lines = tables["audience_lines"]
    return build_file_audiences(
        audit_latest_files(tables.settings(run_date), lines, run_date), lines
    )


def _store_and_load_sketches(tables: TableCatalog, output_dir: str | None) -> DataFrame:
    path = Workspace(tables.spark, output_dir).path("category_sketches")
    table = StoredTable(tables.spark, path, sketches.SKETCH_SCHEMA)
    table.write(
        sketches.category_sketches(tables["audience_lines"]),
        replacing=[UNPARTITIONED_KEY],
    )
    return table.read()


def audience_funnel(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count the users scored, selected and resolved to browsers for each campaign and tier."""
    tables = TableCatalog(spark, data_dir)
    scores = tables.scores(run_date, POPULATION)
    return audiences.audience_funnel(
        scores, tables.cutoffs(run_date), tables["identity_map"]
    )


def audience_churn(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count the browsers retained, added and dropped in each model audience since the previous day."""
    tables = TableCatalog(spark, data_dir)
    days = (run_date - timedelta(days=1), run_date)
    scores = DataFrame.union(*(tables.scores(day, POPULATION) for day in days))
    cutoffs = DataFrame.union(
        *(tables.cutoffs(day).withColumn("snapshot_date", lit(day)) for day in days)
    )
    members = audiences.build_audiences(
        scores, cutoffs, tables["identity_map"], on=["campaign", "snapshot_date"]
    )
    return overlap.compute_churn(members, is_new=col("snapshot_date") == lit(run_date))


def audience_coverage_report(
    spark: SparkSession,
    data_dir: str,
    *,
    age_groups: Sequence[int] = (2, 3),
    run_date: date = RUN_DATE
) -> DataFrame:
    """Compare each campaign's audience with the legacy release's segment for `age_groups` (25-44 by default)."""
    tables = TableCatalog(spark, data_dir)
    legacy_scores = tables["class_scores"].filter(col("task") == "age")
    return overlap.build_coverage_report(
        legacy_scores.withColumn("is_member", any_flag_set(col("flags"), age_groups)),
        filter_scored(tables.scores(run_date, POPULATION)).withColumn(
            "is_member", col("p") > BALANCED_THRESHOLD
        ),
    )


def segment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gender and age segment's population share under the legacy release and the current model."""
    return overlap.segment_coverage(
        filter_valid_predictions(TableCatalog(spark, data_dir)["class_scores"])
    )


def identity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each day's population the identity map resolves to browsers."""
    tables = TableCatalog(spark, data_dir)
    populations = tables["user_features"].filter(col("snapshot_role") == POPULATION)
    return identity.identity_coverage(populations, tables["identity_map"])


def audience_overlap_matrix(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the exact pairwise overlap between published categories."""
    return overlap.compute_overlap_matrix(
        _load_staged_audiences(TableCatalog(spark, data_dir), run_date)
    )


def audience_on_target_rate(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the share of each published model audience's labeled users who are in the target age range."""
    tables = TableCatalog(spark, data_dir)
    return overlap.compute_on_target_rates(
        _load_staged_audiences(tables, run_date),
        get_user_ages(tables["demographics"], run_date),
        build_age_label_lookup(tables.settings(run_date)),
        tables["identity_map"],
    )


def audience_click_reach(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the daily inventory (active browsers and clicks) of each published category."""
    tables = TableCatalog(spark, data_dir)
    return traffic.compute_click_reach(
        _load_staged_audiences(tables, run_date), tables["click_log"]
    )


def audience_top_sites(
    spark: SparkSession, data_dir: str, *, places: int = 10, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the top sites for each published category, ranked by distinct browsers reached."""
    tables = TableCatalog(spark, data_dir)
    return traffic.get_top_sites(
        _load_staged_audiences(tables, run_date), tables["click_log"], places
    )


def approx_audience_reach(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct browsers ever staged per category, with the overall total as category -1."""
    sketches_df = _store_and_load_sketches(TableCatalog(spark, data_dir), output_dir)
    return sketches.estimate_reach(
        sketches_df.unionByName(sketches.combine_sketches(sketches_df))
    )


def approx_audience_overlap(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate the union and intersection sizes for every pair of categories ever staged."""
    return sketches.estimate_overlaps(
        _store_and_load_sketches(TableCatalog(spark, data_dir), output_dir)
    )
