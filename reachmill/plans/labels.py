"""Plans that derive labels, sample weights and cross-validation folds from the ground truth."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reachmill.defaults import POPULATION_SHARES, RUN_DATE
from reachmill.functions.ages import age_as_of, birth_kind
from reachmill.functions.features import SNAPSHOT_KEY
from reachmill.jobs import labelling
from reachmill.jobs.workspace import Workspace
from reachmill.operators import labels, ordered
from reachmill.operators.snapshots import TESTING, TRAINING
from reachmill.sources.label_files import read_demographics, write_demographics
from reachmill.sources.tables import TableCatalog


def scan_demographics(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the ground truth as space-separated text, read it back, and convert birth years and dates to ages."""
    with Workspace(spark, output_dir).output("ground_truth").replacing() as path:
        write_demographics(TableCatalog(spark, data_dir)["demographics"], path)
    birth = col("birth")
    return read_demographics(spark, path).select(
        "line_no",
        "user_id",
        "gender",
        birth_kind(birth).alias("birth_kind"),
        age_as_of(birth, run_date).alias("age"),
    )


def demographic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's gender, age and age groups from their first valid line."""
    return labels.build_demographic_labels(
        TableCatalog(spark, data_dir)["demographics"]
    ).drop("line_no")


def gender_age_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of labelled users by gender and age group."""
    return labels.compute_value_shares(
        demographic_labels(spark, data_dir), ["gender", "age_group"], "user_count"
    )


def label_conflicts(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Find users with conflicting ages, whose labels therefore depend on the file's line order."""
    return labels.label_conflicts(
        TableCatalog(spark, data_dir)["demographics"], run_date
    )


def campaign_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return binary labels marking whether each user is in each active model campaign's age ranges."""
    tables = TableCatalog(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    return labelling.label_campaigns(
        tables["demographics"], tables.settings(run_date), workspace, run_date
    )


def label_age_range(
    spark: SparkSession,
    data_dir: str,
    *,
    low_age: int = 22,
    high_age: int | None = None,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the labels for one age range, with no upper bound if `high_age` is None."""
    demographics = TableCatalog(spark, data_dir)["demographics"]
    return labelling.label_range(
        demographics, Workspace(spark, output_dir), run_date, low_age, high_age
    )


def label_distribution(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Report each campaign's class balance by line count and by user count."""
    tables = TableCatalog(spark, data_dir)
    return labels.label_distribution(
        tables["demographics"], tables.settings(run_date), run_date
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Assign each campaign's labelled users to five shuffled folds, stratified by label."""
    tables = TableCatalog(spark, data_dir)
    labelled_users = labels.build_campaign_labels(
        tables["demographics"], tables.settings(run_date), run_date
    )
    return ordered.assign_stratified_folds(labelled_users, ["campaign", "label"])


def sample_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample weights that match each labelled snapshot's age group distribution to the population."""
    population_shares = list(POPULATION_SHARES["age"])
    columns = (*SNAPSHOT_KEY, "user_id", "age_group")
    snapshots_df = TableCatalog(spark, data_dir)["user_features"].select(*columns)
    has_valid_age_group = col("age_group").between(0, len(population_shares) - 1)
    labelled_df = snapshots_df.filter(
        col("snapshot_role").isin(TRAINING, TESTING) & has_valid_age_group
    )
    return labels.reweight(
        labelled_df, SNAPSHOT_KEY, "age_group", lit(population_shares)
    ).select(*columns, "weight")
