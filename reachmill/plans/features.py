"""Plans that process the wide feature snapshots."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reachmill.concurrency import run_concurrently
from reachmill.defaults import RUN_DATE
from reachmill.functions.features import (
    AGE_AFFINITY,
    FEATURES,
    GENDER_AFFINITY,
    LABEL_COLUMNS,
    SNAPSHOT_KEY,
    TOPICS,
    feature_name,
    feature_sum,
    missing_count,
    vector_checksums,
)
from reachmill.functions.ids import split_bucket, split_side
from reachmill.jobs import datasets
from reachmill.jobs.workspace import Workspace
from reachmill.operators import snapshots
from reachmill.operators.labels import (
    build_demographic_labels,
    build_age_label_lookup,
    get_user_ages,
)
from reachmill.operators.scaling import spread
from reachmill.operators.snapshots import POPULATION, ROW_KEY, TESTING, TRAINING
from reachmill.sources.snapshot_files import (
    SHARD_COLUMNS,
    read_shards,
    read_snapshot,
    write_snapshots,
)
from reachmill.sources.tables import TableCatalog


def scan_feature_shards(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the snapshots as gzip CSV shards, load them with the declared schema, and profile every feature."""
    columns = (*SHARD_COLUMNS, *SNAPSHOT_KEY)
    with Workspace(spark, output_dir).output("feature_shards").replacing() as path:
        write_snapshots(spread(TableCatalog(spark, data_dir)["user_features"]), path)
    return snapshots.profile_features(read_shards(spark, path, columns))


def scan_features_auto(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export labelled snapshots as Parquet and the others as unlabelled CSV, then load all with a common schema."""
    features_df = TableCatalog(spark, data_dir)["user_features"]
    role = col("snapshot_role")
    exports = {
        "training.parquet": features_df.filter(role == TRAINING),
        "testing.parq": features_df.filter(role == TESTING),
        "population.csv": spread(
            features_df.filter(~role.isin(TRAINING, TESTING)).drop(*LABEL_COLUMNS)
        ),
    }
    with Workspace(spark, output_dir).output("snapshots").replacing() as export_dir:

        def export_and_load(name: str) -> DataFrame:
            write_snapshots(exports[name], f"{export_dir}/{name}")
            return read_snapshot(spark, f"{export_dir}/{name}", keys=SNAPSHOT_KEY)

        loaded_df = reduce(
            DataFrame.union, run_concurrently(spark, export_and_load, exports).values()
        )
    present_count = (len(FEATURES) - missing_count()).alias("present_count")
    return loaded_df.select(
        *ROW_KEY, *LABEL_COLUMNS, present_count, feature_sum().alias("feature_sum")
    )


def snapshot_readiness(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = RUN_DATE - timedelta(days=6),
    last_day: date = RUN_DATE + timedelta(days=4),
) -> DataFrame:
    """Report, for each day, whether the snapshots from two days earlier are available for training and scoring."""
    return snapshots.snapshot_readiness(
        TableCatalog(spark, data_dir)["user_features"], first_day, last_day
    )


def hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign users to an 80/20 train/test split that depends only on the user id, so it is stable across runs."""
    users = TableCatalog(spark, data_dir)["user_features"].select("user_id").distinct()
    return users.withColumn("bucket", split_bucket(col("user_id"))).withColumn(
        "side", split_side(col("bucket"))
    )


def normalize_topics(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write complete rows with topic weights normalised by document count; return the non-zero shares."""
    complete_df = snapshots.drop_incomplete(
        TableCatalog(spark, data_dir)["user_features"]
    )
    normalized_df = datasets.write_normalized_snapshots(
        complete_df, Workspace(spark, output_dir).output("topic_shares"), TOPICS
    )
    exploded_df = snapshots.explode_features(normalized_df, TOPICS.columns, ROW_KEY)
    return exploded_df.filter(col("value") != 0).withColumnRenamed("position", "topic")


def normalize_affinity(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all rows with affinities normalised by visit count; return both gender shares and non-zero age shares."""
    output = Workspace(spark, output_dir).output("affinity_shares")
    normalized_df = datasets.write_normalized_snapshots(
        TableCatalog(spark, data_dir)["user_features"],
        output,
        GENDER_AFFINITY,
        AGE_AFFINITY,
    )
    affinity_columns = GENDER_AFFINITY.columns + AGE_AFFINITY.columns
    is_gender_or_nonzero = (col("position") < len(GENDER_AFFINITY.columns)) | (
        col("value") != 0
    )
    exploded_df = snapshots.explode_features(
        normalized_df, affinity_columns, ROW_KEY
    ).filter(is_gender_or_nonzero)
    return exploded_df.select(
        *ROW_KEY,
        feature_name(col("position"), affinity_columns).alias("feature"),
        "value",
    )


def match_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write population feature vectors joined to their true gender and age group; return two checksums per vector."""
    tables = TableCatalog(spark, data_dir)
    population = tables.snapshot(run_date, POPULATION)
    labels = build_demographic_labels(tables["demographics"])
    labelled_df = datasets.write_labelled_vectors(
        population, labels, Workspace(spark, output_dir)
    )
    value_sum, position_sum = vector_checksums(col("features"))
    return labelled_df.select(
        "user_id",
        *LABEL_COLUMNS,
        value_sum.alias("feature_sum"),
        position_sum.alias("position_sum"),
    )


def relabel_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write every campaign's training and testing set; return each row's label and the sum of its features."""
    tables = TableCatalog(spark, data_dir)
    output = Workspace(spark, output_dir).output("campaign_sets")
    datasets.write_campaign_datasets(
        tables.snapshot(run_date, TRAINING, TESTING),
        get_user_ages(tables["demographics"], run_date),
        tables.settings(run_date),
        output,
    )
    campaign_datasets = datasets.read_campaign_datasets(output)
    return campaign_datasets.select(
        "campaign", "snapshot_role", "user_id", "label", "feature_sum"
    )


def training_funnel(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count each campaign's snapshot rows before and after dropping those with missing labels or features."""
    tables = TableCatalog(spark, data_dir)
    return snapshots.training_funnel(
        tables.snapshot(run_date, TRAINING, TESTING),
        get_user_ages(tables["demographics"], run_date),
        build_age_label_lookup(tables.settings(run_date)),
    )
