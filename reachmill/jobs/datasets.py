"""Jobs that write prepared feature datasets for modelling and analysis."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from reachmill.functions.features import FeatureFamily, feature_sum
from reachmill.jobs.workspace import Workspace
from reachmill.operators.labels import attach_labels, build_age_label_lookup
from reachmill.operators.scaling import spread
from reachmill.operators.snapshots import (
    feature_columns,
    join_labels,
    normalize,
    with_known_age,
)
from reachmill.sources.versioned import VersionedDataset


def _write_and_reload(df: DataFrame, output: VersionedDataset) -> DataFrame:
    with output.replacing() as path:
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_normalized_snapshots(
    snapshots: DataFrame, output: VersionedDataset, *families: FeatureFamily
) -> DataFrame:
    """Normalize the feature families' sums to shares, then write and return the snapshots with all columns."""
    return _write_and_reload(normalize(spread(snapshots), *families), output)


def write_labelled_vectors(
    snapshot: DataFrame, labels: DataFrame, workspace: Workspace
) -> DataFrame:
    """Write the feature vectors of complete rows joined to user labels, and report the matched row count."""
    matched_df = _write_and_reload(
        join_labels(snapshot, labels), workspace.output("labelled_vectors")
    )
    snapshot_count = snapshot.agg(count("*")).scalar().alias("snapshot_rows")
    counts = matched_df.agg(count("*").alias("matched_rows")).select(
        snapshot_count, "matched_rows"
    )
    workspace.reports.write("label_matching/row_counts", counts)
    return matched_df


def write_campaign_datasets(
    snapshots: DataFrame, ages: DataFrame, settings: DataFrame, output: VersionedDataset
) -> None:
    """Write all campaign datasets as one shared copy of the complete rows with ages, plus the campaign settings.

    Each row includes `feature_sum`, a checksum that consumers can use to verify the features they read.
    """
    features_df = with_known_age(spread(snapshots), ages).withColumn(
        "feature_sum", feature_sum(feature_columns(snapshots))
    )
    with output.replacing() as path:
        features_df.write.parquet(f"{path}/rows")
        settings.write.parquet(f"{path}/settings")


def read_campaign_datasets(dataset: VersionedDataset) -> DataFrame:
    """Return one row per campaign and stored row, with all features and the campaign's `label`."""
    reader, path = dataset.spark.read, dataset.path()
    age_labels = build_age_label_lookup(reader.parquet(f"{path}/settings"))
    return attach_labels(reader.parquet(f"{path}/rows"), age_labels).drop("age")
