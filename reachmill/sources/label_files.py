"""Read and write ground-truth data and the label files derived from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from reachmill.operators.labels import first_line_per_user
from reachmill.sources.delimited import csv_reader, csv_writer
from reachmill.sources.subfolders import restore_partition_columns
from reachmill.sources.tables import SCHEMAS

# Label files always name the label column `age_group`, regardless of what it represents.
_LABEL_SCHEMA = "user_id string, age_group int"


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add an increasing, non-consecutive `line_no` to a single file's lines; its splits are read in order."""
    return lines.select(monotonically_increasing_id().alias("line_no"), "*")


def read_ground_truth(spark: SparkSession, path: str) -> DataFrame:
    """Read an external file of space-separated `user_id gender birth` lines as a `demographics` table."""
    return _with_line_numbers(
        csv_reader(spark, "user_id string, gender int, birth string").csv(path, sep=" ")
    )


def write_demographics(demographics: DataFrame, path: str) -> None:
    """Write space-separated shards with a leading `line_no` column to preserve row order across shards."""
    csv_writer(demographics.select("line_no", "user_id", "gender", "birth")).csv(
        path, sep=" "
    )


def read_demographics(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by `write_demographics`; empty fields become null."""
    return csv_reader(spark, SCHEMAS["demographics"], own_output=True).csv(
        path, sep=" "
    )


def write_labels(
    labels: DataFrame, path: str, by: Sequence[str] = (), compression: str = "gzip"
) -> None:
    """Write `user_id` and `label` to a new folder as CSV with the header `user_id,age_group`."""
    df = labels.select(*by, "user_id", col("label").alias("age_group"))
    csv_writer(df, by).csv(path, header=True, compression=compression)


def read_labels(spark: SparkSession, path: str, by: Sequence[str] = ()) -> DataFrame:
    """Read a plain or gzip folder written by `write_labels`, keeping IDs as strings."""
    schema = ", ".join([_LABEL_SCHEMA, *(f"{name} string" for name in by)])
    df = csv_reader(spark, schema, own_output=True).csv(path, header=True)
    return (
        restore_partition_columns(df, by)
        .select(*by, "user_id", col("age_group").alias("label"))
        .fillna("")
    )


def read_supplied_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read `(user_id, label)` from a plain or gzip label file, deduplicated to each user's first line."""
    lines = _with_line_numbers(csv_reader(spark, _LABEL_SCHEMA).csv(path, header=True))
    return (
        first_line_per_user(lines)
        .select("user_id", col("age_group").alias("label"))
        .dropna()
    )
