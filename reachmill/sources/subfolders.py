"""Partition directories with ASCII-safe names, such as one per campaign.

Spark does not escape non-ASCII characters in directory names, and a JVM without a UTF-8 locale cannot create
such directories. Values containing non-ASCII characters or `~` are therefore URL-encoded, with `~` in place
of `%`; all other values are unchanged.
"""

from collections.abc import Sequence
from urllib.parse import unquote, unquote_plus

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    octet_length,
    translate,
    url_decode,
    url_encode,
    when,
)

from reachmill.sources import storage

# The directory name Spark uses for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _get_string_partition_columns(
    df: DataFrame, partition_cols: Sequence[str]
) -> list[str]:
    return [
        name
        for name, data_type in df.dtypes
        if name in partition_cols and data_type == "string"
    ]


def partitioned_writer(df: DataFrame, partition_cols: Sequence[str]) -> DataFrameWriter:
    """Return a writer partitioned by `partition_cols`, with string partition values encoded as needed."""

    def encode_value(value: Column) -> Column:
        is_safe = (octet_length(value) == length(value)) & ~value.contains("~")
        return when(is_safe, value).otherwise(translate(url_encode(value), "%", "~"))

    return df.withColumns(
        {
            name: encode_value(col(name))
            for name in _get_string_partition_columns(df, partition_cols)
        }
    ).write.partitionBy(*partition_cols)


def restore_partition_columns(
    df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Decode the partition columns of data written by `partitioned_writer` back to their original values."""

    def decode_value(value: Column) -> Column:
        return when(
            value.contains("~"), url_decode(translate(value, "~", "%"))
        ).otherwise(value)

    string_cols = _get_string_partition_columns(df, partition_cols)
    return df.withColumns(
        {name: coalesce(decode_value(col(name)), lit("")) for name in string_cols}
    )


def list_partition_dirs(
    spark: SparkSession, base_path: str, column: str
) -> dict[str, str]:
    """Map each decoded partition value of `column` to the directory that `partitioned_writer` created for it."""

    def parse_partition_value(dir_name: str) -> str:
        value = unquote(dir_name.removeprefix(f"{column}=")).replace(
            _HIVE_DEFAULT_PARTITION, ""
        )
        return unquote_plus(value.replace("~", "%")) if "~" in value else value

    dir_names = [
        name
        for name in storage.list_names(spark, base_path)
        if name.startswith(f"{column}=")
    ]
    return {parse_partition_value(name): f"{base_path}/{name}" for name in dir_names}
