"""Read and write campaign settings as a folder of JSON files, one object per file."""

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from reachmill.operators.scaling import collect_bounded, materialize_if_small
from reachmill.sources import storage
from reachmill.sources.tables import CAMPAIGN_FIELDS

# Maps `campaigns` table columns to their JSON keys, where the names differ.
JSON_KEYS = {
    "campaign": "name",
    "cate_id": "cateID",
    "cate_id2": "cateID2",
    "low_age": "low",
    "high_age": "high",
}


@dataclass(frozen=True)
class CampaignFolder:
    """The parsed settings as a `campaigns` table, and the names of the unreadable files."""

    campaigns: DataFrame
    unreadable: list[str]


def write_campaign_files(campaigns: DataFrame, folder: str) -> None:
    """Write one JSON file per campaign to a new folder, omitting null fields."""
    campaigns.withColumnsRenamed(JSON_KEYS).write.option("maxRecordsPerFile", 1).json(
        folder, ignoreNullFields=True
    )


def read_campaign_files(spark: SparkSession, folder: str) -> CampaignFolder:
    """Read every `*.json` in a folder, skipping and reporting files that are empty, malformed or missing `name`."""
    table_schema = StructType.fromDDL(CAMPAIGN_FIELDS)
    fields = [
        StructField(JSON_KEYS.get(field.name, field.name), field.dataType)
        for field in table_schema
    ]
    json_schema = StructType([*fields, StructField("malformed", StringType())])
    raw_df = spark.read.schema(json_schema).json(
        folder,
        multiLine=True,
        pathGlobFilter="*.json",
        columnNameOfCorruptRecord="malformed",
    )
    parsed_df = materialize_if_small(raw_df.select("*", "_metadata.file_name"))
    valid_df = parsed_df.filter(col("malformed").isNull() & col("name").isNotNull())
    valid_files = {unquote(row.file_name) for row in collect_bounded(valid_df)}
    json_files = [
        name for name in storage.list_names(spark, folder) if name.endswith(".json")
    ]
    return CampaignFolder(
        campaigns=valid_df.select(
            *(col(JSON_KEYS.get(name, name)).alias(name) for name in table_schema.names)
        ),
        unreadable=[name for name in json_files if name not in valid_files],
    )
