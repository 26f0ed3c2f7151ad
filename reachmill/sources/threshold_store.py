"""Storage for the per-class thresholds selected for the general gender and age models."""

from pyspark.sql import DataFrame, SparkSession

from reachmill.sources.stored_tables import StoredTable
from reachmill.sources.versioned import UNPARTITIONED_KEY

SCHEMA = "task string, cls int, model_name string, main_threshold double, f1_threshold double"


class ThresholdStore:
    """Stores each task's model name and two threshold vectors: the main one and the F1-optimal one."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = StoredTable(spark, root, SCHEMA)

    def save(self, thresholds_df: DataFrame) -> None:
        self.table.write(thresholds_df, replacing=[UNPARTITIONED_KEY])

    def load(self) -> DataFrame:
        return self.table.read()
