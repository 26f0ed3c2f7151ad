"""Streaming job that builds user labels from ground-truth demographics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reachmill.defaults import GROUND_TRUTH_DATE
from reachmill.operators.labels import build_demographic_labels, first_line_per_user
from reachmill.sources.stored_tables import KeyedTable
from reachmill.streaming.feeds import IncrementalJob


class UserLabelsJob(IncrementalJob):
    """Maintains each user's gender and age group from their lowest valid `line_no`, regardless of arrival order."""

    def __init__(
        self, spark: SparkSession, root: str, as_of: date = GROUND_TRUTH_DATE
    ) -> None:
        super().__init__(spark, root)
        self.as_of = as_of
        schema = "user_id string, line_no bigint, gender int, age_group int"
        self.table = KeyedTable(
            spark, f"{self.root}/labels", schema, combine=first_line_per_user
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        labels_df = build_demographic_labels(batch_df, self.as_of)
        self.table.upsert(
            labels_df.select("user_id", "line_no", "gender", "age_group"), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read()
