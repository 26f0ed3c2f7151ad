"""Persistent history of campaign statuses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reachmill.operators.status import get_latest_records
from reachmill.sources.stored_tables import StoredTable
from reachmill.sources.tables import SCHEMAS


class StatusLog:
    """Status table with one record per campaign and run date. All writes are atomic."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = StoredTable(
            spark,
            root,
            f"{SCHEMAS['status_log']}, error string",
            part_column="run_date",
        )

    def import_history(self, appended_log: DataFrame) -> None:
        """Overwrite the dates found in an append-only log, deduplicating reruns to each campaign's latest record."""
        records = get_latest_records(appended_log).withColumn(
            "error", lit(None).cast("string")
        )
        self.table.write(records, replacing=self.table.parts_of(appended_log))

    def record(self, run_date: date, records: DataFrame) -> None:
        """Overwrite the `run_date` partition, leaving other partitions untouched."""
        self.table.write(records, replacing=[run_date.isoformat()])

    def read(self, run_date: date | None = None) -> DataFrame:
        return self.table.read(None if run_date is None else [run_date.isoformat()])

    def clear(self) -> None:
        self.table.clear()
