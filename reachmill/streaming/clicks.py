"""Streaming jobs that process the clickstream."""

from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lit, xxhash64

from reachmill.defaults import SNAPSHOT_LAG_DAYS
from reachmill.functions.text import is_non_empty
from reachmill.operators.identity import (
    merge_browser_activity,
    get_listed_browser_activity,
)
from reachmill.operators.scaling import (
    collect_bounded,
    create_local_table,
    prefilter_by_keys,
)
from reachmill.sources.stored_tables import KeyedTable, StoredTable
from reachmill.sources.versioned import UNPARTITIONED_KEY
from reachmill.streaming.feeds import IncrementalJob

# Per-day expressions cost one comparison per row and day, so they are only used for batches of up to 31 days.
MAX_DAY_PREDICATES = 31

MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def _dedup_range_predicate(time_ranges: list[Row]) -> str:
    """Build a SQL predicate for stored clicks that a batch could duplicate, from its daily min and max `logged_at`."""
    if len(time_ranges) > MAX_DAY_PREDICATES:
        return f"logged_at between {min(start for _, start, _ in time_ranges)} and {max(end for _, _, end in time_ranges)}"
    predicates = (
        f"(event_date = date'{day}' and logged_at between {start} and {end})"
        for day, start, end in time_ranges
    )
    return " or ".join(predicates)


class ListedUserActivityJob(IncrementalJob):
    """Tracks the first-seen date, last-seen date and click count of each browser in the ID lists."""

    rereads_batch = True

    def __init__(self, spark: SparkSession, root: str, uid_lists: DataFrame) -> None:
        super().__init__(spark, root)
        self.uid_lists = uid_lists
        self.table = KeyedTable(
            spark,
            f"{self.root}/activity",
            "list_name string, browser_id string, first_seen date, last_seen date, click_count bigint",
            combine=lambda df: merge_browser_activity(df, ["list_name", "browser_id"]),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("browser_id", "event_date")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            get_listed_browser_activity(
                prefilter_by_keys(self.uid_lists, batch_df, "browser_id"), batch_df
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.table.read()


class DailyActiveBrowsersJob(IncrementalJob):
    """Counts distinct clicks and browsers per day, and the clicks that arrived too late for the daily run.

    Two deduplication tables, partitioned by day, hold the clicks and browsers already counted and their batch IDs.
    Each batch appends its new rows, counts them during the write, and adds the counts to the totals. Only the
    partitions for days in the batch are read.
    """

    rereads_batch = True

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        click_key_ddl = (
            "logged_at bigint, event_date date, hash_1 bigint, hash_2 bigint"
        )
        totals_ddl = "event_date date, click_count bigint, browser_count bigint, late_count bigint"
        browser_key_ddl = "browser_id string, event_date date"
        self.clicks = StoredTable(
            spark,
            f"{self.root}/clicks",
            f"{click_key_ddl}, batch_id bigint",
            "event_date",
        )
        self.browsers = StoredTable(
            spark,
            f"{self.root}/browsers",
            f"{browser_key_ddl}, batch_id bigint",
            "event_date",
        )
        self.days = StoredTable(spark, f"{self.root}/days", totals_ddl)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Reduce each click's string columns, which can be kilobytes long, to a 128-bit hash.

        `logged_at` is converted to epoch microseconds, as Spark cannot push `timestamp_ntz` filters down to Parquet.
        """
        string_cols = [F.col(name) for name in ("browser_id", "hostname", "request")]
        hash_inputs = [*string_cols, *(col.isNull() for col in string_cols)]
        hash_cols = (
            xxhash64(lit(seed), *hash_inputs).alias(f"hash_{seed}") for seed in (1, 2)
        )
        logged_at_micros = expr(
            "(logged_at - timestamp_ntz'1970-01-01') div interval '0.000001' second as logged_at"
        )
        return stream_df.filter(is_non_empty(F.col("browser_id"))).select(
            "browser_id", logged_at_micros, "event_date", *hash_cols
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        time_ranges = collect_bounded(
            batch_df.groupBy("event_date").agg(F.min("logged_at"), F.max("logged_at"))
        )
        if not time_ranges or self.days.has_batch(batch_id):
            return
        days = [day.isoformat() for day, _, _ in time_ranges]

        existing_clicks_df = self.clicks.read(days).filter(
            _dedup_range_predicate(time_ranges)
        )
        is_late = f"logged_at >= (unix_date(event_date) + {SNAPSHOT_LAG_DAYS}) * {MICROS_PER_DAY}"
        click_counts_df = self._add(
            self.clicks,
            existing_clicks_df,
            batch_df,
            batch_id,
            days,
            click_count="true",
            late_count=is_late,
        )
        existing_browsers_df = prefilter_by_keys(
            self.browsers.read(days), batch_df, "browser_id"
        )
        browser_counts_df = self._add(
            self.browsers,
            existing_browsers_df,
            batch_df,
            batch_id,
            days,
            browser_count="true",
        )

        counts_df = self.days.read().unionByName(
            click_counts_df.unionByName(browser_counts_df, allowMissingColumns=True)
        )
        totals_df = counts_df.groupBy("event_date").agg(
            *(F.sum(name).alias(name) for name in counts_df.columns[1:])
        )
        self.days.write(totals_df, replacing=[UNPARTITIONED_KEY], batch_id=batch_id)

    def _add(
        self,
        table: StoredTable,
        existing_df: DataFrame,
        batch_df: DataFrame,
        batch_id: int,
        days: list[str],
        **conditions: str,
    ) -> DataFrame:
        """Append the batch rows missing from `existing_df`, and return their daily counts for each SQL condition."""
        tagged_df = batch_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        keys = table.schema.names[:-1]
        if len(days) > MAX_DAY_PREDICATES:
            table.append_new(tagged_df, keys, existing_df)
            added_by_day = (
                table.read(days)
                .filter(F.col("batch_id") == batch_id)
                .groupBy("event_date")
            )
            return added_by_day.agg(
                *(
                    count_if(expr(condition)).alias(name)
                    for name, condition in conditions.items()
                )
            )

        metrics = [
            expr(
                f"count(if(event_date = date'{day}' and {condition}, 1, null)) as `{name} {day}`"
            )
            for day in days
            for name, condition in conditions.items()
        ]
        # Rows written by a failed attempt at this batch were never added to the totals, so treat them as new on replay.
        observed = table.append_new(
            tagged_df, keys, existing_df.filter(F.col("batch_id") != batch_id), metrics
        )
        rows = [
            (
                date.fromisoformat(day),
                *(observed[f"{name} {day}"] for name in conditions),
            )
            for day in days
        ]
        return create_local_table(
            self.spark,
            rows,
            ", ".join(["event_date date", *(f"{name} bigint" for name in conditions)]),
        )

    def result(self) -> DataFrame:
        return self.days.read()
