"""Plans that process the click log."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reachmill.defaults import RUN_DATE
from reachmill.jobs.identity import export_listed_users, update_hashed_ids
from reachmill.jobs.workspace import Workspace
from reachmill.operators.traffic import aggregate_site_traffic
from reachmill.sources.tables import TableCatalog


def normalize_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic per site, normalising the www variants of each hostname."""
    return aggregate_site_traffic(TableCatalog(spark, data_dir)["click_log"])


def export_active_listed_users(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: date = RUN_DATE - timedelta(days=14),
    last_date: date = RUN_DATE - timedelta(days=1),
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the listed users who clicked in a date range, each with a hashed id."""
    tables = TableCatalog(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    return export_listed_users(
        tables["uid_lists"], tables["click_log"], first_date, last_date, workspace
    )


def hash_user_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    first_load_until: date = RUN_DATE - timedelta(days=7),
    output_dir: str | None = None,
) -> DataFrame:
    """Build the raw-to-hashed id table from clicks logged before `first_load_until`, then upsert the later ones."""
    clicks = TableCatalog(spark, data_dir)["click_log"]
    workspace = Workspace(spark, output_dir)
    is_initial_load = col("logged_at") < lit(first_load_until).cast("timestamp_ntz")
    update_hashed_ids(clicks.filter(is_initial_load), workspace)
    return update_hashed_ids(clicks.filter(~is_initial_load), workspace)
