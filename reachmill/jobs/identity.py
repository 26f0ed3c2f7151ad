"""Jobs that derive hashed IDs from the click log."""

from datetime import date

from pyspark.sql import DataFrame

from reachmill.jobs.workspace import Workspace
from reachmill.operators.identity import (
    get_active_listed_users,
    merge_browser_activity,
    hashed_ids,
)
from reachmill.sources.delimited import csv_reader, csv_writer
from reachmill.sources.stored_tables import KeyedTable
from reachmill.sources.subfolders import restore_partition_columns


def export_listed_users(
    uid_lists: DataFrame,
    clicks: DataFrame,
    start_date: date,
    end_date: date,
    workspace: Workspace,
) -> DataFrame:
    """Write each list's active browsers and their hashed IDs to `listed_users` as gzip CSV with a header."""
    users = get_active_listed_users(uid_lists, clicks, start_date, end_date)
    with workspace.output("listed_users").replacing() as path:
        csv_writer(users, ["list_name"]).csv(path, header=True, compression="gzip")
    exported_df = csv_reader(
        workspace.spark, users.schema.toDDL(), own_output=True
    ).csv(path, header=True)
    return restore_partition_columns(exported_df, ["list_name"]).select(*users.columns)


def hashed_id_table(workspace: Workspace) -> KeyedTable:
    """Return the table of all observed browsers. Each incremental load writes only the browsers in its batch."""
    return KeyedTable(
        workspace.spark,
        workspace.path("hashed_ids"),
        "browser_id string, user_id string, first_seen date, last_seen date",
        combine=lambda df: merge_browser_activity(df, ["browser_id", "user_id"]),
    )


def update_hashed_ids(clicks: DataFrame, workspace: Workspace) -> DataFrame:
    """Upsert a batch of clicks into the hashed ID table and return the table. The upsert is idempotent."""
    table = hashed_id_table(workspace)
    table.upsert(hashed_ids(clicks))
    return table.read()
