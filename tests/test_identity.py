"""Tests for ID hashing and the deterministic train/test split."""

import re
import zlib

import pytest
from pyspark.sql.functions import lit, raise_error

from reachmill.jobs.identity import hashed_id_table, update_hashed_ids
from reachmill.plans import clicks, features
from reachmill.plans.clicks_sql import ACTIVE_LISTED_BROWSERS, BROWSERS_SEEN
from reachmill.sources.tables import TableCatalog
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    database,
    collect_sorted_rows,
    read_gzip_lines,
)


def test_hashed_ids_are_unique_and_consistent_across_jobs(spark, tables_dir, workspace):
    hashed_df = clicks.hash_user_ids(spark, tables_dir)
    assert_matches_sql(hashed_df.drop("user_id"), BROWSERS_SEEN, tables_dir)
    hashes = dict(collect_sorted_rows(hashed_df, "browser_id", "user_id"))
    assert len(set(hashes.values())) == len(hashes)
    assert all(-(2**63) <= int(user_id) < 2**63 for user_id in hashes.values())

    export_df = clicks.export_active_listed_users(
        spark, tables_dir, output_dir=workspace.root
    )
    assert_matches_sql(export_df.drop("user_id"), ACTIVE_LISTED_BROWSERS, tables_dir)
    assert all(hashes[row.browser_id] == row.user_id for row in export_df.collect())
    assert (
        "browser_id,user_id" in read_gzip_lines(workspace.output("listed_users").path())
    ) == bool(hashes)


def test_repeated_or_failed_merge_leaves_table_unchanged(spark, data_dir, workspace):
    click_log = TableCatalog(spark, data_dir)["click_log"]
    initial_rows = collect_sorted_rows(update_hashed_ids(click_log, workspace))
    assert collect_sorted_rows(update_hashed_ids(click_log, workspace)) == initial_rows
    with pytest.raises(Exception, match="stopped"):
        update_hashed_ids(
            click_log.withColumn("event_date", raise_error("stopped").cast("date")),
            workspace,
        )
    assert collect_sorted_rows(hashed_id_table(workspace).read()) == initial_rows


def test_incremental_load_writes_only_browsers_in_batch(spark, data_dir, workspace):
    click_log = TableCatalog(spark, data_dir)["click_log"]
    browser_count = update_hashed_ids(click_log, workspace).count()
    assert (
        update_hashed_ids(
            click_log.withColumn("browser_id", lit("new")), workspace
        ).count()
        == browser_count + 1
    )
    assert spark.read.parquet(workspace.output("hashed_ids").path()).count() == 1


def test_hash_split(spark, tables_dir):
    def expected_bucket(user_id):
        is_int64 = (
            re.fullmatch("-?[0-9]+", user_id) and -(2**63) <= int(user_id) < 2**63
        )
        return (int(user_id) if is_int64 else zlib.crc32(user_id.encode())) % 100

    users = [
        row[0]
        for row in database(tables_dir)
        .sql("SELECT DISTINCT user_id FROM user_features")
        .fetchall()
    ]
    expected = [
        (user, expected_bucket(user), "train" if expected_bucket(user) < 80 else "test")
        for user in users
    ]
    assert_rows_equal(features.hash_split(spark, tables_dir), expected)
