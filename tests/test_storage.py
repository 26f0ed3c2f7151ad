"""Tests for atomic commits of versioned outputs and for scratch data in the shared folder."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from reachmill import scratch
from reachmill.errors import ConcurrentWriteError, ReachmillError
from reachmill.operators.scaling import create_local_table
from reachmill.sources import storage
from reachmill.sources.stored_tables import KeyedTable, StoredTable
from reachmill.sources.versioned import VersionedDataset
from tests.support import assert_rows_equal, table


def test_failed_write_is_not_committed_and_superseded_paths_are_retained(
    spark, tmp_path
):
    dataset = VersionedDataset(spark, str(tmp_path))
    assert dataset.path() is None
    with dataset.replacing() as first_path:
        Path(first_path).mkdir(parents=True)
    with pytest.raises(RuntimeError), dataset.replacing() as failed_path:
        Path(failed_path).mkdir()
        raise RuntimeError
    assert dataset.paths() == [first_path]
    with dataset.replacing() as second_path:
        Path(second_path).mkdir()
    assert dataset.paths() == [second_path]
    assert sorted(dataset.superseded()) == sorted([first_path, failed_path])


def test_head_returns_latest_commit_for_any_history_length(spark, tmp_path):
    dataset = VersionedDataset(spark, str(tmp_path))
    for version in range(1, 20):
        dataset.commit({}, notes={"seen": version})
        assert (dataset.head().number, dataset.head().notes) == (
            version,
            {"seen": version},
        )


def test_partition_is_compacted_after_many_appends(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("reachmill.sources.stored_tables.MAX_FOLDERS_PER_PART", 2)
    stored_table = StoredTable(spark, str(tmp_path), "id bigint")
    for batch_id in range(3):
        stored_table.write(spark.range(1), batch_id=batch_id)
    assert len(stored_table.folder.paths()) == 1 and stored_table.has_batch(2)
    assert_rows_equal(stored_table.read(), [(0,)] * 3)


def test_existing_commit_cannot_be_overwritten(spark, tmp_path):
    storage.create_json(spark, f"{tmp_path}/1.json", "first")
    with pytest.raises(ConcurrentWriteError):
        storage.create_json(spark, f"{tmp_path}/1.json", "second")
    assert storage.read_json(spark, f"{tmp_path}/1.json") == "first"


def test_partitions_are_appended_and_overwritten_independently(spark, tmp_path):
    schema = "name string, n int"
    stored_table = StoredTable(spark, tmp_path.as_uri(), schema, part_column="name")
    stored_table.write(
        create_local_table(spark, [("50% #é", 1), ("", 2), ("a/b", 3)], schema)
    )
    stored_table.write(
        create_local_table(spark, [("50% #é", 4), ("a/b", 5)], schema),
        replacing=["50% #é", ""],
    )
    assert_rows_equal(stored_table.read(), [("50% #é", 4), ("a/b", 3), ("a/b", 5)])
    assert_rows_equal(stored_table.read(["50% #é", "unknown"]), [("50% #é", 4)])


def test_upserts_are_idempotent_before_and_after_compaction(spark, tmp_path):
    schema = "name string, n bigint"
    totals = KeyedTable(
        spark,
        str(tmp_path),
        schema,
        lambda df: df.groupBy("name").agg(F.sum("n").alias("n")),
        1,
    )
    for batch_id, expected_folder_count in [(0, 1), (1, 2), (1, 2), (2, 1), (2, 1)]:
        totals.upsert(
            create_local_table(spark, [("always", 1), (str(batch_id), 1)], schema),
            batch_id,
        )
        assert len(totals.table.folder.paths()) == expected_folder_count
        assert_rows_equal(
            totals.read(),
            [("always", batch_id + 1), *((str(i), 1) for i in range(batch_id + 1))],
        )


def test_status_log_overwrites_single_date_and_can_be_cleared(spark, workspace):
    first_day = date(2019, 4, 14)
    second_day = date(2019, 4, 15)
    history = [
        {"campaign": "old", "run_date": day, "logged_at": datetime(2019, 4, 17)}
        for day in (first_day, second_day)
    ]
    log = workspace.status
    log.import_history(table(spark, "status_log", history))
    first_day_files = log.read(first_day).inputFiles()
    log.record(second_day, log.read(second_day).withColumn("campaign", lit("new")))
    assert_rows_equal(
        log.read().select("campaign", "run_date"),
        [("old", first_day), ("new", second_day)],
    )
    assert log.read(first_day).inputFiles() == first_day_files
    log.clear()
    assert log.read().isEmpty()


def test_checkpoints_and_scratch_paths_use_configured_folder(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_DIR_KEY)
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpointed_df = scratch.checkpoint(spark.range(3))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )
    assert scratch.new_scratch_path(spark, "test").startswith(checkpoint_dir)


def test_shared_folder_is_required_unless_session_is_local():
    def make_fake_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert Path(scratch.get_shared_folder(make_fake_session("local[2]"))).is_dir()
    with pytest.raises(ReachmillError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_fake_session("yarn"))
