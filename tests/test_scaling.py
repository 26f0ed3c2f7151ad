"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from reachmill.errors import RowLimitExceededError
from reachmill.operators import audiences, monitoring, scaling, sketches, staged_files
from reachmill.operators.snapshots import POPULATION
from reachmill.plans import decisions, features, reach
from reachmill.sources.tables import TableCatalog
from tests.support import get_final_plan, collect_sorted_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize(("splits", "is_hot"), [(16, "id % 3 = 0"), (3, "id < 20000")])
def test_lookup_distributes_skewed_key_without_losing_rows(
    cluster, how, splits, is_hot
):
    facts = cluster.range(0, 60_000, 1, splits).selectExpr(
        f"string(if({is_hot}, 0, id)) as user_id"
    )
    ages = cluster.range(0, 60_000, 2).selectExpr(
        "string(id) as user_id", "id % 80 as age"
    )
    joined = scaling.lookup(facts, ages, "user_id", how)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        facts.join(ages, "user_id", how)
    )
    rows_per_partition = Counter(
        row[0] for row in joined.select(spark_partition_id()).collect()
    )
    assert max(rows_per_partition.values()) < 0.15 * rows_per_partition.total()


def test_table_is_broadcast_only_within_row_limit(cluster):
    facts = cluster.range(100)
    control = cluster.range(10)
    for limit, strategy in [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]:
        joined = facts.join(scaling.broadcast_if_small(control, limit), "id")
        assert strategy in get_final_plan(joined) and joined.count() == 10


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(RowLimitExceededError):
        scaling.collect_bounded(spark.range(11), 10)


def test_build_audiences_shuffles_only_for_identity_join(cluster, data_dir):
    tables = TableCatalog(cluster, data_dir)
    day = date(2019, 4, 15)
    scores = tables.scores(day, POPULATION)
    plan = get_final_plan(
        audiences.build_audiences(scores, tables.cutoffs(day), tables["identity_map"])
    )
    assert plan.count("Exchange hashpartitioning") == 2
    assert "EqualTo(snapshot_date,2019-04-15)" in plan


def test_queries_on_wide_table_prune_unused_columns(spark, data_dir):
    assert "ReadSchema: struct<user_id:string>" in get_final_plan(
        features.hash_split(spark, data_dir)
    )
    assert "td_t_0" not in get_final_plan(decisions.score_band(spark, data_dir))


def test_top_sites_applies_window_group_limit_before_shuffle(cluster, data_dir):
    assert re.search(
        "WindowGroupLimit .*Partial",
        get_final_plan(reach.audience_top_sites(cluster, data_dir)),
    )


def test_staged_file_reads_use_partition_pruning(spark, data_dir, tmp_path):
    tables = TableCatalog(spark, data_dir)
    day = date(2019, 4, 15)
    tables["audience_lines"].write.partitionBy("file_date").parquet(f"{tmp_path}/lines")
    lines = spark.read.parquet(f"{tmp_path}/lines")
    files = staged_files.audit_latest_files(tables.settings(day), lines, day)
    for df in (files, staged_files.build_file_audiences(files, lines)):
        assert re.search(
            r"PartitionFilters: \[[^\]]*file_date#\d+ IN", get_final_plan(df)
        )


def test_prefilter_by_keys_does_not_shuffle(cluster):
    filtered = scaling.prefilter_by_keys(cluster.range(1_000), cluster.range(3), "id")
    assert "hashpartitioning" not in get_final_plan(filtered) and filtered.count() == 3


def test_multi_block_sketch_overlaps_use_single_shuffle(cluster, data_dir, monkeypatch):
    sketches_df = scaling.materialize_if_small(
        sketches.category_sketches(TableCatalog(cluster, data_dir)["audience_lines"])
    )
    single_block_rows = collect_sorted_rows(sketches.estimate_overlaps(sketches_df))
    monkeypatch.setattr(sketches, "CATEGORIES_PER_BLOCK", 5)
    overlaps = sketches.estimate_overlaps(sketches_df)
    assert (
        collect_sorted_rows(overlaps) == single_block_rows
        and get_final_plan(overlaps).count("Exchange hashpartitioning") == 1
    )


@pytest.mark.parametrize(("row_count", "tasks"), [(2_000, 40), (4_000, 80)])
def test_drift_repartitions_wide_rows_to_bounded_size_before_sorting(
    spark, monkeypatch, row_count, tasks
):
    monkeypatch.setattr(monitoring, "CELLS_PER_TASK", 100)
    snapshots = spark.range(row_count).selectExpr(
        "string(id div 4) as user_id",
        "date '2019-04-15' as snapshot_date",
        "if(id % 2 = 0, 'training', 'demographic') as snapshot_role",
        "double(id % 2) as moved",
        "double(id div 4) as stable",
    )
    plan = get_final_plan(
        monitoring._count_feature_values(snapshots, ("moved", "stable"))
    )
    repartition_match = re.search(
        r"hashpartitioning\(user_id.*, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert (
        int(repartition_match[1]) == max(tasks, scaling.get_shuffle_parallelism(spark))
        and "Sort" not in plan[repartition_match.end() :]
    )
    drift = collect_sorted_rows(
        monitoring.feature_drift(snapshots), "feature", "training_users", "ks_distance"
    )
    assert drift == [("moved", row_count // 4, 1.0), ("stable", row_count // 4, 0.0)]
