"""Tests for the physical plan properties needed to scale to large inputs."""

import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from fleetsift.cluster import (
    MAX_BROADCAST_BYTES_CONF,
    MAX_GROUP_ROWS_CONF,
    materialize_and_join,
    discarding_intermediates,
    file_bytes,
    broadcast_or_salted_join,
    materialize,
    get_shared_dir,
)
from fleetsift.plans import features, history, samples
from fleetsift.sources import tables


@pytest.fixture(autouse=True)
def treat_input_as_large(monkeypatch):
    monkeypatch.setattr(tables, "file_bytes", lambda df: 1 << 50)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (samples.dedup_samples, 1),
        (samples.counter_rate, 2),
        (samples.gauge_at_steps, 2),
        (history.pod_series_grid, 2),
        (features.pod_feature_table, 2),
        (features.standardized_features, 4),
        (features.fleet_feature_table, 1),
    ],
)
def test_jobs_run_in_jvm_with_expected_shuffle_count(spark, small_data, job, shuffles):
    plan = get_executed_plan(job(spark, small_data))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("Python|InArrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_dedup_partially_aggregates_before_shuffle(spark, small_data):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*HashAggregate",
        get_executed_plan(samples.dedup_samples(spark, small_data)),
    )


def test_filters_and_projections_are_pushed_down(spark, configure, small_data):
    configure("spark.sql.maxMetadataStringLength", 1000)
    memory_plan = get_executed_plan(samples.memory_used(spark, small_data))
    assert (
        "EqualTo(metric,node_memory_MemFree_bytes)" in memory_plan
        and memory_plan.count("FileScan") == 1
    )
    assert "pod_network" not in get_executed_plan(
        features.feature_table(spark, small_data)
    )


def test_long_timeline_windows_are_partitioned_by_slice_or_block(
    spark, configure, small_data
):
    configure(MAX_GROUP_ROWS_CONF, 50)
    windows = re.findall(
        r"windowspecdefinition\((.*?) ASC",
        get_executed_plan(features.pod_feature_table(spark, small_data)),
    )
    assert windows and all(
        "_slice" in window or "_block" in window for window in windows
    )


def test_only_small_lookup_tables_are_broadcast(spark, configure):
    df = spark.range(10)
    lookup_df = spark.range(5).selectExpr("id", "id AS fact")
    assert "BroadcastHashJoin" in get_executed_plan(
        materialize_and_join(df, lookup_df, ["id"])
    )
    configure(MAX_BROADCAST_BYTES_CONF, 10)
    assert "Broadcast" not in get_executed_plan(
        materialize_and_join(df, lookup_df, ["id"])
    )


def test_lookup_table_with_large_uncompressed_size_is_not_broadcast(spark, configure):
    configure(MAX_BROADCAST_BYTES_CONF, 100_000)
    lookup_df = materialize(
        spark.range(1000).selectExpr("id", "repeat('x', 1000) AS fact")
    )
    assert file_bytes(lookup_df) < 100_000
    assert "Broadcast" not in get_executed_plan(
        broadcast_or_salted_join(spark.range(10), lookup_df, ["id"])
    )


@pytest.mark.parametrize(
    ("how", "count"),
    [("inner", 900), ("left", 1000), ("left_semi", 900), ("left_anti", 100)],
)
def test_hot_key_is_salted_when_lookup_table_is_large(spark, configure, how, count):
    configure(MAX_BROADCAST_BYTES_CONF, 1)
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(1000).selectExpr(
        "if(id < 900, 'hot', 'unknown') AS node", "id"
    )
    joined_df = materialize_and_join(
        skewed_df, spark.sql("SELECT 'hot' AS node, 1 AS fact"), ["node"], how
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.selectExpr("spark_partition_id()").collect()
    )
    assert (
        partition_sizes.total() == count and max(partition_sizes.values()) < count / 2
    )


def test_only_label_columns_are_dictionary_encoded(spark):
    df = materialize(
        spark.range(100, numPartitions=1).selectExpr(
            "'a' AS node", "1D AS x", "array(1D) AS vector"
        )
    )
    row_group = pq.read_metadata(urlsplit(df.inputFiles()[0]).path).row_group(0)
    assert [row_group.column(i).has_dictionary_page for i in range(3)] == [
        True,
        False,
        False,
    ]


def test_intermediate_tables_use_shared_dir_and_can_be_cleaned_up(spark):
    def get_input_paths(df):
        return [Path(urlsplit(path).path) for path in df.inputFiles()]

    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or get_shared_dir(spark)
    retained_paths = get_input_paths(materialize(spark.range(3)))
    with discarding_intermediates(spark):
        deleted_paths = get_input_paths(materialize(spark.range(3)))
    assert retained_paths and all(
        path.exists() and path.is_relative_to(urlsplit(shared_dir).path)
        for path in retained_paths
    )
    assert deleted_paths and not any(path.exists() for path in deleted_paths)
