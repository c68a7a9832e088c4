"""Tests that task count scales with row count, regardless of shuffle size in bytes."""

import re

import pytest

from fleetsift.cluster import TASK_ROWS_CONF
from fleetsift.plans import samples
from tests.helpers import add_file, at, shuffled_columns

SOURCES = (
    "node_cpu_seconds_total",
    "node_memory_MemTotal_bytes",
    "node_memory_MemFree_bytes",
    "container_cpu_usage_seconds_total",
    "container_memory_working_set_bytes",
)


@pytest.fixture
def data_dir(configure, tmp_path):
    """Write enough samples for five tasks and return the data directory."""
    configure(TASK_ROWS_CONF, 20)
    labels = {"cpu": "total", "namespace": "n", "pod": "p"}
    points = [(m, 15 * i) for m in SOURCES for i in range(20)]
    rows = [
        (i, "a", metric, labels, at(t), float(t), at(t))
        for i, (metric, t) in enumerate(points)
    ]
    return add_file(tmp_path, "raw_samples", rows)


def get_fixed_partition_counts(df, key: str) -> set[int]:
    """Return the partition counts of the shuffles on `key` that Spark will not coalesce."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return set(
        map(
            int,
            re.findall(
                rf"hashpartitioning\(.*\b{key}#.*, (\d+)\), REPARTITION_BY_NUM", plan
            ),
        )
    )


def test_node_table_repartitions_by_block(spark, monkeypatch, data_dir):
    monkeypatch.setattr(samples, "publish", lambda df, folder: df)
    assert get_fixed_partition_counts(
        samples.node_table_from_samples(spark, data_dir), "block"
    ) == {5}


def test_pod_table_fills_and_aggregates_without_extra_shuffle(
    spark, monkeypatch, data_dir
):
    monkeypatch.setattr(samples, "publish", lambda df, folder: df)
    pod_df = samples.pod_table_from_samples(spark, data_dir)
    assert get_fixed_partition_counts(pod_df, "block") == {
        5
    } and "pod_cpu_usage" not in shuffled_columns(pod_df)


@pytest.mark.parametrize("job", [samples.counter_rate, samples.gauge_at_steps])
def test_counters_and_gauges_repartition_by_block(spark, data_dir, job):
    assert get_fixed_partition_counts(job(spark, data_dir), "block") == {5}


def test_standard_metrics_repartition_by_block(spark, data_dir):
    assert get_fixed_partition_counts(
        samples.standard_metrics(spark, data_dir), "block"
    ) == {5}
