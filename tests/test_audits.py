"""Test the rule-based audits and suspect container ranking on data with injected faults."""

from datetime import timedelta

import numpy as np
import pytest

from fleetsift.cluster import MAX_GROUP_ROWS_CONF
from fleetsift.operators.audits import (
    overlap_conflicts,
    find_flatlines,
    find_excess_residuals,
)
from fleetsift.operators.investigation import rank_suspect_containers
from fleetsift.operators.timelines import Timelines
from fleetsift.plans.history import level_shifts, memory_leaks, unaccounted_load
from fleetsift.plans.history_sql import LEVEL_SHIFTS, MEMORY_LEAKS
from fleetsift.schemas import NODE_KEYS, TABLE_SCHEMAS
from tests.helpers import add_file, assert_same_rows, at, run_sql

READINGS_SCHEMA = "node string, ts timestamp_ntz, x double"


@pytest.mark.parametrize("width", [None, timedelta(seconds=2)], ids=["whole", "sliced"])
def test_flatline_spans_nulls_and_ends_when_value_changes(spark, width):
    values = [None, 1.0, 1.0, None, None, None, 1.0, 2.0, 1.0, 1.0, 0.0, -0.0, 0.0]
    readings = spark.createDataFrame(
        [("a", at(i), x) for i, x in enumerate(values)] + [("b", at(13), 0.0)],
        READINGS_SCHEMA,
    )
    flatlines = find_flatlines(
        readings, Timelines(NODE_KEYS, width, 1), ["x"], min_readings=3
    ).collect()
    assert sorted(flatlines) == [
        ("a", "x", at(1), at(6), 3, 1),
        ("a", "x", at(10), at(12), 3, 0),
    ]


def test_excess_residuals_flag_only_load_unexplained_by_predictor(spark):
    pod_load = np.random.default_rng(0).uniform(0, 8, 100)
    pod_load[20] = 50
    anomalous_load = (
        0.3 + pod_load / 4 + np.sin(np.arange(100)) / 100 + (np.arange(100) == 70) / 5
    )
    load_by_node = {
        "hidden": anomalous_load,
        "exact": 0.3 + pod_load / 3,
        "flat": np.full(100, 0.1),
        "huge": pod_load * 1e306,
    }
    rows = [
        (node, at(i), float(x), float(pod_load[i]))
        for node, load in load_by_node.items()
        for i, x in enumerate(load)
    ]
    readings = spark.createDataFrame(
        [*rows, ("hidden", at(100), 99.0, None)], f"{READINGS_SCHEMA}, pods double"
    )
    (outlier,) = find_excess_residuals(
        readings, NODE_KEYS, {"x": "pods"}, deviations=3
    ).collect()
    assert (outlier.node, outlier.ts, outlier.expected) == (
        "hidden",
        at(70),
        pytest.approx(0.3 + pod_load[70] / 4, abs=0.01),
    )


def test_detects_sustained_unaccounted_load_with_misaligned_pod_timestamps(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    node_rows = []
    pod_rows = []
    expected = set()
    for node, (percent, delay) in enumerate(
        [(5, 0), (12, 0), (30, 0), (5, 1), (12, -1), (30, 1)]
    ):
        for i, load in enumerate(rng.uniform(0, 8, 400)):
            is_anomaly = 200 <= i < 200 + 4 * percent
            cpu = 0.3 + load / 4 + rng.uniform(0, 0.01) + 50 * is_anomaly
            node_rows.append((str(node), at(15 * i), cpu, None, None, None))
            pod_rows.append(
                (str(node), "ns", "p", "c", at(15 * i + delay), load, None, None, None)
            )
            expected |= {(str(node), at(60 * (i // 4)))} if is_anomaly else set()
    add_file(tmp_path, "node_metrics", node_rows)
    result = unaccounted_load(
        spark, add_file(tmp_path, "pod_metrics", pod_rows), deviations=5
    )
    assert {(row.node, row.ts) for row in result.collect()} == expected


def test_overlapping_readings_conflict_only_when_non_null_values_differ(spark):
    values_by_second = {
        0: [1.0],
        1: [2.0, 2.0],
        2: [3.0, 7.0, 4.0],
        3: [5.0, None],
        4: [None],
    }
    readings = spark.createDataFrame(
        [("a", at(i), x) for i, values in values_by_second.items() for x in values],
        READINGS_SCHEMA,
    )
    assert overlap_conflicts(readings, NODE_KEYS, ["x"]).collect() == [
        ("a", "x", 4, 2, 1, 4)
    ]


def test_returns_top_suspect_or_null_for_each_episode(spark):
    flags = [("a", at(15 * i), i, i in (3, 4, 8, 12)) for i in range(13)]
    scored = spark.createDataFrame(
        flags, "node string, ts timestamp_ntz, sample_index bigint, is_anomaly boolean"
    )
    spikes = ("early", 4), ("late", 8), ("unflagged", 6)
    usage = [
        ("a", "ns", p, "c", at(15 * i + 1), 1.0 + (i == s), *[None] * 3)
        for p, s in spikes
        for i in range(10)
    ]
    result = rank_suspect_containers(
        scored,
        Timelines(NODE_KEYS, None, 10),
        spark.createDataFrame(usage, TABLE_SCHEMAS["pod_metrics"]),
        top=1,
    )
    result = result.select(
        "start_index", "pod", "readings", "peak_z", "peak_cpu_share"
    ).collect()
    peak_stats = pytest.approx(3), 0.5
    assert sorted(result) == [
        (3, "early", 3, *peak_stats),
        (8, "late", 2, *peak_stats),
        (12, None, 0, None, None),
    ]


@pytest.mark.parametrize("limit", [50_000, 100], ids=["whole", "sliced"])
def test_level_shifts_detects_steps_and_ignores_spikes_and_trends(
    spark, configure, tmp_path, limit
):
    configure(MAX_GROUP_ROWS_CONF, limit)
    index = np.arange(500)
    noise = np.random.default_rng(0).normal(10, 0.1, 500)
    steps = np.where(
        index % 9 == 4, np.nan, noise + 2 * (index >= 150) - 3 * (index >= 333)
    )
    columns = steps, noise + index, noise + 50 * (index == 200), 7.0 * (index >= 420)
    data_dir = add_file(
        tmp_path,
        "node_metrics",
        [("a", at(15 * i), *row) for i, row in enumerate(zip(*columns))] * 2,
    )
    result = level_shifts(spark, data_dir).toArrow().sort_by("ts")
    assert result["ts"].to_pylist() == [at(15 * 150), at(15 * 333), at(15 * 420)]
    assert_same_rows(result, run_sql(LEVEL_SHIFTS, data_dir))


@pytest.mark.parametrize("limit", [50_000, 6], ids=["whole", "sliced"])
def test_memory_leaks_detects_rising_minimum_and_ignores_sawtooth_steps_and_slow_drift(
    spark, configure, tmp_path, limit
):
    configure(MAX_GROUP_ROWS_CONF, limit)
    i = np.arange(240.0)
    usage_by_pod = {
        "leak under a sawtooth": 100 + i + i % 5 * 80,
        "restarted leak": 100 + i % 120,
        "interrupted leak": np.where(i // 10 % 5 == 4, -np.inf, 100 + i),
        "sawtooth": 100 + i % 30 * 50,
        "creep": 10_000 + i,
        "creep with a step": np.where(i < 125, 10_000, 90_000) + i,
    }
    readings = [
        (pod, at(12 * index), value)
        for pod, series in usage_by_pod.items()
        for index, value in enumerate(series)
    ]
    rows = [
        ("a", "web", pod, "app", ts, None, value, None, None)
        for pod, ts, value in readings
    ]
    data_dir = add_file(tmp_path, "pod_metrics", rows + rows[::7])
    result = memory_leaks(spark, data_dir)
    leaks = sorted(
        result.select("pod", "first_ts", "periods", "growth_per_hour").collect()
    )
    assert leaks == [
        ("leak under a sawtooth", at(0), 24, 300),
        ("restarted leak", at(0), 12, 300),
        ("restarted leak", at(1440), 12, 300),
    ]
    assert_same_rows(result, run_sql(MEMORY_LEAKS, data_dir))
