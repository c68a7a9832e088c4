"""Tests that streaming and incremental jobs produce the same tables regardless of arrival order or interruptions."""

import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest

from fleetsift.plans import features_sql
from fleetsift.schemas import TABLE_SCHEMAS
from fleetsift.sources.stored_table import STREAM_PARTITION_MINUTES_CONF, StoredTable
from fleetsift.streaming import readings, samples, scoring
from fleetsift.streaming.runner import TRIGGER_INTERVAL_CONF
from tests.helpers import add_file, assert_same_rows, at, column, run_sql


def deliver_batches(data_dir, landing_dir, num_batches=2):
    """Write the input tables to `landing_dir` in shuffled batches with some duplicate rows, yielding after each batch."""
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet")
        for name in TABLE_SCHEMAS
        if not name.startswith("saved")
    }
    for batch_id in range(num_batches):
        for name, table in tables.items():
            batch_indices = np.array_split(
                np.random.default_rng(5).permutation(len(table)), num_batches
            )
            add_file(
                landing_dir,
                name,
                table.take(
                    np.concatenate([batch_indices[batch_id], batch_indices[0][::3]])
                ),
            )
        yield str(landing_dir)


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: StoredTable(spark, f"{tmp_path}/out/{name}").read()


def test_stream_with_trigger_interval_runs_until_stopped(spark, configure, tmp_path):
    def write_sample(sample_id):
        return add_file(
            tmp_path,
            "raw_samples",
            [(sample_id, "a", "m", None, at(sample_id), 1.0, at(sample_id))],
        )

    configure(TRIGGER_INTERVAL_CONF, "1 second")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            samples.stream_ingest_samples, spark, write_sample(1), f"{tmp_path}/out"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_sample(2)
            query.processAllAvailable()
        finally:
            query.stop()
    assert column(future.result(), "sample_id") == [1, 2]


def test_refresh_rewrites_only_partitions_affected_by_late_batch(
    spark, configure, tmp_path, stop_before_commit
):
    configure(STREAM_PARTITION_MINUTES_CONF, 60)
    rng = np.random.default_rng(0)
    # One reading per minute for 12 clock hours. Memory is null in hours 4 to 6, except for the late reading in hour 5.
    nodes = [
        (
            "a",
            at(600 + 60 * m),
            rng.random(),
            rng.random() if m == 330 or not 240 <= m < 420 else None,
            1.0,
            None,
        )
        for m in range(720)
    ]
    pods = [
        ("a", "ns", "p", "c", at(601 + 60 * m), rng.random(), 1.0, None, None)
        for m in range(720)
    ]

    def make_batch(name, node_rows, pod_rows):
        tables = ((node_rows, "node_metrics"), (pod_rows, "pod_metrics"))
        return name, *(
            spark.createDataFrame(rows, TABLE_SCHEMAS[table]) for rows, table in tables
        )

    first_batch = make_batch("first", nodes[:330] + nodes[331:], pods)
    late_batch = make_batch("late", nodes[330:331], [])
    original_files = readings.refresh_features(
        spark, [first_batch], str(tmp_path)
    ).inputFiles()
    with stop_before_commit("features/versions"):
        readings.refresh_features(spark, [first_batch, late_batch], str(tmp_path))
    result = readings.refresh_features(spark, [first_batch, late_batch], str(tmp_path))

    add_file(tmp_path, "node_metrics", nodes)
    assert_same_rows(
        result,
        run_sql(features_sql.NODE_FEATURES, add_file(tmp_path, "pod_metrics", pods)),
    )
    assert (
        len(original_files) == 12
        and len(set(original_files) - set(result.inputFiles())) == 5
    )
    assert set(
        readings.refresh_features(spark, [late_batch], str(tmp_path)).inputFiles()
    ) == set(result.inputFiles())
