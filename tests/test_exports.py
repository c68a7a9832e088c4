"""Tests for exported file contents and overwrite behavior on reruns."""

from datetime import timedelta

import pytest

from fleetsift.cluster import MAX_GROUP_ROWS_CONF
from fleetsift.operators.timelines import Timelines
from fleetsift.plans import history, samples
from fleetsift.schemas import NODE_KEYS, TABLE_SCHEMAS
from fleetsift.sources.exports import (
    read_index_files,
    write_index_files,
    write_node_csv,
)
from fleetsift.sources.stored_table import StoredTable
from tests.helpers import INF, NAN, add_file, assert_same_rows, at, read_file_texts

NODE_HEADER = ",cpu_usage,memory_usage,network_receive_bytes,network_transmit_bytes\n"


def test_node_files_are_sorted_by_time_and_overwritten_per_node(spark, tmp_path):
    def export(name, rows):
        history.write_node_files(
            spark, add_file(tmp_path / name, "node_metrics", rows), str(tmp_path)
        )

    export("old", [("a", at(99), 9.0, 9.0, 9.0, 9.0), ("b", at(0), 1.0, 2.0, 3.0, 4.0)])
    export(
        "new",
        [("a", at(seconds), None, NAN, INF, 0.1) for seconds in (600, 0.25, 15, 600)],
    )
    times = ("01:50:00.25", "01:50:15", "02:00:00")
    assert read_file_texts(tmp_path / "nodes") == {
        "node=a": NODE_HEADER
        + "".join(f"2026-03-08 {time},,,Infinity,0.1\n" for time in times),
        "node=b": NODE_HEADER + "2026-03-08 01:50:00,1.0,2.0,3.0,4.0\n",
    }


def test_long_timeline_is_written_to_single_file(spark, configure, tmp_path):
    configure(MAX_GROUP_ROWS_CONF, 20)
    nodes = spark.createDataFrame(
        [("a", at(i), 1.0, 1.0, 1.0, 1.0) for i in range(200)],
        TABLE_SCHEMAS["node_metrics"],
    )
    write_node_csv(nodes, Timelines.measure(NODE_KEYS, nodes), str(tmp_path))
    assert read_file_texts(tmp_path) == {
        "node=a": NODE_HEADER
        + "".join(f"{at(i)},1.0,1.0,1.0,1.0\n" for i in range(200))
    }


def test_long_node_names_round_trip_through_shortened_directory_names(spark, tmp_path):
    names = ["a", "节点" * 100, "节点" * 100 + "2"]
    add_file(
        tmp_path, "node_metrics", [(name, at(0), 1.0, 1.0, 1.0, 1.0) for name in names]
    )
    add_file(
        tmp_path,
        "pod_metrics",
        [(name, "ns", "p", "c", at(0), 1.0, 1.0, 1.0, 1.0) for name in names],
    )
    for job in (history.write_node_files, history.write_pod_files):
        assert sorted(row.node for row in job(spark, str(tmp_path)).collect()) == names


def test_index_files_are_sorted_numerically_and_drop_stale_indices(spark, tmp_path):
    def write(**flagged):
        rows = [
            (node, index, index in indices)
            for node, indices in flagged.items()
            for index in range(101, -1, -1)
        ]
        scored = spark.createDataFrame(
            rows, "node string, sample_index bigint, is_anomaly boolean"
        )
        write_index_files(scored, Timelines(NODE_KEYS, None, len(rows)), str(tmp_path))

    write(a={1}, b={2})
    write(a={100, 0, 9, 10}, b=set())
    assert read_file_texts(tmp_path) == {
        "timeline=a": "0\n9\n10\n100\n",
        "timeline=b": "",
    }
    write(a=set())
    assert read_index_files(
        spark.sql("SELECT 'a' AS node"), str(tmp_path)
    ).collect() == [("a", "")]


def test_long_timeline_indices_are_written_to_single_file(spark, tmp_path):
    scored = spark.range(200).selectExpr(
        "'a' AS node", "id AS sample_index", "id % 3 = 0 AS is_anomaly"
    )
    write_index_files(
        scored, Timelines(NODE_KEYS, timedelta(hours=1), 200), str(tmp_path)
    )
    assert read_file_texts(tmp_path) == {
        "timeline=a": "".join(f"{index}\n" for index in range(0, 200, 3))
    }


@pytest.mark.parametrize(
    "job", [samples.archive_samples, samples.node_table_from_samples]
)
def test_rerun_is_idempotent(spark, odd_data, tmp_path, job):
    first_run = job(spark, odd_data, str(tmp_path)).toArrow()
    assert_same_rows(job(spark, odd_data, str(tmp_path)), first_run)
