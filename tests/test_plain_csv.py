"""Tests for reading individual CSV files by path. All files, including the malformed ones, are synthetic."""

import pytest

from fleetsift.plans.inputs import csv_pair_timeline
from fleetsift.sources.plain_csv import read_csv_file
from tests.helpers import at, column, to_sorted_pandas


def write_csv_file(directory, filename, *lines) -> str:
    (directory / filename).write_text("".join(f"{line}\n" for line in lines))
    return str(directory / filename)


def test_keeps_first_row_per_timestamp_across_file_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 500)
    path = write_csv_file(
        tmp_path,
        "node.csv",
        ",note,cpu_usage",
        *(f"{at(i % 50)},x,{i}" for i in range(200)),
    )
    df = read_csv_file(spark, path, "node")
    assert df.columns == ["ts", "cpu_usage"] and column(df, "cpu_usage") == list(
        range(50)
    )


def test_reads_labels_as_strings_and_sums_only_valid_values(spark, tmp_path):
    lines = (
        "pod,pod_cpu_usage,timestamp,container\r",
        f"007,1,{at(0)},N/A\r",
        f"007,100,{at(0)}",
        f"7,2,{at(0)},",
        "",
        f'"a,""b""",4,{at(0)},c',
        f"007,inf,{at(15)},c",
        f"7,junk,{at(15)},c",
    )
    node_path = write_csv_file(tmp_path, "node.csv", ",cpu_usage")
    pod_path = write_csv_file(tmp_path, "pod.csv", *lines)
    timeline = to_sorted_pandas(csv_pair_timeline(spark, node_path, pod_path)[0], "ts")
    assert (
        list(timeline.aggregated_pod_cpu_usage) == [7, 0]
        and "cpu_usage" not in timeline
    )


@pytest.mark.parametrize(
    ("kind", "lines", "problem"),
    [
        ("node", [], "with a header"),
        ("node", [",cpu_usage", "yesterday,1"], "bad time"),
        ("node", [",cpu_usage", f"{at(0)},1,2"], "more values"),
        ("pod", ["pod,pod_cpu_usage", "p,1"], "must name the time"),
    ],
)
def test_rejects_malformed_file(spark, tmp_path, kind, lines, problem):
    with pytest.raises(ValueError, match=problem):
        read_csv_file(spark, write_csv_file(tmp_path, "broken.csv", *lines), kind)


def test_at_least_one_file_must_have_metrics(spark, tmp_path):
    node_path = write_csv_file(tmp_path, "node.csv", ",note", f"{at(0)},x")
    pod_path = write_csv_file(tmp_path, "pod.csv", "timestamp")
    with pytest.raises(ValueError, match="Neither"):
        csv_pair_timeline(spark, node_path, pod_path)
