"""Tests that each task sorts a bounded amount of response or file text, regardless of compression. Inputs are synthetic."""

import re

import pytest

from fleetsift.cluster import TASK_ROWS_CONF
from fleetsift.sources import tables
from tests.helpers import add_file, at
from tests.test_task_sizes import get_fixed_partition_counts


@pytest.fixture(autouse=True)
def treat_input_as_large(configure, monkeypatch):
    configure(TASK_ROWS_CONF, 20)
    monkeypatch.setattr(tables, "file_bytes", lambda df: 1 << 50)


def test_metric_files_partition_count_scales_with_text_size(spark, tmp_path):
    rows = [(run_id, "a", "node", at(0), "x" * 1100) for run_id in range(10)]
    files_df = tables.read_for_dedup(
        spark, add_file(tmp_path, "metric_files", rows), "metric_files"
    )
    assert get_fixed_partition_counts(files_df, "run_id") == {5}
