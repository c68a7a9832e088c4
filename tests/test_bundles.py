"""Tests that tasks fit short timelines in bounded batches and score each timeline independently."""

import numpy as np
import pyarrow as pa
import pytest

from fleetsift.cluster import TASK_ROWS_CONF
from fleetsift.detectors import per_timeline
from fleetsift.detectors.base import SEED
from fleetsift.detectors.ensemble import Tuning
from fleetsift.operators.timelines import Timelines
from tests.helpers import at, to_sorted_pandas
from tests.test_task_sizes import get_fixed_partition_counts


@pytest.mark.parametrize("batch_rows", [1, 4, 100])
def test_batches_are_bounded_and_do_not_split_timelines(monkeypatch, batch_rows):
    monkeypatch.setattr(per_timeline, "_BUNDLE_TIMELINES", 3)
    monkeypatch.setattr(per_timeline, "_BUNDLE_ROWS", 10)
    table = pa.table(
        {
            "_is_first": [
                i == 0 for length in (1, 1, 2, 9, 4, 30, 1) for i in range(length)
            ]
        }
    )
    batches = per_timeline._batch_timelines(iter(table.to_batches(batch_rows)))
    assert [list(map(len, batch)) for batch in batches] == [
        [1, 1, 2],
        [9, 4],
        [30],
        [1],
    ]


def test_timeline_partition_count_rounds_up_to_multiple_of_cores(spark, configure):
    configure(TASK_ROWS_CONF, 1)
    cores = spark.sparkContext.defaultParallelism
    assert get_fixed_partition_counts(
        Timelines(("id",), None, cores + 1).spread(spark.range(cores + 1)), "id"
    ) == {2 * cores}


def test_containers_spanning_arrow_batches_match_standalone_scores(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = np.random.default_rng(0)
    detectors = Tuning().detectors(SEED)
    lengths = {
        ("a", "x"): 90,
        ("a", None): 12,
        ("b", "x"): 1,
        ("b", "y"): 90,
        ("c", "x"): 14,
    }
    matrices = {key: rng.normal(size=(length, 11)) for key, length in lengths.items()}
    rows = [
        (*key, at(i), i, vector)
        for key, x in matrices.items()
        for i, vector in enumerate(x.tolist())
    ]
    schema = "pod string, container string, ts timestamp_ntz, sample_index bigint, features array<double>"
    vectors_df = spark.createDataFrame(rows[::-1], schema)
    timelines = Timelines(("pod", "container"), None, len(rows))
    scores = to_sorted_pandas(
        per_timeline.fit_and_score(vectors_df, timelines, detectors).scores,
        "pod",
        "container",
        "ts",
    )
    for detector in detectors:
        expected = [detector.score(detector.fit(x), x)[-1] for x in matrices.values()]
        np.testing.assert_allclose(
            scores[detector.name], np.concatenate(expected), rtol=1e-9, atol=1e-12
        )
