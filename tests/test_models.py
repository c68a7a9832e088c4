"""Tests for single-detector training jobs, per node and pooled, in single-task and distributed modes."""

import logging

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from fleetsift.cluster import MAX_GROUP_ROWS_CONF
from fleetsift.detectors import relay, svm_passes
from fleetsift.detectors.arrays import to_list_array
from fleetsift.detectors.autoencoder import Autoencoder
from fleetsift.detectors.forest import IsolationForest
from fleetsift.detectors.per_timeline import fit_and_score
from fleetsift.detectors.svm import OneClassSvm
from fleetsift.operators.features import NODE_FEATURES
from fleetsift.operators.timelines import Timelines
from fleetsift.plans.inputs import node_vectors
from fleetsift.sources.stored_table import StoredTable
from tests.helpers import at, to_sorted_pandas, node_matrices

# Only the node with the most rows in the sample data exceeds the lower limit.
LOCAL_AND_DISTRIBUTED = pytest.mark.parametrize(
    "limit", [50_000, 250], ids=["within_a_task", "across_tasks"]
)


def nodes_with_enough_rows(result, data_dir):
    """Return the result rows and feature matrix of each node with enough rows for statistical checks."""
    matrices = node_matrices(data_dir)
    assert result.groupby("node").size().to_dict() == {
        node: len(x) for node, x in matrices.items()
    }
    assert np.isfinite(result.score).all()
    pairs = [
        (result[result.node == node], x)
        for node, x in matrices.items()
        if len(x) >= 100
    ]
    assert max(len(x) for _, x in pairs) > 250
    return pairs


def test_local_and_distributed_scores_match(spark, configure, small_data):
    def compute_scores(limit):
        configure(MAX_GROUP_ROWS_CONF, limit)
        detectors = IsolationForest(), Autoencoder(shard_rows=150), OneClassSvm()
        return to_sorted_pandas(
            fit_and_score(*node_vectors(spark, small_data), detectors).scores
        )

    local = compute_scores(50_000)
    distributed = compute_scores(250)
    assert local.sample_index.max() > 250
    np.testing.assert_allclose(
        distributed[["iforest", "autoencoder"]],
        local[["iforest", "autoencoder"]],
        atol=1e-9,
    )
    assert (np.abs(distributed.ocsvm - local.ocsvm) < 1e-3 * local.rho).all()


def make_vectors(spark, matrices: dict[str, np.ndarray]):
    """Build a feature vector DataFrame and its timeline layout from per-node matrices."""
    tables = [
        pa.table(
            {
                "node": [node] * len(x),
                "ts": [*map(at, range(len(x)))],
                "sample_index": range(len(x)),
            }
        ).append_column("features", to_list_array(x))
        for node, x in matrices.items()
    ]
    schema = (
        "node string, ts timestamp_ntz, sample_index bigint, features array<double>"
    )
    vectors_df = spark.createDataFrame(pa.concat_tables(tables), schema)
    return vectors_df, Timelines.measure(["node"], vectors_df)


def make_standardized_matrix(num_rows: int) -> np.ndarray:
    x = np.random.default_rng(num_rows).standard_t(8, (num_rows, 5))
    return (x - x.mean(axis=0)) / x.std(axis=0)


@pytest.mark.parametrize(
    ("leg_rows", "averaging_rounds"), [(1000, 0), (300, 0), (300, 2)]
)
def test_autoencoder_weights_are_independent_of_round_boundaries(
    spark, configure, monkeypatch, leg_rows, averaging_rounds
):
    configure(MAX_GROUP_ROWS_CONF, 150)
    configure(relay.ROUND_ROWS_CONF, leg_rows)
    monkeypatch.setattr(relay, "_PACK_ROWS", 30)
    matrices = {
        "long": make_standardized_matrix(500),
        "shorter": make_standardized_matrix(200),
    }
    autoencoder = Autoencoder(
        epochs=3, shard_rows=100, averaging_rounds=averaging_rounds
    )
    models_df = fit_and_score(
        *make_vectors(spark, matrices), [autoencoder], {autoencoder: None}
    ).models[autoencoder]
    actual = {
        row["node"]: (row["training_rows"], row["layers"])
        for row in models_df.toArrow().to_pylist()
    }
    assert actual == {
        node: (0.8 * len(x), autoencoder.fit(x)["layers"][0].as_py())
        for node, x in matrices.items()
    }


@pytest.mark.parametrize("candidates", [4, 0], ids=["good_start", "start_misses_rows"])
def test_svm_passes_shrink_active_set_and_converge_after_optimality_check(
    spark, configure, monkeypatch, caplog, candidates
):
    configure(MAX_GROUP_ROWS_CONF, 300)
    monkeypatch.setattr(svm_passes, "_CANDIDATES_PER_WEIGHT", candidates)
    matrices = {
        "long": make_standardized_matrix(6000),
        "shorter": make_standardized_matrix(400),
        "still": np.zeros((500, 5)),
    }
    svm = OneClassSvm(nu=0.06)
    with caplog.at_level(logging.INFO, svm_passes.__name__):
        result = to_sorted_pandas(
            fit_and_score(*make_vectors(spark, matrices), [svm]).scores
        )
    for node, x in matrices.items():
        expected = np.column_stack(svm.score(svm.fit(x), x)[:3])
        np.testing.assert_allclose(
            result[result.node == node][list(svm.details)], expected, rtol=1e-3
        )

    steps, row_counts, _ = zip(
        *(
            record.args
            for record in caplog.records
            if record.name == svm_passes.__name__
        )
    )
    pass_sizes = row_counts[: steps.index("check")]
    assert (
        list(pass_sizes) == sorted(pass_sizes, reverse=True)
        and pass_sizes[-1] < pass_sizes[0] < len(result) / 3
    )
    # With extra candidates, many rows are pruned. Without them, only an optimality check can add the missing rows.
    assert steps[-1] == "check" and (
        1.5 * pass_sizes[-1] < pass_sizes[0] if candidates else steps.count("check") > 1
    )
