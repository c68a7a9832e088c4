"""Tests that saved models are keyed by the hyperparameters used to train them."""

import json

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from fleetsift.detectors.ensemble import Tuning
from fleetsift.operators.features import NODE_FEATURES
from fleetsift.sources.stored_table import StoredTable
from tests.helpers import add_file, at

FAST_TUNING = Tuning(trees=10, epochs=2, nu=0.1)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("nodes")
    values = np.random.default_rng(0).random((180, 4)).tolist()
    rows = [
        ("long" if i < 140 else "short", at(15 * i), *row)
        for i, row in enumerate(values)
    ]
    add_file(
        input_dir,
        "node_metrics",
        [*rows, *rows[:5], ("single", at(0), None, 1.0, 1.0, 1.0)],
    )
    return add_file(input_dir, "pod_metrics", [])


def test_hyperparameters_change_only_affected_model_names():
    def get_renamed_models(seed=42, **overrides):
        default = Tuning().recipes(NODE_FEATURES, 42)
        tuned = Tuning(**overrides).recipes(NODE_FEATURES, seed)
        return [old.name for old, new in zip(default, tuned) if old.name != new.name]

    assert (
        get_renamed_models(seed=7)
        == get_renamed_models(lag_rows=4)
        == get_renamed_models(frame_rows=40)
        == ["iforest", "autoencoder", "ocsvm"]
    )
    assert [
        get_renamed_models(trees=9),
        get_renamed_models(epochs=9),
        get_renamed_models(nu=0.9),
    ] == [["iforest"], ["autoencoder"], ["ocsvm"]]
