"""Tests that networks trained together share vectorized steps and exactly match networks trained individually."""

import numpy as np
import pytest

from fleetsift.detectors import network
from fleetsift.detectors.autoencoder import Autoencoder


@pytest.mark.parametrize(
    "settings", [{}, {"epochs": 0}, {"shard_rows": 100}, {"averaging_rounds": 2}]
)
def test_batched_training_matches_individual_training(settings):
    rng = np.random.default_rng(0)
    autoencoder = Autoencoder(**settings)
    timelines = [
        rng.normal(size=(n_rows, n_features))
        for n_rows in (82, 1, 241, 2, 80, 241, 30)
        for n_features in (3, 11, 34)
    ]
    for x, model in zip(timelines, autoencoder.fit_each(timelines), strict=True):
        assert model.equals(autoencoder.fit(x))


def test_single_row_leaves_network_untrained():
    x = np.ones((1, 11))
    assert Autoencoder().fit_each([x])[0].equals(Autoencoder(epochs=0).fit(x))


def test_equal_length_timelines_share_every_training_step(monkeypatch):
    shapes = []
    monkeypatch.setattr(
        network,
        "backpropagate",
        lambda layers, batch, gradients: shapes.append(batch.shape),
    )
    Autoencoder(epochs=3).fit_each(
        list(np.random.default_rng(0).normal(size=(5, 100, 34)))
    )
    assert shapes == [(5, 64, 34), (5, 16, 34)] * 3
