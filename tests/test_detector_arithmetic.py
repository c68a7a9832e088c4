"""Tests for each detector's numerical correctness within a single task."""

import numpy as np
import pyarrow as pa
import pytest

from fleetsift.detectors import network
from fleetsift.detectors.autoencoder import Autoencoder
from fleetsift.detectors.base import to_feature_matrix
from fleetsift.detectors.forest import IsolationForest, expected_path_length
from fleetsift.detectors.network import (
    TrainingRun,
    backpropagate,
    layer_widths,
    split_layers,
)
from fleetsift.detectors.svm import OneClassSvm
from fleetsift.detectors.svm_solver import kernel_sums
from tests import brute_force

DETECTORS = [IsolationForest(), Autoencoder(), OneClassSvm()]


def vectors(num_rows, width=6):
    """Generate standardized vectors with heavy tails, duplicate rows, a constant feature and a nearly constant one."""
    x = np.random.default_rng(num_rows).standard_t(4, (num_rows, width))
    x[5::7] = x[0]
    x[:, 1] = np.arange(num_rows) < max(1, num_rows // 20)
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    x[:, 0] = 0
    return x


def scores(detector, x):
    return detector.score(detector.fit(x), x)[-1]


@pytest.mark.parametrize("detector", DETECTORS, ids=lambda detector: detector.name)
@pytest.mark.parametrize("rows", [1, 2, 300])
def test_identical_vectors_score_zero(detector, rows):
    np.testing.assert_allclose(scores(detector, np.zeros((rows, 6))), 0, atol=1e-12)


def test_expected_path_lengths():
    np.testing.assert_allclose(
        expected_path_length(np.array([0, 1, 2, 256])), [0, 0, 1, 10.244771], rtol=1e-6
    )


@pytest.mark.parametrize("rows", [3, 120, 700])
def test_forest_matches_brute_force_reference(rows):
    x = vectors(rows)
    assert (
        np.abs(
            scores(IsolationForest(), x) - brute_force.forest_scores(x, trees=200)
        ).mean()
        < 0.02
    )


def test_tree_splits_partition_rows_and_respect_max_depth():
    trees = IsolationForest().fit(vectors(700))["vertices"].to_pylist()

    def get_depth(tree, vertex):
        if vertex["feature"] is None:
            return 0
        low = tree[vertex["low"]]
        high = tree[vertex["high"]]
        assert vertex["feature"] != 0
        assert 0 < low["n_rows"] == vertex["n_rows"] - high["n_rows"] < vertex["n_rows"]
        return 1 + max(get_depth(tree, low), get_depth(tree, high))

    assert [tree[0]["n_rows"] for tree in trees] == [256] * 200
    assert max(get_depth(tree, tree[0]) for tree in trees) == 8


def test_layer_widths():
    assert [layer_widths(d) for d in (34, 11, 3)] == [
        (34, 34, 17, 34, 34),
        (11, 10, 5, 10, 11),
        (3, 4, 2, 4, 3),
    ]


def test_gradient_matches_finite_differences():
    batch = vectors(9, width=4)
    weights, gradient = np.random.default_rng(0).normal(size=(2, 62))

    def loss(flat_weights):
        activations = batch
        for depth, (w, bias) in enumerate(split_layers(flat_weights, 4)):
            activations = (activations.clip(0) if depth else activations) @ w + bias
        return np.mean((activations - batch) ** 2)

    backpropagate(split_layers(weights, 4), batch, split_layers(gradient, 4))
    expected = [
        (loss(weights + delta) - loss(weights - delta)) / 2e-6
        for delta in 1e-6 * np.eye(62)
    ]
    assert np.count_nonzero(gradient) > 31
    np.testing.assert_allclose(gradient, expected, atol=1e-6)


def test_holdout_rows_do_not_affect_training():
    x = vectors(241)
    holdout_modified = x.copy()
    train_modified = x.copy()
    holdout_modified[192:] += 5
    train_modified[191] += 5
    assert Autoencoder().fit(holdout_modified).equals(Autoencoder().fit(x))
    assert not Autoencoder().fit(train_modified).equals(Autoencoder().fit(x))


@pytest.mark.parametrize("shard_rows", [100_000, 50])
def test_training_matches_reference_adam_regardless_of_shard_count(
    monkeypatch, shard_rows
):
    def backpropagate_spy(layers, batch, layer_gradients):
        batches.append(batch.astype(float))
        backpropagate(layers, batch, layer_gradients)

    x, batches = vectors(375).round(3), []
    monkeypatch.setattr(network, "backpropagate", backpropagate_spy)
    model = Autoencoder(epochs=3, shard_rows=shard_rows).fit(x)
    assert [len(batch) for batch in batches] == [64, 64, 64, 64, 44] * 3
    epochs = np.split(np.concatenate(batches), 3)
    assert not np.array_equal(epochs[0], epochs[1])
    for epoch in epochs:
        np.testing.assert_allclose(
            np.sort(epoch, axis=0), np.sort(x[:300], axis=0), atol=1e-6
        )

    weights = network.initial_weights(6, Autoencoder.seed)
    gradient, moment1, moment2 = np.zeros((3, len(weights)))
    for step, batch in enumerate(batches, 1):
        backpropagate(split_layers(weights, 6), batch, split_layers(gradient, 6))
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        weights -= (
            0.001
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
            * moment1
            / (np.sqrt(moment2) + 1e-7)
        )
    for layer, (expected_weights, _) in zip(
        model["layers"][0].as_py(), split_layers(weights, 6)
    ):
        np.testing.assert_allclose(layer["weights"], expected_weights, atol=1e-5)


def test_training_can_resume_after_any_shard():
    shards = np.array_split(vectors(200).astype(np.float32), 3)
    uninterrupted = TrainingRun(6, 1, 64, 0.001)
    state = None
    for epoch in range(2):
        for shard in shards:
            resumed = TrainingRun(6, 1, 64, 0.001, state)
            for run in (uninterrupted, resumed):
                run.learn(shard, epoch)
            state = resumed.state
    assert np.array_equal(state, uninterrupted.state)


@pytest.mark.parametrize("rows", [4, 100, 450])
def test_svm_converges_to_optimum(rows):
    x = vectors(rows)
    gamma, rho, sums, _ = OneClassSvm().score(OneClassSvm().fit(x), x)
    expected_sums, expected_rho = brute_force.solve_svm(x)
    assert gamma[0] == 1 / 5
    np.testing.assert_allclose(
        [rho[0], *sums], [expected_rho, *expected_sums], rtol=0.002
    )


def test_svm_is_optimal_when_input_exceeds_working_set():
    x = vectors(9000)
    model = OneClassSvm().fit(x)
    alpha = model["alpha"].to_numpy()
    rho = model["rho"][0].as_py()
    assert alpha.sum() == pytest.approx(90) and alpha.max() <= 1
    assert kernel_sums(model, to_feature_matrix(model["coords"])).max() <= rho * 1.001
    assert (kernel_sums(model, x) < rho * 0.999).sum() <= (alpha == 1).sum()


@pytest.mark.parametrize(("rows", "centres"), [(0, 3), (1, 1), (128, 512), (300, 2500)])
def test_kernel_sums_are_exact_across_tiles(rows, centres):
    rng = np.random.default_rng(centres)
    x = rng.normal(size=(rows, 5))
    coords = rng.normal(size=(centres, 5))
    alpha = rng.choice([-0.5, 0, 0.25, 1], centres)
    gamma = rng.choice([0.1, 0.2], centres)
    model = pa.table({"alpha": alpha, "gamma": gamma, "coords": list(coords)})
    expected = np.exp(-gamma * np.square(x[:, None] - coords).sum(axis=2)) @ alpha
    np.testing.assert_allclose(kernel_sums(model, x), expected, rtol=1e-10)


def test_svm_terminates_when_all_rows_are_on_boundary():
    angles = np.random.default_rng(0).uniform(0, 2 * np.pi, 200)
    assert (
        np.ptp(scores(OneClassSvm(), np.column_stack([np.sin(angles), np.cos(angles)])))
        < 1e-3
    )
    assert np.ptp(scores(OneClassSvm(), vectors(4))) < 1e-9


def test_svm_raises_when_solver_stalls():
    x = vectors(50)
    x[3, 2] = np.nan
    with pytest.raises(ArithmeticError, match="stalled"):
        OneClassSvm().fit(x)
