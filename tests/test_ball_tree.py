"""Tests for ball tree kernel sums: error bounds, pruning, and the accuracy of the jobs that use them."""

import logging

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetsift.cluster import MAX_BROADCAST_BYTES_CONF, MAX_GROUP_ROWS_CONF
from fleetsift.detectors import sharding, svm_passes
from fleetsift.detectors.arrays import to_list_array
from fleetsift.detectors.ball_tree import (
    BallTree,
    approximate_kernel_sums,
    kernel_floors,
)
from fleetsift.detectors.ensemble import Tuning
from fleetsift.detectors.per_timeline import fit_and_score, score_with_saved_models
from fleetsift.detectors.svm import OneClassSvm, filter_outside_boundary
from fleetsift.operators.features import NODE_FEATURES
from tests.helpers import to_sorted_pandas, node_matrices
from tests.test_models import make_vectors, make_standardized_matrix


def reference_kernel_sums(vectors, weights, gamma, x):
    return np.array(
        [
            (weights * np.exp(-gamma * np.square(vectors - row).sum(axis=1))).sum()
            for row in x
        ]
    )


def make_model_table(vectors, weights, gamma, rho=0.0):
    ones = np.ones(len(vectors))
    return pa.table(
        {
            "alpha": weights,
            "gamma": gamma * ones,
            "rho": rho * ones,
            "coords": to_list_array(vectors),
        }
    )


@settings(max_examples=60, deadline=None)
@given(
    seed=st.integers(0, 1000),
    size=st.integers(1, 300),
    width=st.sampled_from([1, 2, 6, 34]),
    scale=st.sampled_from([0, 1e-3, 1, 40]),
    leaf_vectors=st.sampled_from([1, 4, 32]),
    error=st.sampled_from([0, 1e-4, 0.01, 0.5]),
)
def test_bounds_contain_exact_sum_and_meet_error_tolerance(
    seed, size, width, scale, leaf_vectors, error
):
    rng = np.random.default_rng(seed)
    vectors = scale * rng.standard_t(3, (size, width)).round(1)
    weights = 10 ** rng.uniform(-7, 0, size)
    x = np.vstack((rng.standard_t(3, (30, width)), vectors[:5]))
    tree = BallTree(vectors, weights, 1 / width, leaf_vectors)
    exact = reference_kernel_sums(vectors, weights, 1 / width, x)
    low, high, _ = tree.bounds(x, error)
    rounding_tol = 1e-7 * exact + 1e-300
    assert (np.maximum(low, tree.floors(x)) <= exact + rounding_tol).all() and (
        high >= exact - rounding_tol
    ).all()
    assert (np.abs((low + high) / 2 - exact) <= error * exact + rounding_tol).all()


def test_bounds_are_independent_of_query_batch_and_vector_order():
    vectors = 2 * make_standardized_matrix(3000)
    x = make_standardized_matrix(1500)
    order = np.random.default_rng(0).permutation(3000)
    weights = np.linspace(0.1, 1, 3000)
    full_bounds = BallTree(vectors, weights, 0.2, 16).bounds(x, 0.01)
    subset_bounds = BallTree(vectors[order], weights[order], 0.2, 16).bounds(
        x[::-50], 0.01
    )
    assert (full_bounds.high > full_bounds.low).mean() > 0.9
    np.testing.assert_allclose(
        np.array(full_bounds[:2])[:, ::-50], subset_bounds[:2], rtol=1e-6
    )


def test_comparisons_grow_sublinearly_with_model_size_in_low_dimensions():
    def count_mean_comparisons(size):
        tree = BallTree(make_standardized_matrix(size)[:, :2], np.ones(size), 0.5, 16)
        return tree.bounds(
            make_standardized_matrix(500)[:, :2], 0.01
        ).comparisons.mean()

    assert count_mean_comparisons(1 << 16) < min(
        3 * count_mean_comparisons(1 << 12), (1 << 16) / 10
    )


def test_node_features_allow_pruning_and_lower_bounds_confirm_most_rows_as_inliers(
    medium_data,
):
    x = np.vstack([*node_matrices(medium_data).values()])
    svm = OneClassSvm()
    model = svm.fit(x)
    _, rho, exact, _ = svm.score(model, x)
    vectors = np.stack(model["coords"].to_numpy())
    weights = model["alpha"].to_numpy()
    low, high, comparisons = BallTree(vectors, weights, 1 / 34, 16).bounds(x, 0.01)
    np.testing.assert_allclose((low + high) / 2, exact, rtol=0.01)
    assert comparisons.mean() < 0.9 * len(model)
    assert (kernel_floors(model, x) > rho).mean() > 0.7


def test_kernel_sums_support_mixed_gammas_and_are_exact_with_negative_weights():
    vectors = 3 * make_standardized_matrix(2000)
    x = make_standardized_matrix(100)
    weights = np.ones(2000)
    gammas = np.resize([0.2, 0.3], 2000)
    exact = reference_kernel_sums(vectors, weights, gammas, x)
    model = make_model_table(vectors, weights, gammas)
    np.testing.assert_allclose(
        approximate_kernel_sums(model, x, 0.01), exact, rtol=0.01
    )
    assert (kernel_floors(model, x) <= exact).all() and not len(
        approximate_kernel_sums(model, x[:0], 0.01)
    )

    weights = np.resize([1, -0.5], 2000)
    for sums in (
        approximate_kernel_sums(
            model := make_model_table(vectors, weights, 0.2), x, 0.01
        ),
        kernel_floors(model, x),
    ):
        np.testing.assert_allclose(
            sums, reference_kernel_sums(vectors, weights, 0.2, x), atol=1e-10
        )


@pytest.mark.parametrize("error", [-0.1, 1, float("nan")])
def test_rejects_invalid_kernel_error(error):
    with pytest.raises(ValueError, match="kernel_error"):
        OneClassSvm(kernel_error=error)


@pytest.mark.parametrize("nu", [OneClassSvm.nu, 0.2])
def test_kernel_error_does_not_change_saved_model_name(nu):
    exact, approximate = (
        Tuning(nu=nu, kernel_error=error).recipes(NODE_FEATURES, 42).svm
        for error in (0, 0.01)
    )
    assert approximate.detector.kernel_error == 0.01 and approximate.name == exact.name


def test_long_timeline_reaches_same_optimum_with_approximate_scores(
    spark, configure, monkeypatch, caplog
):
    configure(MAX_GROUP_ROWS_CONF, 1500)
    # Without extra candidates, the initial set misses rows that only an optimality check can add.
    monkeypatch.setattr(svm_passes, "_CANDIDATES_PER_WEIGHT", 0)
    matrices = {"long": make_standardized_matrix(4000), "still": np.zeros((1600, 5))}
    svm = OneClassSvm(nu=0.25, kernel_error=0.05)
    with caplog.at_level(logging.INFO, svm_passes.__name__):
        result = to_sorted_pandas(
            fit_and_score(*make_vectors(spark, matrices), [svm]).scores
        )
    assert (
        sum(
            record.args[0] == "check"
            for record in caplog.records
            if record.name == svm_passes.__name__
        )
        > 1
    )
    for node, x in matrices.items():
        rows, (_, rho, exact, _) = result[result.node == node], OneClassSvm().score(
            svm.fit(x), x
        )
        errors = np.abs(rows.kernel_sum / exact - 1)
        np.testing.assert_allclose(rows.rho, rho, rtol=1e-3)
        assert (
            errors[exact < 1.02 * rho].max() < 1e-3 and errors.max() <= svm.kernel_error
        )
        assert node == "still" or errors.max() > 1e-3


def test_sharded_scoring_with_large_saved_model_meets_error_tolerance(
    spark, configure, monkeypatch
):
    configure(MAX_GROUP_ROWS_CONF, 500)
    monkeypatch.setattr(sharding, "SHARD_ROWS", 100)
    vectors = 3 * make_standardized_matrix(900)
    x = make_standardized_matrix(1100)
    model = make_model_table(vectors, np.ones(900), 0.2).append_column(
        "node", pa.repeat("long", 900)
    )
    svm = OneClassSvm(kernel_error=0.05)
    scored = to_sorted_pandas(
        score_with_saved_models(
            *make_vectors(spark, {"long": x}), svm, spark.createDataFrame(model)
        )
    )
    np.testing.assert_allclose(
        scored.kernel_sum, reference_kernel_sums(vectors, 1, 0.2, x), rtol=0.05
    )


@pytest.mark.parametrize("limit", [1 << 20, 40_000], ids=["one_piece", "in_parts"])
def test_boundary_filter_keeps_all_outliers(spark, configure, limit):
    configure(MAX_BROADCAST_BYTES_CONF, limit)
    vectors = 2 * make_standardized_matrix(400)
    x = make_standardized_matrix(2000)
    exact = reference_kernel_sums(vectors, 1, 0.2, x)
    support_df = spark.createDataFrame(
        make_model_table(vectors, np.ones(400), 0.2, rho := np.percentile(exact, 5))
    )
    outliers_df = filter_outside_boundary(make_vectors(spark, {"a": x})[0], support_df)
    assert (
        outliers_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        <= 2
    )
    result = to_sorted_pandas(outliers_df)
    assert list(result.sample_index) == list(np.flatnonzero(exact < rho))
    np.testing.assert_allclose(result.kernel_sum, exact[exact < rho])
