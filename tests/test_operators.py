"""Operator tests against hand-computed or NumPy reference results."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetsift.cluster import MAX_GROUP_ROWS_CONF
from fleetsift.functions.labels import SeriesSelector
from fleetsift.functions.times import period_number
from fleetsift.operators import rates
from fleetsift.operators.features import FeatureSet
from fleetsift.operators.percentiles import exact_percentiles
from fleetsift.operators.rates import counter_rates, estimate_slice_width, gauge_values
from fleetsift.operators.rollup import complete_timelines
from fleetsift.operators.scaling import blend_and_flag, standardize
from fleetsift.operators.timelines import Timelines
from fleetsift.plans import history, history_sql, samples, samples_sql
from fleetsift.plans.common_sql import unpivot_metrics
from fleetsift.schemas import POD_METRICS
from tests.helpers import (
    add_file,
    assert_same_rows,
    at,
    column,
    to_sorted_pandas,
    run_sql,
)

UNSLICED = Timelines(("node",), None, 1)
SLICED = Timelines(("node",), timedelta(seconds=40), 1)
SAMPLES_SCHEMA = (
    "node string, metric string, series_id string, ts timestamp_ntz, value double"
)


def make_timeline_df(spark, **columns):
    """Build a single-node timeline with increasing time gaps, which must not affect row-based operations."""
    rows = [
        ("a", at(i * i), *map(float, row))
        for i, row in enumerate(zip(*columns.values()))
    ]
    return spark.createDataFrame(
        rows,
        f"node string, ts timestamp_ntz, {', '.join(f'{c} double' for c in columns)}",
    )


def make_series_df(spark, points):
    return spark.createDataFrame(
        [("a", "m", "{}", at(s), float(value)) for s, value in points], SAMPLES_SCHEMA
    )


def test_slice_width_shrinks_to_fit_dense_burst(spark, configure):
    configure(MAX_GROUP_ROWS_CONF, 100)
    rows = [("hot", at(i / 1000)) for i in range(2000)] + [
        ("hot", at(10**7)),
        ("calm", at(0)),
    ]
    df = spark.createDataFrame(rows, "node string, ts timestamp_ntz")
    width = Timelines.measure(["node"], df).slice_width
    assert (
        max(
            row["count"]
            for row in df.groupBy("node", period_number("ts", width)).count().collect()
        )
        <= 130
    )

    duplicates_df = spark.createDataFrame([("hot", at(0))] * 2000, df.schema)
    assert not Timelines.measure(["node"], duplicates_df).is_sliced


@pytest.mark.parametrize("timelines", [UNSLICED, SLICED], ids=["whole", "sliced"])
@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.none() | st.integers(-9, 9).map(float), min_size=1, max_size=25),
        min_size=15,
        max_size=25,
    )
)
def test_gap_filling_matches_pandas(spark, timelines, node_values):
    rows = [
        (node, at(i * i), value)
        for node, values in enumerate(node_values)
        for i, value in enumerate(values)
    ]
    df = spark.createDataFrame(rows[::-1], "node int, ts timestamp_ntz, x double")
    result = to_sorted_pandas(complete_timelines(df, timelines, ["x"]))
    expected = pd.concat(
        pd.Series(x, dtype=float).interpolate(limit_direction="both").fillna(0)
        for x in node_values
    )
    assert list(result.sample_index) == list(expected.index)
    np.testing.assert_allclose(result.x, expected, atol=1e-12)


def test_first_row_features_are_backfilled_from_second_row(spark):
    result = to_sorted_pandas(
        FeatureSet(("x",), frame_rows=3).derive(
            UNSLICED.numbered(make_timeline_df(spark, x=[1, 3, 7, 7])), UNSLICED
        )
    )
    assert list(result.x_diff) == [2, 2, 4, 0] and list(result.x_lag1) == [1, 1, 3, 7]
    np.testing.assert_allclose(result.x_rolling_mean, [1, 2, 11 / 3, 17 / 3])
    np.testing.assert_allclose(
        result.x_rolling_std, [1.414214, 1.414214, 3.055050, 2.309401], rtol=1e-6
    )
    assert FeatureSet(("x",), rolling=False).names == [
        "x",
        "x_diff",
        "x_lag1",
        "hour_of_day",
    ]


@pytest.mark.parametrize(
    "timelines",
    [UNSLICED, Timelines(("node",), timedelta(seconds=2), 1)],
    ids=["whole", "sliced"],
)
def test_non_finite_ratio_is_interpolated(spark, timelines):
    df = timelines.numbered(
        make_timeline_df(
            spark, network_receive_bytes=[5, 5, 0], network_transmit_bytes=[0, -1e-9, 0]
        )
    )
    features_df = FeatureSet(
        ("network_receive_bytes", "network_transmit_bytes")
    ).derive(df, timelines)
    assert column(features_df, "node_net_rx_tx_ratio") == pytest.approx([5e9, 2.5e9, 0])


def test_rounding_noise_and_overflow_standardize_to_zero(spark):
    df = make_timeline_df(
        spark, x=[1, 2, 3], noise=[0.3, 0.1 + 0.2, 0.3], huge=[1e308, 1e308, -1e308]
    )
    result = to_sorted_pandas(standardize(df, UNSLICED, ["x", "noise", "huge"]))
    np.testing.assert_allclose(result.x, [-1.224745, 0, 1.224745], rtol=1e-6)
    assert list(result.noise) == list(result.huge) == [0, 0, 0]


@pytest.mark.parametrize(
    ("scores", "threshold", "flags"),
    [([1, 2, 3, 4, 10], 7.8 / 9, 1), ([7, 7, 7], 0, 0)],
)
def test_only_scores_strictly_above_the_percentile_are_flagged(
    spark, scores, threshold, flags
):
    result = to_sorted_pandas(
        blend_and_flag(make_timeline_df(spark, x=scores), UNSLICED, ["x"])
    )
    assert (
        result.threshold[0] == pytest.approx(threshold)
        and result.is_anomaly.sum() == flags
    )


def test_exact_percentiles_match_numpy(spark, configure):
    configure(MAX_GROUP_ROWS_CONF, 20)
    rng = np.random.default_rng(0)
    groups = {
        "single": np.array([4.0]),
        "ties": rng.integers(0, 3, 500).astype(float),
        "long_tail": rng.lognormal(0, 8, 1001),
        "extremes": np.array([-1.7e308, 1.7e308, *rng.normal(size=100)]),
        "tiny": np.array([0.0, 5e-324] * 30 + [0.0]),
    }
    df = spark.createDataFrame(
        [(k, float(v)) for k, values in groups.items() for v in values],
        "k string, v double",
    )
    result = exact_percentiles(df, ["k"], "v", [0.0, 50.0, 95.0, 100.0]).collect()
    assert len(result) == 20
    for row in result:
        assert row.threshold == pytest.approx(
            np.percentile(groups[row.k], row.percentile)
        )
        assert (row.value_count, row.above_count) == (
            len(groups[row.k]),
            (groups[row.k] > row.threshold).sum(),
        )


def test_rate_includes_increase_before_counter_reset(spark):
    result = counter_rates(
        make_series_df(spark, [(30, 100), (90, 160), (150, 20), (210, 80), (270, 140)])
    )
    result = {row.ts: row.rate for row in result.collect()}
    assert result[at(300)] == pytest.approx(200 / 240)
    assert (min(result), max(result)) == (at(90), at(495))


def test_preaggregating_dense_series_in_bounded_slices_preserves_results(
    spark, configure, tmp_path
):
    rng = np.random.default_rng(6)
    times = np.unique(
        np.concatenate([rng.integers(3000, 9000, 9000) / 10, np.arange(0, 1500, 15.0)])
    )
    values = rng.random(len(times)).cumsum() % 9
    points = [
        (metric, *point)
        for metric in ("dense_total", "dense_level")
        for point in zip(times, values)
    ]
    rows = [
        (sample_id, "a", metric, None, at(t), value, at(t))
        for sample_id, (metric, t, value) in enumerate(points)
    ]
    data_dir = add_file(tmp_path, "raw_samples", rows)
    dense_df = make_series_df(spark, [*zip(times.tolist(), values.tolist())])
    assert estimate_slice_width(dense_df) is None

    configure(MAX_GROUP_ROWS_CONF, 100)
    assert_same_rows(
        samples.counter_rate(spark, data_dir),
        run_sql(samples_sql.COUNTER_RATES, data_dir),
    )
    assert_same_rows(
        samples.gauge_at_steps(spark, data_dir),
        run_sql(samples_sql.GAUGE_STEPS, data_dir),
    )
    width = estimate_slice_width(dense_df)
    unaligned_intervals = (timedelta(seconds=21), timedelta(seconds=70))
    assert_same_rows(
        counter_rates(dense_df, *unaligned_intervals, width),
        counter_rates(dense_df, *unaligned_intervals),
    )
    # Each slice retains two samples, and slices are also split at every multiple of seven seconds.
    assert rates._explode_into_blocks(
        dense_df, *unaligned_intervals, width
    ).count() <= 2 * (600 / 7 + 600 / width.total_seconds() + 60)


@pytest.mark.parametrize(
    ("frame_rows", "limit"), [(1, 50_000), (700, 50_000), (333, 400)]
)
def test_rolling_stats_are_numerically_stable_for_any_window_size(
    spark, configure, tmp_path, frame_rows, limit
):
    configure(MAX_GROUP_ROWS_CONF, limit)
    rng = np.random.default_rng(frame_rows)
    values = np.where(rng.random(2000) < 0.2, np.nan, 1e9 + rng.random(2000))
    values[300:700], values[1100:1900] = np.nan, 0.1
    add_file(
        tmp_path,
        "node_metrics",
        [("a", at(i), value, None, 0.1, 1.0) for i, value in enumerate(values)],
    )
    result = history.rolling_stats_by_duration(
        spark, str(tmp_path), timedelta(seconds=frame_rows)
    )
    result = to_sorted_pandas(result.where("metric = 'cpu_usage'"))
    windows = [
        pd.Series(values[max(0, end - frame_rows) : end]).dropna()
        for end in range(1, 2001)
    ]
    np.testing.assert_allclose(
        result.rolling_mean, [window.mean() for window in windows], rtol=1e-12
    )
    np.testing.assert_allclose(
        result.rolling_std,
        [(window - window.max()).std() for window in windows],
        rtol=1e-5,
    )


def test_gauge_sample_expires_after_exactly_five_minutes(spark):
    assert column(
        gauge_values(make_series_df(spark, [(0, 1)]), timedelta(seconds=150)), "ts"
    ) == [at(0), at(150)]


def test_trailing_window_and_label_selectors_are_configurable(spark, odd_data):
    selectors = [SeriesSelector("node_cpu_seconds_total", equal={"mode": ""})]
    result = samples.select_trailing_hour(
        spark, odd_data, at(615), timedelta(seconds=25), selectors
    ).collect()
    assert {(row.series_id, row.ts) for row in result} == {
        ("{}", at(seconds)) for seconds in (590, 600, 615)
    }


@pytest.mark.parametrize(
    "names", [["value"], ["Node"], ["other_labels"], ["pod", "pod"]]
)
def test_rejects_label_names_that_collide_with_columns(spark, odd_data, names):
    with pytest.raises(ValueError, match="clash"):
        samples.labels_to_columns(spark, odd_data, names)


def test_approx_series_counts_are_within_five_percent(spark, odd_data):
    exact = f"""SELECT metric, date_trunc('hour', ts) AS hour_start, count(*) AS n,
                       count(DISTINCT (node, series_id)) AS m
                FROM ({samples_sql.SAMPLES_WITH_SERIES_ID}) WHERE ts IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    exact = run_sql(exact, odd_data).to_pandas()
    result = to_sorted_pandas(
        samples.approx_series_counts(spark, odd_data), "metric", "hour_start"
    )
    assert list(result.hour_start) == list(exact.hour_start) and list(
        result.row_count
    ) == list(exact.n)
    np.testing.assert_allclose(result.series_estimate, exact.m, rtol=0.05)


def test_approx_percentiles_are_within_rank_tolerance(spark, medium_data):
    values = (
        run_sql(
            unpivot_metrics(history_sql.POD_READINGS, "namespace", POD_METRICS),
            medium_data,
        )
        .to_pandas()
        .dropna()
    )
    groups = {
        key: np.sort(rows.value)
        for key, rows in values.groupby(["namespace", "metric"])
    }
    result = history.approx_percentile_thresholds(spark, medium_data).collect()
    assert {(row.namespace, row.metric): row.value_count for row in result} == {
        k: len(v) for k, v in groups.items()
    }
    for namespace, metric, n, threshold in result:
        allowed_range = groups[namespace, metric][
            max(1, int(0.948 * n)) - 1 : int(np.ceil(0.952 * n)) + 1
        ]
        assert allowed_range[0] <= threshold <= allowed_range[-1]
