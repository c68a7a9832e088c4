"""End-to-end tests for the detection jobs."""

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from fleetsift.detectors.ensemble import find_anomalies
from fleetsift.plans import features, features_sql
from fleetsift.plans.backfill import backfill_hourly_anomalies
from fleetsift.sources.stored_table import StoredTable
from tests import brute_force
from tests.helpers import (
    add_file,
    at,
    cached_sql,
    read_file_texts,
    to_sorted_pandas,
    rank_correlation,
)

DETECTORS = ["iforest", "autoencoder", "ocsvm"]
RATIOS = [
    ("aggregated_pod_cpu_usage", "cpu_usage"),
    ("aggregated_pod_memory_usage", "memory_usage"),
    ("network_receive_bytes", "network_transmit_bytes"),
]


def reference_vectors(
    metrics: pd.DataFrame, frame_rows: int = 20, lag_rows: int = 1
) -> np.ndarray:
    """Compute the expected standardized features for one timeline's metrics using pandas."""
    base = metrics.reset_index(drop=True).interpolate(limit_direction="both").fillna(0)
    ratios = [base[a] / (base[b] + 1e-9) for a, b in RATIOS if a in base and b in base]
    rolling = base.rolling(frame_rows, min_periods=1)
    lagged = base.shift(lag_rows)
    parts = [
        base,
        base.diff(),
        rolling.mean(),
        rolling.std(),
        lagged,
        *ratios,
        pd.Series(metrics.index.hour),
    ]
    x = pd.concat(parts, axis=1, ignore_index=True).bfill().to_numpy(float)
    has_variance = x.std(axis=0) > 1e-9 * np.maximum(1, np.abs(x.mean(axis=0)))
    return np.where(has_variance, x - x.mean(axis=0), 0) / np.where(
        has_variance, x.std(axis=0), 1
    )


def assert_scaled_and_flagged(df: pd.DataFrame, percentile: float = 95) -> None:
    assert not df.isna().any().any()
    assert (df[DETECTORS].min() == 0).all() and df[DETECTORS].max().isin([0, 1]).all()
    np.testing.assert_allclose(df.score, df[DETECTORS].mean(axis=1))
    np.testing.assert_allclose(df.threshold, np.percentile(df.score, percentile))
    assert (df.is_anomaly == (df.score > df.threshold)).all()


def assert_detected(
    result, metrics_sql: str, data_dir: str, keys: list[str], percentile: float = 95
) -> pd.DataFrame:
    """Check the result's row keys, scaling and flags, and compare rankings on longer timelines with brute force."""
    result = to_sorted_pandas(result, *keys, "ts")
    metrics = (
        cached_sql(metrics_sql, data_dir)
        .to_pandas()
        .sort_values([*keys, "ts"], ignore_index=True)
    )
    pd.testing.assert_frame_equal(result[[*keys, "ts"]], metrics[[*keys, "ts"]])
    timelines = [group for _, group in result.groupby(keys)] if keys else [result]
    for timeline in timelines:
        assert list(timeline.sample_index) == list(range(len(timeline)))
        assert_scaled_and_flagged(timeline, percentile)
    rank_matches = []
    for timeline in [df for df in timelines if len(df) >= 100] or [
        max(timelines, key=len)
    ]:
        x = reference_vectors(
            metrics.loc[timeline.index]
            .drop(columns=keys)
            .set_index("ts")
            .dropna(axis=1, how="all")
        )
        if len(np.unique(x.round(9), axis=0)) >= min(100, len(x)):
            rank_matches.append(
                rank_correlation(timeline.score, brute_force.ensemble_scores(x)) > 0.85
            )
    assert np.mean(rank_matches) >= 0.9
    return result


def assert_index_files(result: pd.DataFrame, keys: list[str], output_dir) -> None:
    timelines = [group for _, group in result.groupby(keys)] if keys else [result]
    expected = [
        "".join(f"{index}\n" for index in df.sample_index[df.is_anomaly])
        for df in timelines
    ]
    assert sorted(read_file_texts(output_dir).values()) == sorted(expected)


def join_pod_sums_sql(nodes: str, pods: str, keys: str, metrics: str) -> str:
    sums = f"""SELECT {keys}, ts, sum(COLUMNS('^pod_({metrics})$')) AS "aggregated_\\0" FROM ({pods}) GROUP BY ALL"""
    return f"SELECT * FROM ({nodes}) FULL JOIN ({sums}) USING ({keys}, ts)"


def test_backfill_skips_completed_hours_and_preserves_earlier_results(
    spark, odd_data, tmp_path
):
    def backfill(data_dir, **options):
        return backfill_hourly_anomalies(
            spark, data_dir, f"{tmp_path}/models", f"{tmp_path}/out", **options
        )

    metrics_sql = f"SELECT date_trunc('hour', ts) AS hour_start, * FROM ({features_sql.JOINED_READINGS})"
    full_run = backfill_hourly_anomalies(spark, odd_data)
    full_run = assert_detected(full_run, metrics_sql, odd_data, ["node", "hour_start"])

    # The cutoff falls mid-hour, so that hour is stored incomplete and must be reprocessed.
    partial_dir = tmp_path / "early"
    add_file(
        partial_dir,
        "saved_autoencoders",
        pq.read_table(f"{odd_data}/saved_autoencoders.parquet"),
    )
    for name in ("node_metrics", "pod_metrics"):
        add_file(
            partial_dir,
            name,
            pq.read_table(f"{odd_data}/{name}.parquet").filter(
                pc.field("ts") < at(900)
            ),
        )
    backfill(str(partial_dir), batch_rows=2000)
    assert backfill(odd_data).count() == len(
        full_run[~full_run.ts.between(at(900), at(4199))]
    )
    pd.testing.assert_frame_equal(
        to_sorted_pandas(backfill(odd_data, redo=[at(900)])), full_run
    )


def test_detects_injected_anomalies_in_arbitrary_wide_table(spark):
    rng = np.random.default_rng(3)
    load = np.sin(np.arange(400) / 9) + rng.normal(0, 0.1, 400)
    queue = rng.integers(90, 100, 400)
    load[150] += 6
    queue[290:] += 60
    df = pd.DataFrame(
        {
            "ts": [str(at(15 * i)) for i in range(400)],
            "load": load,
            "queue": queue,
            "note": "text",
        }
    )
    df = spark.createDataFrame(df).selectExpr(
        "CAST(ts AS timestamp_ntz)", "load", "queue", "note"
    )
    result = to_sorted_pandas(find_anomalies(df), "ts")
    assert result.is_anomaly.sum() == 20 and result.is_anomaly[[150, 290]].all()
    renamed = to_sorted_pandas(
        find_anomalies(df.toDF("ts", "load.1 m", "features", "shard"), ["shard"]), "ts"
    )
    pd.testing.assert_frame_equal(renamed.drop(columns="shard"), result)
    with pytest.raises(ValueError, match="must not be null"):
        find_anomalies(df.selectExpr("*", "string(NULL) AS zone"), ["zone"])
    with pytest.raises(ValueError, match="no numeric columns"):
        find_anomalies(df.select("ts", "note"))


@pytest.mark.parametrize(
    "job",
    [
        features.standardized_features,
    ],
)
def test_empty_input_raises_descriptive_error(spark, empty_data, job):
    with pytest.raises(ValueError, match="no readings"):
        job(spark, empty_data)
