"""Tests that wide rows and models incur no extra copies or shuffles when lookup tables are too large to broadcast."""

import pyarrow.parquet as pq
import pytest

from fleetsift import cluster
from fleetsift.plans.backfill import backfill_hourly_anomalies
from fleetsift.plans.features import feature_table
from fleetsift.plans.samples import counter_rate
from fleetsift.sources import stored_table
from fleetsift.sources.tables import read_table
from fleetsift.streaming.readings import refresh_features
from fleetsift.streaming.samples import CounterRates
from fleetsift.streaming.scoring import stream_score_anomalies
from tests.helpers import add_file, assert_same_rows, at


@pytest.fixture
def salted(monkeypatch):
    """Disable lookup table broadcasts and record the columns of every DataFrame that is salted instead."""
    columns, original_salt = set(), cluster._salt
    monkeypatch.setattr(cluster, "fits_broadcast", lambda df: False)
    monkeypatch.setattr(
        cluster, "_salt", lambda df: columns.update(df.columns) or original_salt(df)
    )
    return columns


def test_rates_are_stored_sorted_by_series_without_salted_join(spark, salted, tmp_path):
    rows = [
        (i, "a", "x_total", {"cpu": str(i % 30)}, at(i), float(i), at(i))
        for i in range(600)
    ]
    data_dir = add_file(tmp_path, "raw_samples", rows)
    job = CounterRates(spark, f"{tmp_path}/out")
    job(read_table(spark, data_dir, "raw_samples"), 0)
    assert not salted
    assert_same_rows(job.rates.read(), counter_rate(spark, data_dir))
    ids_per_file = [
        pq.read_table(file)["series_id"].to_pylist()
        for file in tmp_path.glob("out/**/part-*")
    ]
    assert ids_per_file and all(
        series_ids == sorted(series_ids) for series_ids in ids_per_file
    )


@pytest.fixture
def history_dir(spark, tmp_path):
    add_file(
        tmp_path,
        "node_metrics",
        [("a", at(60 * i), i % 7 + 1.0, i % 5 + 1.0, 1.0, 2.0) for i in range(40)],
    )
    return add_file(tmp_path, "pod_metrics", [])


def test_refresh_features_does_not_salt_derived_features(spark, salted, history_dir):
    nodes, pods = (
        read_table(spark, history_dir, name) for name in ("node_metrics", "pod_metrics")
    )
    refreshed = refresh_features(
        spark,
        [(str(hour), nodes.filter(f"hour(ts) = {hour}"), pods) for hour in (2, 1)],
    )
    assert "cpu_usage_diff" not in salted
    assert_same_rows(refreshed, feature_table(spark, history_dir))


def test_upsert_skips_change_detection_for_new_partitions(spark, monkeypatch, tmp_path):
    table = stored_table.StoredTable(
        spark, str(tmp_path), "id bigint, value int", "id div 10"
    )
    row_counts = []
    table.upsert(spark.range(10).selectExpr("id", "0 AS value"), ["id"])
    monkeypatch.setattr(
        stored_table,
        "materialize",
        lambda df: row_counts.append(df.count()) or cluster.materialize(df),
    )
    assert table.upsert(spark.range(8, 30).selectExpr("id", "1 AS value"), ["id"]) == {
        0,
        1,
        2,
    }
    assert row_counts == [22, 2]
    assert sorted(table.read().collect()) == [(i, int(i >= 8)) for i in range(30)]


def test_hourly_backfill_does_not_replicate_autoencoders_per_salt(
    spark, salted, history_dir
):
    assert (
        backfill_hourly_anomalies(
            spark, add_file(history_dir, "saved_autoencoders", [])
        ).count()
        == 40
    )
    assert not salted


def test_stream_scoring_scales_vectors_without_salting_them(spark, salted, history_dir):
    layers = [{"weights": [[0.0] * 34] * 34, "bias": [0.0] * 34}]
    leaf = {"n_rows": 256}
    add_file(history_dir, "saved_autoencoders", [(1, "a", at(0), 34, layers)])
    add_file(history_dir, "saved_trees", [(1, [leaf])])
    add_file(history_dir, "saved_vectors", [(1, 1.0, 0.1, 0.5, [0.0] * 34)])
    assert stream_score_anomalies(spark, history_dir).count() == 21
    assert "features" not in salted
