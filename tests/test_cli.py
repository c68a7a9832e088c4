"""Tests for the command-line interface."""

import inspect

import pyarrow.parquet as pq
import pytest

from fleetsift import cli
from fleetsift.sources.stored_table import StoredTable
from tests.helpers import at


def test_passes_typed_options_to_job(spark, odd_data, tmp_path):
    options = [
        "--end",
        at(615).isoformat(),
        "--window",
        "15",
        "--result",
        f"{tmp_path}/result",
    ]
    cli.main(["select_trailing_hour", "--data-dir", odd_data, *options])
    assert set(pq.read_table(tmp_path / "result")["ts"].to_pylist()) == {
        at(600),
        at(615),
    }


def test_data_dir_is_required():
    with pytest.raises(SystemExit):
        cli.main(["feature_table"])


def test_csv_detection_reads_directory_applies_hyperparameters_and_prints_output_dir(
    spark, tmp_path, capsys
):
    (tmp_path / "node.csv").write_text(
        ",cpu_usage\n" + "".join(f"{at(15 * i)},{i}\n" for i in range(10))
    )
    (tmp_path / "pods").mkdir()
    for pod in "ab":
        (tmp_path / "pods" / f"{pod}.csv").write_text(
            f"pod,timestamp,pod_cpu_usage\n{pod},{at(0)},1\n"
        )
    paths = {
        "node-csv": "node.csv",
        "pod-csv": "pods",
        "model-dir": "models",
        "output-dir": "out",
    }
    options = [f"--{option}={tmp_path / name}" for option, name in paths.items()]
    cli.main(
        [
            "detect_in_csv_pair",
            *options,
            "--lag-rows=3",
            "--frame-rows=2",
            "--trees=5",
            "--epochs=2",
            "--nu=0.3",
        ]
    )

    assert f"output_dir: file:{tmp_path}/out" in capsys.readouterr().out
    (autoencoder_dir,) = tmp_path.glob("models/pair_autoencoder-*")
    scaler = StoredTable(spark, str(autoencoder_dir)).read().first().scaler
    means = {entry.feature: entry.mean for entry in scaler}
    feature_names = (
        "aggregated_pod_cpu_usage",
        "cpu_usage_lag3",
        "cpu_usage_rolling_mean",
    )
    assert [means[name] for name in feature_names] == pytest.approx([2, 2.1, 4.05])
