"""Scoring with the saved models, and reports for investigating flagged anomalies. No models are trained."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetsift.cluster import resolve_job_dir, materialize
from fleetsift.detectors.ensemble import DETECTORS, SCORE_COLUMNS
from fleetsift.functions.sql_text import with_sql
from fleetsift.operators import investigation
from fleetsift.operators.features import NODE_FEATURES
from fleetsift.operators.scaling import (
    PERCENTILE,
    TIE_TOLERANCE,
    blend_and_flag,
    standardize,
)
from fleetsift.operators.timelines import Timelines
from fleetsift.plans.inputs import node_timelines, node_vectors, saved_models
from fleetsift.schemas import NODE_KEYS, STEP
from fleetsift.sources.exports import read_index_files, write_index_files
from fleetsift.sources.tables import pod_readings


def _score_with_saved_models(
    spark: SparkSession, data_dir: str, percentile: float = PERCENTILE
) -> tuple[DataFrame, Timelines]:
    vectors, timelines = node_vectors(spark, data_dir)
    scored = saved_models(spark, data_dir).score(vectors, timelines).drop("features")
    return (
        blend_and_flag(scored, timelines, DETECTORS, percentile, TIE_TOLERANCE).select(
            "node", "ts", *SCORE_COLUMNS
        ),
        timelines,
    )


def score_timeline(
    spark: SparkSession, data_dir: str, percentile: float = PERCENTILE
) -> DataFrame:
    """Return each row's ensemble score, threshold and flag for charting. Skips nodes without a usable autoencoder."""
    scored, _ = _score_with_saved_models(spark, data_dir, percentile)
    return scored


def anomaly_episodes(
    spark: SparkSession, data_dir: str, percentile: float = PERCENTILE
) -> DataFrame:
    """Merge consecutive flagged rows into episodes, each with its time range and peak score."""
    return investigation.find_episodes(
        *_score_with_saved_models(spark, data_dir, percentile)
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (90, 95, 99)
) -> DataFrame:
    """Count the rows and episodes that each percentile would flag per node, to help tune the threshold."""
    return investigation.sweep_thresholds(
        *_score_with_saved_models(spark, data_dir), percentiles
    )


def detector_agreement(
    spark: SparkSession, data_dir: str, percentile: float = PERCENTILE
) -> DataFrame:
    """Compute pairwise score correlation and flag overlap between the three detectors for each node."""
    return investigation.compute_detector_agreement(
        *_score_with_saved_models(spark, data_dir), DETECTORS, percentile
    )


def fleet_anomaly_counts(
    spark: SparkSession, data_dir: str, period: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Count flagged nodes per time window to distinguish fleet-wide incidents from local ones."""
    return investigation.count_fleet_anomalies(score_timeline(spark, data_dir), period)


def anomaly_pod_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each flagged row, return the node's containers with usage z-scores relative to their own baselines."""
    anomalies = (
        score_timeline(spark, data_dir)
        .filter("is_anomaly")
        .select("node", "ts", "score")
    )
    return investigation.container_deviations(anomalies, pod_readings(spark, data_dir))


def episode_suspects(
    spark: SparkSession,
    data_dir: str,
    top: int = 3,
    percentile: float = PERCENTILE,
    step: timedelta = STEP,
) -> DataFrame:
    """Return the top containers to inspect for each episode, ranked by peak deviation from their own baseline usage."""
    scored, timelines = _score_with_saved_models(spark, data_dir, percentile)
    return investigation.rank_suspect_containers(
        scored, timelines, pod_readings(spark, data_dir), top, step
    )


def anomaly_feature_drilldown(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """For each flagged row, return the features that deviate most from the node's baseline, by absolute z-score."""
    filled, timelines = node_timelines(spark, data_dir)
    feature_names = NODE_FEATURES.names
    features = with_sql(
        NODE_FEATURES.derive(filled, timelines),
        {"raw": f"array({', '.join(feature_names)})"},
    )
    vectors = NODE_FEATURES.assemble(standardize(features, timelines, feature_names))
    scored = blend_and_flag(
        saved_models(spark, data_dir).score(vectors, timelines),
        timelines,
        DETECTORS,
        tie=TIE_TOLERANCE,
    )
    return investigation.top_deviating_features(
        scored.filter("is_anomaly"), NODE_KEYS, feature_names, top
    )


def write_anomaly_indices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    percentile: float = PERCENTILE,
) -> DataFrame:
    """Write each node's flagged row indices to a plain text file, then read the files back."""
    export_dir = f"{resolve_job_dir(spark, output_dir)}/node_indices"
    scored, timelines = _score_with_saved_models(spark, data_dir, percentile)
    # Keep each node's first row as a placeholder so that nodes without anomalies are still included.
    flags = materialize(
        scored.filter("is_anomaly OR sample_index = 0").select(
            "node", "sample_index", "is_anomaly"
        )
    )
    write_index_files(flags, timelines, export_dir)
    files = read_index_files(
        flags.filter("sample_index = 0").select("node"), export_dir
    )
    return files.selectExpr(
        "node", "bigint(regexp_count(file_text, '\\n')) AS anomaly_count", "file_text"
    )
