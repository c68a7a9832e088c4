"""Loaders for the timelines, feature vectors and models shared by several jobs."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsift.cluster import resolve_job_dir, materialize
from fleetsift.detectors.ensemble import SavedModels
from fleetsift.detectors.model_store import (
    ModelStore,
    ModelSpec,
    get_compatible_networks,
)
from fleetsift.detectors.pooled import PooledModels, Pooling
from fleetsift.operators.features import NODE_FEATURES, FeatureSet
from fleetsift.operators.rollup import (
    combine_runs,
    complete_timelines,
    fleet_totals,
    join_pod_sums,
)
from fleetsift.operators.timelines import Timelines
from fleetsift.schemas import CONTAINER_KEYS, NODE_KEYS, POD_USAGE, RUN_KEYS, STEP
from fleetsift.sources.metric_files import read_files, rows_of, run_status
from fleetsift.sources.plain_csv import read_csv_file
from fleetsift.sources.tables import node_readings, pod_readings, read_table


def require_rows(timelines: Timelines) -> None:
    """Raise ValueError if there are no rows to standardize or train on."""
    if timelines.rows == 0:
        raise ValueError(
            "The input has no readings, so there are no rows to look for anomalies in."
        )


def node_timelines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Timelines]:
    """Build an indexed, gap-filled timeline per node from its readings joined with its summed pod metrics."""
    tables = (
        read_table(spark, data_dir, name) for name in ("node_metrics", "pod_metrics")
    )
    timelines = Timelines.measure(NODE_KEYS, *tables)
    joined = join_pod_sums(
        node_readings(spark, data_dir), pod_readings(spark, data_dir), NODE_KEYS
    )
    return complete_timelines(joined, timelines), timelines


def node_vectors(
    spark: SparkSession,
    data_dir: str,
    with_scaler: bool = False,
    features: FeatureSet = NODE_FEATURES,
) -> tuple[DataFrame, Timelines]:
    """Build standardized feature vectors for each node."""
    filled, timelines = node_timelines(spark, data_dir)
    return features.vectors(filled, timelines, with_scaler), timelines


def container_timelines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Timelines]:
    """Build an indexed, gap-filled timeline per container."""
    timelines = Timelines.measure(
        CONTAINER_KEYS, read_table(spark, data_dir, "pod_metrics")
    )
    usage = pod_readings(spark, data_dir).select(*CONTAINER_KEYS, "ts", *POD_USAGE)
    return complete_timelines(usage, timelines, POD_USAGE), timelines


def fleet_timeline(
    spark: SparkSession, data_dir: str, step: timedelta = STEP
) -> tuple[DataFrame, Timelines]:
    """Aggregate the fleet into a single indexed, gap-filled timeline keyed by `scope`."""
    totals = fleet_totals(
        node_readings(spark, data_dir), pod_readings(spark, data_dir), step
    )
    return _single_timeline(totals, "fleet")


def csv_pair_timeline(
    spark: SparkSession, node_csv: str, pod_csv: str
) -> tuple[DataFrame, Timelines]:
    """Join a node CSV with the summed metrics of a pod CSV into a single timeline of the available metrics."""
    nodes = read_csv_file(spark, node_csv, "node")
    pods = read_csv_file(spark, pod_csv, "pod")
    pod_metrics = pods.drop("ts").columns
    joined = join_pod_sums(nodes, pods, [], pod_metrics) if pod_metrics else nodes
    if joined.columns == ["ts"]:
        raise ValueError(f"Neither {node_csv} nor {pod_csv} has rows with metrics.")
    return _single_timeline(joined, "files")


def _single_timeline(readings: DataFrame, scope: str) -> tuple[DataFrame, Timelines]:
    scoped_readings = materialize(readings.withColumn("scope", F.lit(scope)))
    timelines = Timelines.measure(["scope"], scoped_readings)
    return (
        complete_timelines(scoped_readings, timelines, readings.drop("ts").columns),
        timelines,
    )


def run_grids(responses: DataFrame, step: timedelta = STEP) -> Timelines:
    """Derive the collector runs' grid layout from the requested time ranges, to avoid parsing response bodies."""
    return Timelines.of_grids(
        RUN_KEYS,
        responses.selectExpr(*RUN_KEYS, "explode(array(range_start, range_end)) AS ts"),
        step,
    )


def run_file_timelines(files: DataFrame) -> tuple[DataFrame, Timelines, DataFrame]:
    """Return indexed, gap-filled timelines for runs whose files are ready, their layout, and every run's status."""
    contents = materialize(read_files(files).drop("written_at", "series_id"))
    status = run_status(contents)
    timelines = Timelines.measure(RUN_KEYS, contents)
    combined = combine_runs(
        rows_of(contents, "node"),
        rows_of(contents, "pod"),
        status.filter("ready"),
        timelines,
    )
    return combined, timelines, status


def saved_models(spark: SparkSession, data_dir: str) -> SavedModels:
    """Load models from the input tables, keeping only current autoencoders compatible with the node features."""
    return SavedModels(
        trees=read_table(spark, data_dir, "saved_trees"),
        networks=get_compatible_networks(
            read_table(spark, data_dir, "saved_autoencoders"),
            NODE_KEYS,
            len(NODE_FEATURES.names),
        ),
        support=read_table(spark, data_dir, "saved_vectors"),
    )


def node_model_store(
    spark: SparkSession, model_dir: str | None, spec: ModelSpec, run: str | None = None
) -> ModelStore:
    """Return the per-node model store for `spec` under the model directory."""
    return ModelStore(
        spark, f"{resolve_job_dir(spark, model_dir)}/node", "node string", spec, run=run
    )


def pooled_models(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    seed: int,
    pooling: Pooling,
) -> PooledModels:
    """Return the fleet-wide models under the model directory, using the feature vectors of all nodes."""
    features = replace(
        NODE_FEATURES, frame_rows=pooling.frame_rows, lag_rows=pooling.lag_rows
    )
    vectors, timelines = node_vectors(spark, data_dir, features=features)
    require_rows(timelines)
    return PooledModels(
        vectors,
        timelines,
        features,
        f"{resolve_job_dir(spark, model_dir)}/pooled",
        seed,
        pooling,
    )
