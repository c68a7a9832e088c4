"""Backfill hourly anomaly scores over the full history."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsift.cluster import discarding_intermediates, resolve_job_dir, materialize
from fleetsift.detectors.base import SEED
from fleetsift.detectors.ensemble import SCORE_SCHEMA, Tuning, detect
from fleetsift.detectors.model_store import ModelStore
from fleetsift.detectors.per_timeline import fit_and_score
from fleetsift.functions.times import (
    EPOCH,
    as_utc,
    period_number_sql,
    period_start,
    time_literal,
)
from fleetsift.operators.features import NODE_FEATURES
from fleetsift.operators.rollup import complete_timelines, join_pod_sums
from fleetsift.operators.scaling import PERCENTILE
from fleetsift.operators.timelines import Timelines
from fleetsift.plans.inputs import node_model_store
from fleetsift.schemas import NODE_KEYS
from fleetsift.sources.stored_table import StoredTable
from fleetsift.sources.tables import node_readings, pod_readings, read_table

_HOUR = timedelta(hours=1)
_HOUR_NUMBER = period_number_sql("ts", _HOUR)
_SCHEMA = f"node string, ts timestamp_ntz, hour_start timestamp_ntz, {SCORE_SCHEMA}"


def backfill_hourly_anomalies(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    redo: Sequence[datetime] = (),
    batch_rows: int = 1_000_000_000,
    seed: int = SEED,
    percentile: float = PERCENTILE,
    tuning: Tuning = Tuning(),
) -> DataFrame:
    """Rerun the hourly detector over the full history, treating each node and clock hour as a separate timeline.

    A node's saved autoencoder is reused for all its hours, as it would be in successive runs. Hours are processed
    oldest first, in batches of about `batch_rows` readings. A restart skips hourly partitions that are already written,
    except those containing a timestamp in `redo`.
    """
    scores_table = StoredTable(
        spark,
        f"{resolve_job_dir(spark, output_dir)}/hourly_scores",
        _SCHEMA,
        _HOUR_NUMBER,
    )
    store = node_model_store(
        spark, model_dir, tuning.recipes(NODE_FEATURES, seed).autoencoder
    )
    completed_hours = scores_table.partitions - {
        (as_utc(ts) - EPOCH) // _HOUR for ts in redo
    }
    nodes, pods = (
        read_table(spark, data_dir, name).select("ts")
        for name in ("node_metrics", "pod_metrics")
    )
    sizes = nodes.union(pods).groupBy(scores_table.partition).count().collect()

    for hours in _batch_hours(
        {hour: size for hour, size in sizes if hour not in completed_hours}, batch_rows
    ):
        readings = (
            reader(spark, data_dir).filter(_is_in_hours(hours))
            for reader in (node_readings, pod_readings)
        )
        with discarding_intermediates(spark):
            joined = materialize(
                join_pod_sums(*readings, NODE_KEYS).withColumn(
                    "hour_start", period_start("ts", _HOUR)
                )
            )
            saved_models = store.saves(
                initial=read_table(spark, data_dir, "saved_autoencoders")
            )
            scores_table.replace(
                _score_hourly_timelines(
                    joined, store, saved_models, seed, percentile, tuning
                ),
                hours,
            )
    return scores_table.read()


def _batch_hours(sizes: Mapping[int, int], batch_rows: int) -> Iterator[list[int]]:
    batch, row_count = [], 0
    for hour in sorted(sizes):
        if batch and row_count + sizes[hour] > batch_rows:
            yield batch
            batch, row_count = [], 0
        batch.append(hour)
        row_count += sizes[hour]
    if batch:
        yield batch


def _is_in_hours(hours: Sequence[int]) -> Column:
    start, end = (
        time_literal(EPOCH + hour * _HOUR) for hour in (hours[0], hours[-1] + 1)
    )
    return F.col("ts").between(start, end) & F.expr(
        f"{_HOUR_NUMBER} IN ({', '.join(map(str, hours))})"
    )


def _score_hourly_timelines(
    joined: DataFrame,
    store: ModelStore,
    saved_models: DataFrame,
    seed: int,
    percentile: float,
    tuning: Tuning,
) -> DataFrame:
    """Score hourly timelines. If a node has no autoencoder, first train one on its earliest hour with multiple rows."""

    def build_vectors(readings: DataFrame, with_scaler: bool = False) -> DataFrame:
        return tuning.vectors(
            NODE_FEATURES,
            complete_timelines(readings, timelines),
            timelines,
            with_scaler,
        )

    timelines = Timelines.measure(["node", "hour_start"], joined)
    hourly_counts = materialize(joined.groupBy(*timelines.keys).count())
    node_models = store.models(saved_models).filter(
        F.col("input_width") == len(NODE_FEATURES.names)
    )
    node_models = node_models.filter("training_rows IS DISTINCT FROM 0").drop(
        "fitted_in"
    )

    hours_without_model = hourly_counts.filter("count > 1").join(
        node_models.select("node"), "node", "left_anti"
    )
    training_hours = hours_without_model.groupBy("node").agg(
        F.min("hour_start").alias("hour_start")
    )
    # Feature vectors are several times wider than readings, so compute the training hours twice rather than
    # materializing all vectors.
    training_df = build_vectors(
        joined.join(training_hours, list(timelines.keys), "left_semi"), with_scaler=True
    )
    autoencoder = store.recipe.detector
    _, models_by_detector = fit_and_score(
        training_df, timelines, [autoencoder], {autoencoder: None}
    )
    new_models = models_by_detector[autoencoder].drop("hour_start")
    store.save(new_models)

    # Each node has few hours and a large model, which a salted join would replicate for every salt value.
    node_models = node_models.unionByName(new_models.drop("scaler", "model_rows"))
    hourly_models = node_models.join(
        hourly_counts.drop("count").hint("shuffle_hash"), "node"
    )
    return detect(
        build_vectors(joined), timelines, seed, percentile, hourly_models, tuning
    ).scores
