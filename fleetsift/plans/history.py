"""Jobs that audit, resample, gap-fill, summarize and export the collected node and pod history."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsift.cluster import resolve_job_dir, materialize
from fleetsift.functions.numbers import finite_or_null
from fleetsift.functions.times import MICROS_PER_SECOND
from fleetsift.operators.audits import (
    detect_level_shifts,
    load_per_step,
    find_rising_minimums,
    find_flatlines,
    find_excess_residuals,
)
from fleetsift.operators.features import (
    FRAME_ROWS,
    frame_lengths,
    with_rolling_stats_by_duration,
)
from fleetsift.operators.fill import interpolate
from fleetsift.operators.grid import (
    clock_alignment,
    filled_grid,
    grid_gaps,
    regular_grid,
)
from fleetsift.operators.percentiles import exact_percentiles
from fleetsift.operators.reshape import stack_metrics
from fleetsift.operators.rollup import complete_timelines, sum_pods
from fleetsift.operators.scaling import PERCENTILE, min_max_aggregates
from fleetsift.operators.timelines import Timelines
from fleetsift.schemas import (
    CONTAINER_KEYS,
    CONTAINER_LABELS,
    LOOKBACK,
    NODE_KEYS,
    NODE_METRICS,
    POD_METRICS,
    POD_USAGE,
    STEP,
)
from fleetsift.sources.exports import (
    read_node_csv,
    read_pod_csv,
    write_node_csv,
    write_pod_csv,
)
from fleetsift.sources.tables import (
    node_readings,
    pod_readings,
    read_for_dedup,
    read_table,
)

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_SKETCH_ACCURACY = 2000


def _nodes(
    spark: SparkSession, data_dir: str, step: timedelta | None = None
) -> tuple[DataFrame, Timelines]:
    timelines = Timelines.measure(
        NODE_KEYS, read_table(spark, data_dir, "node_metrics"), step=step
    )
    return node_readings(spark, data_dir), timelines


def _load_container_readings(
    spark: SparkSession, data_dir: str, step: timedelta | None = None
) -> tuple[DataFrame, Timelines]:
    timelines = Timelines.measure(
        CONTAINER_KEYS, read_table(spark, data_dir, "pod_metrics"), step=step
    )
    return pod_readings(spark, data_dir), timelines


def head_tail_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first and last `rows` readings of each node, with raw values, to preview the data."""
    timelines = Timelines.measure(
        NODE_KEYS, read_table(spark, data_dir, "node_metrics")
    )
    readings = read_for_dedup(spark, data_dir, "node_metrics").dropDuplicates(
        ["node", "ts"]
    )
    with_counts = timelines.with_totals(
        timelines.numbered(readings), {"row_count": "count(*)"}
    )
    flag_exprs = (
        f"sample_index < {rows} AS in_head",
        f"sample_index >= row_count - {rows} AS in_tail",
    )
    with_flags = with_counts.selectExpr(
        "node", "ts", "sample_index", "row_count", *flag_exprs, *NODE_METRICS
    )
    return with_flags.filter("in_head OR in_tail")


def infer_step(
    spark: SparkSession, data_dir: str, duration: timedelta = LOOKBACK
) -> DataFrame:
    """Infer each node's sampling interval, if regular, and the window size in rows that covers `duration`."""
    return frame_lengths(*_nodes(spark, data_dir), duration).selectExpr(
        "node",
        "row_count",
        *(
            f"{column} / {MICROS_PER_SECOND} AS {column}_seconds"
            for column in ("min_gap", "max_gap", "step")
        ),
        "frame_length AS window_steps",
    )


def clock_alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pod and node timestamp alignment per node. Misalignment doubles the rows in the joined timeline."""
    nodes, pods = (
        read_table(spark, data_dir, name) for name in ("node_metrics", "pod_metrics")
    )
    return clock_alignment(nodes, pods, Timelines.measure(NODE_KEYS, nodes, pods))


def gap_report(spark: SparkSession, data_dir: str, step: timedelta = STEP) -> DataFrame:
    """Report the gaps in each node metric that would need to be imputed after resampling."""
    return grid_gaps(*_nodes(spark, data_dir), NODE_METRICS, step)


def stuck_metrics(
    spark: SparkSession, data_dir: str, min_readings: int = FRAME_ROWS
) -> DataFrame:
    """Find intervals where a node metric is constant. A frozen or zeroed exporter looks normal to the detector."""
    return find_flatlines(*_nodes(spark, data_dir), NODE_METRICS, min_readings)


def node_grid(spark: SparkSession, data_dir: str, step: timedelta = STEP) -> DataFrame:
    """Resample each node's readings to a regular grid, leaving missing steps null so that gaps stay visible."""
    grid = regular_grid(*_nodes(spark, data_dir, step), NODE_METRICS, step)
    return grid.select("node", "ts", "observed", *NODE_METRICS)


def pod_series_grid(
    spark: SparkSession, data_dir: str, step: timedelta = STEP
) -> DataFrame:
    """Resample and gap-fill each container's readings over its lifetime, using 0 for metrics it never reports."""
    readings, timelines = _load_container_readings(spark, data_dir, step)
    grid = filled_grid(timelines.spread(readings), timelines, POD_METRICS, step)
    return grid.fillna(0.0, list(POD_METRICS)).select(
        *CONTAINER_KEYS, "ts", "observed", *POD_METRICS
    )


def interpolate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate gaps in container usage. Values before a metric's first reading stay null."""
    readings, timelines = _load_container_readings(spark, data_dir)
    usage = readings.select(*CONTAINER_KEYS, "ts", *POD_USAGE)
    return interpolate(timelines.spread(usage), timelines, POD_USAGE).select(
        *usage.columns
    )


def forward_backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node metric reading with its forward-filled and backward-filled values."""
    readings, timelines = _nodes(spark, data_dir)
    before_cols, after_cols = (
        {f"{metric}_{suffix}": metric for metric in NODE_METRICS}
        for suffix in ("before", "after")
    )
    return stack_metrics(
        timelines.with_neighbours(readings, before_cols, after_cols),
        ["node", "ts"],
        NODE_METRICS,
        value="{metric}",
        forward_value="coalesce({metric}, {metric}_before)",
        backward_value="coalesce({metric}, {metric}_after)",
    )


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute node readings as the detector does: interpolate, forward/backward fill the edges, then default to 0."""
    return complete_timelines(*_nodes(spark, data_dir), NODE_METRICS).select(
        "node", "ts", *NODE_METRICS
    )


def rolling_stats_by_duration(
    spark: SparkSession, data_dir: str, duration: timedelta = LOOKBACK
) -> DataFrame:
    """Compute each node metric's rolling mean and standard deviation over `duration`, at any sampling interval."""
    return stack_metrics(
        with_rolling_stats_by_duration(
            *_nodes(spark, data_dir), NODE_METRICS, duration
        ),
        ["node", "ts"],
        NODE_METRICS,
        frame_rows="frame_rows",
        rolling_mean="{metric}_rolling_mean",
        rolling_std="{metric}_rolling_std",
    )


def sum_pod_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum container readings by node and timestamp, and count the contributing containers and pods."""
    count_aggs = F.count("*").alias("series_count"), F.count_distinct(
        "namespace", "pod"
    ).alias("pod_count")
    return sum_pods(pod_readings(spark, data_dir), NODE_KEYS, POD_METRICS, *count_aggs)


def flag_metric_peaks(
    spark: SparkSession, data_dir: str, percentile: float = PERCENTILE
) -> DataFrame:
    """Return readings strictly above the percentile for their node and metric, as a model-free detector baseline."""
    readings, timelines = _nodes(spark, data_dir)
    with_stats = timelines.with_totals(
        timelines.numbered(readings), min_max_aggregates(NODE_METRICS)
    )
    with_stats = timelines.with_percentiles(
        with_stats,
        {f"{metric}_threshold": (metric, percentile) for metric in NODE_METRICS},
    )
    peaks = stack_metrics(
        with_stats,
        ["node", "ts", "sample_index"],
        NODE_METRICS,
        value="{metric}",
        scaled="try_divide({metric} - {metric}__min, {metric}__max - {metric}__min)",
        threshold="{metric}_threshold",
    ).filter("value > threshold")
    return peaks.select(
        "node", "metric", "ts", "sample_index", "value", "scaled", "threshold"
    )


def level_shifts(
    spark: SparkSession, data_dir: str, frame_rows: int = 40, deviations: float = 4
) -> DataFrame:
    """Detect sustained level shifts in each node metric. Fitted models learn to treat the new level as normal."""
    readings, timelines = _nodes(spark, data_dir)
    values = stack_metrics(
        timelines.spread(readings), ["node", "ts"], NODE_METRICS, value="{metric}"
    )
    metric_timelines = timelines.within("metric", fan_out=len(NODE_METRICS))
    return detect_level_shifts(
        values.filter("value IS NOT NULL"), metric_timelines, frame_rows, deviations
    )


def memory_leaks(
    spark: SparkSession,
    data_dir: str,
    period: timedelta = timedelta(minutes=2),
    min_periods: int = 6,
    min_rise: float = 0.01,
) -> DataFrame:
    """Find intervals where a container's minimum memory usage keeps rising. No single reading reveals a leak."""
    usage = read_table(spark, data_dir, "pod_metrics").withColumn(
        "bytes", finite_or_null("pod_memory_usage")
    )
    return find_rising_minimums(
        usage, CONTAINER_KEYS, "bytes", period, min_periods, min_rise
    )


def unaccounted_load(
    spark: SparkSession,
    data_dir: str,
    deviations: float = 3,
    step: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Find time steps where node CPU or memory usage far exceeds what its pods explain, e.g. from a hidden process."""
    load = load_per_step(
        node_readings(spark, data_dir), pod_readings(spark, data_dir), step
    )
    node_to_pod_metric = {
        "cpu_usage": "pod_cpu_usage",
        "memory_usage": "pod_memory_usage",
    }
    return find_excess_residuals(
        load, NODE_KEYS, node_to_pod_metric, deviations
    ).withColumnRenamed("cause", "pod_sum")


def fleet_percentile_thresholds(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (90, 95, 99)
) -> DataFrame:
    """Compute exact fleet-wide percentiles of each pod metric and count the readings above them."""
    readings = materialize(pod_readings(spark, data_dir).select(*POD_METRICS))
    values = stack_metrics(readings, [], POD_METRICS, value="{metric}")
    requested_pairs = spark.range(1).select(
        F.explode(F.lit(list(POD_METRICS))).alias("metric")
    )
    requested_pairs = requested_pairs.withColumn(
        "percentile", F.explode(F.lit(list(percentiles)))
    )
    thresholds = exact_percentiles(values, ["metric"], "value", percentiles)
    return requested_pairs.join(thresholds, ["metric", "percentile"], "left").fillna(
        0, ["value_count", "above_count"]
    )


def approx_percentile_thresholds(
    spark: SparkSession, data_dir: str, percentile: float = PERCENTILE
) -> DataFrame:
    """Estimate a percentile of each pod metric per namespace. Mergeable sketches need one pass regardless of skew."""
    values = stack_metrics(
        pod_readings(spark, data_dir), ["namespace"], POD_METRICS, value="{metric}"
    )
    return (
        values.filter("value IS NOT NULL")
        .groupBy("namespace", "metric")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("value", percentile / 100, _SKETCH_ACCURACY).alias(
                "threshold"
            ),
        )
    )


def write_node_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the node history as one CSV per node in the detector's input format, then read it back."""
    export_dir = f"{resolve_job_dir(spark, output_dir)}/nodes"
    timelines = Timelines.measure(
        NODE_KEYS, read_table(spark, data_dir, "node_metrics")
    )
    write_node_csv(
        read_for_dedup(spark, data_dir, "node_metrics").dropDuplicates(["node", "ts"]),
        timelines,
        export_dir,
    )
    return read_node_csv(spark, export_dir)


def write_pod_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the pod history as labelled CSVs, one directory per node, then read it back."""
    export_dir = f"{resolve_job_dir(spark, output_dir)}/pods"
    readings = read_for_dedup(spark, data_dir, "pod_metrics").dropDuplicates(
        [*CONTAINER_KEYS, "ts"]
    )
    write_pod_csv(readings, CONTAINER_LABELS, export_dir)
    return read_pod_csv(spark, CONTAINER_LABELS, export_dir)
