"""Jobs over the raw scraped samples: cleaning, archiving, label audits, rates and the standard metrics."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsift.cluster import resolve_job_dir, parquet_writer
from fleetsift.functions.labels import SeriesSelector, sorted_labels
from fleetsift.functions.times import period_start
from fleetsift.operators.metrics import evaluate_metrics, get_standard_metrics
from fleetsift.operators.rates import (
    counter_increases,
    counter_rates,
    estimate_slice_width,
    gauge_values,
    estimate_task_count,
)
from fleetsift.operators.samples import (
    SAMPLE_SCHEMA,
    finite_samples,
    deduplicate_samples,
    with_series_id,
    invalid_reason,
    invalid_samples,
    is_counter,
    label_usage,
    latest_time,
    filter_by_selectors,
    filter_trailing_window,
    valid_samples,
    pivot_labels,
)
from fleetsift.operators.timelines import Timelines
from fleetsift.operators.wide_tables import node_table, summed_pod_table
from fleetsift.schemas import (
    LOOKBACK,
    NODE_KEYS,
    NODE_METRICS,
    POD_METRICS,
    SERIES_KEYS,
    STEP,
    WINDOW,
)
from fleetsift.sources.stored_table import rebalance_for_write, publish
from fleetsift.sources.tables import read_for_dedup, read_table

COMMON_LABELS = (
    "container",
    "cpu",
    "device",
    "interface",
    "mode",
    "namespace",
    "pod",
    "team",
    "zone",
)
USAGE_SELECTORS = tuple(
    metric.source
    for metric in get_standard_metrics("cpu_usage", "pod_cpu_usage", "pod_memory_usage")
)

# Redelivered samples match on all of these columns. Including more than the id lets Spark reuse an earlier shuffle.
_SAMPLE_DEDUP_KEYS = ["sample_id", "node", "metric", "ts"]
# HyperLogLog sketches with 2^15 buckets have a relative error of about 0.5%.
_SKETCH_BITS = 15


def _read_raw_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_dedup(spark, data_dir, "raw_samples")


def _get_slice_width(spark: SparkSession, data_dir: str) -> timedelta | None:
    return estimate_slice_width(read_table(spark, data_dir, "raw_samples"))


def _get_task_count(spark: SparkSession, data_dir: str) -> int:
    return estimate_task_count(read_table(spark, data_dir, "raw_samples"))


def _evaluate_standard_metrics(
    spark: SparkSession, data_dir: str, names: Sequence[str], step: timedelta
) -> DataFrame:
    slice_width = _get_slice_width(spark, data_dir)
    num_tasks = _get_task_count(spark, data_dir)
    return evaluate_metrics(
        _read_raw_samples(spark, data_dir),
        get_standard_metrics(*names),
        step,
        slice_width=slice_width,
        tasks=num_tasks,
    )


def dedup_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate samples by series and timestamp, keeping the first valid sample received."""
    return deduplicate_samples(valid_samples(_read_raw_samples(spark, data_dir)))


def archive_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive valid, deduplicated samples, quarantine invalid ones, and return a row count reconciliation.

    The archive is partitioned by day and metric. The input must contain all samples for each day it covers,
    because a rerun overwrites those partitions.
    """
    job_dir = resolve_job_dir(spark, output_dir)
    raw_df = read_table(spark, data_dir, "raw_samples")

    def overwrite_partitions(
        df: DataFrame, table_name: str, *partition_cols: str
    ) -> None:
        writer = parquet_writer(rebalance_for_write(df, *partition_cols)).partitionBy(
            *partition_cols
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(
            f"{job_dir}/{table_name}"
        )

    overwrite_partitions(
        invalid_samples(raw_df).withColumn("day", F.col("received_at").cast("date")),
        "invalid_samples",
        "day",
    )
    overwrite_partitions(
        dedup_samples(spark, data_dir).withColumn("day", F.col("ts").cast("date")),
        "archive",
        "day",
        "metric",
    )

    archive_df = (
        spark.read.schema(f"{SAMPLE_SCHEMA}, day date")
        .parquet(f"{job_dir}/archive")
        .fillna("", ["metric"])
    )
    daily_keys = ["node", "metric", "day"]
    stored_stats = archive_df.groupBy(*daily_keys).agg(
        F.count("*").alias("stored"),
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
    )
    input_stats = raw_df.withColumn("day", F.col("ts").cast("date")).groupBy(
        *daily_keys
    )
    input_stats = input_stats.agg(
        F.count("*").alias("input"), F.count(invalid_reason()).alias("invalid")
    )
    return (
        input_stats.join(stored_stats, daily_keys, "left")
        .groupBy("node", "metric")
        .agg(
            F.sum("input").alias("input_rows"),
            F.sum("invalid").alias("invalid_rows"),
            F.expr("sum(input - invalid - coalesce(stored, 0)) AS duplicate_rows"),
            F.expr("sum(coalesce(stored, 0)) AS stored_rows"),
            F.count("stored").alias("stored_days"),
            F.min("first").alias("first_ts"),
            F.max("last").alias("last_ts"),
        )
    )


def select_trailing_hour(
    spark: SparkSession,
    data_dir: str,
    end: datetime | None = None,
    window: timedelta = WINDOW,
    selectors: Sequence[SeriesSelector] = USAGE_SELECTORS,
) -> DataFrame:
    """Return samples of the selected series in the window ending at `end` (default: the latest sample timestamp)."""
    recent_df = filter_trailing_window(
        _read_raw_samples(spark, data_dir),
        end or latest_time(read_table(spark, data_dir, "raw_samples")),
        window,
    )
    return (
        with_series_id(filter_by_selectors(recent_df, selectors))
        .distinct()
        .select("sample_id", *SERIES_KEYS, "ts", "value")
    )


def labels_to_columns(
    spark: SparkSession, data_dir: str, names: Sequence[str] = COMMON_LABELS
) -> DataFrame:
    """Pivot the given labels into string columns, which, unlike map entries, support Parquet predicate pushdown."""
    raw_df = _read_raw_samples(spark, data_dir).select(
        *_SAMPLE_DEDUP_KEYS, "value", "received_at", "labels"
    )
    return pivot_labels(raw_df.dropDuplicates(_SAMPLE_DEDUP_KEYS), names).drop(
        "received_at"
    )


def label_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each metric's labels and count the series missing each label. Useful before pivoting or merging."""
    return label_usage(read_table(spark, data_dir, "raw_samples"))


def approx_series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly series cardinality per metric, to size time grids and detect label cardinality explosions."""
    series_hash = F.xxhash64("node", sorted_labels("labels"))
    return (
        read_table(spark, data_dir, "raw_samples")
        .filter("ts IS NOT NULL")
        .groupBy("metric", period_start("ts", timedelta(hours=1)).alias("hour_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg(series_hash, _SKETCH_BITS)).alias(
                "series_estimate"
            ),
        )
    )


def counter_rate(
    spark: SparkSession,
    data_dir: str,
    step: timedelta = STEP,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Compute per-second counter rates at each step, corrected for resets and extrapolated to the window boundaries."""
    counters_df = deduplicate_samples(
        finite_samples(_read_raw_samples(spark, data_dir).filter(is_counter()))
    )
    return counter_rates(
        counters_df,
        step,
        lookback,
        _get_slice_width(spark, data_dir),
        _get_task_count(spark, data_dir),
    )


def counter_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counter's reset count, last reset timestamp and total increase."""
    return counter_increases(
        deduplicate_samples(
            finite_samples(_read_raw_samples(spark, data_dir).filter(is_counter()))
        )
    )


def gauge_at_steps(
    spark: SparkSession,
    data_dir: str,
    step: timedelta = STEP,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Return each gauge's latest sample within the lookback window at each step."""
    gauges_df = deduplicate_samples(
        finite_samples(_read_raw_samples(spark, data_dir).filter(~is_counter()))
    )
    return gauge_values(
        gauges_df,
        step,
        lookback,
        _get_slice_width(spark, data_dir),
        _get_task_count(spark, data_dir),
    )


def memory_used(
    spark: SparkSession, data_dir: str, step: timedelta = STEP
) -> DataFrame:
    """Compute total minus free memory at each step, for each pair of gauges with matching labels."""
    usage_df = _evaluate_standard_metrics(spark, data_dir, ["memory_usage"], step)
    return usage_df.selectExpr("node", "series_id", "ts", "value AS memory_usage")


def standard_metrics(
    spark: SparkSession, data_dir: str, step: timedelta = STEP
) -> DataFrame:
    """Evaluate the collector's eight metrics for each series and step, using the metric server's query semantics."""
    return _evaluate_standard_metrics(
        spark, data_dir, (*NODE_METRICS, *POD_METRICS), step
    )


def node_table_from_samples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    step: timedelta = STEP,
) -> DataFrame:
    """Backfill and publish the dense per-node metric table directly from raw counters and gauges."""
    timelines = Timelines.of_grids(
        NODE_KEYS, read_table(spark, data_dir, "raw_samples"), step
    )
    nodes_df = node_table(
        _evaluate_standard_metrics(spark, data_dir, NODE_METRICS, step), timelines, step
    )
    return publish(nodes_df, f"{resolve_job_dir(spark, output_dir)}/node_table")


def pod_table_from_samples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    step: timedelta = STEP,
) -> DataFrame:
    """Backfill and publish the dense per-pod usage table directly from raw container counters and gauges."""
    timelines = Timelines.of_grids(
        NODE_KEYS, read_table(spark, data_dir, "raw_samples"), step
    )
    pods_df = summed_pod_table(
        _evaluate_standard_metrics(spark, data_dir, POD_METRICS, step), timelines, step
    )
    return publish(pods_df, f"{resolve_job_dir(spark, output_dir)}/pod_table")
