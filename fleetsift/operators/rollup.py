"""Aggregate pod readings by node and join the sums to the node readings."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsift.functions.numbers import finite_or_null
from fleetsift.functions.sql_text import with_sql
from fleetsift.functions.times import period_start
from fleetsift.operators.fill import fill_missing
from fleetsift.operators.timelines import Timelines
from fleetsift.schemas import NODE_METRICS, POD_METRICS, POD_USAGE, RUN_KEYS


def sum_column_names(pod_metrics: Sequence[str]) -> tuple[str, ...]:
    """Return the output column name for the sum of each pod metric."""
    return tuple(f"aggregated_{metric}" for metric in pod_metrics)


HISTORY_METRICS = (*NODE_METRICS, *sum_column_names(POD_USAGE))
RUN_METRICS = (*NODE_METRICS, *sum_column_names(POD_METRICS))


def clean_readings(
    readings: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Deduplicate redelivered readings and replace NaN and infinite values with null."""
    deduplicated = readings.dropDuplicates([*keys, "ts"])
    return deduplicated.select(*keys, "ts", *metrics).withColumns(
        {metric: finite_or_null(metric) for metric in metrics}
    )


def sum_pods(
    pods: DataFrame, keys: Sequence[str], metrics: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Sum each pod metric by key and timestamp. Groups with only nulls sum to 0."""
    sums = (
        F.expr(f"coalesce(sum({metric}), 0) AS {name}")
        for metric, name in zip(metrics, sum_column_names(metrics))
    )
    return pods.groupBy(*keys, "ts").agg(*extra_aggs, *sums)


def join_pod_sums(
    nodes: DataFrame,
    pods: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str] = POD_USAGE,
) -> DataFrame:
    """Full outer join node readings and pod sums on the keys and exact timestamp. An unmatched side is null."""
    return nodes.join(sum_pods(pods, keys, metrics), [*keys, "ts"], "full")


def fleet_totals(nodes: DataFrame, pods: DataFrame, step: timedelta) -> DataFrame:
    """Aggregate the fleet into a single timeline, averaging node readings and summing pod readings per step."""
    bucket_start = period_start("ts", step)
    node_means = nodes.groupBy(bucket_start.alias("ts")).agg(
        *(F.avg(metric).alias(metric) for metric in NODE_METRICS)
    )
    return join_pod_sums(node_means, pods.withColumn("ts", bucket_start), [])


def complete_timelines(
    df: DataFrame, timelines: Timelines, metrics: Sequence[str] = HISTORY_METRICS
) -> DataFrame:
    """Add a row index to each timeline and fill all missing metric values."""
    return fill_missing(timelines.spread(df), timelines, metrics)


def combine_runs(
    nodes: DataFrame, pods: DataFrame, runs: DataFrame, timelines: Timelines
) -> DataFrame:
    """Build a gap-filled timeline for each collector run in `runs`, whose `metrics` column lists the collected metrics.

    Uncollected metrics stay null instead of being filled with 0, so that no features are derived from them.
    """
    joined = join_pod_sums(
        nodes.select(*RUN_KEYS, "ts", *NODE_METRICS), pods, RUN_KEYS, POD_METRICS
    )
    filled = complete_timelines(
        joined.join(runs.select(*RUN_KEYS, "metrics"), list(RUN_KEYS)),
        timelines,
        RUN_METRICS,
    )
    mask_exprs = {
        column: f"if(array_contains(metrics, '{metric}'), {column}, NULL)"
        for metric, column in zip((*NODE_METRICS, *POD_METRICS), RUN_METRICS)
    }
    return with_sql(filled, mask_exprs).drop("metrics")
