"""Validate, deduplicate, filter and profile raw samples."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsift.functions.labels import (
    SeriesSelector,
    get_label_or_default,
    series_id,
    sorted_labels,
)
from fleetsift.functions.numbers import is_finite
from fleetsift.functions.times import EPOCH, time_literal
from fleetsift.operators.reshape import keep_max_per_key
from fleetsift.schemas import SERIES_KEYS

SAMPLE_KEY = (*SERIES_KEYS, "ts")
SAMPLE_SCHEMA = "node string, metric string, series_id string, ts timestamp_ntz, sample_id bigint, value double"
# IDs increase in arrival order, so the bitwise complement is greatest for the first sample to arrive.
FIRST_ARRIVAL_ORDER = "~sample_id"


def is_counter() -> Column:
    """Return whether a sample's metric is a counter (monotonic between restarts). All other metrics are gauges."""
    return F.col("metric").endswith("_total")


def valid_samples(raw_df: DataFrame) -> DataFrame:
    """Return samples with a timestamp and a value that is neither null nor NaN. Infinite values are valid."""
    return raw_df.filter("ts IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)")


def invalid_reason() -> Column:
    """Return the reason a sample fails validation, or null if it is valid."""
    return (
        F.when(F.isnull("ts"), "no_time")
        .when(F.isnull("value"), "no_value")
        .when(F.isnan("value"), "nan")
    )


def invalid_samples(raw_df: DataFrame) -> DataFrame:
    """Return the samples that fail validation, with a `reason` column."""
    return raw_df.withColumn("reason", invalid_reason()).filter("reason IS NOT NULL")


def finite_samples(raw_df: DataFrame) -> DataFrame:
    """Return samples with a timestamp and a finite value."""
    return raw_df.filter(F.col("ts").isNotNull() & is_finite("value"))


def with_series_id(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the sample columns, replacing `labels` with a `series_id`."""
    return raw_df.select(
        "node",
        "metric",
        series_id("labels").alias("series_id"),
        "ts",
        "sample_id",
        "value",
        *extra_columns,
    )


def deduplicate_samples(raw_df: DataFrame) -> DataFrame:
    """Keep the first sample to arrive for each series and timestamp.

    Filter out unwanted samples beforehand, or they may be kept in place of a later valid one.
    """
    return keep_max_per_key(with_series_id(raw_df), SAMPLE_KEY, FIRST_ARRIVAL_ORDER)


def filter_by_selectors(
    raw_df: DataFrame, selectors: Iterable[SeriesSelector]
) -> DataFrame:
    """Return samples that match at least one selector."""
    return raw_df.filter(
        reduce(or_, (selector.matches() for selector in selectors), F.lit(False))
    )


def latest_time(df: DataFrame) -> datetime:
    """Return the maximum `ts`, or the epoch if there is none."""
    return df.agg(F.max("ts")).first()[0] or EPOCH


def filter_trailing_window(
    df: DataFrame, end: datetime, window: timedelta
) -> DataFrame:
    """Return rows from `end - window` to `end`, inclusive. The bounds are literals to allow predicate pushdown."""
    return df.filter(F.col("ts").between(time_literal(end - window), time_literal(end)))


def pivot_labels(raw_df: DataFrame, label_names: Sequence[str]) -> DataFrame:
    """Replace `labels` with one string column per label name, plus `other_labels`, the count of remaining labels."""
    base_columns = [column for column in raw_df.columns if column != "labels"]
    # Spark column names are case-insensitive.
    lowercase_names = [
        column.lower() for column in (*raw_df.columns, *label_names, "other_labels")
    ]
    if collisions := [
        name for name in label_names if lowercase_names.count(name.lower()) > 1
    ]:
        raise ValueError(f"These label names clash with other columns: {collisions}")
    labels = F.col("labels")
    other_count = F.coalesce(
        F.array_size(F.array_except(F.map_keys(labels), F.lit(list(label_names)))),
        F.lit(0),
    )
    return raw_df.select(
        *base_columns,
        *(get_label_or_default(labels, name).alias(name) for name in label_names),
        other_count.alias("other_labels"),
    )


def label_usage(raw_df: DataFrame) -> DataFrame:
    """For each metric and label name, count distinct values and the series where the label is present, empty or missing."""
    series = raw_df.select(
        "node", "metric", sorted_labels("labels").alias("entries")
    ).distinct()
    # An inner explode would push a filter down to this branch's scan, so the two uses of `series` couldn't share a scan.
    usage = (
        series.select("metric", F.inline_outer("entries"))
        .filter("key IS NOT NULL")
        .groupBy("metric", F.col("key").alias("label_name"))
        .agg(
            F.count("*").alias("series_with"),
            F.count_if(F.col("value") == "").alias("series_empty"),
            F.count_distinct("value").alias("distinct_values"),
        )
    )
    series_without = (F.col("count") - F.col("series_with")).alias("series_without")
    joined = usage.join(series.groupBy("metric").count(), "metric")
    return joined.select(
        "metric",
        "label_name",
        "series_with",
        "series_empty",
        series_without,
        "distinct_values",
    )
