"""Reshape between wide format (one column per metric) and long format (one row per metric)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def stack_metrics(
    df: DataFrame, id_columns: Sequence[str], metrics: Sequence[str], **templates: str
) -> DataFrame:
    """Unpivot to one row per input row and metric.

    `templates` maps each new column to a SQL expression, in which `{metric}` is replaced with the metric name.
    """
    rows = (
        ", ".join([f"'{m}'", *(sql.format(metric=m) for sql in templates.values())])
        for m in metrics
    )
    return df.selectExpr(
        *id_columns,
        f"stack({len(metrics)}, {', '.join(rows)}) AS (metric, {', '.join(templates)})",
    )


def pivot_metrics(
    samples: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    agg_func: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Pivot to one column per metric, holding the `avg` or `sum` of its series per timestamp, or null without samples.

    This is equivalent to aligning the metrics with a chain of full outer joins, but needs only one aggregation.
    """
    metric_aggs = (
        F.expr(f"{agg_func}(value) FILTER (WHERE metric = '{metric}') AS {metric}")
        for metric in metrics
    )
    return (
        samples.filter(F.col("metric").isin(*metrics))
        .groupBy(*keys, "ts")
        .agg(*metric_aggs, *extra_aggs)
    )


def keep_max_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row that maximizes the SQL expression `order_by` for each key. Tied rows must be exact duplicates.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_aggs = (
        F.expr(f"max_by({column}, {order_by}) AS {column}")
        for column in df.columns
        if column not in keys
    )
    return df.groupBy(*keys).agg(*value_aggs).select(*df.columns)


def numeric_columns(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    """Return the numeric columns not in `exclude`. These are the default metrics when none are specified."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]
