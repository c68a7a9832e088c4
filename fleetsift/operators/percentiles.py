"""Exact percentiles of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetsift.cluster import materialize_and_join, materialize, max_group_rows

_NUM_BUCKETS = 4096


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Sequence[float]
) -> DataFrame:
    """Compute percentiles of finite values, interpolating linearly at the 0-based rank `(n - 1) * percentile / 100`.

    Spark's `percentile` collects a group's values in one task. This function instead tracks a bracket (value range)
    containing each target rank. Each pass builds a histogram of the bracket and narrows it to one bucket, until a
    single value remains; only bucket counts are shuffled.

    Returns the keys, `percentile`, `value_count`, `threshold` and `above_count`, the number of values strictly above
    the threshold. Groups with no non-null values are omitted.
    """
    values = df.select(*keys, F.col(column).alias("value")).filter("value IS NOT NULL")
    brackets = (
        values.groupBy(*keys)
        .agg(
            F.count("*").alias("value_count"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumn("percentile", F.explode(F.lit(list(percentiles))))
        .withColumn("position", F.expr("(value_count - 1) * percentile / 100"))
        .withColumn("rank", F.expr("explode(array(floor(position), ceil(position)))"))
        .withColumns({"below": F.lit(0).cast("long"), "inside": F.col("value_count")})
    )
    brackets = materialize(brackets)
    while not brackets.filter("low < high").isEmpty():
        narrowed = _narrow_brackets(brackets.filter("low < high"), values, keys)
        brackets = materialize(narrowed.unionByName(brackets.filter("low = high")))

    bounds = brackets.groupBy(*keys, "percentile", "value_count", "position").agg(
        F.min("low").alias("lower"),
        F.max("low").alias("upper"),
        F.expr("min(below + inside) AS through_lower"),
        F.expr("max(below + inside) AS through_upper"),
    )
    return bounds.withColumn(
        "threshold", F.expr("lower + (upper - lower) * (position - floor(position))")
    ).select(
        *keys,
        "percentile",
        "value_count",
        "threshold",
        F.expr(
            "value_count - if(threshold < upper, through_lower, through_upper) AS above_count"
        ),
    )


def _narrow_brackets(
    brackets: DataFrame, values: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Narrow each bracket to the bucket containing its rank. Small brackets use one bucket per distinct value."""
    bracket_keys = [*keys, "low", "high"]
    # Halve wide ranges to avoid overflow. Narrow ranges are not halved because they could underflow to zero.
    scaled_value = "if(high - low > 1, (value / 2 - low / 2) / (high / 2 - low / 2), (value - low) / (high - low))"
    bucket_sql = f"if(inside <= {max_group_rows(values.sparkSession)}, value, floor({scaled_value} * {_NUM_BUCKETS}))"
    histogram = (
        materialize_and_join(
            values, brackets.select(*bracket_keys, "inside").distinct(), keys
        )
        .filter("value BETWEEN low AND high")
        .groupBy(*bracket_keys, F.expr(bucket_sql).alias("bucket"))
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
        .withColumn(
            "skipped",
            F.sum("size").over(Window.partitionBy(*bracket_keys).orderBy("bucket"))
            - F.col("size"),
        )
    )
    return (
        brackets.join(histogram, bracket_keys)
        .filter("rank - below - skipped BETWEEN 0 AND size - 1")
        .selectExpr(
            *keys,
            "value_count",
            "percentile",
            "position",
            "rank",
            "least AS low",
            "greatest AS high",
            "below + skipped AS below",
            "size AS inside",
        )
    )
