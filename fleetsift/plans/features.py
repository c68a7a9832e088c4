"""Jobs that build the detector's input features from the node and pod history."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsift.cluster import resolve_job_dir, materialize
from fleetsift.operators.features import NODE_FEATURES, POD_FEATURES
from fleetsift.operators.rollup import HISTORY_METRICS
from fleetsift.operators.scaling import is_constant, standardize
from fleetsift.plans.inputs import (
    container_timelines,
    fleet_timeline,
    node_timelines,
    require_rows,
)
from fleetsift.schemas import STEP
from fleetsift.sources.stored_table import publish


def combined_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join each node's metrics with its pod sums on timestamp, and fill missing values."""
    filled, _ = node_timelines(spark, data_dir)
    return filled.select("node", "ts", *HISTORY_METRICS)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the detector's 34 features for each node and timestamp."""
    return NODE_FEATURES.derive(*node_timelines(spark, data_dir)).drop("sample_index")


def pod_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute change, lag and rolling features of each container's usage."""
    return POD_FEATURES.derive(*container_timelines(spark, data_dir)).drop(
        "sample_index"
    )


def fleet_feature_table(
    spark: SparkSession, data_dir: str, step: timedelta = STEP
) -> DataFrame:
    """Compute the 34 features at fleet level, averaging node metrics and summing pod metrics per step."""
    return NODE_FEATURES.derive(*fleet_timeline(spark, data_dir, step)).drop(
        "scope", "sample_index"
    )


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features as per-node z-scores, which the models take as input."""
    filled, timelines = node_timelines(spark, data_dir)
    require_rows(timelines)
    return standardize(
        NODE_FEATURES.derive(filled, timelines), timelines, NODE_FEATURES.names
    )


def feature_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write fleet-wide scaler statistics for each feature, including the number of nodes on which it is constant."""
    feature_names = NODE_FEATURES.names
    feature_values = feature_table(spark, data_dir).selectExpr(
        "node",
        f"posexplode(array({', '.join(feature_names)})) AS (feature_index, value)",
    )
    node_stats = feature_values.groupBy("feature_index", "node").agg(
        F.count("*").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("sigma"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    node_stats = materialize(node_stats)
    fleet_means = node_stats.groupBy("feature_index").agg(
        F.expr("sum(n * mean) / sum(n) AS centre")
    )
    # Broadcast the means (one row per feature). Fleet variance is within-node variance plus between-node variance.
    fleet_stats = (
        node_stats.join(F.broadcast(fleet_means), "feature_index")
        .groupBy(
            F.lit(feature_names)[F.col("feature_index")].alias("feature"),
            "feature_index",
        )
        .agg(
            F.sum("n").alias("row_count"),
            F.max("centre").alias("mean"),
            F.expr(
                "sqrt(sum(n * (sigma * sigma + pow(mean - centre, 2))) / sum(n)) AS std"
            ),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
            F.expr(f"count_if({is_constant('mean', 'sigma')}) AS constant_nodes"),
        )
    )
    return publish(
        fleet_stats, f"{resolve_job_dir(spark, output_dir)}/feature_statistics"
    )
