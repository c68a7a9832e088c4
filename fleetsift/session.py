"""Recommended Spark session configuration. The jobs also run in any other session."""

from pyspark.sql import SparkSession

SETTINGS = {
    # Rows compress well but are expensive to process, so even small shuffle partitions justify a separate task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single feature plan generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording the Python call site of every column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark regenerates the full plan description after every adaptive query stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with the recommended settings. Set the master and resources on it or via `spark-submit`."""
    return SparkSession.builder.appName("fleetsift").config(map=SETTINGS)
