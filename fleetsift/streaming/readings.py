"""Streaming jobs that ingest node and pod readings and maintain the features derived from them."""

from collections.abc import Iterable, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsift import folders
from fleetsift.cluster import discarding_intermediates, resolve_job_dir
from fleetsift.operators.features import FRAME_ROWS, NODE_FEATURES, trailing_windows
from fleetsift.operators.fill import fill_forward
from fleetsift.operators.reshape import stack_metrics
from fleetsift.operators.rollup import (
    HISTORY_METRICS,
    clean_readings,
    complete_timelines,
    sum_pods,
)
from fleetsift.operators.timelines import Timelines
from fleetsift.schemas import (
    CONTAINER_KEYS,
    NODE_KEYS,
    NODE_METRICS,
    POD_USAGE,
    TABLE_SCHEMAS,
    double_fields_ddl,
    string_fields_ddl,
)
from fleetsift.sources.stored_table import StoredTable, stream_partition_expr
from fleetsift.sources.tables import stream_table
from fleetsift.streaming.reach import DependencyRange
from fleetsift.streaming.revisions import IncrementalUpdater
from fleetsift.streaming.runner import run_stream


def stream_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the node and pod streams so that they share one checkpoint. `is_node` identifies each row's source."""
    nodes_df, pods_df = (
        stream_table(spark, data_dir, name) for name in ("node_metrics", "pod_metrics")
    )
    return nodes_df.unionByName(pods_df, allowMissingColumns=True).withColumn(
        "is_node", F.col("pod").isNull()
    )


def _insert_new_readings(
    table: StoredTable, readings_df: DataFrame, keys: Sequence[str], periods: set[int]
) -> None:
    """Append readings, skipping those whose keys and timestamp already exist in the given periods."""
    table.append(readings_df.join(table.read(periods), [*keys, "ts"], "left_anti"))


class ReadingHistory:
    """Maintains `joined`, a table of node readings joined with each node's pod sums, without gap filling.

    Individual pod readings are also stored so that redelivered ones are not double-counted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{string_fields_ddl(*CONTAINER_KEYS)}, ts timestamp_ntz, {double_fields_ddl(*POD_USAGE)}"
        self.pods = StoredTable(
            spark, f"{folder}/pods", schema, stream_partition_expr(spark)
        )
        metrics_ddl = double_fields_ddl(*HISTORY_METRICS)
        schema = f"node string, ts timestamp_ntz, has_node_row boolean, series_count bigint, {metrics_ddl}"
        self.joined = StoredTable(
            spark, f"{folder}/joined", schema, self.pods.partition_by
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> set[int]:
        return self.add(batch.filter("is_node"), batch.filter("NOT is_node"))

    def add(self, nodes_df: DataFrame, pods_df: DataFrame) -> set[int]:
        """Store new readings and return their periods. Sums are recomputed only for the affected (node, ts) keys."""
        join_keys = ["node", "ts"]
        affected_keys_df = nodes_df.select(*join_keys).union(pods_df.select(*join_keys))
        periods = self.joined.partitions_of(affected_keys_df)
        all_periods_new = periods.isdisjoint(
            self.pods.partitions | self.joined.partitions
        )
        _insert_new_readings(
            self.pods,
            clean_readings(pods_df, CONTAINER_KEYS, POD_USAGE),
            CONTAINER_KEYS,
            periods,
        )

        existing_df, pods_df = self.joined.read(periods), self.pods.read(periods)
        if not all_periods_new:
            existing_df, pods_df = (
                df.join(affected_keys_df, join_keys, "left_semi")
                for df in (existing_df, pods_df)
            )
        existing_df = existing_df.filter("has_node_row").select(
            *join_keys, *NODE_METRICS
        )
        nodes_df = existing_df.unionByName(
            clean_readings(nodes_df, NODE_KEYS, NODE_METRICS).join(
                existing_df, join_keys, "left_anti"
            )
        )
        pod_sums_df = sum_pods(
            pods_df, NODE_KEYS, POD_USAGE, F.count("*").alias("series_count")
        )
        joined_df = nodes_df.withColumn("has_node_row", F.lit(True)).join(
            pod_sums_df, join_keys, "full"
        )
        self.joined.upsert(
            joined_df.fillna({"has_node_row": False, "series_count": 0}), join_keys
        )
        return periods


class FeatureRefresh:
    """Incrementally updates `features` to match a full recomputation over all readings received so far."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.history = ReadingHistory(spark, folder)
        schema = f"node string, ts timestamp_ntz, {double_fields_ddl(*NODE_FEATURES.names[:-1])}, hour_of_day int"
        self.features = StoredTable(
            spark, f"{folder}/features", schema, stream_partition_expr(spark)
        )
        self._applied = f"{folder}/applied"
        dependency_range = DependencyRange(HISTORY_METRICS, interpolates=True)
        self._reviser = IncrementalUpdater(
            self.history.joined, dependency_range, self.features, self._derive
        )

    def apply(self, batch_name: str, nodes_df: DataFrame, pods_df: DataFrame) -> None:
        """Apply a batch of readings unless its completion marker exists. Retrying completes a partially applied batch."""
        marker_name = f"batch-{quote(batch_name, safe='')}"
        if not folders.exists(self.spark, f"{self._applied}/{marker_name}"):
            affected_keys_df = nodes_df.select("node", "ts").union(
                pods_df.select("node", "ts")
            )
            with discarding_intermediates(self.spark):
                self._reviser.revise(
                    affected_keys_df, self.history.add(nodes_df, pods_df)
                )
            folders.publish_text(self.spark, self._applied, marker_name, "")

    @staticmethod
    def _derive(readings_df: DataFrame, timelines: Timelines) -> DataFrame:
        return NODE_FEATURES.derive(
            complete_timelines(readings_df, timelines), timelines
        )


class RollingFeatures:
    """Maintains each node metric's lag, difference and rolling statistics in `features`, with no lookahead."""

    def __init__(self, spark: SparkSession, folder: str):
        self.readings = StoredTable(
            spark,
            f"{folder}/readings",
            TABLE_SCHEMAS["node_metrics"],
            stream_partition_expr(spark),
        )
        values_ddl = double_fields_ddl(
            "value", "lag1", "diff", "rolling_mean", "rolling_std"
        )
        schema = f"node string, ts timestamp_ntz, metric string, {values_ddl}"
        self.features = StoredTable(
            spark, f"{folder}/features", schema, stream_partition_expr(spark)
        )
        dependency_range = DependencyRange(NODE_METRICS, interpolates=False)
        self._reviser = IncrementalUpdater(
            self.readings,
            dependency_range,
            self.features,
            self._derive,
            ["node", "ts", "metric"],
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        periods = self.readings.partitions_of(batch)
        _insert_new_readings(
            self.readings,
            clean_readings(batch, NODE_KEYS, NODE_METRICS),
            NODE_KEYS,
            periods,
        )
        self._reviser.revise(batch, periods)

    @staticmethod
    def _derive(readings_df: DataFrame, timelines: Timelines) -> DataFrame:
        filled_df = fill_forward(
            timelines.numbered(timelines.spread(readings_df)), timelines, NODE_METRICS
        )
        return stack_metrics(
            timelines.with_trailing(
                filled_df,
                FRAME_ROWS,
                lambda partition: trailing_windows(partition, NODE_METRICS),
            ),
            ["node", "ts"],
            NODE_METRICS,
            value="{metric}",
            lag1="{metric}_lag1",
            diff="{metric} - {metric}_lag1",
            rolling_mean="{metric}_rolling_mean",
            rolling_std="{metric}_rolling_std",
        )


def refresh_features(
    spark: SparkSession,
    batches: Iterable[tuple[str, DataFrame, DataFrame]],
    output_dir: str | None = None,
) -> DataFrame:
    """Apply (name, node readings, pod readings) batches to the stored feature table and return the updated table."""
    job = FeatureRefresh(spark, f"{resolve_job_dir(spark, output_dir)}/feature_refresh")
    for batch_name, nodes_df, pods_df in batches:
        job.apply(batch_name, nodes_df, pods_df)
    return job.features.read()


def stream_join_pod_sums(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join streaming node readings with running sums of streaming pod readings; either side may arrive first."""
    job = run_stream(
        stream_readings(spark, data_dir), ReadingHistory, output_dir, "pod_sums"
    )
    return job.joined.read()


def stream_rolling_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain lag, difference and rolling features of node metrics. Rows that follow a late row are recomputed."""
    job = run_stream(
        stream_table(spark, data_dir, "node_metrics"),
        RollingFeatures,
        output_dir,
        "rolling_features",
    )
    return job.features.read()
