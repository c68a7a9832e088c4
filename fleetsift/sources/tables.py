"""Read the input tables, `<data_dir>/<name>.parquet`, with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from fleetsift.cluster import file_bytes, partition_count_for_rows
from fleetsift.operators.rollup import clean_readings
from fleetsift.schemas import (
    CONTAINER_KEYS,
    NODE_KEYS,
    NODE_METRICS,
    POD_METRICS,
    TABLE_SCHEMAS,
)

MAX_BATCH_FILES_CONF = "spark.fleetsift.maxBatchFiles"

# Spark doesn't create input splits smaller than this.
_MIN_SPLIT_BYTES = 4 << 20
# High-cardinality keys that are identical across duplicate deliveries of a row.
_REPARTITION_KEYS = {
    "raw_samples": ("node", "metric", "ts"),
    "range_responses": ("run_id", "metric"),
    "metric_files": ("run_id", "kind"),
    "node_metrics": ("node", "ts"),
    "pod_metrics": ("node", "ts"),
}
# Payload columns that hold an entire response or file, and the payload bytes that count as one row when sizing tasks.
_TEXT_COLUMNS = {"range_responses": "body", "metric_files": "csv_text"}
_ROW_BYTES = 128


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table without any cleaning or repartitioning."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def spread_if_small(table: DataFrame, name: str) -> DataFrame:
    """Repartition a small input table ahead of deduplication.

    If its files are too small to keep half the cores busy, the shuffle that deduplication needs anyway is done first,
    so that parsing and grouping run in parallel. Larger inputs are returned as is, to be reduced before the shuffle.
    """
    num_cores = table.sparkSession.sparkContext.defaultParallelism
    return (
        table.repartition(num_cores, *_REPARTITION_KEYS[name])
        if _is_small(table)
        else table
    )


def spread_texts(table: DataFrame, name: str) -> DataFrame:
    """Repartition stored responses or files ahead of deduplication to bound the payload size per task.

    Spark deduplicates these rows by sorting. Without this step it would also sort before the shuffle, and size all of
    those tasks by compressed bytes.
    """
    if _is_small(table):
        return spread_if_small(table, name)
    weighted_count_sql = f"count(*) + coalesce(sum(octet_length({_TEXT_COLUMNS[name]})), 0) div {_ROW_BYTES}"
    return table.repartition(
        partition_count_for_rows(
            table.sparkSession, table.selectExpr(weighted_count_sql).first()[0]
        ),
        *_REPARTITION_KEYS[name],
    )


def _is_small(table: DataFrame) -> bool:
    return (
        file_bytes(table)
        < table.sparkSession.sparkContext.defaultParallelism / 2 * _MIN_SPLIT_BYTES
    )


def read_for_dedup(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and repartition it as needed for deduplication."""
    repartition_fn = spread_texts if name in _TEXT_COLUMNS else spread_if_small
    return repartition_fn(read_table(spark, data_dir, name), name)


def node_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read node metrics, deduplicated by node and timestamp, with non-finite values set to null."""
    return clean_readings(
        read_for_dedup(spark, data_dir, "node_metrics"), NODE_KEYS, NODE_METRICS
    )


def pod_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read pod metrics, deduplicated by container and timestamp, with non-finite values set to null."""
    return clean_readings(
        read_for_dedup(spark, data_dir, "pod_metrics"), CONTAINER_KEYS, POD_METRICS
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream, limiting the number of files per micro-batch."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", spark.conf.get(MAX_BATCH_FILES_CONF, "1000")
    )
    # By default Spark skips files that are a week older than the newest it has seen; late data must not be lost.
    reader = reader.option("maxFileAge", "36500d")
    # Use a glob so that the path can match either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
