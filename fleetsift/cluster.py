"""Cluster utilities: shared storage, size limits, and joins that respect those limits."""

import math
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from fleetsift import folders

MAX_GROUP_ROWS_CONF = "spark.fleetsift.maxGroupRows"
MAX_BROADCAST_BYTES_CONF = "spark.fleetsift.maxBroadcastBytes"
TASK_ROWS_CONF = "spark.fleetsift.taskRows"

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_TASKS = 200_000
_NUM_SALTS = 16
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Directories created in each open `discarding_intermediates` block, keyed by thread ID.
_intermediate_dir_stacks: dict[int, list[list[str]]] = {}


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one time series that a task processes at once. Longer series are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS_CONF, "50000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the size limit, in bytes, for broadcasting a whole table or model."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES_CONF, str(16 << 20)))


def default_partition_count(spark: SparkSession) -> int:
    """Return a partition count that keeps the cluster busy despite skew, capped at Spark's maximum bucket count."""
    target_count = max(
        4 * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return min(
        target_count, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def partition_count_for_rows(spark: SparkSession, rows: int) -> int:
    """Return a partition count based on row count. Spark uses compressed size, which understates processing cost."""
    target_count = min(
        math.ceil(rows / int(spark.conf.get(TASK_ROWS_CONF, "250000"))), _MAX_TASKS
    )
    return max(target_count, spark.sparkContext.defaultParallelism)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Local sessions fall back to the warehouse directory."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return spark.conf.get("spark.sql.warehouse.dir")


def resolve_job_dir(spark: SparkSession, chosen: str | None) -> str:
    """Return `chosen` if set, otherwise a new scratch path that is deleted when the application exits."""
    if chosen:
        return chosen
    scratch_dir = (
        f"{get_shared_dir(spark)}/fleetsift-{spark.sparkContext.applicationId}"
    )
    fs, hadoop_path = folders.resolve_hadoop_path(spark, scratch_dir)
    if not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path):
        fs.deleteOnExit(hadoop_path)
    return f"{scratch_dir}/{uuid.uuid4().hex}"


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer with dictionary encoding disabled for `double` and `array<double>` columns.

    Measurements rarely repeat, and attempting to dictionary-encode them doubles the write time.
    """
    path_templates = {"double": "{}", "array<double>": "{}.list.element"}
    column_paths = (
        path_templates[dtype].format(name)
        for name, dtype in df.dtypes
        if dtype in path_templates
    )
    return df.write.format("parquet").options(
        **{f"parquet.enable.dictionary#{path}": False for path in column_paths}
    )


def materialize(df: DataFrame, outlive_block: bool = False) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back, so it is computed once and survives executor loss.

    Parquet is used instead of a checkpoint so that readers can prune columns and the optimizer sees the actual size,
    not an estimate that every join of an iterative job inflates. With `outlive_block`, the output is treated as the
    result of the innermost `discarding_intermediates` block and is kept when that block exits.
    """
    spark = df.sparkSession
    path = new_intermediate_dir(spark, outlive_block)
    with eager_shuffle_cleanup(spark):
        parquet_writer(df).save(path)
    return spark.read.schema(df.schema).parquet(path)


def new_intermediate_dir(spark: SparkSession, outlive_block: bool = False) -> str:
    """Return a new scratch path, registered for cleanup with the innermost `discarding_intermediates` block, if any.

    With `outlive_block`, the path is registered with that block's parent instead.
    """
    path = resolve_job_dir(spark, None)
    scope_stack = _intermediate_dir_stacks.get(threading.get_ident(), [])
    if cleanup_scopes := scope_stack[:-1] if outlive_block else scope_stack:
        cleanup_scopes[-1].append(path)
    return path


@contextmanager
def with_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of each query in this block when it ends, without waiting for garbage collection."""
    return with_setting(spark, _SHUFFLE_CLEANUP_CONF, "true")


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to about 2 MB within this block. Larger rows are not split.

    Spark's default batch of 10,000 rows is tens of megabytes of documents. A task holds several copies of its batch in
    the JVM and in Python, all of them off-heap, where Spark neither tracks nor spills them.
    """
    return with_setting(spark, _ARROW_BATCH_BYTES_CONF, "2m")


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that `materialize` created within this block.

    Use it around work that writes out its results, as DataFrames backed by those directories are unreadable afterwards.
    """
    scope_stack = _intermediate_dir_stacks.setdefault(threading.get_ident(), [])
    scope_stack.append([])
    try:
        yield
    finally:
        for path in scope_stack.pop():
            fs, hadoop_path = folders.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def file_bytes(df: DataFrame) -> int:
    """Return the on-disk size of a freshly read DataFrame, using statistics from Spark's file listing."""
    return df._jdf.queryExecution().analyzed().stats().sizeInBytes()


def estimate_decoded_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's uncompressed size from the length of its rows serialized as JSON."""
    return df.selectExpr("coalesce(sum(octet_length(to_json(struct(*)))), 0)").first()[
        0
    ]


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a file-backed DataFrame is within the broadcast limit, both on disk and decoded."""
    limit = max_broadcast_bytes(df.sparkSession)
    return file_bytes(df) <= limit and estimate_decoded_bytes(df) <= limit


def broadcast_or_salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a file-backed lookup table to a large table.

    The lookup table is broadcast if it is small, both on disk and decoded. Otherwise `rows` is salted and the lookup
    table is replicated for every salt value. This spreads out hot keys, and because no later step can reuse the
    partitioning, adaptive query execution is free to split skewed partitions further.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    replicated_df = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    )
    return (
        rows.withColumn("_salt", _salt(rows))
        .join(replicated_df.hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _salt(rows: DataFrame) -> Column:
    """Return a salt that varies within a key. It is hashed from the row, so task retries produce the same value."""
    hash_cols = (
        ["ts"]
        if "ts" in rows.columns
        else [f.name for f in rows.schema if isinstance(f.dataType, AtomicType)]
    )
    return F.pmod(F.hash(*hash_cols), F.lit(_NUM_SALTS))


def materialize_and_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a computed lookup table to a large table, materializing it first so its actual size picks the strategy."""
    return broadcast_or_salted_join(rows, materialize(lookup), keys, how)
