"""Shard groups that are too large for one task, and distribute models to the shards."""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetsift.bucketing import BucketLayout
from fleetsift.cluster import (
    estimate_decoded_bytes,
    materialize,
    max_broadcast_bytes,
    max_group_rows,
    default_partition_count,
)
from fleetsift.detectors.arrays import to_feature_matrix

# Number of rows from a large group that one task trains on or scores at a time.
SHARD_ROWS = 8192


def assign_random_shards(
    rows: DataFrame,
    id_columns: Sequence[str],
    seed: int = 0,
    shard_rows: int | None = None,
) -> DataFrame:
    """Assign rows to shards of bounded size, pseudo-randomly and deterministically.

    Requires a `population` column with the number of rows that share a model. Adds `shard` and `draw`, a uniform value
    in [0, 1) that depends only on the seed and `id_columns`. Pass `shard_rows` when sharding affects the fitted
    model; otherwise the shard size follows the session's limit.
    """
    draw_expr = (
        f"shiftrightunsigned(xxhash64({', '.join(id_columns)}, {seed}), 11) / {2**53}"
    )
    shard_count_expr = f"ceil(population / {shard_rows or shard_size(rows)})"
    return rows.selectExpr("*", f"{draw_expr} AS draw").selectExpr(
        "*", f"floor(draw * {shard_count_expr}) AS shard"
    )


def assign_contiguous_shards(rows: DataFrame) -> DataFrame:
    """Split timelines into shards of consecutive rows by `sample_index`. Suitable for scoring; needs no row count."""
    return rows.selectExpr("*", f"sample_index div {shard_size(rows)} AS shard")


def shard_size(rows: DataFrame) -> int:
    """Return the number of rows per shard to use when shard size doesn't affect the model."""
    return min(SHARD_ROWS, max_group_rows(rows.sparkSession))


def group_for_cogroup(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Re-alias all columns and group by the keys, so the DataFrame can be cogrouped with one derived from it."""
    return df.selectExpr(*(f"{column} AS {column}" for column in df.columns)).groupBy(
        *keys
    )


def store_shards(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize sharded rows bucketed for `group_by_shard`, so later steps shuffle only the models."""
    return BucketLayout(
        default_partition_count(rows.sparkSession), [*keys, "shard"]
    ).materialize(rows)


def _repartition_by_shard(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by shard with a fixed count to prevent coalescing: shards are small but expensive to process."""
    return df.repartition(default_partition_count(df.sparkSession), *keys, "shard")


def group_by_shard(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group rows by key and shard."""
    return group_for_cogroup(_repartition_by_shard(df, keys), [*keys, "shard"])


def apply_per_shard(
    rows: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Call `func` with the rows of each shard and a copy of its key's model, which must be of bounded size."""
    shard_counts = rows.groupBy(*keys).agg(F.expr("max(shard) + 1 AS shards"))
    # Replicate in two stages to limit each task's fan-out to the square root of a key's shard count.
    with_stride = models.join(shard_counts, list(keys)).selectExpr(
        "*", "ceil(sqrt(shards)) AS stride"
    )
    initial_replicas = _repartition_by_shard(
        with_stride.selectExpr(
            "*", "explode(sequence(0, shards - 1, stride)) AS shard"
        ),
        keys,
    )
    replicas = initial_replicas.withColumn(
        "shard", F.expr("explode(sequence(shard, least(shard + stride, shards) - 1))")
    )
    return (
        group_by_shard(rows, keys)
        .cogroup(group_by_shard(replicas, keys))
        .applyInArrow(func, schema)
    )


def sum_over_model(
    vectors: DataFrame,
    model: DataFrame,
    term: Callable[[pa.Table, np.ndarray], np.ndarray],
    output_column: str,
) -> DataFrame:
    """Add a column that sums `term` over the rows of one fleet-wide model, such as its trees, without a shuffle.

    The model's size is estimated first. If it exceeds the broadcast limit, it is broadcast in chunks, one per pass.
    """
    spark = vectors.sparkSession
    if not (model_bytes := estimate_decoded_bytes(model)):
        raise ValueError(f"Can't compute {output_column}: the model has no rows.")
    num_chunks = math.ceil(model_bytes / max_broadcast_bytes(spark))
    scored = vectors.withColumn(output_column, F.lit(0.0))
    for chunk_id in range(num_chunks):
        chunk = (
            model.filter(
                F.pmod(F.xxhash64(*model.columns), F.lit(num_chunks)) == chunk_id
            )
            if num_chunks > 1
            else model
        )
        partial_sum = _evaluate_model_term(
            spark.sparkContext.broadcast(chunk.toArrow()), term
        )
        scored = (materialize(scored) if chunk_id else scored).withColumn(
            output_column, F.col(output_column) + partial_sum
        )
    return scored


def _evaluate_model_term(
    model_bc: Broadcast, term: Callable[[pa.Table, np.ndarray], np.ndarray]
) -> Column:
    @F.arrow_udf("double")
    def evaluate(features: pa.Array) -> pa.Array:
        return pa.array(
            term(model_bc.value, to_feature_matrix(features))
            if len(model_bc.value)
            else np.zeros(len(features))
        )

    return evaluate("features")
