"""Run sequential training by updating one state per key over all of that key's shards in every epoch.

Training is split into rounds. In each round, a task receives a key's state followed by a stream of its shards, and
holds one shard in memory at a time; different keys run in parallel. States are materialized after every round, so
losing an executor costs one round. Round boundaries do not affect the result.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from fleetsift.cluster import (
    discarding_intermediates,
    materialize,
    default_partition_count,
)
from fleetsift.detectors.arrays import (
    extend_schema,
    to_feature_matrix,
    to_training_matrix,
    prepend_key_columns,
)
from fleetsift.detectors.sharding import group_by_shard

ROUND_ROWS_CONF = "spark.fleetsift.legRows"

# Takes the feature count, the current state (initially None) and (epoch, shard vectors) pairs. Returns the next state.
TrainStepFn = Callable[
    [int, np.ndarray | None, Iterator[tuple[int, np.ndarray]]], np.ndarray
]

# Vectors are serialized in binary chunks, because converting individual rows would take longer than training on them.
_PACK_ROWS = 2048


def train_in_rounds(
    rows: DataFrame, keys: Sequence[str], epochs: int, train_step: TrainStepFn
) -> DataFrame:
    """Train on the sharded rows where `is_holdout` is false, and return each key's `input_width` and final `state`.

    Every epoch processes the shards in ascending order, with each shard's vectors ordered by `sample_index`.
    """
    spark = rows.sparkSession
    width_expr = "size(array_compact(features)) AS input_width"
    states = rows.where("sample_index = 0").selectExpr(
        *keys, width_expr, "CAST(NULL AS array<double>) AS state"
    )
    schema = to_arrow_schema(states.schema)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, key_rows in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter(*keys)
        ):
            state_row = next(key_rows)
            num_features = state_row["input_width"]
            state = state_row["state"] and np.array(state_row["state"])
            state = train_step(
                num_features, state, _iter_epoch_shards(key_rows, num_features)
            )
            yield pa.RecordBatch.from_pylist([state_row | {"state": state}], schema)

    with discarding_intermediates(spark):
        chunks = _pack_shard_vectors(rows.where("NOT is_holdout"), keys)
        for round_epochs, round_shards in _plan_rounds(chunks, epochs):
            round_chunks = chunks.where(
                F.col("shard").between(round_shards[0], round_shards[-1])
            )
            epoch_chunks = round_chunks.withColumn(
                "epoch",
                F.explode(F.sequence(F.lit(round_epochs[0]), F.lit(round_epochs[-1]))),
            )
            # State rows have a null epoch, so they sort before their key's chunks.
            round_input = epoch_chunks.unionByName(
                states, allowMissingColumns=True
            ).repartition(default_partition_count(spark), *keys)
            sorted_input = round_input.sortWithinPartitions(
                *keys, "epoch", "shard", "pack"
            )
            states = materialize(
                sorted_input.mapInArrow(train_partition, states.schema)
            )
        return materialize(states, outlive_block=True)


def _pack_shard_vectors(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Serialize each shard's vectors into numbered chunks, stored in shard order so a round can skip other shards."""

    def serialize_shard(shard: pa.Table) -> pa.Table:
        x = to_training_matrix(
            to_feature_matrix(shard.sort_by("sample_index")["features"])
        )
        chunks = [
            x[start : start + _PACK_ROWS].tobytes()
            for start in range(0, len(x), _PACK_ROWS)
        ]
        columns = {
            "shard_rows": [len(x)] * len(chunks),
            "pack": range(len(chunks)),
            "vectors": chunks,
        }
        return prepend_key_columns(pa.table(columns), [*keys, "shard"], shard)

    schema = extend_schema(
        rows, [*keys, "shard"], "shard_rows bigint, pack bigint, vectors binary"
    )
    chunks = group_by_shard(
        rows.select(*keys, "shard", "sample_index", "features"), keys
    ).applyInArrow(serialize_shard, schema)
    return materialize(chunks.orderBy("shard", *keys))


def _plan_rounds(chunks: DataFrame, epochs: int) -> Iterator[tuple[range, range]]:
    """Return each round's epoch and shard ranges: whole epochs if they fit the row limit, otherwise part of one."""
    num_shards, max_shard_rows = chunks.selectExpr(
        "coalesce(max(shard), 0) + 1", "coalesce(max(shard_rows), 1)"
    ).first()
    shards_per_round = max(
        1,
        int(chunks.sparkSession.conf.get(ROUND_ROWS_CONF, "4000000")) // max_shard_rows,
    )

    def split_range(total: int, size: int) -> list[range]:
        return [
            range(start, min(start + size, total)) for start in range(0, total, size)
        ]

    return product(
        split_range(epochs, max(1, shards_per_round // num_shards)),
        split_range(num_shards, shards_per_round),
    )


def _iter_epoch_shards(
    chunks: Iterator[dict], features: int
) -> Iterator[tuple[int, np.ndarray]]:
    for (epoch, _), shard_chunks in groupby(chunks, itemgetter("epoch", "shard")):
        yield epoch, np.frombuffer(
            b"".join(chunk["vectors"] for chunk in shard_chunks), np.float32
        ).reshape(-1, features)
