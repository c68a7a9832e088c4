"""Serialize a task's records for each bucket into a single compressed payload row.

Several operators shuffle a record for every few words of the corpus. As individual Spark rows, these would produce
shuffle files several times the size of the corpus, and row conversion would dominate the runtime.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from fleetsift.cluster import materialize
from fleetsift.llm.arrays import mix_hash64, is_run_start
from fleetsift.llm.texts import chunks

PAYLOAD_SCHEMA = "bucket long, parcel binary"

# Maximum payloads per chunk of records. With more, they would be too small to justify the serialization overhead.
_FAN_OUT = 1024
_ADDRESS_FIELD = pa.field("address", pa.int64())


def bucket_count(total: int, bucket_size: int) -> int:
    """Return the number of buckets needed to hold `total`, with a minimum of one."""
    return max(1, -(-total // bucket_size))


def serialize_records(records: pa.RecordBatch) -> bytes:
    """Serialize a record batch into one zstd-compressed payload."""
    return zstandard.compress(records.serialize(), level=1)


def deserialize_records(
    payloads: pa.Array | pa.ChunkedArray, schema: pa.Schema
) -> pa.Table:
    """Decompress and deserialize payloads into a single table."""
    decompressor = zstandard.ZstdDecompressor()
    buffers = (
        pa.py_buffer(decompressor.decompress(payload.as_buffer()))
        for payload in payloads
    )
    return pa.Table.from_batches(
        [pa.ipc.read_record_batch(buffer, schema) for buffer in buffers], schema
    )


@dataclass(frozen=True)
class BucketExchange:
    """Shuffles records of one schema into buckets: tasks serialize with `pack`, and the job routes with `deliver`.

    With very many buckets, a payload is first routed to a range of buckets and split further there, so payload size
    stays stable as the corpus grows. Each thousandfold increase costs one more shuffle.
    """

    schema: pa.Schema
    buckets: int

    def bucket_of(self, keys: np.ndarray) -> np.ndarray:
        return (mix_hash64(keys) % self.buckets).view(np.int64)

    def pack(self, records: pa.Table | list, buckets: np.ndarray) -> pa.RecordBatch:
        """Serialize records, given as a table or a list of columns, into `PAYLOAD_SCHEMA` rows for their buckets."""
        return _serialize_by_bucket(
            pa.table(records, schema=self.schema), buckets, self._strides()[0]
        )

    def deliver(self, payloads: DataFrame) -> DataFrame:
        """Shuffle and split packed payloads until each belongs to a single bucket."""
        for stride in self._strides()[1:]:
            shuffled = payloads.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket"
            )
            payloads = shuffled.mapInArrow(
                partial(self._divide, stride), PAYLOAD_SCHEMA
            )
        return payloads

    def in_waves(
        self,
        payloads: DataFrame,
        transform: Callable[..., DataFrame],
        **side_inputs: DataFrame,
    ) -> DataFrame:
        """Route payloads to their buckets and apply `transform`, passing the `side_inputs` rows for the same buckets.

        The shuffle files of all stages are on disk at once, so buckets are processed in as many waves as there are
        stages. Each wave's result is materialized and its shuffle files are freed before the next. This scans the input
        once per wave, but needs disk space for only one copy of the payloads at any scale.
        """
        strides = self._strides()
        if (num_waves := len(strides)) == 1:
            return transform(payloads, **side_inputs)
        results = []
        for wave in range(num_waves):
            wave_payloads = self.deliver(
                payloads.filter(f"bucket % {num_waves} = {wave}")
            )
            wave_inputs = {
                name: df.filter(f"(bucket div {strides[0]}) % {num_waves} = {wave}")
                for name, df in side_inputs.items()
            }
            results.append(materialize(transform(wave_payloads, **wave_inputs)))
        return reduce(DataFrame.union, results)

    def _strides(self) -> list[int]:
        """Return the number of buckets per payload at each stage. Stages use equal fan-out to avoid tiny payloads."""
        num_stages = next(
            num_stages
            for num_stages in count(1)
            if _FAN_OUT**num_stages >= self.buckets
        )
        fan_out = math.ceil(self.buckets ** (1 / num_stages))
        return [
            fan_out**remaining_stages
            for remaining_stages in reversed(range(num_stages))
        ]

    def _divide(
        self, stride: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text_columns=["parcel"]):
            records = deserialize_records(
                batch["parcel"], self.schema.append(_ADDRESS_FIELD)
            )
            yield _serialize_by_bucket(
                records.drop_columns(_ADDRESS_FIELD.name),
                records[_ADDRESS_FIELD.name].to_numpy(),
                stride,
            )


def _serialize_by_bucket(
    records: pa.Table, buckets: np.ndarray, stride: int
) -> pa.RecordBatch:
    if stride > 1:
        records, buckets = (
            records.append_column(
                _ADDRESS_FIELD, pa.array(buckets, _ADDRESS_FIELD.type)
            ),
            buckets // stride,
        )
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    sorted_columns = [column.take(order).combine_chunks() for column in records.columns]
    records = pa.record_batch(sorted_columns, schema=records.schema)
    starts = np.flatnonzero(is_run_start(buckets[order]))
    payloads = [
        serialize_records(records[start:end])
        for start, end in pairwise([*starts.tolist(), len(order)])
    ]
    return pa.record_batch(
        {
            "bucket": buckets[order[starts]].astype(np.int64),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )
