"""Multiplex several kinds of payload in one DataFrame, for steps with multiple inputs or outputs."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.llm.parcels import serialize_records, deserialize_records

# `figures` holds summary statistics that the job can read without deserializing the payload.
MESSAGE_SCHEMA = "bucket long, parcel binary, kind string, figures array<double>"


def to_messages(
    kind: str, payloads: pa.RecordBatch, stats: Sequence[float] = ()
) -> pa.RecordBatch:
    """Convert `PAYLOAD_SCHEMA` rows to `MESSAGE_SCHEMA` rows."""
    stats = pa.array([list(map(float, stats))] * len(payloads), pa.list_(pa.float64()))
    return payloads.append_column("kind", pa.repeat(kind, len(payloads))).append_column(
        "figures", stats
    )


def to_local_message(
    kind: str, bucket: int, records: pa.RecordBatch, stats: Sequence[float] = ()
) -> pa.RecordBatch:
    """Serialize records into one `MESSAGE_SCHEMA` row for later use by the same bucket."""
    return to_messages(
        kind,
        pa.record_batch({"bucket": [bucket], "parcel": [serialize_records(records)]}),
        stats,
    )


def filter_by_kind(messages: DataFrame, kind: str) -> DataFrame:
    """Return the messages of the given kind as `PAYLOAD_SCHEMA` rows."""
    return messages.filter(F.col("kind") == kind).select("bucket", "parcel")


def sum_message_stats(messages: DataFrame, kind: str, num_stats: int) -> list[float]:
    """Sum the first `num_stats` statistics element-wise over the messages of the given kind."""
    sums = messages.filter(F.col("kind") == kind).agg(
        *(F.sum(F.col("figures")[i]) for i in range(num_stats))
    )
    return [total or 0 for total in sums.first()]


class BucketPayloads:
    """All payloads for one bucket."""

    def __init__(self, rows: pa.Table) -> None:
        self._rows = rows
        self.bucket = rows["bucket"][0].as_py()

    def open(self, kind: str, schema: pa.Schema) -> pa.Table:
        return deserialize_records(
            self._rows["parcel"].filter(pc.equal(self._rows["kind"], kind)), schema
        )


def apply_per_bucket(
    func: Callable[[BucketPayloads], Iterable[pa.RecordBatch]],
    schema: str = MESSAGE_SCHEMA,
    **payloads: DataFrame
) -> DataFrame:
    """Apply `func` to each bucket's payloads, using the keyword argument names as their kinds."""
    labelled = (
        df.select("bucket", "parcel", F.lit(kind).alias("kind"))
        for kind, df in payloads.items()
    )
    buckets = reduce(DataFrame.union, labelled).groupBy("bucket")
    return buckets.applyInArrow(
        lambda rows: pa.Table.from_batches(func(BucketPayloads(rows))), schema
    )
