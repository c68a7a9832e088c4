"""Merge spans of text units, group them by document, and remove them from the text."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fleetsift.llm.arrays import lengths_to_offsets, columns, is_run_start
from fleetsift.llm.parcels import BucketExchange, deserialize_records
from fleetsift.llm.texts import Bytes, Units, binary_array, chunks

# One row per document, with its spans flattened to [start, end, start, end, ...].
SPAN_LIST_SCHEMA = "doc_id long, edges array<int>"

_SPAN_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int32(), "length": pa.int32()}
)
_SPAN_REMOVAL_SCHEMA = "doc_id long, content binary, spans array<struct<start: int, end: int>>, n_units long, n_removed long"


class Spans(NamedTuple):
    """Ranges of units within texts. Ends are exclusive."""

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def merged(self) -> "Spans":
        """Merge overlapping and adjacent spans, and return them sorted by owner and start."""
        order = np.lexsort((self.start, self.owner))
        owner, start, end = (column[order] for column in self)
        # Offset each owner into a disjoint range so that a single cumulative maximum handles all owners.
        offset = np.cumsum(is_run_start(owner)) << 32
        max_end = np.maximum.accumulate(end + offset)
        is_span_start = np.ones(len(owner), bool)
        is_span_start[1:] = (start + offset)[1:] > max_end[:-1]
        return Spans(
            owner[is_span_start],
            start[is_span_start],
            (max_end - offset)[np.roll(is_span_start, -1)],
        )

    def as_parcels(self, num_buckets: int) -> pa.RecordBatch:
        """Serialize the merged spans to `PAYLOAD_SCHEMA` rows for `collect_spans`.

        Owners must be document ids. Each is assigned to one of `num_buckets` buckets.
        """
        (doc_ids, start, end), exchange = self.merged(), BucketExchange(
            _SPAN_SCHEMA, num_buckets
        )
        return exchange.pack([doc_ids, start, end - start], exchange.bucket_of(doc_ids))

    @classmethod
    def from_lists(cls, span_lists: pa.ListArray) -> "Spans":
        """Build merged spans from an `edges` column, using row indices as owners."""
        counts = pc.list_value_length(span_lists).fill_null(0).to_numpy() // 2
        endpoints = span_lists.flatten().to_numpy().astype(np.int64)
        return cls(
            np.repeat(np.arange(len(span_lists)), counts),
            endpoints[0::2],
            endpoints[1::2],
        ).merged()


def collect_spans(payloads: DataFrame, num_buckets: int) -> DataFrame:
    """Return one `SPAN_LIST_SCHEMA` row per document that has spans.

    Spans are merged, so their count is bounded by the document's length.
    """

    def merge_bucket_spans(bucket: pa.Table) -> pa.Table:
        doc_ids, start, length = columns(
            deserialize_records(bucket["parcel"], _SPAN_SCHEMA), *_SPAN_SCHEMA.names
        )
        doc_ids, start, end = Spans(doc_ids, start, start + length).merged()
        doc_starts = np.flatnonzero(is_run_start(doc_ids))
        endpoints = np.column_stack((start, end)).astype(np.int32).ravel()
        span_lists = pa.ListArray.from_arrays(
            2 * np.append(doc_starts, len(doc_ids)), endpoints
        )
        return pa.table({"doc_id": doc_ids[doc_starts], "edges": span_lists})

    return (
        BucketExchange(_SPAN_SCHEMA, num_buckets)
        .deliver(payloads)
        .groupBy("bucket")
        .applyInArrow(merge_bucket_spans, SPAN_LIST_SCHEMA)
    )


def remove_spans(
    docs: DataFrame, split: Callable[[pa.Array], Units], *passthrough_cols: str
) -> DataFrame:
    """Remove the spans in `edges` from `text`.

    Returns `doc_id`, the remaining bytes as `content`, the merged `spans`, `n_units`, `n_removed` and the columns
    listed in `passthrough_cols`.
    """

    def remove_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            units = split(batch["text"])
            row, start, end = Spans.from_lists(batch["edges"])
            row_offsets = np.searchsorted(row, np.arange(len(batch) + 1))
            spans = pa.StructArray.from_arrays(
                [start.astype(np.int32), end.astype(np.int32)], ["start", "end"]
            )
            byte_ranges = units.byte_ranges(
                units.bounds[row] + start, units.bounds[row] + end
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "content": _remove_byte_ranges(
                        Bytes(batch["text"]), *byte_ranges, row_offsets
                    ),
                    "spans": pa.ListArray.from_arrays(row_offsets, spans),
                    "n_units": np.diff(units.bounds),
                    "n_removed": np.diff(lengths_to_offsets(end - start)[row_offsets]),
                    **{name: batch[name] for name in passthrough_cols},
                }
            )

    schema = StructType(
        [
            *StructType.fromDDL(_SPAN_REMOVAL_SCHEMA),
            *(docs.schema[name] for name in passthrough_cols),
        ]
    )
    return docs.select("doc_id", "text", "edges", *passthrough_cols).mapInArrow(
        remove_from_batches, schema
    )


def _remove_byte_ranges(
    texts: Bytes, starts: np.ndarray, ends: np.ndarray, row_offsets: np.ndarray
) -> pa.Array:
    """Remove sorted byte ranges from the texts. The ranges for text i are at `row_offsets[i]:row_offsets[i + 1]`."""
    segment_lengths = np.diff(
        np.column_stack((starts, ends)).ravel(), prepend=0, append=len(texts.data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    return binary_array(
        texts.data[keep_mask],
        texts.bounds - lengths_to_offsets(ends - starts)[row_offsets],
    ).cast(pa.binary())
