"""Co-locate identical text windows without shuffling every window.

A window's minimiser is the minimum hash of its shorter substrings, so identical windows have the same minimiser.
Adjacent windows usually share a minimiser, and each such run is shuffled to the minimiser's bucket as one text
fragment: a super-k-mer (Li et al., VLDB 2013). Two measures prevent bucket skew:

- Each task deduplicates identical fragments, sending text only for the earliest document. Every window of the other
  fragments is a known duplicate, so they are sent without text, partitioned by document.
- A minimiser in a common phrase is a hot key shared by many distinct fragments. Its windows are sent individually
  instead, partitioned by their own hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.llm.arrays import (
    lengths_to_offsets,
    columns,
    encode,
    group_minimum,
    is_run_start,
    sliding_hash,
    sliding_minimum,
    union,
    expand_segments,
)
from fleetsift.llm.corpus import sample_by_id
from fleetsift.llm.parcels import (
    PAYLOAD_SCHEMA,
    BucketExchange,
    bucket_count,
    deserialize_records,
)
from fleetsift.llm.spans import Spans, collect_spans
from fleetsift.llm.texts import Units, chunks, extract_ranges

# Takes fragment texts and their document ids, and returns the spans within them that duplicate an earlier document.
SpanFinder = Callable[[pa.ChunkedArray, np.ndarray], Spans]

_FRAGMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int32(), "end": pa.int32(), "text": pa.binary()}
)
_CACHED_UNITS = 1 << 15
_SURVEYED_SHARE = 0.01
_CROWDED_PIECES = 2000
_MAX_HOT_MINIMISERS = 1 << 20
_HELD_PIECES = 1 << 18
_BUCKETS_PER_HOME = 12


def find_runs(units: Units, window: int, width: int) -> tuple[Spans, np.ndarray]:
    """Return the runs of windows sharing a minimiser of `width` units, as text spans, and each run's minimiser."""
    values = units.values()
    bounds = units.bounds
    max_run_length = window - width + 1
    changes = [np.empty(0, np.int64)]
    minimisers = [np.empty(0, np.uint64)]
    for start in range(0, len(values) - window + 1, _CACHED_UNITS):
        min_hashes = sliding_minimum(
            sliding_hash(values[start : start + _CACHED_UNITS + window - 1], width),
            max_run_length,
        )
        run_starts = np.flatnonzero(is_run_start(min_hashes))
        changes.append(start + run_starts)
        minimisers.append(min_hashes[run_starts])
    changes = np.concatenate(changes)
    minimisers = np.concatenate(minimisers)

    past_last_window = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    splits = union(changes[is_run_start(minimisers)], bounds, past_last_window)
    row = np.searchsorted(bounds, splits[:-1], "right") - 1
    counts = np.where(splits[:-1] < past_last_window[row], np.diff(splits), 0)
    # Periodic text can keep the same minimiser indefinitely, so split runs at the normal maximum length.
    run, part = expand_segments(-(-counts // max_run_length))
    row = row[run]
    start = splits[run] + part * max_run_length
    end = np.minimum(start + max_run_length, splits[run + 1]) + window - 1
    return (
        Spans(row, start - bounds[row], end - bounds[row]),
        minimisers[np.searchsorted(changes, start, "right") - 1],
    )


def find_hot_minimisers(
    texts: DataFrame, split: Callable[[pa.Array], Units], window: int, width: int
) -> Broadcast:
    """Broadcast up to `_MAX_HOT_MINIMISERS` very frequent minimisers. A sample suffices as they only affect routing."""

    def extract_minimisers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield pa.record_batch(
                {
                    "minimiser": find_runs(split(batch["text"]), window, width)[1].view(
                        np.int64
                    )
                }
            )

    sampled = sample_by_id(texts, _SURVEYED_SHARE).mapInArrow(
        extract_minimisers, "minimiser long"
    )
    hot_keys = (
        sampled.groupBy("minimiser")
        .count()
        .filter(F.col("count") >= _CROWDED_PIECES * _SURVEYED_SHARE)
    )
    top_keys = (
        hot_keys.orderBy(F.desc("count"), "minimiser")
        .limit(_MAX_HOT_MINIMISERS)
        .toArrow()
    )
    return texts.sparkSession.sparkContext.broadcast(
        top_keys["minimiser"].to_numpy().view(np.uint64)
    )


@dataclass(frozen=True)
class FragmentRouter:
    """Routes text fragments to their buckets."""

    split: Callable[[pa.Array], Units]
    window: int
    crowded: Broadcast
    buckets: int

    @property
    def route(self) -> BucketExchange:
        return BucketExchange(_FRAGMENT_SCHEMA, self.buckets)

    @property
    def homes(self) -> int:
        """The number of buckets for the much smaller records that only reference fragments."""
        return bucket_count(self.buckets, _BUCKETS_PER_HOME)

    def parcels(
        self, doc_ids: np.ndarray, units: Units, runs: Spans, minimisers: np.ndarray
    ) -> pa.RecordBatch:
        """Serialize the given runs from a batch of documents into `PAYLOAD_SCHEMA` rows."""
        fragments, duplicates = _deduplicate_fragments(
            _build_fragments(units, runs, minimisers, doc_ids, np.zeros_like(doc_ids))
        )
        is_hot = np.isin(fragments["key"].to_numpy(), self.crowded.value)
        hot_fragments = fragments.filter(is_hot)
        units = self.split(hot_fragments["text"])
        windows = _build_fragments(
            units,
            *find_runs(units, self.window, self.window),
            *columns(hot_fragments, "doc_id", "start")
        )
        windows, duplicate_windows = _deduplicate_fragments(windows)
        records = pa.concat_tables(
            [
                fragments.filter(~is_hot),
                windows,
                _build_textless_fragments(duplicates),
                _build_textless_fragments(duplicate_windows),
            ]
        )
        return self.route.pack(
            records.drop_columns("key"), self.route.bucket_of(records["key"].to_numpy())
        )


def find_duplicate_spans(
    payloads: DataFrame, router: FragmentRouter, span_finder: SpanFinder
) -> DataFrame:
    """Apply `span_finder` to each bucket's fragments, and return the duplicate spans as `SPAN_LIST_SCHEMA` rows."""

    def find_bucket_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fragments = _FRAGMENT_SCHEMA.empty_table()
        buffer_limit = _HELD_PIECES
        for batch in chunks(batches, text_columns=["parcel"]):
            incoming = deserialize_records(batch["parcel"], _FRAGMENT_SCHEMA)
            yield _fragments_to_spans(
                incoming.filter(incoming["text"].is_null())
            ).as_parcels(router.homes)
            fragments = pa.concat_tables([fragments, incoming.drop_null()])
            # Deduplicate the buffer, since a very common fragment still arrives once from every task.
            if len(fragments) > buffer_limit:
                fragments, duplicates = _deduplicate_fragments(fragments)
                buffer_limit = max(buffer_limit, 2 * len(fragments))
                yield duplicates.as_parcels(router.homes)
        if len(fragments):
            yield _find_spans_per_document(fragments, span_finder).as_parcels(
                router.homes
            )

    spans = router.route.in_waves(
        payloads,
        lambda df: df.groupBy("bucket").applyInArrow(find_bucket_spans, PAYLOAD_SCHEMA),
    )
    return collect_spans(spans, router.homes)


def _build_fragments(
    units: Units,
    runs: Spans,
    keys: np.ndarray,
    doc_ids: np.ndarray,
    offsets: np.ndarray,
) -> pa.Table:
    """Build a text fragment for each run. Text i of `units` starts at unit `offsets[i]` of document `doc_ids[i]`."""
    row, start, end = runs
    text = extract_ranges(units, units.bounds[row] + start, units.bounds[row] + end)
    fragments = pa.table(
        [doc_ids[row], offsets[row] + start, offsets[row] + end, text],
        schema=_FRAGMENT_SCHEMA,
    )
    return fragments.append_column("key", pa.array(keys))


def _build_textless_fragments(copies: Spans) -> pa.Table:
    doc_ids, start, end = copies.merged()
    fragments = pa.table(
        [doc_ids, start, end, pa.nulls(len(doc_ids), pa.binary())],
        schema=_FRAGMENT_SCHEMA,
    )
    return fragments.append_column("key", pa.array(doc_ids.astype(np.uint64)))


def _fragments_to_spans(fragments: pa.Table) -> Spans:
    return Spans(*columns(fragments, "doc_id", "start", "end"))


def _deduplicate_fragments(fragments: pa.Table) -> tuple[pa.Table, Spans]:
    """Return the earliest document's fragments for each distinct text, and the spans of the dropped duplicates."""
    doc_ids = fragments["doc_id"].to_numpy()
    is_duplicate = doc_ids > group_minimum(
        encode(fragments["text"].combine_chunks())[0], doc_ids
    )
    return fragments.filter(~is_duplicate), _fragments_to_spans(
        fragments.filter(is_duplicate)
    )


def _find_spans_per_document(fragments: pa.Table, span_finder: SpanFinder) -> Spans:
    """Run `span_finder` on each document's distinct fragments, then map the spans to every occurrence in it."""
    doc_ids, offsets = columns(fragments, "doc_id", "start")
    text_codes = encode(fragments["text"].combine_chunks())[0]
    doc_codes = encode(doc_ids)[0]
    group_ids, _ = encode(text_codes.astype(np.int64) << 32 | doc_codes)
    order = np.argsort(group_ids, kind="stable")
    counts = np.bincount(group_ids)
    group_starts = lengths_to_offsets(counts)[:-1]
    span_groups, start, end = span_finder(
        fragments["text"].take(order[group_starts]), doc_ids[order[group_starts]]
    ).merged()
    span, occurrence = expand_segments(counts[span_groups])
    fragment_idx = order[group_starts[span_groups[span]] + occurrence]
    return Spans(
        doc_ids[fragment_idx],
        offsets[fragment_idx] + start[span],
        offsets[fragment_idx] + end[span],
    )
