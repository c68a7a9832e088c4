"""Remove byte strings that also occur in an earlier document, using suffix arrays and longest previous factors.

A suffix array of the whole corpus does not fit on one machine. However, suffixes can only match if their first
`min_length` bytes are equal, in which case they share a minimiser, so each bucket of minimisers gets its own suffix
array. A first pass filters out minimisers that occur in only one document: they cannot be part of a match, so their
text does not need to be sorted.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.cluster import discarding_intermediates, materialize
from fleetsift.llm.arrays import columns, is_run_start, expand_segments
from fleetsift.llm.corpus import BucketedTexts, text_bytes
from fleetsift.llm.parcels import (
    PAYLOAD_SCHEMA,
    BucketExchange,
    bucket_count,
    deserialize_records,
)
from fleetsift.llm.pieces import (
    FragmentRouter,
    find_hot_minimisers,
    find_runs,
    find_duplicate_spans,
)
from fleetsift.llm.spans import Spans, remove_spans, collect_spans
from fleetsift.llm.suffix_array import long_factors
from fleetsift.llm.texts import Bytes, chunks

_OCCURRENCE_SCHEMA = pa.schema(
    {"mark": pa.uint32(), "doc_id": pa.int64(), "start": pa.int32()}
)


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 50, bucket_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every sequence of at least `min_length` UTF-8 bytes that also occurs in a document with a smaller id.

    Matches never cross document boundaries and are computed on the original input, so the earliest document keeps its
    occurrences, and repeats confined to one document are kept. Null texts and texts shorter than `min_length` have
    nothing removed. Rows with a null id are dropped, and the rest are deduplicated by id. Each suffix array covers at
    most about `bucket_bytes` of text, which bounds task memory and doesn't affect the result.

    Returns per document `doc_id`, the remaining bytes as `content`, their decoded `text` with U+FFFD for partially
    removed characters, the removed `spans` in bytes, `n_bytes` and `n_removed`.
    """
    if min_length < 1:
        raise ValueError("A match must hold at least one byte.")
    corpus = BucketedTexts(docs)
    texts = corpus.texts
    minimiser_width = max(1, min_length // 2)
    total_bytes = text_bytes(texts)
    hot_minimisers = find_hot_minimisers(texts, Bytes, min_length, minimiser_width)
    router = FragmentRouter(
        Bytes, min_length, hot_minimisers, bucket_count(total_bytes, bucket_bytes)
    )

    def emit_candidate_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            units = Bytes(batch["text"])
            candidates = Spans.from_lists(batch["edges"])
            runs, minimisers = find_runs(units, min_length, minimiser_width)
            span_ids, offsets = expand_segments(candidates.end - candidates.start)
            is_candidate_start = np.zeros(len(units.data), bool)
            is_candidate_start[
                (units.bounds[candidates.owner] + candidates.start)[span_ids] + offsets
            ] = True
            keep_mask = is_candidate_start[
                units.bounds[runs.owner] + runs.start
            ] | np.isin(minimisers, hot_minimisers.value)
            runs = Spans(*(column[keep_mask] for column in runs))
            yield router.parcels(
                batch["doc_id"].to_numpy(), units, runs, minimisers[keep_mask]
            )

    with discarding_intermediates(docs.sparkSession):
        candidate_spans = materialize(
            _find_candidate_spans(
                texts, min_length, minimiser_width, hot_minimisers, router.homes
            )
        )
        payloads = corpus.with_fact(candidate_spans, "edges").mapInArrow(
            emit_candidate_fragments, PAYLOAD_SCHEMA
        )
        duplicate_spans = find_duplicate_spans(
            payloads, router, partial(long_factors, min_length=min_length)
        )
        duplicate_spans = materialize(duplicate_spans, outlive_block=True)
    deduplicated = remove_spans(corpus.with_fact(duplicate_spans, "edges"), Bytes)
    text = F.make_valid_utf8(F.col("content").cast("string")).alias("text")
    return deduplicated.select(
        "doc_id",
        "content",
        text,
        "spans",
        F.col("n_units").alias("n_bytes"),
        "n_removed",
    )


def _find_candidate_spans(
    texts: DataFrame,
    window: int,
    minimiser_width: int,
    hot_minimisers: Broadcast,
    num_buckets: int,
) -> DataFrame:
    """Return `SPAN_LIST_SCHEMA` rows marking the first byte of fragments whose minimiser may occur in another document.

    Minimisers are identified by their bucket and a 32-bit fingerprint; a collision only adds unnecessary candidates.
    Hot minimisers are skipped because their fragments are always treated as candidates.
    """
    exchange = BucketExchange(_OCCURRENCE_SCHEMA, num_buckets)

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            runs, minimisers = find_runs(Bytes(batch["text"]), window, minimiser_width)
            not_hot = ~np.isin(minimisers, hot_minimisers.value)
            minimisers = minimisers[not_hot]
            doc_ids = batch["doc_id"].take(runs.owner[not_hot])
            yield exchange.pack(
                [minimisers.astype(np.uint32), doc_ids, runs.start[not_hot]],
                exchange.bucket_of(minimisers),
            )

    def find_shared(payloads: pa.Table) -> pa.Table:
        fingerprints, doc_ids, starts = columns(
            deserialize_records(payloads["parcel"], _OCCURRENCE_SCHEMA),
            *_OCCURRENCE_SCHEMA.names
        )
        order = np.argsort(fingerprints)
        group_starts = np.flatnonzero(is_run_start(fingerprints[order]))
        grouped_doc_ids = doc_ids[order]
        is_shared = np.minimum.reduceat(
            grouped_doc_ids, group_starts
        ) < np.maximum.reduceat(grouped_doc_ids, group_starts)
        shared = order[np.repeat(is_shared, np.diff(group_starts, append=len(order)))]
        return pa.table(
            Spans(doc_ids[shared], starts[shared], starts[shared] + 1).as_parcels(
                num_buckets
            )
        )

    occurrences = texts.mapInArrow(emit_occurrences, PAYLOAD_SCHEMA)
    span_payloads = exchange.in_waves(
        occurrences,
        lambda df: df.groupBy("bucket").applyInArrow(find_shared, PAYLOAD_SCHEMA),
    )
    return collect_spans(span_payloads, num_buckets)
