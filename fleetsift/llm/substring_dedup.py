"""Remove word sequences that also occur in an earlier document by partitioning dictionary-encoded super-k-mers."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.cluster import discarding_intermediates, materialize
from fleetsift.llm.arrays import (
    encode,
    group_minimum,
    is_run_start,
    sliding_hash,
    expand_segments,
)
from fleetsift.llm.corpus import BucketedTexts, text_bytes
from fleetsift.llm.parcels import PAYLOAD_SCHEMA, bucket_count
from fleetsift.llm.pieces import (
    FragmentRouter,
    find_hot_minimisers,
    find_runs,
    find_duplicate_spans,
)
from fleetsift.llm.shorthand import Shorthand, EncodedWords
from fleetsift.llm.spans import Spans, remove_spans
from fleetsift.llm.texts import Words, chunks


def remove_repeated_words(
    docs: DataFrame, window: int = 13, bucket_bytes: int = 2 << 20
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the original input, so the
    earliest document keeps its occurrences, and repeats confined to one document are kept. Null texts and texts shorter
    than a window have nothing removed. Rows with a null id are dropped, and the rest are deduplicated by id. Each
    bucket holds the windows of about `bucket_bytes` of text, which bounds task memory and doesn't affect the result.

    Returns per document `doc_id`, the remaining `text`, the removed `spans` in words, `n_words` and `n_removed`.
    """
    if window < 1:
        raise ValueError("A window must hold at least one word.")
    corpus = BucketedTexts(docs)
    minimiser_width = max(1, window // 3)
    codec = Shorthand.survey(corpus.texts, total_bytes := text_bytes(corpus.texts))
    hot_minimisers = find_hot_minimisers(
        corpus.texts, codec.rewrite, window, minimiser_width
    )
    router = FragmentRouter(
        EncodedWords, window, hot_minimisers, bucket_count(total_bytes, bucket_bytes)
    )

    def emit_super_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = codec.rewrite(batch["text"])
            yield router.parcels(
                batch["doc_id"].to_numpy(),
                words,
                *find_runs(words, window, minimiser_width),
            )

    payloads = corpus.texts.mapInArrow(emit_super_kmers, PAYLOAD_SCHEMA)
    with discarding_intermediates(docs.sparkSession):
        duplicate_spans = find_duplicate_spans(
            payloads, router, partial(later_windows, window=window)
        )
        duplicate_spans = materialize(duplicate_spans, outlive_block=True)
    deduplicated = remove_spans(corpus.with_fact(duplicate_spans, "edges"), Words)
    text = F.col("content").cast("string").alias("text")
    return deduplicated.select(
        "doc_id", text, "spans", F.col("n_units").alias("n_words"), "n_removed"
    )


def later_windows(pieces: pa.ChunkedArray, doc_ids: np.ndarray, window: int) -> Spans:
    """Expand a bucket's super-k-mers into windows and return those that also occur in an earlier document.

    Windows are first sorted by hash to filter out those that occur only once. The remaining candidates are compared by
    their words, so hash collisions cannot cause false positives.
    """
    words = EncodedWords(pieces)
    word_ids, _ = encode(words.array())
    fragment_ids, start = expand_segments(np.diff(words.bounds) - window + 1)
    first_word = words.bounds[fragment_ids] + start

    hashes = sliding_hash(word_ids, window)[first_word]
    order = np.argsort(hashes)
    is_group_start = is_run_start(hashes[order])
    candidates = np.sort(order[~(is_group_start & np.roll(is_group_start, -1))])

    window_keys = sliding_window_view(word_ids, window)[first_word[candidates]].view(
        f"S{word_ids.itemsize * window}"
    )
    _, group_ids = np.unique(window_keys.ravel(), return_inverse=True)
    candidate_doc_ids = doc_ids[fragment_ids[candidates]]
    duplicates = candidates[
        candidate_doc_ids > group_minimum(group_ids, candidate_doc_ids)
    ]
    return Spans(
        fragment_ids[duplicates], start[duplicates], start[duplicates] + window
    )
