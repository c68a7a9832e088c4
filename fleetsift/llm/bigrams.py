"""Partition the bigrams of a corpus into buckets and count them per bucket.

A word's ID is a 63-bit hash, stored as a negative number. The most common words get small positive IDs instead, which
compress far better. A bigram is bucketed by one of its rare words, so each rare word appears in few buckets. Bigrams
of two common words are distributed evenly. Per-word statistics are aggregated in the word's shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.cluster import discarding_intermediates, materialize
from fleetsift.llm import mail
from fleetsift.llm.arrays import columns, encode, is_run_start
from fleetsift.llm.corpus import sample_by_id, text_bytes
from fleetsift.llm.parcels import (
    PAYLOAD_SCHEMA,
    BucketExchange,
    bucket_count,
    deserialize_records,
)
from fleetsift.llm.texts import Words, chunks, hash_strings

# Marks the end of a text when used as a token, and the start of a text when used as a context.
BOUNDARY = 0
BIGRAM_SCHEMA = pa.schema(
    {"context": pa.int64(), "word": pa.int64(), "count": pa.int64()}
)
# Per-bucket statistics for each word in the bucket's bigrams: its count, the number of singleton bigrams that end with
# it and that start with it, and whether it occurs in a repeated bigram.
MENTION_SCHEMA = pa.schema(
    {
        "word": pa.int64(),
        "sender": pa.int32(),
        "count": pa.int64(),
        "served_once": pa.int32(),
        "followed_once": pa.int32(),
        "in_repeated": pa.bool_(),
    }
)

_PARTIAL_COUNT_SCHEMA = pa.schema(
    {"context": pa.int64(), "word": pa.int64(), "count": pa.int32(), "uses": pa.int32()}
)
_COMMON_WORDS = 1 << 18
_SAMPLE_BYTES = 48 << 20
_BYTES_PER_TOKEN = 6
_BUCKETS_PER_SHARD = 4


@dataclass(frozen=True)
class Dealer:
    """Tokenizes texts and assigns their bigrams to buckets."""

    common_hashes: Broadcast
    buckets: int
    bucket_tokens: int

    @classmethod
    def survey(cls, texts: DataFrame, bucket_tokens: int) -> "Dealer":
        """Choose the bucket count and find the common words. A sample is enough, since every word is counted later."""

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches):
                _, codes, hashes = _hash_words(batch["text"])
                yield pa.record_batch({"hash": hashes, "count": np.bincount(codes)})

        num_bytes = text_bytes(texts)
        counts_df = sample_by_id(texts, _SAMPLE_BYTES / max(num_bytes, 1)).mapInArrow(
            count_words, "hash long, count long"
        )
        repeated_df = (
            counts_df.groupBy("hash")
            .agg(F.sum("count").alias("count"))
            .where("count > 1")
        )
        common_hashes = (
            repeated_df.orderBy(F.desc("count"), "hash")
            .limit(_COMMON_WORDS)
            .toArrow()["hash"]
            .to_numpy()
        )
        num_buckets = bucket_count(num_bytes, bucket_tokens * _BYTES_PER_TOKEN)
        return cls(
            texts.sparkSession.sparkContext.broadcast(pd.Index(common_hashes)),
            num_buckets,
            bucket_tokens,
        )

    def to_buckets(self, schema: pa.Schema) -> BucketExchange:
        return BucketExchange(schema, self.buckets)

    def to_shards(self, schema: pa.Schema) -> BucketExchange:
        return BucketExchange(schema, bucket_count(self.buckets, _BUCKETS_PER_SHARD))

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token count of each text, the dictionary code of each token, and the word ID of each code.

        Every text ends with `BOUNDARY`, so a token's context is always the preceding token.
        """
        offsets, codes, hashes = _hash_words(texts)
        rank = self.common_hashes.value.get_indexer(hashes)
        word_ids = np.append(np.where(rank >= 0, rank + 1, hashes), BOUNDARY)
        return (
            np.diff(offsets) + 1,
            np.insert(codes, offsets[1:], len(hashes)),
            word_ids,
        )

    def bucket_of(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        keys = np.where(
            words < 0, words, np.where(contexts < 0, contexts, contexts << 32 | words)
        )
        return self.to_buckets(BIGRAM_SCHEMA).bucket_of(keys)


def count_bigrams(texts: DataFrame, partitioner: Dealer) -> DataFrame:
    """Count the bigrams of the texts where `is_training` is true. Returns two kinds of `MESSAGE_SCHEMA` rows.

    Each bucket sends `mentions` to the shards and keeps its `bigrams` local. The `bigrams` message also carries the
    number of splits needed to bring the bucket's tokens down to the target size. Singleton bigrams need no table
    assignment and are omitted, since a task with all of the bucket's tokens can recount them. A bucket with multiple
    splits includes them.
    """
    count_exchange = partitioner.to_buckets(_PARTIAL_COUNT_SCHEMA)
    mention_exchange = partitioner.to_shards(MENTION_SCHEMA)

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            lengths, codes, vocabulary = partitioner.tokens(batch["text"])
            is_training = np.repeat(*columns(batch, "is_training"), lengths)
            codes = codes.astype(np.int64)
            keys = np.sort(np.roll(codes, 1) << 32 | codes << 1 | is_training)
            run_starts = np.flatnonzero(is_run_start(keys))
            keys = keys[run_starts]
            uses = np.diff(run_starts, append=len(codes))
            contexts = vocabulary[keys >> 32]
            words = vocabulary[keys.astype(np.uint32) >> 1]
            yield count_exchange.pack(
                [contexts, words, uses * (keys & 1), uses],
                partitioner.bucket_of(contexts, words),
            )

    def count_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bucket, partial_counts = key[0].as_py(), []
        for batch in chunks(batches, text_columns=["parcel"]):
            if sum(map(len, partial_counts[1:])) > 2 * partitioner.bucket_tokens:
                partial_counts = [_sum_counts(partial_counts)]
            partial_counts.append(
                deserialize_records(batch["parcel"], _PARTIAL_COUNT_SCHEMA)
            )
        contexts, words, counts, uses = columns(
            _sum_counts(partial_counts), *_PARTIAL_COUNT_SCHEMA.names
        )
        partial_counts.clear()
        num_splits = max(1, uses.sum() // partitioner.bucket_tokens)
        is_singleton = counts == 1
        is_repeated = counts > 1

        output_indices = np.flatnonzero(is_repeated | (is_singleton & (num_splits > 1)))
        output_indices = output_indices[
            np.lexsort((words[output_indices], contexts[output_indices]))
        ]
        bigrams = pa.record_batch([contexts, words, counts], schema=BIGRAM_SCHEMA).take(
            output_indices
        )
        yield mail.to_local_message("bigrams", bucket, bigrams, [num_splits])

        codes, vocabulary = encode(np.concatenate((contexts, words)))
        (context_codes, word_codes), vocab_size = codes.reshape(2, -1), len(vocabulary)
        word_stats = [
            vocabulary,
            np.full(vocab_size, bucket),
            np.bincount(word_codes, counts, vocab_size),
            np.bincount(word_codes[is_singleton], minlength=vocab_size),
            np.bincount(context_codes[is_singleton], minlength=vocab_size),
            np.bincount(codes[np.tile(is_repeated, 2)], minlength=vocab_size) > 0,
        ]
        yield mail.to_messages(
            "mentions",
            mention_exchange.pack(
                word_stats, mention_exchange.bucket_of(vocabulary.to_numpy())
            ),
        )

    payloads_df = texts.mapInArrow(emit_partial_counts, PAYLOAD_SCHEMA)
    with discarding_intermediates(texts.sparkSession):
        messages_df = count_exchange.in_waves(
            payloads_df,
            lambda df: df.groupBy("bucket").applyInArrow(
                count_bucket, mail.MESSAGE_SCHEMA
            ),
        )
        return materialize(messages_df, outlive_block=True)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word offsets of the texts, the dictionary code of each word, and the hash of each code."""
    words = Words(pc.ascii_lower(texts))
    codes, vocabulary = encode(words.array())
    return words.bounds, codes, (hash_strings(vocabulary) | 1 << 63).view(np.int64)


def _sum_counts(tables: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(tables, promote_options="permissive").group_by(
        ["context", "word"], use_threads=False
    )
    return grouped.aggregate([("count", "sum"), ("uses", "sum")]).rename_columns(
        _PARTIAL_COUNT_SCHEMA.names
    )
