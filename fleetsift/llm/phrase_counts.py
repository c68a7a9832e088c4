"""Count all short phrases in a corpus exactly: enumerate them per shard with an FM-index, then aggregate per bucket.

Each shard emits every distinct phrase once with its partial count, partitioned by phrase hash. This avoids skew no
matter how often a language, word or passage occurs. Phrases are filtered only once their counts are complete.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.cluster import discarding_intermediates, materialize
from fleetsift.llm.arrays import columns, encode, mix_hash64, is_run_start
from fleetsift.llm.corpus import text_bytes, select_unique_texts
from fleetsift.llm.fm_index import SEPARATOR, BidirectionalIndex
from fleetsift.llm.parcels import (
    PAYLOAD_SCHEMA,
    BucketExchange,
    bucket_count,
    deserialize_records,
)
from fleetsift.llm.shorthand import Shorthand, EncodedWords
from fleetsift.llm.texts import Bytes, Words, binary_array, chunks

UNKNOWN_LANGUAGE = "und"
SHARD_BYTES = 2 << 20

# Phrases never span these characters.
_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"

# Each row holds phrases of one language and length: their concatenated `Shorthand`-encoded words and their counts.
_PHRASE_LIST_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "length": pa.int32(),
        "words": pa.binary(),
        "counts": pa.list_(pa.int32()),
    }
)
_TOTALS_SCHEMA = "lang string, length int, phrase binary, count long"
# Most phrases are rare, so each bucket sums counts by hash slot first and groups only the slots that reach `min_count`.
_NUM_SLOTS = 1 << 20
_PHRASE_KEYS = ["lang", "length", "phrase", "slot"]
_ARRIVING_BYTES, _HELD_PHRASES = 1 << 20, 1 << 21


def count_phrases(
    docs: DataFrame, longest: int, min_count: int, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return `lang`, `length`, `phrase` and `count` for phrases up to `longest` words seen at least `min_count` times.

    Each language's empty phrase holds its total word count. An index covers about `shard_bytes` of text, and a bucket
    receives two shards' worth of phrases. This bounds task memory and does not affect the result.
    """
    texts = select_unique_texts(
        docs,
        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
    )
    codec = Shorthand.survey(texts, total_bytes := text_bytes(texts), _split_words)
    exchange = BucketExchange(
        _PHRASE_LIST_SCHEMA, bucket_count(total_bytes, 2 * shard_bytes)
    )

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, shard_bytes):
            phrase_lists, buckets = zip(*_list_phrases(batch, longest, codec, exchange))
            yield exchange.pack(pa.concat_tables(phrase_lists), np.concatenate(buckets))

    def aggregate_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, slot_totals = [], np.zeros(_NUM_SLOTS, np.int64)
        for batch in chunks(batches, _ARRIVING_BYTES, ["parcel"]):
            buffered.append(
                incoming := _explode_phrase_lists(
                    deserialize_records(batch["parcel"], _PHRASE_LIST_SCHEMA)
                )
            )
            np.add.at(slot_totals, *columns(incoming, "slot", "count"))
            yield from _word_totals(incoming).to_batches()
            # Compact the buffer, since a very common phrase still arrives once from every shard.
            if sum(map(len, buffered[1:])) > _HELD_PHRASES:
                buffered = [_sum_counts(buffered)]
        totals = _sum_counts(
            [
                rows.filter(slot_totals[rows["slot"].to_numpy()] >= min_count)
                for rows in buffered
            ]
        )
        yield from _decode_phrases(
            totals.filter(pc.greater_equal(totals["count"], min_count)), codec
        ).to_batches()

    payloads = texts.select("text", "lang").mapInArrow(
        emit_partial_counts, PAYLOAD_SCHEMA
    )
    with discarding_intermediates(docs.sparkSession):
        totals = exchange.in_waves(
            payloads,
            lambda df: df.groupBy("bucket").applyInArrow(
                aggregate_bucket, _TOTALS_SCHEMA
            ),
        )
        by_phrase = totals.groupBy(
            "lang", "length", F.col("phrase").cast("string").alias("phrase")
        )
        return materialize(
            by_phrase.agg(F.sum("count").alias("count")), outlive_block=True
        )


def _split_words(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), b" \t" + _PHRASE_DELIMITERS)


def _list_phrases(
    batch: pa.RecordBatch, longest: int, codec: Shorthand, exchange: BucketExchange
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """For each phrase length, yield a shard's phrases as `_PHRASE_LIST_SCHEMA` rows along with each row's bucket."""
    words, raw, (text_lang_ids, languages) = (
        _split_words(batch["text"]),
        Bytes(batch["text"]),
        encode(batch["lang"]),
    )
    word_ids, vocab = encode(words.array())
    # Assign token ids per (word, language) pair so that one index covers all languages.
    token_ids, pairs = encode(
        word_ids.astype(np.int64) * len(languages)
        + np.repeat(text_lang_ids, np.diff(words.bounds))
    )
    token_word_ids, token_lang_ids = np.divmod(pairs.to_numpy(), len(languages))
    codes = codec.codes_of(vocab).take(token_word_ids)
    hashes = EncodedWords(codes).values()

    is_segment_start = np.zeros(len(token_ids) + 1, bool)
    delimiter_offsets = np.flatnonzero(raw.is_any_of(_PHRASE_DELIMITERS))
    is_segment_start[words.bounds] = is_segment_start[
        np.searchsorted(words.starts, delimiter_offsets)
    ] = True
    index = BidirectionalIndex(
        np.insert(token_ids + 1, np.flatnonzero(is_segment_start), SEPARATOR), longest
    )
    for length, phrases in enumerate(index.phrases(), 1):
        rows, keys = phrases.words - 1, np.uint64(0)
        for column in rows.T:
            keys = mix_hash64(keys + hashes[column])
        group_keys = (
            exchange.bucket_of(keys) * len(languages) + token_lang_ids[rows[:, 0]]
        )
        order = np.argsort(
            group_keys.astype(np.min_scalar_type(exchange.buckets * len(languages))),
            kind="stable",
        )
        bounds = np.append(np.flatnonzero(is_run_start(group_keys[order])), len(order))
        buckets, group_lang_ids = np.divmod(
            group_keys[order[bounds[:-1]]], len(languages)
        )
        encoded = Bytes(codes.take(rows[order].ravel()))
        packed_words = binary_array(encoded.data, encoded.bounds[length * bounds])
        counts = pa.ListArray.from_arrays(
            bounds, phrases.counts[order].astype(np.int32)
        )
        output_columns = [
            languages.take(group_lang_ids),
            np.full(len(buckets), length, np.int32),
            packed_words,
            counts,
        ]
        yield pa.table(output_columns, schema=_PHRASE_LIST_SCHEMA), buckets


def _explode_phrase_lists(listings: pa.Table) -> pa.Table:
    counts = listings["counts"].combine_chunks()
    words = EncodedWords(listings["words"])
    rows = listings.select(["lang", "length"]).take(counts.value_parent_indices())
    bounds = np.append(0, words.ends[np.cumsum(rows["length"].to_numpy()) - 1])
    slots = (
        np.add.reduceat(
            mix_hash64(np.arange(256)).astype(np.uint32)[words.data],
            bounds[:-1],
            dtype=np.uint32,
        )
        % _NUM_SLOTS
    )
    phrases = binary_array(words.data, bounds).cast(pa.binary())
    counts = counts.flatten().cast(pa.int64())
    return pa.table([*rows.columns, phrases, slots, counts], [*_PHRASE_KEYS, "count"])


def _sum_counts(partial_counts: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(partial_counts).group_by(_PHRASE_KEYS, use_threads=False)
    return grouped.aggregate([("count", "sum")]).rename_columns({"count_sum": "count"})


def _word_totals(phrase_counts: pa.Table) -> pa.Table:
    unigrams = phrase_counts.filter(pc.equal(phrase_counts["length"], 1)).group_by(
        "lang", use_threads=False
    )
    langs, totals = unigrams.aggregate([("count", "sum")]).columns
    empty_phrase = {
        "length": np.zeros(len(langs), np.int32),
        "phrase": pa.repeat(b"", len(langs)),
    }
    return pa.table({"lang": langs, **empty_phrase, "count": totals})


def _decode_phrases(totals: pa.Table, codec: Shorthand) -> pa.Table:
    codes = EncodedWords(totals["phrase"])
    words = pa.ListArray.from_arrays(
        codes.bounds, codec.words_of(codes.array()).cast(pa.binary())
    )
    return totals.set_column(
        _PHRASE_KEYS.index("phrase"), "phrase", pc.binary_join(words, b" ")
    ).drop_columns("slot")
