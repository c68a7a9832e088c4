"""Decontaminate a corpus by finding and removing passages that match benchmark items."""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from fleetsift.cluster import (
    materialize_and_join,
    discarding_intermediates,
    broadcast_or_salted_join,
    materialize,
    small_arrow_batches,
    default_partition_count,
)
from fleetsift.llm.arrays import encode, is_run_start, union
from fleetsift.llm.corpus import join_by_id, text_bytes, select_unique_texts
from fleetsift.llm.parcels import bucket_count
from fleetsift.llm.screening import Screen, list_ngram_hashes
from fleetsift.llm.spans import SPAN_LIST_SCHEMA, remove_spans
from fleetsift.llm.suffix_automaton import SuffixAutomaton
from fleetsift.llm.texts import Words, chunks

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Approximate limit on the text that a task scans at once when the benchmark is sharded.
_PART_BYTES = 32 << 20
_MATCHER_SCHEMA = "shard long, parts long, matcher binary"


def remove_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Remove the passages found by `find_benchmark_passages`, using the same options and null and duplicate handling.

    Returns one row per document: `doc_id`, the remaining `text`, the removed `spans` as word offsets, `n_words`,
    `n_hit`, and the sorted `item_ids` that it matches.
    """
    matches = find_benchmark_passages(docs, benchmark, **options)
    annotated = join_by_id(select_unique_texts(docs), matches, "left")
    return remove_spans(
        annotated, partial(Words, separators=_SEPARATORS), "item_ids"
    ).select(
        "doc_id",
        F.col("content").cast("string").alias("text"),
        "spans",
        F.col("n_units").alias("n_words"),
        F.col("n_removed").alias("n_hit"),
        F.coalesce(
            "item_ids", F.array().cast(matches.schema["item_ids"].dataType)
        ).alias("item_ids"),
    )


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    min_length: int = 10,
    min_coverage: float = 1.0,
    shard_bytes: int = 2 << 20,
    screen_bytes: int = 128 << 20,
) -> DataFrame:
    """Find passages that match `min_length` consecutive words of a benchmark item, or `min_coverage` of its words.

    `benchmark` has `item_id` and `text`. Matching ignores ASCII case and punctuation. An item without words matches
    nothing, and one with a null id is matched but omitted from `item_ids`. Null text is treated as empty. Rows with a
    null `doc_id` are dropped, and the rest are deduplicated by `doc_id`.

    The corpus is streamed through a suffix automaton of the items, replicated to every executor. A benchmark larger
    than `shard_bytes` is sharded into several automata, which executors build and apply in parallel. To avoid rescanning
    the corpus for each shard, one pass through a Bloom filter of up to `screen_bytes` selects candidate n-grams, and
    each document is routed only to the shards that contain one of its n-grams. Sharding does not affect the result.

    Returns one row per matching document: `doc_id`, its span boundaries (`edges`) in words, and the sorted `item_ids`.
    """
    if min_length < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "A match must hold at least one word, and cover a share of an item above 0 and up to 1."
        )
    texts = select_unique_texts(docs)
    limit_of = partial(_min_match_length, min_length, Fraction(str(min_coverage)))
    items = (
        benchmark.select("item_id", F.col("text").cast("string"))
        .dropna(subset="text")
        .distinct()
    )
    item_bytes = text_bytes(items)
    schema = f"{SPAN_LIST_SCHEMA}, item_ids array<{items.schema['item_id'].dataType.simpleString()}>"
    with discarding_intermediates(docs.sparkSession), small_arrow_batches(
        docs.sparkSession
    ):
        if (num_shards := bucket_count(item_bytes, shard_bytes)) > 1:
            items = items.withColumn(
                "shard", F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
            )
            items = materialize(
                items.repartition(
                    min(num_shards, default_partition_count(docs.sparkSession)), "shard"
                )
            )
            bloom_filter = Screen.build(
                items, _normalised_words, limit_of, min(item_bytes, screen_bytes)
            )
            matches = _scan_by_shard(
                _route_to_shards(texts, items, bloom_filter, limit_of),
                items,
                limit_of,
                schema,
            )
        else:
            matches = texts.mapInArrow(
                partial(_scan, ItemMatcher(items.toArrow(), limit_of)), schema
            )
        matches = materialize(matches, outlive_block=True)
    edges, item_ids = (
        F.flatten(F.collect_list(name)) for name in ("edges", "item_ids")
    )
    item_ids = F.sort_array(F.array_distinct(F.array_compact(item_ids)))
    return matches.groupBy("doc_id").agg(
        edges.alias("edges"), item_ids.alias("item_ids")
    )


class ItemMatcher:
    """Matches texts against a set of benchmark items using a suffix automaton."""

    def __init__(self, items: pa.Table, limit_of: Callable[[int], int]) -> None:
        words = _normalised_words(items["text"])
        codes, self.vocabulary = encode(words.array())
        sequences = [
            item_codes.tolist() for item_codes in np.split(codes, words.bounds[1:])[:-1]
        ]
        min_lengths = [limit_of(len(item)) for item in sequences]
        self.automaton = SuffixAutomaton(sequences, min_lengths)
        self.shortest = min(filter(None, min_lengths), default=1)
        self.item_ids = items["item_id"].combine_chunks()

    def find(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the span boundaries (`edges`) and matched `item_ids` for each document with a match."""
        matches: dict[int, tuple[list[int], set]] = {}
        for row, offset, tokens in self._stretches(_normalised_words(batch["text"])):
            for end, window in self.automaton.quotations(tokens):
                edges, windows = matches.setdefault(row, ([], set()))
                windows.add(window)
                start = offset + end - window[1]
                end = offset + end
                if edges and edges[-2] <= start <= edges[-1]:
                    edges[-1] = end
                else:
                    edges += (start, end)
        item_indices = [
            list(set().union(*map(self.automaton.sequences_with.get, windows)))
            for _, windows in matches.values()
        ]
        item_indices = pa.array(item_indices, pa.list_(pa.int64()))
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(pa.array(list(matches), pa.int64())),
                "edges": pa.array(
                    [edges for edges, _ in matches.values()], pa.list_(pa.int32())
                ),
                "item_ids": pa.ListArray.from_arrays(
                    item_indices.offsets, self.item_ids.take(item_indices.values)
                ),
            }
        )

    def _stretches(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Yield the row, word offset and tokens of each run of in-vocabulary words long enough to contain a match."""
        tokens = pc.index_in(words.array(), self.vocabulary).fill_null(-1).to_numpy()
        boundaries = union(np.flatnonzero(is_run_start(tokens >= 0)), words.bounds)
        is_candidate = (tokens[boundaries[:-1]] >= 0) & (
            np.diff(boundaries) >= self.shortest
        )
        starts = boundaries[:-1][is_candidate]
        ends = boundaries[1:][is_candidate]
        rows = np.searchsorted(words.bounds, starts, "right") - 1
        for row, offset, start, end in np.column_stack(
            (rows, starts - words.bounds[rows], starts, ends)
        ).tolist():
            yield row, offset, tokens[start:end].tolist()


def _min_match_length(min_length: int, min_coverage: Fraction, item_words: int) -> int:
    """Return the number of consecutive words of an item required for a match."""
    return min(min_length, math.ceil(min_coverage * item_words))


def _normalised_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    return Words(pc.ascii_lower(texts), _SEPARATORS)


def _scan(
    matcher: ItemMatcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return map(matcher.find, chunks(batches))


def _route_to_shards(
    texts: DataFrame,
    items: DataFrame,
    bloom_filter: Screen,
    limit_of: Callable[[int], int],
) -> DataFrame:
    """Replicate each text to every benchmark `shard` that shares an n-gram hash with it."""
    candidates = materialize(bloom_filter.sightings(texts))
    ngrams = materialize_and_join(
        list_ngram_hashes(items, _normalised_words, limit_of),
        candidates.select("run").distinct(),
        ["run"],
    )
    doc_shards = (
        materialize_and_join(candidates, ngrams.distinct(), ["run"])
        .select("doc_id", "shard")
        .distinct()
    )
    return materialize(join_by_id(texts, doc_shards, "inner"))


def _scan_by_shard(
    routed: DataFrame, items: DataFrame, limit_of: Callable[[int], int], schema: str
) -> DataFrame:
    """Build a matcher for each shard with routed texts, then scan them in salted groups with one matcher copy each."""

    def build_matcher(shard_items: pa.Table) -> pa.Table:
        serialized = zstandard.compress(
            cloudpickle.dumps(ItemMatcher(shard_items, limit_of)), level=1
        )
        return shard_items.select(["shard", "parts"])[:1].append_column(
            "matcher", pa.array([serialized])
        )

    def scan_group(group_texts: pa.Table, matcher_table: pa.Table) -> pa.Table:
        if not len(group_texts):
            return pa.table({})
        matcher = cloudpickle.loads(
            zstandard.decompress(matcher_table["matcher"][0].as_buffer())
        )
        return pa.Table.from_batches(_scan(matcher, group_texts.to_batches()))

    def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
        return df.repartition(default_partition_count(df.sparkSession), *keys).groupBy(
            *keys
        )

    salt_counts = materialize(
        routed.groupBy("shard").agg(
            F.ceil(F.sum(F.octet_length("text")) / _PART_BYTES).alias("parts")
        )
    )
    matchers = repartition_and_group(
        broadcast_or_salted_join(items, salt_counts, ["shard"]), "shard"
    ).applyInArrow(build_matcher, _MATCHER_SCHEMA)
    replicas = matchers.withColumn("part", F.expr("explode(sequence(0, parts - 1))"))
    salted = broadcast_or_salted_join(routed, salt_counts, ["shard"]).withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), "parts")
    )
    return (
        repartition_and_group(salted, "shard", "part")
        .cogroup(repartition_and_group(replicas, "shard", "part"))
        .applyInArrow(scan_group, schema)
    )
